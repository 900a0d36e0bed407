"""Read and write datasets on any file system that Spark supports."""
