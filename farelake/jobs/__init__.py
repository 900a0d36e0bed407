"""Jobs for the taxi-trip tables.

Each job takes a session and the input directory and returns a DataFrame. Jobs that write data also
take ``output_dir``, which defaults to a new directory under the cluster's shared directory.
Where a job's result can be expressed in SQL, the sibling ``_sql`` module has a reference query named after the job.
"""
