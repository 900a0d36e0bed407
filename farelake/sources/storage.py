"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they access the same storage with the same credentials as Spark.
They are intended for directories and marker files; listing data files is left to Spark.
"""

from __future__ import annotations

from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_GLOB_CHARACTERS = "*?[]{}\\"


def validate_literal_path(location: str) -> None:
    """Raise ``ValueError`` if the path has glob characters, which Spark writes literally but expands on read."""
    if any(char in location for char in _GLOB_CHARACTERS):
        raise ValueError(
            f"{location} could not be read back, as Spark takes {_GLOB_CHARACTERS} for a pattern"
        )


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, path = _resolve_filesystem(spark, directory)
    entries = file_system.listStatus(path) if file_system.exists(path) else ()
    return sorted(status.getPath().getName() for status in entries)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    file_system, path = _resolve_filesystem(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _resolve_filesystem(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` exists and is a file."""
    file_system, path = _resolve_filesystem(spark, location)
    return file_system.exists(path) and file_system.getFileStatus(path).isFile()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the scheme, as it appears in Spark's file listings."""
    file_system, path = _resolve_filesystem(spark, location)
    return file_system.makeQualified(path).toString()


def touch(spark: SparkSession, file_path: str) -> None:
    """Create an empty file and its parent directories, unless the file already exists."""
    file_system, path = _resolve_filesystem(spark, file_path)
    file_system.createNewFile(path)


def remove(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory. Use only on directories that the caller created in this run."""
    file_system, path = _resolve_filesystem(spark, directory)
    file_system.delete(path, True)


def format_partition_dir(key: str, value: str) -> str:
    """Return a ``key=value`` partition directory name, escaped so that Spark reads ``value`` back unchanged."""
    escaped = "".join(
        quote(char, safe="") if char.isascii() else char for char in value
    )
    return f"{key}={escaped}"


def parse_partition_values(partition_dir: str, depth: int) -> tuple[str | None, ...]:
    """Parse the partition values, as strings, from the last ``depth`` ``key=value`` segments of a path."""
    values = (
        segment.partition("=")[2] for segment in partition_dir.split("/")[-depth:]
    )
    return tuple(
        None if value == _NULL_PARTITION_VALUE else unquote(value) for value in values
    )


def _resolve_filesystem(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
