"""Helpers for inspecting and renaming paths on any Hadoop-compatible file system."""

from collections.abc import Iterable

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def assert_paths_absent(spark: SparkSession, paths: Iterable[str]) -> None:
    """Fail fast if any of a job's output paths already exists."""
    existing_paths = [path for path in paths if exists(spark, path)]
    if existing_paths:
        raise FileExistsError(
            f"output location already exists: {', '.join(existing_paths)}"
        )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def split_path(spark: SparkSession, path: str) -> tuple[str, str]:
    """Split a path into its fully qualified parent directory and its base name."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).getParent().toString(), hadoop_path.getName()


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a path. Return False and change nothing if the target exists or the rename fails."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    return not fs.exists(target_path) and fs.rename(source_path, target_path)


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
