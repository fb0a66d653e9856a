"""Storage helpers that go through Hadoop's file system API, so that they
work for local, HDFS and object-store paths alike."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path in its terms."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(str(path))
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its file system."""
    fs, hpath = _located(spark, path)
    return bool(fs.exists(hpath))


def is_single_file(spark: SparkSession, path: str) -> bool:
    """True if ``path`` is a file, not a folder of files."""
    fs, hpath = _located(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """The names of the files in ``folder``; none if there is no such folder."""
    fs, hpath = _located(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def create_empty(spark: SparkSession, path: str) -> None:
    """Create an empty file; fail if it exists."""
    fs, hpath = _located(spark, path)
    fs.create(hpath, False).close()
