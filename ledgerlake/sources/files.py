"""Folders and small files on any storage that Spark can reach."""

import re

from pyarrow import fs
from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str):
    """The path and its file system, as Hadoop objects."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    folder, files = locate(spark, path)
    return files.exists(folder)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; none if there is no such folder."""
    folder, files = locate(spark, path)
    return [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []


def plain_path(spark: SparkSession, path: str) -> str:
    """The path without scheme, host and escapes, as an absolute one."""
    folder, files = locate(spark, path)
    return files.makeQualified(folder).toUri().getPath().rstrip("/")


def read_text(spark: SparkSession, path: str) -> str:
    """All of a small text file."""
    file, files = locate(spark, path)
    stream = files.open(file)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file; False, and nothing written, if it exists."""
    file, files = locate(spark, path)
    if files.exists(file):
        return False
    try:
        stream = files.create(file, False)
    except Exception:
        if files.exists(file):
            return False
        raise
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    return True


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job has made itself in this run."""
    folder, files = locate(spark, path)
    files.delete(folder, True)


def task_storage(path: str) -> tuple[fs.FileSystem, str]:
    """For tasks, which have no Hadoop client in Python: the file system of a path or URI, and the path within it.
    The path is plain, without escapes."""
    scheme = re.match(r"(?!file:)[A-Za-z][A-Za-z0-9+.-]*://[^/]*", path)
    if scheme:
        system, base = fs.FileSystem.from_uri(scheme[0] + "/")
        return system, base.rstrip("/") + path[scheme.end() :]
    return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)
