"""File-system steps the streaming sinks need, through Hadoop's FileSystem API.

Using the cluster's file system client (not Python's ``os``) keeps these
steps valid for HDFS and object stores as well as local disks.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a single file."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def partition_values(spark: SparkSession, root: str, column: str, below: str) -> list[str]:
    """Values of partition ``column`` under ``root`` whose folder has an entry ``below``."""
    fs, pattern = _fs_and_path(spark, f"{root}/{column}=*/{below}")
    return [s.getPath().getParent().getName().split("=", 1)[1] for s in fs.globStatus(pattern) or []]


def delete_path(spark: SparkSession, path: str) -> bool:
    """Recursively delete ``path``. Callers pass only folders their own run wrote."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.delete(hpath, True))


def committed_versions(spark: SparkSession, root: str, prefix: str = "version=") -> list[int]:
    """Version numbers of ``root/<prefix>N`` folders whose write committed."""
    fs, hpath = _fs_and_path(spark, root)
    if not fs.exists(hpath):
        return []
    found = []
    pattern = re.compile(re.escape(prefix) + r"(\d+)$")
    for status in fs.listStatus(hpath):
        match = pattern.match(status.getPath().getName())
        if match and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(match.group(1)))
    return sorted(found)
