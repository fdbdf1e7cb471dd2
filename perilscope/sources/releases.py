"""Small text files on the shared file system, and numbered records that switch readers from one state to the next."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def read_small_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small text file on the shared file system, or None when absent."""
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one line to a small file on the shared file system (no Spark job), replacing it."""
    fs, p = file_system(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within a file system; fails if the target exists."""
    fs, p = file_system(spark, source)
    to = file_system(spark, target)[1]
    fs.mkdirs(to.getParent())
    if fs.exists(to) or not fs.rename(p, to):
        raise OSError(f"cannot move {source} to {target}")


class Releases:
    """Records of one line each in a folder, numbered in the order in which they were added.

    A record is written under another name and then renamed, so readers see it whole or not at all.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _numbers(self) -> list[int]:
        fs, path = file_system(self.spark, self.folder)
        names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
        return sorted((int(n) for n in names if n.isdigit()), reverse=True)

    def newest_first(self) -> Iterator[str]:
        for number in self._numbers():
            yield read_small_text(self.spark, f"{self.folder}/{number:012d}")

    def add(self, line: str) -> None:
        """Add a record after all others; fails if another one takes its number at the same time."""
        draft = f"{self.folder}/_{uuid.uuid4().hex}"
        write_small_text(self.spark, draft, line)
        rename(self.spark, draft, f"{self.folder}/{next(iter(self._numbers()), 0) + 1:012d}")
