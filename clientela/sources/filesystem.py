"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import re
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    target = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists."""
    filesystem, target = _resolve(spark, path)
    return filesystem.exists(target)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, target = _resolve(spark, path)
    filesystem.mkdirs(target)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _glob(spark: SparkSession, pattern: str):
    filesystem, target = _resolve(spark, pattern)
    return filesystem.globStatus(target) or ()


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and folders that match a glob pattern."""
    return len(_glob(spark, pattern))


def first_match(spark: SparkSession, pattern: str) -> str | None:
    """Return an arbitrary path that matches a glob pattern, or None if there is no match."""
    matches = _glob(spark, pattern)
    return matches[0].getPath().toString() if matches else None


def move_files(spark: SparkSession, source: str, target: str, pattern: str) -> None:
    """Move files matching a glob from ``source`` to ``target``, preserving relative paths."""
    filesystem, source_path = _resolve(spark, source)
    prefix = filesystem.makeQualified(source_path).toString()
    for status in _glob(spark, f"{escape_glob(source)}/{pattern}"):
        _, destination = _resolve(
            spark, target + status.getPath().toString().removeprefix(prefix)
        )
        filesystem.mkdirs(destination.getParent())
        if not filesystem.rename(status.getPath(), destination):
            raise OSError(f"Could not move a file to {destination.toString()}.")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    filesystem, target = _resolve(spark, path)
    if not filesystem.exists(target):
        return ""
    with closing(filesystem.open(target)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting it if it exists."""
    filesystem, target = _resolve(spark, path)
    with closing(filesystem.create(target, True)) as stream:
        stream.write(text.encode())


class ManagedFolder:
    """A folder that this run owns and may delete. Its name is random if no ``purpose`` is given."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str | None = None):
        self._spark = spark
        self._path = f"{parent.rstrip('/')}/clientela-{purpose or uuid4().hex}"

    @property
    def path(self) -> str:
        return self._path

    def remove(self) -> None:
        filesystem, target = _resolve(self._spark, self._path)
        filesystem.delete(target, True)
