"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts lineage and outlives any executor. It also has a known size, so Spark
broadcasts it only when it is under the session's threshold and shuffles it otherwise.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from clientela.sources.filesystem import ManagedFolder

_scope: ContextVar[list[ManagedFolder]] = ContextVar("scratch_scope")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="clientela-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path that is deleted when the enclosing ``scratch_scope`` exits."""
    folder = ManagedFolder(spark, get_scratch_root(spark))
    _scope.get([]).append(folder)
    return folder.path


def materialize(df: DataFrame) -> DataFrame:
    """Compute the DataFrame once by writing it to scratch storage and reading it back."""
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the intermediate tables created in this context on exit.

    Tables created outside a scope are kept, because a lazy DataFrame may still depend on them.
    """
    folders: list[ManagedFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()
