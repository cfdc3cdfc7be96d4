"""Single-writer Parquet tables under ``<root>/<layer>/<domain>/<table>``.

New rows are staged next to the table in ``_staging/<table>``, and a marker file records that
staging is complete before the table is modified. A job that fails before that point leaves the
table unchanged, and one that fails after it is recovered from the staged rows. A table's files are
only ever deleted by Spark's own overwrite.
"""

import json
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clientela.operators.frames import create_empty_df, create_local_df
from clientela.operators.parallel import run_in_parallel
from clientela.sources import filesystem, scratch

# Spark sorts each task's rows in a partitioned write, so the row count determines task memory.
ROWS_PER_TASK = 250_000
_FILES_PER_TASK = 16
_MISSING_TABLE_ERRORS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")

# Integer partition column values. An unpartitioned table has the single partition ``()``.
Partition = tuple[int, ...]


class TableError(RuntimeError):
    """Raised when a table is missing, incomplete or has an incompatible partition layout."""


def _count_rows_per_partition(
    df: DataFrame, columns: Sequence[str]
) -> dict[Partition, int]:
    counts = df.groupBy(*columns).count().collect() if columns else []
    return {row[:-1]: row[-1] for row in counts}


def _repartition_by_row_count(
    scan_df: DataFrame, columns: Sequence[str], sizes: Mapping[Partition, int]
) -> DataFrame:
    """Repartition a file scan by row count, since repeated values compress to very few bytes.

    Small partitions are packed into shared tasks without splitting. A large partition is split
    evenly across dedicated tasks.
    """
    if not sizes:
        return scan_df
    assignments = []
    num_tasks = 0
    remaining_capacity = 0
    for values, row_count in sizes.items():
        weight = max(row_count, ROWS_PER_TASK / _FILES_PER_TASK)
        num_splits = math.ceil(row_count / ROWS_PER_TASK)
        if weight > remaining_capacity:
            num_tasks = num_tasks + num_splits
            remaining_capacity = ROWS_PER_TASK
        remaining_capacity -= weight
        assignments.append((*values, num_tasks - num_splits, num_splits))
    schema = StructType([scan_df.schema[name] for name in columns])
    assignments_df = create_local_df(
        scan_df.sparkSession,
        assignments,
        schema.add("_first", "long").add("_of", "long"),
    )
    numbered_df = scan_df.withColumn(
        "_row", F.col("_metadata.row_index") + F.hash("_metadata.file_name")
    )
    task_id = F.zeroifnull(F.col("_first") + F.pmod("_row", "_of")).cast("int")
    assigned_df = numbered_df.join(
        F.broadcast(assignments_df), list(columns), "left"
    ).withColumn("_task", task_id)
    return (
        assigned_df.drop("_row", "_first", "_of")
        .repartitionById(num_tasks, "_task")
        .drop("_task")
    )


@dataclass(frozen=True)
class Table:
    """A Parquet table with one directory level per ``partition_by`` column."""

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return self.stored_layout() is not None

    def stored_layout(self) -> tuple[str, ...] | None:
        """Return the partition columns of the stored files, or None if there are no files."""
        if pending := self._pending():
            return tuple(pending["partition_by"])
        folder, columns = self.path, []
        while subfolder := filesystem.first_match(self.spark, f"{folder}/*=*"):
            columns.append(subfolder.rpartition("/")[2].partition("=")[0])
            folder = subfolder
        is_unpartitioned = (
            filesystem.count_matches(self.spark, f"{self.path}/*.parquet") > 0
        )
        return tuple(columns) if columns or is_unpartitioned else None

    def as_stored(self) -> "Table":
        """Return this table with its partition columns inferred from storage."""
        return Table(self.spark, self.path, self.stored_layout() or ())

    def partition(self, *values: int) -> "Table":
        """Return one partition as a table. Overwriting a batch's partition appends idempotently."""
        folders = (
            f"{column}={value}" for column, value in zip(self.partition_by, values)
        )
        return Table(self.spark, "/".join([self.path, *folders]))

    def read(self, merge_schemas: bool = False) -> DataFrame:
        """Read the table, raising ``TableError`` if it is missing or partially updated."""
        pending = self._pending()
        is_partial = not pending["is_whole"] if pending else self._being_rebuilt()
        if is_partial:
            raise TableError(
                f"An update of {self.path} was interrupted. Run that job again."
            )
        try:
            path = self._staged_rows.path if pending else self.path
            return self.spark.read.parquet(path, mergeSchema=merge_schemas)
        except AnalysisException as error:
            if error.getCondition() in _MISSING_TABLE_ERRORS:
                raise TableError(f"There is no table at {self.path}.") from error
            raise

    def read_partitions(
        self, schema: StructType, partition_values: Iterable[int]
    ) -> DataFrame:
        """Read the given top-level partitions, if present, without listing the others' files."""
        alternatives = ",".join(map(str, partition_values))
        pattern = f"{self.path}/{self.partition_by[0]}={{{alternatives}}}"
        if not filesystem.count_matches(self.spark, pattern):
            return create_empty_df(self.spark, schema)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(pattern)
        )
        return df.select(schema.names)

    def overwrite(self, df: DataFrame, is_whole: bool = True) -> None:
        """Overwrite the table, or only the partitions in ``df``, with no staging or rollback."""
        writer = df.write.option(
            "partitionOverwriteMode", "static" if is_whole else "dynamic"
        )
        writer.parquet(self.path, "overwrite", list(self.partition_by) or None)

    def replace(self, df: DataFrame) -> None:
        """Idempotently overwrite the whole table, regardless of its previous partition layout."""
        self.recover()
        if self.exists() or self.partition_by:
            self._stage_and_adopt(df, is_whole=True)
        else:
            self.overwrite(df)

    def publish(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table and read back the written data."""
        self.replace(df)
        return self.spark.read.schema(df.schema).parquet(self.path)

    def create(self, df: DataFrame) -> DataFrame:
        """Write a partitioned table that has no existing data to protect, and read it back."""
        self.overwrite(df)
        if not self.exists():
            empty_df = create_empty_df(self.spark, df.drop(*self.partition_by).schema)
            self.partition(*[0] * len(self.partition_by)).overwrite(empty_df)
        self._end_rebuild()
        return self.spark.read.schema(df.schema).parquet(self.path)

    def rebuild(
        self, build_df: Callable[[set[int]], DataFrame], partition_values: set[int]
    ) -> None:
        """Overwrite top-level partitions with rows that ``build_df`` derives from other tables.

        The rows can be recomputed, so staging is skipped and only the partition values are
        recorded. After an interruption the table is unreadable until the next rebuild, which also
        covers the interrupted partitions.
        """
        self.recover()
        self._require_own_layout()
        partition_values = partition_values | self._being_rebuilt()
        df = build_df(partition_values)
        self._note("rebuilding", json.dumps(sorted(partition_values)) + "\n")
        self.overwrite(df, is_whole=False)
        self._end_rebuild()

    def update(
        self,
        build_df: Callable[[], DataFrame],
        partitions: Iterable[Partition] = (),
        arrange: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Overwrite partitions with the result of ``build_df``, which may read this table.

        Partitions present in the result are replaced, and any others in ``partitions`` are
        truncated. ``arrange`` distributes the staged rows across output files. An interrupted
        update is recovered first, so ``build_df`` may see its own change already applied.
        """
        self.recover()
        self._require_own_layout()
        self._stage_and_adopt(build_df(), not self.partition_by, partitions, arrange)

    def recover(self) -> None:
        """Complete any overwrite that was interrupted after staging."""
        if pending := self._pending():
            self._adopt(**pending)

    def stage_append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Stage the rows of a run or batch for ``admit``, and read them back."""
        self.recover()
        self._require_own_layout()
        self._note("appending", "")
        self._waiting.overwrite(df)
        self._note("appending", str(batch_id))
        return self.spark.read.schema(df.schema).parquet(self._waiting.path)

    def waiting(self) -> DataFrame | None:
        """Return the uncommitted rows staged for append, or None if there are no staged files."""
        is_staged = self._read_note("appending") and filesystem.count_matches(
            self.spark, f"{self._waiting.path}/{self._data_files}"
        )
        return self._waiting.read() if is_staged else None

    def admit(self, batch_id: int) -> None:
        """Commit an append by moving any files still staged under ``batch_id`` into the table."""
        if self._read_note("appending") == str(batch_id):
            filesystem.move_files(
                self.spark, self._waiting.path, self.path, self._data_files
            )

    def stage_once(self, df: DataFrame, batch_id: int) -> None:
        """Stage a batch for ``admit``, unless a previous attempt already staged it."""
        self.recover()
        if self._read_note("appending") != str(batch_id):
            self.stage_append(df, batch_id)

    def append_once(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch to the existing directories. Replaying the latest batch is a no-op."""
        self.stage_once(df, batch_id)
        self.admit(batch_id)

    def _require_own_layout(self) -> None:
        """Reject a mismatched partition layout, since Spark skips files when layouts are mixed."""
        if self.stored_layout() not in (None, self.partition_by):
            raise TableError(
                f"{self.path} was laid out by another job. Use a separate lake."
            )

    def _stage_and_adopt(
        self,
        df: DataFrame,
        is_whole: bool,
        partitions: Iterable[Partition] = (),
        arrange: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        Table(self.spark, self._staged_rows.path).overwrite(df)
        sizes = _count_rows_per_partition(
            self._read_staged(df.schema), self.partition_by
        )
        pending = {
            "schema": df.schema.jsonValue(),
            "partition_by": self.partition_by,
            "is_whole": is_whole,
            "emptied": [
                values for values in partitions if values and tuple(values) not in sizes
            ],
        }
        if is_whole and self.partition_by and not sizes:
            # An empty DataFrame writes no partitions, so add a placeholder to preserve the schema.
            pending["emptied"] = [[0] * len(self.partition_by)]
        self._note("pending", json.dumps(pending) + "\n")
        self._adopt(**pending, arrange=arrange, sizes=sizes)
        self._staged_rows.remove()

    def _adopt(
        self,
        schema: dict,
        partition_by: Sequence[str],
        is_whole: bool,
        emptied: Iterable[Partition],
        arrange: Callable[[DataFrame], DataFrame] | None = None,
        sizes: Mapping[Partition, int] | None = None,
    ) -> None:
        target = Table(self.spark, self.path, tuple(partition_by))
        df = self._read_staged(StructType.fromJson(schema))
        sizes = _count_rows_per_partition(df, partition_by) if sizes is None else sizes
        target.overwrite(
            (
                arrange(df)
                if arrange
                else _repartition_by_row_count(df, partition_by, sizes)
            ),
            is_whole,
        )
        empty_df = df.drop(*partition_by).limit(0)
        run_in_parallel(
            self.spark,
            lambda values: target.partition(*values).overwrite(empty_df),
            emptied,
        )
        if is_whole:
            self._end_rebuild()
        self._note("pending", "")

    def _read_staged(self, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._staged_rows.path)

    @property
    def _data_files(self) -> str:
        return "*=*/" * len(self.partition_by) + "*.parquet"

    @property
    def _staging(self) -> str:
        folder, _, name = self.path.rpartition("/")
        return f"{folder}/_staging/{name}"

    @property
    def _staged_rows(self) -> filesystem.ManagedFolder:
        return filesystem.ManagedFolder(self.spark, self._staging, "rows")

    @property
    def _waiting(self) -> "Table":
        return Table(self.spark, f"{self._staging}/waiting", self.partition_by)

    def _pending(self) -> dict | None:
        """Return the pending overwrite's metadata, if any. A truncated marker file is ignored."""
        marker = self._read_note("pending")
        return json.loads(marker) if marker.endswith("\n") else None

    def _being_rebuilt(self) -> set[int]:
        marker = self._read_note("rebuilding")
        return set(json.loads(marker)) if marker.endswith("\n") else set()

    def _end_rebuild(self) -> None:
        if self._being_rebuilt():
            self._note("rebuilding", "")

    def _read_note(self, name: str) -> str:
        return filesystem.read_text(self.spark, f"{self._staging}/{name}")

    def _note(self, name: str, text: str) -> None:
        filesystem.write_text(self.spark, f"{self._staging}/{name}", text)


@dataclass(frozen=True)
class Lake:
    """The data lake directory that holds every layer of one business domain.

    With ``by_range``, a refresh range-partitions its tables by customer key to support merges.
    Tables that are already range-partitioned keep that layout regardless of this flag.
    """

    spark: SparkSession
    root: str
    domain: str = "ventas"
    by_range: bool = False

    @classmethod
    def at(
        cls, spark: SparkSession, root: str | None, by_range: bool = False
    ) -> "Lake":
        """Return the lake at ``root``, or if unset, an empty lake in shared scratch storage."""
        return cls(spark, root or scratch.new_scratch_path(spark), by_range=by_range)

    def path(self, layer: str, name: str) -> str:
        """Return the path of a table in this domain."""
        return f"{self.root.rstrip('/')}/{layer}/{self.domain}/{name}"

    def table(self, layer: str, name: str, *partition_by: str) -> Table:
        """Return a handle to a table in this domain, whether or not it exists yet."""
        return Table(self.spark, self.path(layer, name), partition_by)
