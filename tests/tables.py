"""Helpers for building tables and raw files from inline test data."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from clientela.feeds import CUSTOMERS, FEEDS, PROFILES, SIGNUPS, Feed
from clientela.operators.frames import create_local_df

HEADER = ",".join(PROFILES.format.columns)
FILE_NAMES = {
    CUSTOMERS: "clientes.sql",
    PROFILES: "clientes_info.csv",
    SIGNUPS: "clientes_extra.txt",
}
_LINE_SCHEMA = pa.schema(
    {
        "line_id": pa.int64(),
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "received_at": pa.timestamp("us", "UTC"),
        "line_text": pa.string(),
    }
)


class DeliveredFile(NamedTuple):
    """A delivered file and its arrival time, in hours since the tests' base timestamp."""

    name: str
    hour: float
    lines: Sequence[str]


def at_hour(hour: float) -> datetime:
    return datetime(2026, 1, 15, tzinfo=UTC) + timedelta(hours=hour)


def make_insert_statement(
    code: object, name: str = "ana", born: str = "1990-05-17"
) -> str:
    """Return the SQL dump INSERT statement for a synthetic customer."""
    return f"INSERT INTO clientes VALUES ({code}, '{name}', 'paz', 'macul', '1-9', '{born}', '');"


def _make_arrow_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_arrow_lines(files: Iterable[DeliveredFile], first_id: int = 1) -> pa.Table:
    line_ids = count(first_id)
    rows = [
        (next(line_ids), file.name, line_no, at_hour(file.hour), text)
        for file in files
        for line_no, text in enumerate(file.lines, start=1)
    ]
    return _make_arrow_table(rows, _LINE_SCHEMA)


def make_lines_df(spark: SparkSession, *files: DeliveredFile) -> DataFrame:
    return spark.createDataFrame(make_arrow_lines(files))


def make_records_df(
    spark: SparkSession, feed: Feed, rows: Iterable[Sequence]
) -> DataFrame:
    return create_local_df(spark, rows, feed.schema)


def write_data_folder(
    folder: Path,
    stored_records: Mapping[Feed, Sequence],
    files: Mapping[Feed, Sequence[DeliveredFile]],
) -> str:
    """Write all six tables. Lines are written in reverse because row order is not guaranteed."""
    for feed in FEEDS:
        column_types = dict.fromkeys(feed.format.columns, pa.string())
        if feed == SIGNUPS:
            column_types[feed.code_column] = pa.int64()
        records = _make_arrow_table(
            stored_records.get(feed, ()), pa.schema(column_types)
        )
        pq.write_table(records, folder / f"{feed.name}.parquet")
        lines = make_arrow_lines(files.get(feed, ())).sort_by(
            [("line_id", "descending")]
        )
        pq.write_table(lines, folder / f"{feed.lines_table}.parquet")
    return str(folder)


def write_text(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def write_delivery(folder: Path, lines_by_feed: Mapping[Feed, Iterable[str]]) -> str:
    """Write one raw file per given feed."""
    for feed, lines in lines_by_feed.items():
        write_text(folder / FILE_NAMES[feed], lines)
    return str(folder)


def list_parquet_files(folder: str | Path, pattern: str = "**") -> set[Path]:
    """Return the Parquet files in subfolders matching the glob pattern."""
    return set(Path(folder).glob(f"{pattern}/*.parquet"))


@contextmanager
def session_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
