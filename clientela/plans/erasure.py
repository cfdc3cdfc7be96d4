"""Customer erasure from the Bronze and Silver tables, with an audit receipt.

Counts of the rows to delete are staged before any table is modified, and committed to the receipt
table only after all four tables are processed. A run that finds staged counts completes that
erasure first, so each count is recorded exactly once even after an interruption.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.feeds import FEEDS, CUSTOMER_KEY, drop_null_keys
from clientela.operators.frames import union_by_name
from clientela.operators.key_sets import build_key_bitmaps, with_membership
from clientela.operators.parallel import run_in_parallel
from clientela.plans.partitions import (
    DELETE_FLAG,
    delete_rows,
    filter_key_ranges,
    get_key_ranges,
)
from clientela.plans.silver import SILVER_TABLE
from clientela.sources.lake import Lake, Table
from clientela.sources.scratch import scratch_scope

RECEIPT_TABLE = "erasure_receipts"

_FEEDS = {feed.name: feed for feed in FEEDS}
# All erasures share one batch ID: staged counts always belong to the erasure in progress.
_CURRENT = 0


def _get_table(lake: Lake, table_name: str) -> Table:
    table = lake.table(
        "bronze" if table_name in _FEEDS else "silver", table_name
    ).as_stored()
    table.recover()
    return table


def _key_column(table_name: str, df: DataFrame) -> Column:
    return _FEEDS[table_name].key(df) if table_name in _FEEDS else F.col(CUSTOMER_KEY)


def _mark_for_deletion(
    lake: Lake, table_name: str, bitmaps: DataFrame, key_ranges: set[int]
) -> DataFrame:
    """Read the rows in ``key_ranges``, setting ``DELETE_FLAG`` where the key is in ``bitmaps``."""
    df = filter_key_ranges(
        _get_table(lake, table_name).read(merge_schemas=True), key_ranges
    )
    return with_membership(
        df.withColumn("_code", _key_column(table_name, df)), bitmaps, "_code"
    ).drop("_code")


def _get_keys_and_ranges(df: DataFrame) -> tuple[DataFrame, set[int]]:
    bitmaps = build_key_bitmaps(
        {DELETE_FLAG: drop_null_keys(df.select(F.col(CUSTOMER_KEY).try_cast("int")))},
        CUSTOMER_KEY,
    )
    return bitmaps, get_key_ranges(bitmaps)


def _erase(
    lake: Lake, table_names: list[str], bitmaps: DataFrame, key_ranges: set[int]
) -> None:
    def erase_from_table(table_name: str) -> None:
        delete_rows(
            _get_table(lake, table_name),
            _mark_for_deletion(lake, table_name, bitmaps, key_ranges),
        )

    run_in_parallel(lake.spark, erase_from_table, table_names)


def erase_customers(lake: Lake, keys: DataFrame) -> DataFrame:
    """Delete every row whose normalized customer key matches an ``id_cliente`` in ``keys``.

    Returns the cumulative erasure receipt: ``table_name``, ``id_cliente`` and ``rows_erased``.
    Only partitions with deleted rows are rewritten. Raw files, line tables and tables derived by
    other jobs are not modified.
    """
    receipts = lake.table("audit", RECEIPT_TABLE)
    table_names = [*_FEEDS, *[SILVER_TABLE] * _get_table(lake, SILVER_TABLE).exists()]

    def count_rows_to_delete(table_name: str) -> DataFrame:
        to_delete = _mark_for_deletion(lake, table_name, *keys_and_ranges).where(
            F.col(DELETE_FLAG)
        )
        by_key = to_delete.groupBy(
            F.lit(table_name).alias("table_name"), _key_column(table_name, to_delete)
        )
        return by_key.agg(F.count("*").alias("rows_erased"))

    with scratch_scope():
        if (pending := receipts.waiting()) is not None:
            _erase(lake, table_names, *_get_keys_and_ranges(pending))
            receipts.admit(_CURRENT)
        keys_and_ranges = _get_keys_and_ranges(keys)
        receipts.stage_append(
            union_by_name(
                run_in_parallel(lake.spark, count_rows_to_delete, table_names)
            ),
            _CURRENT,
        )
        _erase(lake, table_names, *keys_and_ranges)
        receipts.admit(_CURRENT)
    return (
        receipts.read()
        .groupBy("table_name", CUSTOMER_KEY)
        .agg(F.sum("rows_erased").alias("rows_erased"))
    )
