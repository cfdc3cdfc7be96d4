"""SCD Type 2 history of customer attributes, with a validity period for each version."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.feeds import (
    ARRIVAL_ORDER_COLUMNS,
    CUSTOMERS,
    CUSTOMER_KEY,
    filled,
    drop_null_keys,
)
from clientela.functions.dates import period_start
from clientela.operators.frames import create_local_df
from clientela.operators.ordered import BlockedWindow, last_per_group
from clientela.operators.skew import find_hot_keys
from clientela.sources.scratch import materialize


def _detect_changes(snapshots: DataFrame, window: BlockedWindow) -> DataFrame:
    attributes = F.struct(CUSTOMERS.silver_columns)
    lagged = window.with_previous(snapshots, attributes, "before")
    return lagged.where(~attributes.eqNullSafe(F.col("before"))).drop("before")


def _build_versions(changes: DataFrame, window: BlockedWindow) -> DataFrame:
    numbered = window.with_total_before(changes, F.lit(1), "earlier")
    return window.with_next(numbered, F.col("received_at"), "valid_to").select(
        CUSTOMER_KEY,
        (F.col("earlier") + 1).cast("int").alias("version_no"),
        *CUSTOMERS.silver_columns,
        F.col("received_at").alias("valid_from"),
        "valid_to",
    )


def build_customer_history(
    records: DataFrame, block_duration: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Return one row per customer version, collapsing consecutive identical dump records.

    Records are ordered by arrival time, and only the last one is kept on a tie. Regular keys use
    a single window. Hot keys are sorted in time blocks of ``block_duration`` to mitigate skew.
    """
    cleaned = filled(
        drop_null_keys(CUSTOMERS.cleaned(records, keep=ARRIVAL_ORDER_COLUMNS))
    )
    snapshots = last_per_group(
        cleaned, [CUSTOMER_KEY, "received_at"], ["line_id"]
    ).drop("line_id")
    customer_window = BlockedWindow([CUSTOMER_KEY], ["received_at"])
    hot_keys = find_hot_keys(
        [cleaned.select(CUSTOMER_KEY, "received_at").distinct()], CUSTOMER_KEY
    )
    if not hot_keys:
        return _build_versions(
            _detect_changes(snapshots, customer_window), customer_window
        )

    snapshots = materialize(snapshots)
    key_rows = [(key.value,) for key in hot_keys]
    hot_keys_df = F.broadcast(
        create_local_df(records.sparkSession, key_rows, f"{CUSTOMER_KEY} int")
    )
    blocked_window = BlockedWindow(
        [CUSTOMER_KEY],
        ["received_at"],
        period_start(F.col("received_at"), block_duration),
    )
    regular_changes = _detect_changes(
        snapshots.join(hot_keys_df, CUSTOMER_KEY, "left_anti"), customer_window
    )
    hot_changes = materialize(
        _detect_changes(
            snapshots.join(hot_keys_df, CUSTOMER_KEY, "left_semi"), blocked_window
        )
    )
    return _build_versions(regular_changes, customer_window).unionByName(
        _build_versions(hot_changes, blocked_window)
    )
