"""Streaming jobs for the sign-up feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clientela.feeds import (
    CUSTOMERS,
    CUSTOMER_KEY,
    SIGNUPS,
    FeedDataFrames,
    filled,
    drop_null_keys,
)
from clientela.operators.frames import union_by_name
from clientela.operators.joins import left_join
from clientela.operators.ordered import last_per_group
from clientela.plans.partitions import (
    KEY_RANGE,
    merge_into,
    get_affected_partitions,
    with_key_range,
)
from clientela.sources import filesystem
from clientela.sources.lake import Lake, Table, TableError
from clientela.streaming.runtime import append_batch, build_foreach_batch_writer, start

_CUSTOMER_DETAIL_COLUMNS = ("nombre", "apellido", "comuna")
_DIRECTORY_SCHEMA = f"{CUSTOMER_KEY} int, nombre string, apellido string, comuna string, {KEY_RANGE} int"


def directory_table(lake: Lake) -> Table:
    """Return the lookup table of distinct names and municipalities per customer."""
    return lake.table("silver", "clientes_directorio", KEY_RANGE)


def enriched_table(lake: Lake) -> Table:
    """Return the table of sign-ups enriched with customer name and municipality."""
    return lake.table("silver", "registros_enriquecidos", KEY_RANGE)


def distinct_table(lake: Lake) -> Table:
    """Return the table of deduplicated sign-up records."""
    return lake.table("bronze", f"{SIGNUPS.name}_distinct", KEY_RANGE)


def daily_table(lake: Lake) -> Table:
    """Return the table of sign-up counts per day and channel. Invalid dates go under year 0."""
    return lake.table("reports", "daily_signups", "year")


def publish_directory(lake: Lake, customers_df: DataFrame) -> None:
    """Overwrite the customer directory, partitioned by key range so batches can prune reads."""
    directory_df = drop_null_keys(
        CUSTOMERS.cleaned(customers_df, _CUSTOMER_DETAIL_COLUMNS)
    ).distinct()
    directory_table(lake).replace(with_key_range(directory_df))


def enrich_signups(
    lines: FeedDataFrames, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Left-join sign-ups to all matching customer directory entries and append the result."""
    directory = directory_table(lake)
    if not filesystem.exists(lake.spark, directory.path):
        raise TableError(
            f"There is no directory at {directory.path}. Publish one first."
        )

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        key_ranges = get_affected_partitions(with_key_range(batch_df), KEY_RANGE)
        directory_df = directory.read_partitions(
            StructType.fromDDL(_DIRECTORY_SCHEMA), key_ranges
        )
        enriched_df = left_join(batch_df, [directory_df], CUSTOMER_KEY).select(
            "line_id",
            CUSTOMER_KEY,
            *SIGNUPS.silver_columns,
            *_CUSTOMER_DETAIL_COLUMNS,
            F.col(KEY_RANGE).isNotNull().alias("is_known"),
        )
        append_batch(enriched_table(lake), with_key_range(enriched_df), batch_id)

    signups_df = filled(
        SIGNUPS.cleaned(SIGNUPS.format.parse(lines[SIGNUPS]), keep=["line_id"])
    )
    return start(
        build_foreach_batch_writer(signups_df, enrich_batch),
        lake,
        "enrich_signups",
        every,
    )


def land_distinct_signups(
    lines: FeedDataFrames, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each sign-up record, deduplicating against the full history.

    Each batch is compared with the key ranges it affects in the target table, so there is no
    per-record streaming state to store or to restore on restart. The comparison uses an aggregation
    because it combines duplicates before the shuffle.
    """
    table = distinct_table(lake)

    def append_new_records(batch_df: DataFrame, batch_id: int) -> None:
        if not (key_ranges := get_affected_partitions(batch_df, KEY_RANGE)):
            return
        table.recover()
        dfs_by_is_new = {
            True: batch_df,
            False: table.read_partitions(batch_df.schema, key_ranges),
        }
        combined_df = union_by_name(
            df.withColumn("is_new", F.lit(is_new))
            for is_new, df in dfs_by_is_new.items()
        )
        deduplicated_df = combined_df.groupBy(batch_df.columns).agg(
            F.every("is_new").alias("is_new")
        )
        append_batch(table, deduplicated_df.where("is_new").drop("is_new"), batch_id)

    signups_df = SIGNUPS.format.parse(lines[SIGNUPS]).select(*SIGNUPS.format.columns)
    writer = build_foreach_batch_writer(
        with_key_range(signups_df, SIGNUPS.code_column), append_new_records
    )
    return start(writer, lake, "land_distinct_signups", every)


def count_daily_signups(
    lines: FeedDataFrames, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Upsert sign-up counts per day and channel. Late records update their sign-up date's count."""
    group_columns = ["fecha_registro", "canal_registro"]
    counts_df = (
        filled(
            SIGNUPS.cleaned(SIGNUPS.format.parse(lines[SIGNUPS]), keep=["received_at"])
        )
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("signups"),
            F.max("received_at").alias("last_received_at"),
        )
        .withColumn("year", F.zeroifnull(F.year("fecha_registro")))
    )

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        merge_into(
            daily_table(lake),
            batch_df,
            lambda df: last_per_group(df, group_columns, ["signups"]),
        )

    return start(
        build_foreach_batch_writer(counts_df, upsert, "update"),
        lake,
        "count_daily_signups",
        every,
    )
