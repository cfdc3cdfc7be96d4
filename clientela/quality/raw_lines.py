"""Audits of a delivery's raw lines and files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.feeds import (
    CUSTOMERS,
    CUSTOMER_KEY,
    PROFILES,
    SIGNUPS,
    Feed,
    FeedDataFrames,
)
from clientela.operators.frames import union_by_name
from clientela.operators.joins import lookup_join
from clientela.operators.ordered import BlockedWindow
from clientela.quality.keys import count_rows_per_key
from clientela.sources import delimited, sql_dump
from clientela.sources.scratch import materialize

_FILE_KEY = ["feed", "file_name"]
_BLOCK_LINES = 65_536


def find_rejected_dump_lines(lines: DataFrame) -> DataFrame:
    """Return every dump line skipped during ingestion, with the first matching rejection reason."""
    line = F.col("line_text")
    fields = sql_dump.split_fields(sql_dump.values_payload(line))
    is_valid = sql_dump.is_insert(line) & sql_dump.has_arity(
        fields, len(CUSTOMERS.format.columns)
    )
    reason = (
        F.when(sql_dump.is_blank(line), "blank")
        .when(~sql_dump.is_insert(line), "not_insert")
        .when(~sql_dump.has_values(line), "no_values")
        .otherwise("field_count")
    )
    return (
        lines.where(~is_valid)
        .withColumn("reason", reason)
        .withColumn(
            "field_count", F.when(F.col("reason") == "field_count", F.size(fields))
        )
        .select("line_id", "file_name", "line_no", "reason", "field_count", "line_text")
    )


def _find_malformed_feed_lines(feed: Feed, lines: DataFrame) -> DataFrame:
    records = feed.format.split(lines)
    return records.select(
        F.lit(feed.name).alias("feed"),
        "line_id",
        F.size("fields").alias("field_count"),
        F.col("width").alias("expected_count"),
        feed.key(records).isNull().alias("bad_code"),
        "line_text",
    ).where((F.col("field_count") != F.col("expected_count")) | F.col("bad_code"))


def find_malformed_lines(lines: FeedDataFrames) -> DataFrame:
    """Return profile and sign-up lines that are ingested padded, truncated or without a valid code."""
    return union_by_name(
        _find_malformed_feed_lines(feed, lines[feed]) for feed in (PROFILES, SIGNUPS)
    )


def header_report(lines: DataFrame) -> DataFrame:
    """Report each profile file's header, missing and extra columns, and record count."""
    is_non_blank = ~delimited.is_blank(F.col("line_text"))
    file_stats = lines.groupBy("file_name").agg(
        F.min_by("line_text", F.when(is_non_blank, F.col("line_no"))).alias("header"),
        F.greatest(F.count_if(is_non_blank) - 1, F.lit(0)).alias("records"),
    )
    required_columns = list(PROFILES.format.columns)
    header_columns = PROFILES.format.header_names(F.coalesce("header", F.lit("")))
    missing_columns = F.array_except(
        F.lit(required_columns), F.transform(header_columns, lambda name: F.lower(name))
    )
    extra_columns = F.filter(
        header_columns, lambda name: ~F.lower(name).isin("", *required_columns)
    )
    return file_stats.select(
        "file_name",
        "header",
        F.array_join(missing_columns, ",").alias("missing_columns"),
        F.array_join(extra_columns, ",").alias("further_columns"),
        "records",
    )


def _find_duplicate_candidates(lines: DataFrame) -> DataFrame:
    """Find files sharing a line count and order-independent checksum, with no false negatives."""
    checksum_key = ["feed", "line_count", "checksum"]
    file_stats = lines.groupBy(*_FILE_KEY).agg(
        F.count("*").alias("line_count"),
        F.sum(F.hash("line_text").cast("decimal(20,0)")).alias("checksum"),
    )
    duplicate_checksums = (
        file_stats.groupBy(*checksum_key).count().where(F.col("count") > 1)
    )
    return file_stats.join(duplicate_checksums, checksum_key, "left_semi").select(
        *_FILE_KEY
    )


def _fingerprint(digest: Column) -> Column:
    """Sum the lines' SHA-256 digests in four 60-bit chunks, so aggregation order does not matter."""
    chunks = [F.conv(F.substring(digest, 1 + 15 * i, 15), 16, 10) for i in range(4)]
    return F.array([F.sum(chunk.cast("decimal(28,0)")) for chunk in chunks])


def find_resent_files(
    lines: FeedDataFrames, lines_per_block: int = _BLOCK_LINES
) -> DataFrame:
    """Return the files that duplicate an earlier file's content, with the original file's name.

    Files are never collected whole. A cheap checksum rules out most files without shuffling their
    lines; the rest are compared by a fingerprint of every line and its position in the file.
    """
    tagged_df = union_by_name(
        df.withColumn("feed", F.lit(feed.name)) for feed, df in lines.items()
    )
    candidate_lines = lookup_join(
        tagged_df,
        materialize(_find_duplicate_candidates(tagged_df)),
        _FILE_KEY,
        "left_semi",
    )
    file_window = BlockedWindow(
        _FILE_KEY, ["line_no"], F.floor(F.col("line_no") / lines_per_block)
    )
    indexed_lines = file_window.with_total_before(candidate_lines, F.lit(1), "place")
    digests = indexed_lines.withColumn(
        "digest", F.sha2(F.concat_ws(":", "place", "line_text"), 256)
    )
    file_stats = materialize(
        digests.groupBy(*_FILE_KEY).agg(
            F.count("*").alias("line_count"),
            F.min("received_at").alias("received_at"),
            _fingerprint(F.col("digest")).alias("fingerprint"),
        )
    )
    content_key = ["feed", "line_count", "fingerprint"]
    original_files = file_stats.groupBy(*content_key).agg(
        F.min_by("file_name", F.struct("received_at", "file_name")).alias(
            "original_file"
        )
    )
    return (
        lookup_join(file_stats, original_files, content_key)
        .where(F.col("file_name") != F.col("original_file"))
        .select(*_FILE_KEY, "original_file", "line_count")
    )


def reconcile_layers(lines: FeedDataFrames) -> DataFrame:
    """Count skipped lines, ingested records and rows added by each join, per dump file.

    Only per-key counts are joined, so the cost does not depend on how large Silver would be.
    """
    records = {feed: feed.format.parse(df) for feed, df in lines.items()}
    customers = records.pop(CUSTOMERS)
    key_counts = customers.groupBy("file_name", CUSTOMERS.key(customers)).count()
    profile_fanout, signup_fanout = (
        F.greatest(name, F.lit(1)) for name in ("info_rows", "extra_rows")
    )
    count = F.col("count")
    record_counts = key_counts.join(
        count_rows_per_key(records), CUSTOMER_KEY, "left"
    ).select(
        "file_name",
        count.alias("records"),
        (count * (profile_fanout - 1)).alias("added_by_info"),
        (count * profile_fanout * (signup_fanout - 1)).alias("added_by_extra"),
        (count * profile_fanout * signup_fanout).alias("silver_rows"),
    )
    line_counts = lines[CUSTOMERS].select("file_name", F.lit(1).alias("line_count"))
    metrics = union_by_name([line_counts, record_counts]).fillna(0)
    totals = metrics.groupBy("file_name").agg(
        *[F.sum(n).alias(n) for n in metrics.columns[1:]]
    )
    skipped = (F.col("line_count") - F.col("records")).alias("skipped")
    return totals.select("file_name", "line_count", skipped, *record_counts.columns[1:])
