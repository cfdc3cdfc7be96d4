"""Exact similarity self-join of strings within edit distance 2, for blocks of any size.

Two edits affect at most two of a string's three segments, so matching strings share a segment (Li,
Deng, Wang and Feng, "Pass-Join", VLDB 2011). An oversized block is therefore split into buckets by
segment. Strings still match once the shared segment is removed, so a bucket that remains oversized
is split again on the remainder. No matching pair is lost.

Splitting replicates rows, so it must be worth the cost. A bucket's common prefix and suffix are
stripped first, and the size threshold is raised for buckets that a split failed to shrink. Buckets
that are not split further are compared with a skew-aware join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.operators.frames import union_by_name
from clientela.operators.joins import inner_join, lookup_join
from clientela.operators.projection import evaluate_once
from clientela.sources.scratch import materialize

MAX_EDITS = 2
# Up to this many candidates per string, pairwise comparison is cheaper than splitting the bucket.
BUCKET_ROWS = 64
# If a split fails to halve a bucket's pairs, scale its threshold by the row replication factor.
_NO_PROGRESS_PENALTY = 4

# Length difference -> (segment, shift) pairs at which a segment can occur in the longer string.
_PROBES = {
    0: ((0, 0), (1, -1), (1, 0), (1, 1), (2, 0)),
    1: ((0, 0), (1, 0), (1, 1), (2, 1)),
    2: ((0, 0), (1, 1), (2, 2)),
}
_SEGMENTS = ((0, 0), (1, 0), (2, 0))


def near_pairs(entries: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Find ID pairs in the same block whose strings are at most ``MAX_EDITS`` edits apart.

    ``entries`` has columns (id, block, text). Returns pairs with id_a < id_b and the minimum edit
    distance between their strings as ``distance``.
    """
    entries = materialize(entries.select("id", "block", "text").distinct())
    small_blocks, oversized_blocks = _split_oversized_groups(
        entries, "block", F.count("*") > bucket_rows
    )
    left, right = (
        small_blocks.select(
            F.col("id").alias(f"id_{side}"),
            "block",
            F.col("text").alias(f"text_{side}"),
        )
        for side in "ab"
    )
    pairs = _filter_by_edit_distance(
        left.join(right, "block").where(F.col("id_a") < F.col("id_b"))
    )
    if oversized_blocks is not None:
        pairs = union_by_name(
            [pairs, _match_oversized_blocks(materialize(oversized_blocks), bucket_rows)]
        )
    ids = F.least("id_a", "id_b").alias("id_a"), F.greatest("id_a", "id_b").alias(
        "id_b"
    )
    return pairs.groupBy(*ids).agg(F.min("distance").alias("distance"))


def _split_oversized_groups(
    df: DataFrame, group: str, is_oversized: Column
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into (small groups, oversized groups or None) using an aggregate predicate."""
    flagged = df.groupBy(group).agg(is_oversized.alias("is_crowded"))
    oversized = materialize(flagged.where("is_crowded"))
    if oversized.isEmpty():
        return df, None
    return lookup_join(df, oversized, group, "left_anti"), lookup_join(
        df, oversized, group, "left_semi"
    )


def _filter_by_edit_distance(pairs: DataFrame) -> DataFrame:
    distance = F.levenshtein("text_a", "text_b", MAX_EDITS)
    return pairs.withColumn("distance", distance).where(F.col("distance") >= 0)


def _match_oversized_blocks(entries: DataFrame, bucket_rows: int) -> DataFrame:
    """Deduplicate and match the strings in each block, then join the IDs back."""
    texts = entries.groupBy("block", "text").count()
    exact_matches = texts.where(F.col("count") > 1).select(
        "block", "text", "text", F.lit(0)
    )
    matches = materialize(
        _find_similar_texts(texts.drop("count"), bucket_rows).union(exact_matches)
    )

    def join_key(text: str) -> Column:
        return F.struct("block", F.col(text).alias("text"))

    for side in "ab":
        ids = entries.select(
            join_key("text").alias("entry"), F.col("id").alias(f"id_{side}")
        )
        matches = inner_join(
            matches.withColumn("entry", join_key(f"text_{side}")), ids, "entry"
        )
    return matches.where(F.col("id_a") != F.col("id_b"))


def _char_bitmask(text: str) -> Column:
    """Encode a string's characters as a 64-bit mask. One edit sets at most one additional bit."""

    def set_bit(mask: Column, character: Column) -> Column:
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.ascii(character) % 64
        )
        return mask.bitwiseOR(bit)

    return F.aggregate(F.split(text, ""), F.lit(0).cast("bigint"), set_bit)


def _find_similar_texts(texts: DataFrame, bucket_rows: int) -> DataFrame:
    """Return matching pairs of distinct strings as (block, text_a, text_b, distance)."""

    def count_missing_bits(side: str, other: str) -> Column:
        return F.bit_count(
            F.col(f"letters_{side}").bitwiseAND(F.bitwise_not(f"letters_{other}"))
        )

    bucketed = _assign_buckets(texts, bucket_rows)
    shorter, longer = (
        bucketed.where(predicate).select("bucket", "block", "text", "letters")
        for predicate in ("gap IS NULL", "gap IS NOT NULL")
    )
    joined = inner_join(
        shorter.toDF("bucket", "block", "text_a", "letters_a"),
        longer.toDF("bucket", "block_b", "text_b", "letters_b"),
        "bucket",
    )
    prefiltered = joined.where(
        F.greatest(count_missing_bits("a", "b"), count_missing_bits("b", "a"))
        <= MAX_EDITS
    )
    sort_key_a, sort_key_b = (
        F.struct(F.length(t), F.col(t).alias("text")) for t in ("text_a", "text_b")
    )
    candidates = prefiltered.where(
        (F.col("block") == F.col("block_b")) & (sort_key_a < sort_key_b)
    )
    return _filter_by_edit_distance(
        candidates.select("block", "text_a", "text_b")
    ).distinct()


def _assign_buckets(texts: DataFrame, bucket_rows: int) -> DataFrame:
    """Assign strings to buckets that need no further split, so each matching pair shares a bucket.

    Each string is emitted once as the shorter side of a pair (null ``gap``) and once as the longer
    side for each possible length difference.
    """
    df = evaluate_once(texts, "letters", _char_bitmask("text")).select(
        "*",
        F.xxhash64("block").alias("bucket"),
        F.col("text").alias("rest"),
        F.explode(F.lit([None, *_PROBES])).alias("gap"),
        F.lit(float(bucket_rows)).alias("limit"),
        F.lit(None).cast("double").alias("pairs"),
    )
    final_buckets = []
    while not (
        oversized := materialize(_find_oversized_buckets(df := materialize(df)))
    ).isEmpty():
        final_buckets.append(lookup_join(df, oversized, "bucket", "left_anti"))
        to_split = lookup_join(df.drop("limit", "pairs"), oversized, "bucket", "inner")
        trimmed_length = F.length("rest") - F.col("prefix") - F.col("suffix")
        trimmed = to_split.withColumn(
            "rest", F.substring("rest", F.col("prefix") + 1, trimmed_length)
        )
        df = _split_buckets(trimmed)
    return union_by_name([*final_buckets, df])


def _common_prefix_length(text: Column) -> Column:
    """Compute a group's common prefix length by comparing its minimum and maximum strings."""
    char_matches = F.zip_with(
        F.split(F.min(text), ""), F.split(F.max(text), ""), Column.eqNullSafe
    )
    return (F.array_position(F.array_append(char_matches, False), False) - 1).cast(
        "int"
    )


def _find_oversized_buckets(df: DataFrame) -> DataFrame:
    """Return buckets to split, with the common ``prefix`` and ``suffix`` lengths of ``rest``."""
    remainder = F.col("rest")
    num_shorter = F.count_if(F.isnull("gap"))
    num_longer = F.count("gap")
    num_pairs = num_shorter.cast("double") * num_longer
    min_length = F.min(F.length(remainder))
    threshold = F.max("limit") * F.when(
        num_pairs > F.max("pairs") / 2, _NO_PROGRESS_PENALTY
    ).otherwise(1)
    prefix_length = F.least(_common_prefix_length(remainder), min_length)
    suffix_length = F.least(
        _common_prefix_length(F.reverse(remainder)), min_length - prefix_length
    )
    # If fewer than three characters remain after trimming, the shorter strings all match anyway.
    can_split = F.max(
        F.when(F.isnull("gap"), F.length(remainder))
    ) - prefix_length - suffix_length >= len(_SEGMENTS)
    bucket_stats = df.groupBy("bucket").agg(
        ((F.least(num_shorter, num_longer) > threshold) & can_split).alias(
            "is_crowded"
        ),
        threshold.alias("limit"),
        num_pairs.alias("pairs"),
        prefix_length.alias("prefix"),
        suffix_length.alias("suffix"),
    )
    return bucket_stats.where("is_crowded")


def _split_buckets(df: DataFrame) -> DataFrame:
    """Replicate each row to one bucket per candidate segment, removing it from ``rest``."""

    def to_probe_array(pairs: tuple) -> Column:
        array = F.array(
            [F.struct(F.lit(segment), F.lit(shift)) for segment, shift in pairs]
        )
        return array.cast("array<struct<segment: int, shift: int>>")

    length_diff = F.col("gap")
    remainder = F.col("rest")
    segment = F.col("segment")
    probes = F.coalesce(
        F.get(F.array([to_probe_array(p) for p in _PROBES.values()]), length_diff),
        to_probe_array(_SEGMENTS),
    )
    length = F.length(remainder) - F.coalesce(length_diff, F.lit(0))
    start, end = (
        F.floor((segment + offset) * length / len(_SEGMENTS)).cast("int")
        + F.col("shift")
        for offset in (0, 1)
    )
    segment_text = remainder.substr(start + 1, end - start)
    return (
        df.select("*", F.inline(probes))
        .where((length >= 0) & (start >= 0) & (end <= F.length(remainder)))
        .select(
            "block",
            "text",
            "letters",
            F.xxhash64("bucket", length, segment, segment_text).alias("bucket"),
            F.overlay(remainder, F.lit(""), start + 1, end - start).alias("rest"),
            "gap",
            "limit",
            "pairs",
        )
    )
