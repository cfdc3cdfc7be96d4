"""Near-duplicate detection using MinHash LSH and sequential Bayesian verification.

1. Compute a MinHash sketch per text and deduplicate identical shingle sets into a single node.
2. Select nodes that share an LSH bucket as candidates, and fetch only their texts.
3. Prune candidate pairs with a Bayesian test on their signatures. The connected components of the
   remaining pairs are the *candidate clusters*.
4. Verify each cluster's remaining pairs on their full shingle sets. The connected components of
   the verified edges are the duplicate groups.

No step materializes all pairs in a bucket or cluster; see ``linking``. Boilerplate shared by many
otherwise different texts causes skewed buckets. These texts are pruned individually by counting
the shingles that appear in no other text in a skewed bucket. Chains of incremental edits form a
large cluster out of small buckets, so such clusters are verified per bucket.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientela.llm.arrays import (
    MEGABYTE,
    Batches,
    binary_array,
    rebatch_by_bytes,
    list_array,
    lengths_to_parent_indices,
)
from clientela.llm.corpus import (
    ROW_KEY,
    select_id_and_text,
    row_key_columns,
    materialize_phase,
    join_on_row_key,
)
from clientela.llm.linking import find_spanning_edges
from clientela.llm.minhash import MinHashLSH, build_shingle_sets
from clientela.operators.components import label_components
from clientela.operators.frames import union_by_name
from clientela.operators.joins import lookup_join
from clientela.operators.ordered import top_n_per_group
from clientela.sources.scratch import materialize

JACCARD_THRESHOLD = 0.8
SHINGLE_WORDS = 5
MISS_PROBABILITY = 1e-6
BLOCK_ROWS = 512

# When sizing blocks, a text counts as one row for every this many shingles.
_SHINGLES_PER_ROW = 1_024
_SKETCH_SCHEMA = (
    "doc_id long, id_key long, text_key long, n_shingles long, digest binary, "
    "signature binary, bands array<long>"
)


def _compute_sketches(texts_df: DataFrame, similarity: MinHashLSH) -> DataFrame:
    def sketch_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "text", MEGABYTE):
            shingle_sets = build_shingle_sets(batch["text"], similarity.width)
            signatures, bands = similarity.sketch(shingle_sets)
            row_offsets = np.arange(len(shingle_sets) + 1)
            signatures = binary_array(
                signatures.ravel(), row_offsets * len(signatures.T)
            )
            yield (
                batch.drop_columns("text")
                .append_column(
                    "n_shingles", pa.array(map(len, shingle_sets), pa.int64())
                )
                .append_column(
                    "digest",
                    pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
                )
                .append_column("signature", signatures)
                .append_column(
                    "bands", list_array(bands.ravel(), row_offsets * len(bands.T))
                )
            )

    return texts_df.mapInArrow(sketch_batches, _SKETCH_SCHEMA)


def _find_shared_buckets(nodes_df: DataFrame, block_rows: int) -> DataFrame:
    """Return one row per ``node`` and LSH bucket (``group``), excluding singleton buckets."""
    buckets_df = nodes_df.select(F.explode("bands").alias("group"), "node")
    shared_df = buckets_df.groupBy("group").count().where(F.col("count") > 1)
    skew_flags_df = materialize(
        shared_df.select("group", (F.col("count") > block_rows).alias("is_crowded"))
    )
    return materialize(lookup_join(buckets_df, skew_flags_df, "group", "inner"))


def _candidates(
    nodes_df: DataFrame, buckets_df: DataFrame, texts_df: DataFrame
) -> DataFrame:
    """Return the nodes that share a bucket with their text, flagging those in a skewed bucket."""
    skew_flags_df = buckets_df.groupBy("node").agg(
        F.max("is_crowded").alias("is_crowded")
    )
    candidates_df = nodes_df.drop("doc_id", "bands").join(skew_flags_df, "node")
    return materialize(texts_df.join(candidates_df, ROW_KEY).dropDuplicates(["node"]))


def _compute_unique_shingle_ratios(
    skewed_df: DataFrame, similarity: MinHashLSH
) -> DataFrame:
    """Compute each node's ratio of unique to shared shingles (``remoteness``) in ``skewed_df``.

    Nodes without unique shingles are omitted. For any two input texts, union / intersection is at
    least 1 plus the sum of their ratios.
    """

    def explode_shingles(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "text", MEGABYTE):
            shingle_sets = build_shingle_sets(batch["text"], similarity.width)
            rows = batch.drop_columns("text").take(
                lengths_to_parent_indices(np.array(list(map(len, shingle_sets))))
            )
            yield rows.append_column(
                "shingle", np.concatenate(shingle_sets).view(np.int64)
            )

    shared_count = F.greatest(F.col("n_shingles") - F.col("count"), F.lit(1))
    return materialize(
        skewed_df.select("node", "n_shingles", "text")
        .mapInArrow(explode_shingles, "node long, n_shingles long, shingle long")
        .groupBy("shingle")
        .agg(
            F.count("*").alias("texts"),
            *(F.min(c).alias(c) for c in ("node", "n_shingles")),
        )
        .where(F.col("texts") == 1)
        .groupBy("node", "n_shingles")
        .count()
        .select("node", (F.col("count") / shared_count).alias("remoteness"))
    )


def _split_oversized_groups(
    members_df: DataFrame, buckets_df: DataFrame, max_weight: int
) -> DataFrame:
    """Split clusters whose total member weight outside skewed buckets exceeds ``max_weight``.

    Those members are removed from the cluster, and each of their buckets becomes a ``group``, so
    cluster members that share a bucket still share a group.
    """
    not_skewed = ~F.col("is_crowded")
    is_oversized = (F.sum("weight") > max_weight).alias("sprawls")
    clusters_df = (
        members_df.where(not_skewed).groupBy("group").agg(is_oversized).where("sprawls")
    )
    if (oversized_df := materialize(clusters_df)).isEmpty():
        return members_df
    flagged_df = materialize(
        lookup_join(members_df, oversized_df, "group").fillna(False, "sprawls")
    )
    bucket_groups_df = (
        buckets_df.where(not_skewed)
        .select("node", F.col("group").alias("bucket"))
        .join(flagged_df.where("sprawls"), "node")
        .withColumn("group", F.xxhash64("group", "bucket"))
        .withColumn("is_needed", F.max(not_skewed).over(Window.partitionBy("group")))
        .where("is_needed")
    )
    unchanged_df = flagged_df.where(~(F.col("sprawls") & not_skewed))
    return materialize(
        union_by_name([unchanged_df, bucket_groups_df]).select(members_df.columns)
    )


def _find_components(
    buckets_df: DataFrame,
    candidates_df: DataFrame,
    similarity: MinHashLSH,
    block_rows: int,
) -> DataFrame:
    """Return the nodes joined by verified edges, with one ``label`` per connected component."""
    ratios_df = _compute_unique_shingle_ratios(
        candidates_df.where("is_crowded"), similarity
    )
    skewed_df = materialize(
        buckets_df.where("is_crowded").join(ratios_df, "node", "left")
    )
    bucket_members_df = (
        union_by_name([buckets_df.where(~F.col("is_crowded")), skewed_df])
        .fillna(0.0, "remoteness")
        .withColumn("weight", F.lit(1).cast("bigint"))
    )
    signatures_df = candidates_df.select("node", "signature")
    max_ratio_sum = 1 / similarity.threshold - 1 + 1e-9
    candidate_edges_df = find_spanning_edges(
        bucket_members_df,
        signatures_df,
        similarity.plausible,
        block_rows,
        max_ratio_sum,
    )

    weight = F.ceil(F.col("n_shingles") / _SHINGLES_PER_ROW).alias("weight")
    clusters_df = label_components(candidate_edges_df).toDF("node", "group")
    weighted_df = clusters_df.join(
        candidates_df.select("node", "is_crowded", weight), "node"
    )
    cluster_members_df = materialize(
        weighted_df.join(ratios_df, "node", "left").fillna(0.0, "remoteness")
    )
    # Above this weight, a text would be replicated to more blocks than it has buckets.
    groups_df = _split_oversized_groups(
        cluster_members_df, buckets_df, similarity.bands * block_rows
    )
    texts_df = candidates_df.select("node", "signature", "text")
    return label_components(
        find_spanning_edges(groups_df, texts_df, similarity.confirmed, block_rows)
    )


def _assign_duplicate_groups(
    documents: DataFrame, similarity: MinHashLSH, block_rows: int
) -> DataFrame:
    """Return each row's id, key, shingle count, and its group's canonical id and key (``first``)."""
    texts_df = select_id_and_text(documents, *row_key_columns())
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *ROW_KEY)
    sketches_df = materialize(_compute_sketches(texts_df, similarity)).withColumn(
        "own", sort_key
    )
    deduplicated_df = top_n_per_group(
        sketches_df.where(F.col("n_shingles") > 0), ["digest"], ["own"]
    )
    nodes_df = materialize(
        deduplicated_df.withColumn("node", F.monotonically_increasing_id())
    )

    buckets_df = _find_shared_buckets(nodes_df, block_rows)
    components_df = _find_components(
        buckets_df, _candidates(nodes_df, buckets_df, texts_df), similarity, block_rows
    )
    connected_df = nodes_df.select("node", "own").join(components_df, "node")
    canonical_df = materialize(
        connected_df.groupBy("label").agg(F.min("own").alias("first"))
    )
    digest_lookup_df = nodes_df.join(
        lookup_join(components_df, canonical_df, "label"), "node", "left"
    ).select("digest", F.coalesce("first", "own").alias("first"))
    return lookup_join(
        sketches_df.drop("signature", "bands"), materialize(digest_lookup_df), "digest"
    ).select(
        "doc_id", *ROW_KEY, "n_shingles", F.coalesce("first", "own").alias("first")
    )


def group_near_duplicates(
    documents: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    miss_probability: float = MISS_PROBABILITY,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's minimum id).

    Texts are connected if the Jaccard similarity of their shingle sets is at least ``threshold``.
    Words are split on ASCII whitespace, and A to Z are lowercased. Every edge is verified on the
    full sets of 64-bit shingle hashes. For a pair at the threshold, banding and each batch of the
    Bayesian test have a false negative rate of about ``miss_probability`` each. ``block_rows``
    only controls task size.

    Null, empty and blank texts have no shingles and match nothing. Long texts are not truncated.
    Each row is a document, even if its id is null or duplicated; a group with only null ids has a
    null ``component_id``. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    similarity = MinHashLSH(threshold, shingle_words, miss_probability)
    groups_df = materialize_phase(
        _assign_duplicate_groups, documents, similarity, block_rows
    )
    return groups_df.select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    miss_probability: float = MISS_PROBABILITY,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Deduplicate to one row per ``group_near_duplicates`` group, preserving all columns.

    Keeps the row with the smallest id. Ties between rows with the same id and text are arbitrary.
    """
    similarity = MinHashLSH(threshold, shingle_words, miss_probability)
    groups_df = materialize_phase(
        _assign_duplicate_groups, documents, similarity, block_rows
    )
    is_canonical = F.struct(ROW_KEY) == F.struct([f"first.{name}" for name in ROW_KEY])
    canonical_df = materialize(groups_df.where(is_canonical).groupBy(ROW_KEY).count())
    deduplicated_df = join_on_row_key(documents, canonical_df, "left_semi")
    if not canonical_df.where(F.col("count") > 1).isEmpty():
        deduplicated_df = deduplicated_df.dropDuplicates(ROW_KEY)
    return deduplicated_df.select("document.*")
