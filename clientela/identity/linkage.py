"""Probabilistic record linkage with unsupervised estimation of match weights.

Implements Fellegi and Sunter, "A Theory for Record Linkage", JASA 1969, with frequency-based
weights: agreement on a rare surname is strong evidence, on a common one weak, and on a default
point-of-sale birth date negligible. To model this, values are bucketed into frequency *bands*.

The model is fitted to all record pairs without enumerating them: the number of pairs that agree on
a set of attributes is derived from group sizes. Attribute sets are encoded as bitmasks. A pair's
agreement *pattern* holds, per attribute, the band of the shared value, or 0 if there is none.
"""

import logging
import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.feeds import CUSTOMER_KEY
from clientela.identity.matching import MATCH_ATTRIBUTES, extract_match_attributes
from clientela.operators.components import connected_components
from clientela.operators.joins import lookup_join
from clientela.operators.ordered import last_per_group
from clientela.sources.scratch import materialize

RECORDS_PER_TASK = 40_000
# Band b holds values with frequency in [4**(b - 1), 4**b), so this covers any table size.
_NUM_BANDS = 24
_ATTRIBUTE_INDICES = np.arange(len(MATCH_ATTRIBUTES))
_MAX_ITERATIONS = 10_000
_TOLERANCE = 1e-7

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LinkageModel:
    """Prior log-odds of a match, and additive match weights per attribute and frequency band."""

    prior: float
    weights: np.ndarray

    def log_odds(self, patterns: np.ndarray) -> np.ndarray:
        """Return the match log-odds for each agreement pattern."""
        return self.prior + self.weights[_ATTRIBUTE_INDICES, patterns].sum(axis=1)


def build_banded_attributes(customers_df: DataFrame) -> DataFrame:
    """Materialize distinct records: the key, each attribute's 64-bit hash or null, and ``bands``.

    ``shared`` is a bitmask of the attributes whose value also occurs in a different record.
    """
    hashes = [
        F.when(F.isnotnull(attr), F.xxhash64(attr)).alias(attr)
        for attr in MATCH_ATTRIBUTES
    ]
    records_df = materialize(
        extract_match_attributes(customers_df).select(CUSTOMER_KEY, *hashes).distinct()
    )
    values_df = (
        records_df.select(*MATCH_ATTRIBUTES)
        .distinct()
        .unpivot([], list(MATCH_ATTRIBUTES), "trait", "value")
        .dropna()
    )
    repeated_df = materialize(
        values_df.groupBy("trait", "value").count().where(F.col("count") > 1)
    )
    for attr in MATCH_ATTRIBUTES:
        counts_df = repeated_df.where(F.col("trait") == attr).select("value", "count")
        records_df = lookup_join(
            records_df, counts_df.toDF(attr, f"{attr}_count"), attr
        )
    log2_counts = {
        attr: F.zeroifnull(F.log2(f"{attr}_count")) for attr in MATCH_ATTRIBUTES
    }
    bands = [
        F.when(F.isnull(attr), 0).otherwise(F.floor(log2_counts[attr] / 2) + 1)
        for attr in MATCH_ATTRIBUTES
    ]
    shared_mask = _build_bitmask(
        [F.isnotnull(f"{attr}_count") for attr in MATCH_ATTRIBUTES]
    ).alias("shared")
    return materialize(
        records_df.select(
            CUSTOMER_KEY, *MATCH_ATTRIBUTES, F.array(bands).alias("bands"), shared_mask
        )
    )


def _build_bitmask(conditions: list[Column]) -> Column:
    return sum(
        F.when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(conditions)
    )


def _apply_mask(values: list[Column]) -> list[Column]:
    """Return each attribute's value, or null if its bit is not set in the row's ``mask``."""
    return [
        F.when(F.bit_get("mask", F.lit(bit)) == 1, value)
        for bit, value in enumerate(values)
    ]


def _with_blocking_keys(records_df: DataFrame, eligible_mask: Column) -> DataFrame:
    """Explode each record into one row per subset of eligible attributes, keyed by ``block``."""
    masks = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(MATCH_ATTRIBUTES) - 1)))
    return (
        records_df.withColumn("mask", masks)
        .where(F.col("mask").bitwiseAND(eligible_mask) == F.col("mask"))
        .withColumn(
            "block",
            F.xxhash64("mask", *_apply_mask(list(map(F.col, MATCH_ATTRIBUTES)))),
        )
    )


def _band_columns() -> list[Column]:
    return [F.col("bands")[i] for i in range(len(MATCH_ATTRIBUTES))]


def compute_block_sizes(
    records_df: DataFrame, records_per_task: int = RECORDS_PER_TASK
) -> DataFrame:
    """Return each block's agreement pattern and distinct record count ``n``.

    A record explodes into up to 32 blocks, so partitions are sized by record count, not bytes.
    Counts are pre-aggregated, so even the largest block shuffles only one row per partition.
    """
    num_partitions = max(math.ceil(records_df.count() / records_per_task), 1)
    partition_id = F.pmod(F.hash(*MATCH_ATTRIBUTES), F.lit(num_partitions))
    distinct_df = (
        records_df.drop(CUSTOMER_KEY).distinct().withColumn("share", partition_id)
    )
    members_df = _with_blocking_keys(
        distinct_df.repartitionById(num_partitions, "share"), F.col("shared")
    )
    pattern = [
        F.zeroifnull(band).alias(attr)
        for attr, band in zip(MATCH_ATTRIBUTES, _apply_mask(_band_columns()))
    ]
    partial_counts_df = (
        members_df.groupBy("share", "block", *pattern).count().drop("share")
    )
    blocks = partial_counts_df.repartition(num_partitions, "block").groupBy(
        "block", *MATCH_ATTRIBUTES
    )
    return blocks.agg(F.sum("count").cast("decimal(18,0)").alias("n"))


def count_pairs_by_pattern(records_df: DataFrame) -> Counter[tuple[int, ...]]:
    """Count pairs of distinct records by their exact agreement pattern."""
    block_sizes_df = compute_block_sizes(records_df)
    inclusive_counts_df = block_sizes_df.groupBy(*MATCH_ATTRIBUTES).agg(
        F.sum(F.col("n") * F.col("n") - F.col("n"))
    )
    counts = Counter(
        {row[:-1]: int(row[-1]) // 2 for row in inclusive_counts_df.collect()}
    )
    # Inclusion-exclusion turns "agrees on at least these attributes" into "on exactly these".
    for i in range(len(MATCH_ATTRIBUTES)):
        for pattern, pair_count in list(counts.items()):
            if pattern[i]:
                counts[(*pattern[:i], 0, *pattern[i + 1 :])] -= pair_count
    return +counts


def compute_band_frequencies(records_df: DataFrame) -> np.ndarray:
    """Return the fraction of each attribute's non-null values in each band."""
    band_counts = np.full((len(MATCH_ATTRIBUTES), _NUM_BANDS), 1e-9)
    bands_df = records_df.select(F.posexplode("bands").alias("trait", "band")).where(
        F.col("band") > 0
    )
    for attr_index, band, count in bands_df.groupBy("trait", "band").count().collect():
        band_counts[attr_index, band] = count
    return band_counts / band_counts.sum(axis=1, keepdims=True)


def fit_model(
    counts: Counter[tuple[int, ...]], band_frequencies: np.ndarray
) -> LinkageModel:
    """Fit the pair counts by expectation-maximization, smoothing probabilities away from 0 and 1.

    True matches are assumed to agree in each band in proportion to its overall frequency. This
    keeps the model from mistaking a large group that shares a default value for true matches.
    """
    patterns = np.array(list(counts), int).reshape(-1, len(MATCH_ATTRIBUTES))
    pair_counts = np.array(list(counts.values()), float)

    def build_model(
        matches: np.ndarray, m_probs: np.ndarray, prior: float
    ) -> LinkageModel:
        non_matches = np.stack(
            [
                np.bincount(bands, pair_counts - matches, _NUM_BANDS)
                for bands in patterns.T
            ]
        )
        u_probs = (non_matches + 0.5) / (non_matches.sum(axis=1, keepdims=True) + 1)
        weights = np.log(m_probs[:, None] * band_frequencies / u_probs).clip(min=0)
        weights[:, 0] = np.log((1 - m_probs) / u_probs[:, 0]).clip(max=0)
        return LinkageModel(np.log(prior / (1 - prior)), weights)

    matches, total = np.zeros_like(pair_counts), pair_counts.sum() + 2
    model = build_model(
        matches, np.full(len(MATCH_ATTRIBUTES), 0.9), 0.01 / np.sqrt(total)
    )
    for _ in range(_MAX_ITERATIONS):
        prev_matches, matches = matches, pair_counts / (
            1 + np.exp(-model.log_odds(patterns))
        )
        if abs(matches - prev_matches).sum() <= _TOLERANCE * (matches.sum() + 1):
            return model
        m_probs = (matches @ (patterns > 0) + 0.9) / (matches.sum() + 1)
        model = build_model(matches, m_probs, (matches.sum() + 0.01) / total)
    log.warning("The linkage model did not converge in %d steps.", _MAX_ITERATIONS)
    return model


def _filter_multi_key_blocks(members_df: DataFrame) -> DataFrame:
    """Keep rows whose block contains more than one distinct customer key."""
    has_multiple_keys = (
        F.min(f"own.{CUSTOMER_KEY}") < F.max(f"own.{CUSTOMER_KEY}")
    ).alias("is_shared")
    multi_key_blocks_df = materialize(
        members_df.groupBy("block").agg(has_multiple_keys).where("is_shared")
    )
    return materialize(
        lookup_join(members_df, multi_key_blocks_df, "block", "left_semi")
    )


def find_probable_links(
    records_df: DataFrame, model: LinkageModel, threshold: float
) -> DataFrame:
    """Return scored links connecting all key pairs whose match probability meets the threshold.

    More agreement never lowers the probability, so each such pair shares a block for some minimal
    sufficient attribute set, and both records also match that block's lowest key. Linking each
    record to only that key gives the same connected components as scoring all pairs.
    """
    baseline_log_odds = float(
        model.log_odds(np.zeros((1, len(MATCH_ATTRIBUTES)), int))[0]
    )
    required_gain = float(np.log(threshold / (1 - threshold))) - baseline_log_odds
    gains = [
        F.lit(weights - weights[0])[band]
        for weights, band in zip(model.weights, _band_columns())
    ]
    masked_gains = _apply_mask(
        [F.col("gains")[i] for i in range(len(MATCH_ATTRIBUTES))]
    )
    total_gain = sum(map(F.zeroifnull, masked_gains))

    non_null_mask = _build_bitmask([F.isnotnull(attr) for attr in MATCH_ATTRIBUTES])
    blocks_df = _with_blocking_keys(
        records_df.withColumn("gains", F.array(gains)), non_null_mask
    )
    minimal_blocks_df = blocks_df.where(
        (total_gain >= required_gain)
        & (total_gain - F.least(*masked_gains) < max(required_gain, 1e-9))
    )
    members_df = _filter_multi_key_blocks(
        minimal_blocks_df.select(
            "block", "gains", F.struct(CUSTOMER_KEY, *MATCH_ATTRIBUTES).alias("own")
        )
    )
    anchors_df = members_df.groupBy("block").agg(F.min("own").alias("anchor"))
    agreement_mask = _build_bitmask(
        [F.col(f"own.{attr}") == F.col(f"anchor.{attr}") for attr in MATCH_ATTRIBUTES]
    )
    links_df = (
        lookup_join(members_df, materialize(anchors_df), "block", "inner")
        .withColumn("mask", agreement_mask)
        .select(
            F.col(f"anchor.{CUSTOMER_KEY}").alias("id_a"),
            F.col(f"own.{CUSTOMER_KEY}").alias("id_b"),
            (1 / (1 + F.exp(-baseline_log_odds - total_gain))).alias(
                "match_probability"
            ),
            F.concat_ws(",", *_apply_mask(list(map(F.lit, MATCH_ATTRIBUTES)))).alias(
                "agree_on"
            ),
        )
    )
    return last_per_group(
        links_df.where("id_a < id_b"), ["id_a", "id_b"], links_df.columns[2:]
    )


def propose_merges(customers_df: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Return links between probable duplicate customers, with the target key in ``merge_into``."""
    records_df = build_banded_attributes(customers_df)
    model = fit_model(
        count_pairs_by_pattern(records_df), compute_band_frequencies(records_df)
    )
    links_df = materialize(find_probable_links(records_df, model, threshold))
    components_df = connected_components(links_df.select("id_a", "id_b").toDF("a", "b"))
    merge_targets_df = components_df.select(
        F.col("node").alias("id_b"), F.col("component").alias("merge_into")
    )
    return lookup_join(links_df, merge_targets_df, "id_b").select(
        *links_df.columns, "merge_into"
    )
