"""Connected components within groups, computed without materializing all member pairs.

Each task compares the pairs in one bounded *tile*, skips pairs that are already connected, and
emits one edge per member. A small group is a single tile. A large group is first hash-partitioned
into blocks that all share a few pivots, which connects a large cluster of near-duplicates in linear
time. Members left outside the group's main component are then compared with every other member,
block by block. Every pair is therefore compared, known to be connected, or pruned by the bound on
its members' ``remoteness``.
"""

import math
from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.llm.arrays import (
    MEGABYTE,
    Batches,
    rebatch_by_bytes,
    differs_from_previous,
    rebatch_by_group,
)
from clientela.operators.joins import lookup_join
from clientela.sources.scratch import materialize

# Takes a batch of member payloads and returns a predicate over pairs of row indices in that batch.
LinkPredicate = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

_NUM_PIVOTS = 16
_LABEL_SCHEMA = "group long, node long, weight long, blocks long, label long"


def _union_components(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Merge the components linked by ``pairs`` and return each row's lowest connected row index."""
    pair_roots = roots[pairs]
    while (pair_roots[0] != pair_roots[1]).any():
        np.minimum.at(roots, pair_roots.max(axis=0), pair_roots.min(axis=0))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        pair_roots = roots[pair_roots]
    return roots


def _find_tile_components(
    batch: pa.RecordBatch, tile_offsets: np.ndarray, predicate: LinkPredicate
) -> np.ndarray:
    """Return each row's lowest connected row index within its tile.

    Pairs with the same ``side`` are skipped because another tile covers them.
    """
    is_linked = predicate(batch)
    side = batch["side"].to_numpy()
    sizes = np.diff(tile_offsets)
    tile_start = np.repeat(tile_offsets[:-1], sizes)
    right = np.arange(len(batch))
    roots = np.maximum.accumulate(
        right * differs_from_previous(tile_start, batch["label"].to_numpy())
    )
    for offset in count():
        if not len(right := right[tile_start[right] + offset < right]):
            return roots
        left = tile_start[right] + offset
        is_candidate = (roots[left] != roots[right]) & (side[left] != side[right])
        pairs = np.stack([left[is_candidate], right[is_candidate]])
        if (edges := pairs[:, is_linked(*pairs)]).size:
            roots = _union_components(roots, edges)
            is_disconnected = (
                np.maximum.reduceat(roots, tile_offsets[:-1]) > tile_offsets[:-1]
            )
            right = right[np.repeat(is_disconnected, sizes)[right]]


def _relabel(
    tiles_df: DataFrame, payloads_df: DataFrame, predicate: LinkPredicate
) -> DataFrame:
    """Assign each tile member the ``label`` of the first member of its connected component."""
    largest_column = payloads_df.columns[-1]

    def label_components(batches: Batches) -> Batches:
        for batch, tile_offsets in rebatch_by_group(
            rebatch_by_bytes(batches, largest_column, MEGABYTE), ["group", "tile"]
        ):
            labels = batch["label"].take(
                _find_tile_components(batch, tile_offsets, predicate)
            )
            yield batch.select(["group", "node", "weight", "blocks"]).append_column(
                "label", labels
            )

    return (
        tiles_df.join(payloads_df, "node")
        .repartition("group", "tile")
        .sortWithinPartitions("group", "tile", F.desc("is_pivot"), "label", "node")
        .mapInArrow(label_components, _LABEL_SCHEMA)
    )


def _assign_block(num_blocks_column: str, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "group", "node"), num_blocks_column)


def _all_block_ids(num_blocks: Column) -> Column:
    return F.sequence(F.lit(0), num_blocks - 1)


def _build_pivot_tiles(
    members_df: DataFrame, block_weight: int, max_pair_remoteness: float
) -> DataFrame:
    group_stats_df = members_df.groupBy("group").agg(
        F.count("*").alias("size"),
        F.ceil(F.sum("weight") / block_weight).alias("blocks"),
        F.min(F.struct("remoteness", "node")).alias("hub"),
    )
    is_pivot = (_assign_block("size", 0) < _NUM_PIVOTS) | (
        F.col("node") == F.col("hub.node")
    )
    tile_ids = F.when(F.col("is_pivot"), _all_block_ids(F.col("blocks")))
    return (
        lookup_join(members_df, materialize(group_stats_df), "group")
        .where(F.col("remoteness") + F.col("hub.remoteness") <= max_pair_remoteness)
        .withColumn("is_pivot", is_pivot)
        .withColumn(
            "tile", F.explode(tile_ids.otherwise(F.array(_assign_block("blocks", 1))))
        )
        .withColumns({"label": F.col("node"), "side": F.col("node")})
    )


def _build_remaining_tiles(
    labelled_df: DataFrame, block_weight: int
) -> DataFrame | None:
    """Build a tile for each pair of blocks in a group, unless both are in its main component."""
    block_counts_df = materialize(
        labelled_df.groupBy("group", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            F.max_by("label", F.struct("weight", "label")).alias("main"),
            F.ceil(F.max("weight") / block_weight).alias("main_blocks"),
            F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias(
                "stray_blocks"
            ),
        )
        .where(F.col("stray_blocks") > 0)
    )
    if block_counts_df.isEmpty():
        return None
    is_outside_main = F.col("label") != F.col("main")
    num_remaining_blocks = F.col("stray_blocks")
    main_block = num_remaining_blocks + _assign_block("main_blocks", 2)
    block = F.when(is_outside_main, _assign_block("stray_blocks", 2)).otherwise(
        main_block
    )
    num_partners = num_remaining_blocks + F.when(
        is_outside_main, F.col("main_blocks")
    ).otherwise(0)
    own_block = F.col("block")
    partner_block = F.col("partner")
    return (
        lookup_join(labelled_df, block_counts_df, "group", "inner")
        .withColumn("block", block)
        .withColumn("partner", F.explode(_all_block_ids(num_partners)))
        .select(
            *labelled_df.columns,
            F.lit(False).alias("is_pivot"),
            (
                F.shiftleft(F.least(own_block, partner_block), 32)
                + F.greatest(own_block, partner_block)
            ).alias("tile"),
            F.when(own_block == partner_block, F.col("node"))
            .otherwise(own_block)
            .alias("side"),
        )
    )


def find_spanning_edges(
    members_df: DataFrame,
    payloads_df: DataFrame,
    predicate: LinkPredicate,
    block_weight: int,
    max_pair_remoteness: float = math.inf,
) -> DataFrame:
    """Return edges (a, b) with the same components as all in-group pairs matching ``predicate``.

    ``members_df`` has distinct rows with the long columns ``group``, ``node`` and ``weight``; each
    block's total weight is about ``block_weight``. The members' ``remoteness`` values must sum to
    at most ``max_pair_remoteness`` for any matching pair, and the member with the lowest value in
    each group is always a pivot. ``payloads_df`` has one row per ``node``, with its largest column
    last.
    """
    tiles_df = _build_pivot_tiles(members_df, block_weight, max_pair_remoteness)
    labelled_df = materialize(_relabel(tiles_df, payloads_df, predicate))
    remaining_tiles_df = _build_remaining_tiles(
        labelled_df.where(F.col("blocks") > 1).distinct(), block_weight
    )
    if remaining_tiles_df is not None:
        labelled_df = labelled_df.union(
            _relabel(remaining_tiles_df, payloads_df, predicate)
        )
    return (
        labelled_df.where(F.col("node") != F.col("label"))
        .select("node", "label")
        .toDF("a", "b")
    )
