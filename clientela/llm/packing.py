"""Hierarchical multi-length packing of documents into training sequences.

Each document is assigned to the smallest context size, or tier, that fits it. Tiers are packed
from longest to shortest using first-fit decreasing, and any remaining capacity is filled from the
shorter tiers. Sequences of the same size and similar attention cost are then batched into
data-parallel training steps. See Yao et al., "Hierarchical Balance Packing", 2025.

Each task packs its own partition in pools of bounded size, so no shuffle is needed.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.llm.arrays import (
    MEGABYTE,
    Batches,
    binary_array,
    rebatch_by_bytes,
    list_view,
    lengths_to_offsets,
)
from clientela.llm.corpus import select_id_and_text
from clientela.llm.tokens import SharedTokenizer

CONTEXT_SIZES = (512, 1024, 2048)

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "context_size long, step_id long, device long, ids binary"
)
_PIECES_PER_BATCH = 1_000
_TOKEN_ID_BYTES = 4


class Piece(NamedTuple):
    """A contiguous span of a document's tokens. Queues of pieces are sorted by ascending length."""

    length: int
    document: int
    start: int


class PackedSequence:
    """A training sequence being packed, with ``gap`` tokens of remaining capacity."""

    def __init__(self, size: int):
        self.size = self.gap = size
        self.pieces: list[Piece] = []

    def attention_cost(self) -> int:
        """Return the sum of squared piece lengths, since each piece attends only to itself."""
        return sum(piece.length**2 for piece in self.pieces)

    def fill(self, queue: list[Piece]) -> None:
        """Greedily take the longest piece that fits from ``queue`` until none fits."""
        while num_fitting := bisect_left(queue, (self.gap + 1,)):
            self.pieces.append(queue.pop(num_fitting - 1))
            self.gap -= self.pieces[-1].length

    def top_up(self, queue: list[Piece]) -> None:
        """Fill the sequence, splitting the shortest piece and requeuing its remainder if needed."""
        self.fill(queue)
        if self.gap and queue:
            length, doc_idx, start = queue.pop(0)
            insort(queue, Piece(length - self.gap, doc_idx, start + self.gap))
            self.pieces.append(Piece(self.gap, doc_idx, start))
            self.gap = 0


def _assign_to_tiers(
    doc_lengths: Sequence[int], tiers: Sequence[int]
) -> list[list[Piece]]:
    """Return a sorted queue of pieces per tier, chunking documents that exceed the longest tier."""
    queues: list[list[Piece]] = [[] for _ in tiers]
    for doc_idx, doc_length in enumerate(doc_lengths):
        for start in range(0, doc_length, tiers[-1]):
            length = min(tiers[-1], doc_length - start)
            queues[bisect_left(tiers, length)].append(Piece(length, doc_idx, start))
    return [sorted(queue) for queue in queues]


def _pack_tier(
    size: int, tier_queue: list[Piece], shorter_queues: list[list[Piece]]
) -> list[PackedSequence]:
    """Pack ``tier_queue``, topping up from ``shorter_queues``. At most one sequence is not full."""
    sequences = []
    while tier_queue:
        sequences.append(PackedSequence(size))
        sequences[-1].fill(tier_queue)
    for sequence in sequences:
        for queue in reversed(shorter_queues):
            sequence.fill(queue)

    # No whole piece fits now. Split short pieces, then redistribute the least full sequences.
    sequences.sort(key=lambda sequence: sequence.gap)
    unassigned: list[Piece] = []
    for sequence in sequences:
        for queue in (*shorter_queues, unassigned):
            sequence.top_up(queue)
        while sequence.gap and sequence is not sequences[-1]:
            unassigned = sorted(sequences.pop().pieces)
            sequence.top_up(unassigned)
    if unassigned:
        sequences.append(PackedSequence(size))
        sequences[-1].fill(unassigned)
    return sequences


def plan_steps(
    doc_lengths: Sequence[int], tiers: Sequence[int], devices: int
) -> Iterator[list[list[PackedSequence]]]:
    """Yield each training step's sequences, grouped by device. ``tiers`` must be ascending.

    Sequences in a step have the same size and similar attention cost. Each device gets as many as
    fit in the longest tier, and each sequence is assigned to the least loaded device.
    """
    queues = _assign_to_tiers(doc_lengths, tiers)
    for size in reversed(tiers):
        sequences = _pack_tier(size, queues.pop(), queues)
        sequences.sort(key=PackedSequence.attention_cost, reverse=True)
        sequences_per_step = devices * (tiers[-1] // size)
        for start in range(0, len(sequences), sequences_per_step):
            step: list[list[PackedSequence]] = [[] for _ in range(devices)]
            costs = [0] * devices
            for sequence in sequences[start : start + sequences_per_step]:
                device = min(range(devices), key=lambda d: (len(step[d]), costs[d]))
                step[device].append(sequence)
                costs[device] += sequence.attention_cost()
            yield step


def _iter_placements(
    steps: Iterator[list[list[PackedSequence]]],
    step_ids: Iterator[int],
    sequence_ids: Iterator[int],
) -> Iterator[tuple[int, ...]]:
    """Yield each piece's fields, then its sequence id, offset, context size, step id and device."""
    for step, step_id in zip(steps, step_ids):
        for device, sequences in enumerate(step):
            for sequence, sequence_id in zip(sequences, sequence_ids):
                offset = 0
                for piece in sequence.pieces:
                    yield (*piece, sequence_id, offset, sequence.size, step_id, device)
                    offset += piece.length


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    tiers: Sequence[int] = CONTEXT_SIZES,
    devices: int = 8,
    pool_bytes: int = 16 * MEGABYTE,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its sequence and training step.

    ``eos_id`` is appended to each document, and every token belongs to exactly one piece.
    ``start`` and ``offset`` are the piece's token offsets in its document and sequence, and ``ids``
    holds its token ids as little-endian uint32. Every sequence fills its ``context_size`` exactly,
    except one per pool of ``pool_bytes`` of text. A pool's last step of each size may be a partial
    batch. Sequence and step ids are unique but not consecutive.

    A null or empty text produces only ``eos_id``, and a long text spans multiple sequences. Every
    row is packed, even if its id is null or duplicated. Length ties are broken by a row hash, so
    task retries are deterministic. Other columns are ignored, and empty input returns no rows.
    """
    if not tiers or min(*tiers, devices) < 1:
        raise ValueError("Tiers and devices must be positive.")
    tokenizer, tiers = SharedTokenizer(documents.sparkSession, tokenizer_file), sorted(
        set(tiers)
    )

    def pack_pool(pool: pa.RecordBatch, *id_counters: Iterator[int]) -> Batches:
        token_ids, offsets = list_view(tokenizer.encoder.encode_all(pool["text"]))
        token_ids, doc_lengths = (
            np.insert(token_ids, offsets[1:], eos_id),
            np.diff(offsets) + 1,
        )
        doc_offsets = lengths_to_offsets(doc_lengths)
        placements = list(
            _iter_placements(
                plan_steps(doc_lengths.tolist(), tiers, devices), *id_counters
            )
        )
        for batch_start in range(0, len(placements), _PIECES_PER_BATCH):
            lengths, doc_idx, starts, *placement_cols = np.array(
                placements[batch_start : batch_start + _PIECES_PER_BATCH]
            ).T
            pieces = [
                token_ids[offset : offset + size]
                for offset, size in zip(doc_offsets[doc_idx] + starts, lengths)
            ]
            token_bytes = binary_array(
                np.concatenate(pieces).astype("<u4"), lengths_to_offsets(lengths)
            )
            columns = [
                pool["doc_id"].take(doc_idx),
                starts,
                lengths,
                doc_lengths[doc_idx],
                *placement_cols,
                token_bytes,
            ]
            yield pa.record_batch(
                columns, [field.split()[0] for field in _PIECE_SCHEMA.split(",")]
            )

    def pack_partition(batches: Batches) -> Batches:
        id_counters = []
        for pool in rebatch_by_bytes(batches, "text", pool_bytes):
            base_id = pool["task"][0].as_py() << 32
            id_counters = id_counters or [count(base_id), count(base_id)]
            yield from pack_pool(pool, *id_counters)

    sorted_df = select_id_and_text(documents).sortWithinPartitions(
        F.xxhash64("doc_id", "text")
    )
    return sorted_df.withColumn("task", F.spark_partition_id()).mapInArrow(
        pack_partition, _PIECE_SCHEMA
    )


def assemble_sequences(pieces_df: DataFrame, pad_id: int) -> DataFrame:
    """Return one row per sequence, with ``piece_lengths`` and ``ids`` padded to the context size."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    num_bytes = (F.col("context_size") * _TOKEN_ID_BYTES).cast("int")
    padded_ids = F.rpad(
        concatenated_ids, num_bytes, F.lit(pad_id.to_bytes(_TOKEN_ID_BYTES, "little"))
    )
    return (
        pieces_df.groupBy("sequence_id", "context_size", "step_id", "device")
        .agg(sorted_pieces.alias("pieces"))
        .withColumns({"piece_lengths": F.col("pieces.length"), "ids": padded_ids})
        .drop("pieces")
    )
