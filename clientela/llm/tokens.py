"""Tokenization from a ``tokenizers`` file, with a per-worker cache of encoded words."""

import os
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from clientela.llm.arrays import (
    MEGABYTE,
    binary_array,
    rebatch_by_bytes,
    byte_view,
    list_array,
)

REMEMBERED_WORDS = 600_000

_WORDS_PER_CALL = 2_000
# One sample of each character class that pre-tokenizers treat differently.
_PROBE_STRINGS = (
    "a",
    "The",
    "é",
    "7",
    "'s",
    ".",
    ",",
    "!",
    " ",
    "  ",
    "\n",
    "\t",
    "\u0301",
    "\u00a0",
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping leading whitespace. Return the words and per-text offsets.

    Splits before whitespace that follows a visible one- or two-byte character, and before a
    comma or full stop that follows a lowercase letter.
    """
    data, offsets = byte_view(texts)
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_visible = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    is_visible[1:] |= (prev_bytes[:-1] >= 0xC3) & (prev_bytes[:-1] <= 0xDF)
    is_lowercase = (prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[1:-1] |= is_lowercase & (
        (next_bytes == ord(",")) | (next_bytes == ord("."))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Word-level encoding is used only if it matches the tokenizer on a probe text covering every
    sequence of three character classes. Otherwise, the encoder falls back to whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int32)
        self.added_tokens = [
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        ]
        added_token_probes = (f"a {token} a{token}.\n" for token in self.added_tokens)
        probe = "".join(
            [*map("".join, product(_PROBE_STRINGS, repeat=3)), *added_token_probes]
        )
        self.by_words = self._encode_by_words(pa.array([probe]))[
            0
        ].as_py() == self.encode(probe)

    def encode(self, text: str) -> list[int]:
        """Encode a single text as token ids."""
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of int32 ids. ``texts`` must be non-empty with no nulls."""
        if self.by_words:
            return self._encode_by_words(texts)
        return pa.array(map(self.encode, texts.to_pylist()), pa.list_(pa.int32()))

    def decode_all(self, id_lists: pa.Array) -> pa.Array:
        """Decode non-null lists of ids, keeping special tokens and skipping invalid ids."""
        id_arrays = (ids.values.drop_null().to_numpy() for ids in id_lists)
        texts = (
            self._tokenizer.decode(ids[ids >= 0].tolist(), False) for ids in id_arrays
        )
        return pa.array(texts, pa.string(), size=len(id_lists))

    def _encode_by_words(self, texts: pa.Array) -> pa.Array:
        batches = rebatch_by_bytes([pa.record_batch({"text": texts})], "text", MEGABYTE)
        words, batch_offsets = zip(*(_pretokenize(batch["text"]) for batch in batches))
        dict_array = pa.chunked_array(words).dictionary_encode().combine_chunks()
        word_ids = self._recall(dict_array.dictionary)
        encoded = []
        start = 0
        for offsets in batch_offsets:
            ids = word_ids.take(dict_array.indices[start : start + offsets[-1]])
            encoded.append(list_array(ids.values, ids.offsets.to_numpy()[offsets]))
            start += offsets[-1]
        return pa.concat_arrays(encoded)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words via an LFU cache that counts one use per batch."""
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        all_words = pa.concat_arrays([self._words, misses])
        ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(misses.cast(pa.string()))]
        )
        use_counts = np.concatenate(
            [self._uses + (input_indices >= 0), np.ones(len(misses), np.int32)]
        )
        retained = np.argsort(use_counts, stable=True)[-REMEMBERED_WORDS:]
        self._words, self._word_ids, self._uses = (
            all_words.take(retained),
            ids.take(retained),
            use_counts[retained],
        )
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encoded = [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(chunk) + 1))
            encoded.append(list_array(np.array(encoding.ids, np.int32), offsets))
        return pa.concat_arrays(encoded)


class SharedTokenizer:
    """A tokenizer definition that is broadcast to the executors and loaded once per worker."""

    def __init__(self, spark: SparkSession, path: str):
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text("utf-8")}
        )

    @property
    def encoder(self) -> Encoder:
        """This worker's encoder, cached in the broadcast value so it is reused across tasks."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]
