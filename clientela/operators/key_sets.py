"""Exact sets of integer keys, stored as bitmaps with 64 consecutive keys per word.

A bitmap never has more rows than keys, and has far fewer when keys are dense. It can often be
broadcast when a plain key list cannot, so membership checks avoid shuffling the input.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.operators.frames import union_by_name
from clientela.operators.joins import lookup_join
from clientela.sources.scratch import materialize

_WORD_INDEX = "_word"
_OFFSET_BITS = 6


def _word_index(key: str) -> Column:
    return F.shiftright(key, _OFFSET_BITS).alias(_WORD_INDEX)


def _bit_offset(key: str) -> Column:
    return F.col(key).bitwiseAND(2**_OFFSET_BITS - 1)


def build_key_bitmaps(key_sets: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Materialize one bitmap column per named DataFrame. Duplicate keys are allowed."""
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), _bit_offset(key))
    masks = union_by_name(
        df.select(_word_index(key), mask.alias(name)) for name, df in key_sets.items()
    )
    return materialize(
        masks.groupBy(_WORD_INDEX).agg(
            *(F.bit_or(name).alias(name) for name in key_sets)
        )
    )


def get_word_start_keys(bitmaps: DataFrame, key: str) -> DataFrame:
    """Return the lowest possible key of each bitmap word, plus null if any input key was null."""
    return bitmaps.select(F.shiftleft(_WORD_INDEX, _OFFSET_BITS).alias(key))


def with_membership(df: DataFrame, bitmaps: DataFrame, key: str) -> DataFrame:
    """Add a boolean membership column named after each key set. Null keys yield false."""
    set_names = [name for name in bitmaps.columns if name != _WORD_INDEX]
    flags = {
        name: F.bit_get(name, _bit_offset(key)).eqNullSafe(1) for name in set_names
    }
    return (
        lookup_join(df.withColumn(_WORD_INDEX, _word_index(key)), bitmaps, _WORD_INDEX)
        .withColumns(flags)
        .drop(_WORD_INDEX)
    )
