"""Tests that key bitmap membership is exact."""

from clientela.operators.frames import create_local_df
from clientela.operators.key_sets import build_key_bitmaps, with_membership
from tests.compare import assert_rows


def test_membership_is_exact_at_word_and_integer_boundaries(spark):
    def make_keys_df(keys):
        return create_local_df(spark, zip(keys), "key int")

    first_keys = [-(2**31), -65, -1, 0, 63, 63]
    second_keys = [-64, 63, 64, 2**31 - 1]
    bitmaps = build_key_bitmaps(
        {
            "first": make_keys_df([*first_keys, None]),
            "second": make_keys_df(second_keys),
        },
        "key",
    )
    probe_keys = [*first_keys, *second_keys, -63, 1, 31, 62, 127, None]
    expected = [(key, key in first_keys, key in second_keys) for key in probe_keys]
    assert_rows(with_membership(make_keys_df(probe_keys), bitmaps, "key"), expected)
