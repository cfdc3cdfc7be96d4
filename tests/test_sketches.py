"""Tests that sketch estimates match the exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from clientela.feeds import SIGNUPS
from clientela.reports import expected_sql, queries, sketches
from tests.compare import collect_rows, run_sql


def index_by_leading_columns(num_key_columns, rows):
    return {row[:num_key_columns]: row[num_key_columns:] for row in collect_rows(rows)}


def test_distinct_customers(spark, data_dir):
    estimates = index_by_leading_columns(
        3, queries.approx_distinct_customers(spark, data_dir)
    )
    exact = index_by_leading_columns(
        3, run_sql(expected_sql.EXACT_DISTINCT_CUSTOMERS, data_dir)
    )
    assert estimates.keys() == exact.keys()
    for group, customer_counts in exact.items():
        assert estimates[group] == pytest.approx(customer_counts, rel=0.05, abs=2)


def test_quantiles(spark, data_dir):
    estimates = index_by_leading_columns(
        3, queries.approx_measure_quantiles(spark, data_dir)
    )
    exact = index_by_leading_columns(2, run_sql(expected_sql.SORTED_MEASURES, data_dir))
    assert estimates.keys() == {
        (*group, pct) for group in exact for pct in sketches.PERCENTS
    }
    for (*group, pct), (count, estimate) in estimates.items():
        (sorted_values,) = exact[tuple(group)]
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        tolerance = count / 200 + 1
        assert count == len(sorted_values)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def test_frequent_keys(spark, data_dir):
    estimates = index_by_leading_columns(2, queries.approx_hot_keys(spark, data_dir))
    exact = index_by_leading_columns(
        2, run_sql(expected_sql.EXACT_KEY_COUNTS, data_dir)
    )
    assert estimates.keys() >= {
        key for key, (row_count, total) in exact.items() if row_count * 100 >= total
    }
    for key, (estimate,) in estimates.items():
        row_count, total = exact[key]
        assert row_count * 200 >= total
        assert abs(estimate - row_count) * 200 <= total


def test_delivery_overlap(spark, data_dir):
    estimates = index_by_leading_columns(
        1, queries.approx_delivery_overlap(spark, data_dir)
    )
    exact = index_by_leading_columns(
        1, run_sql(expected_sql.EXACT_DELIVERY_OVERLAP, data_dir)
    )
    assert estimates == exact


def test_error_bounds_hold_beyond_sketch_capacity(spark):
    def make_signups(start, end):
        code = F.when(F.col("id") % 100 == 0, -1).otherwise(F.col("id"))
        return {
            SIGNUPS: spark.range(start, end).select(code.alias(SIGNUPS.code_column))
        }

    existing = make_signups(0, 400_000)
    incoming = make_signups(300_000, 500_000)
    [(_, *overlap)] = collect_rows(
        sketches.estimate_delivery_overlap(existing, incoming)
    )
    assert overlap == pytest.approx([396_001, 198_001, 99_001], abs=0.03 * 495_001)
    [(_, key, row_count)] = collect_rows(sketches.estimate_frequent_keys(existing))
    assert (key, row_count) == (-1, pytest.approx(4_000, abs=0.005 * 400_000))
