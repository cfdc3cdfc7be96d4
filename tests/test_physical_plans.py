"""Tests for the physical plan properties that the jobs rely on at scale."""

import pytest

from clientela.feeds import CUSTOMERS, SIGNUPS
from clientela.inputs import read_line_table, read_bronze_tables
from clientela.operators.skew import HOT_KEY_ROWS_SETTING
from clientela.plans.queries import dump_split_statements
from clientela.plans.silver import consolidate
from clientela.quality.queries import join_fanout_keys
from clientela.reports.queries import (
    monthly_signups_by_channel,
    top_customers_per_comuna,
)
from tests.tables import session_settings


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield explain


@pytest.mark.parametrize("feed", [CUSTOMERS, SIGNUPS], ids=lambda feed: feed.name)
def test_lines_are_split_once_without_shuffle_or_python_udf(
    spark, sample_dir, plan_of, feed
):
    plan = plan_of(
        feed.keys(feed.format.parse(read_line_table(spark, sample_dir, feed)))
    )
    assert "Exchange" not in plan
    assert "Python" not in plan
    assert plan.count("split(") == 1


@pytest.mark.parametrize(("hot_key_rows", "broadcasts"), [(50_000, 0), (50, 3)])
def test_silver_shuffles_each_table_once(
    spark, sample_dir, plan_of, hot_key_rows, broadcasts
):
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: hot_key_rows}):
        plan = plan_of(consolidate(read_bronze_tables(spark, sample_dir)))
    assert plan.count("Exchange hashpartitioning") == 3
    assert plan.count("BroadcastExchange") == plan.count("LocalTableScan") == broadcasts
    assert "observaciones" not in plan
    assert "codigo_interno" not in plan


def test_fanout_is_counted_without_join(spark, sample_dir, plan_of):
    plan = plan_of(join_fanout_keys(spark, sample_dir))
    assert "Join" not in plan
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "report", [top_customers_per_comuna, monthly_signups_by_channel]
)
def test_rank_limits_apply_before_shuffle(spark, sample_dir, plan_of, report):
    plan_lines = plan_of(report(spark, sample_dir)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan_lines)


def test_dump_text_is_repartitioned_by_chunk_rather_than_by_file(
    spark, sample_dir, plan_of
):
    plan_lines = plan_of(dump_split_statements(spark, sample_dir)).splitlines()
    text_shuffles = [line for line in plan_lines if "REPARTITION_BY_COL" in line]
    assert text_shuffles and all("stretch#" in line for line in text_shuffles)
