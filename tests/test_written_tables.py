"""Tests for job side effects, such as table writes and console output."""

from collections import Counter

import pytest

from clientela.feeds import SIGNUPS
from clientela.plans.expected_sql import SILVER
from clientela.plans.queries import silver_masked_export, silver_preview
from clientela.quality.queries import orphan_feed_keys, value_repairs
from tests import made_up
from tests.compare import assert_rows, collect_rows, run_sql


def test_preview_shows_up_to_five_silver_rows_and_schema(spark, data_dir, capsys):
    preview_counts = Counter(collect_rows(silver_preview(spark, data_dir)))
    silver_counts = Counter(collect_rows(run_sql(SILVER, data_dir)))
    assert preview_counts <= silver_counts
    assert preview_counts.total() == min(5, silver_counts.total())
    assert "id_cliente: integer" in capsys.readouterr().out


def test_orphans_are_quarantined_unchanged(spark, lake, awkward_dir, as_if_large):
    orphan_feed_keys(spark, awkward_dir, lake.root)
    expected = [
        row for row in made_up.STORED_RECORDS[SIGNUPS] if row[0] in (None, 404, 2**31)
    ]
    assert_rows(lake.table("quarantine", "clientes_extra_orphans").read(), expected)


def test_masked_export_requires_secret(spark, awkward_dir):
    with pytest.raises(ValueError, match="secret"):
        silver_masked_export(spark, awkward_dir, secret="")


def test_only_unambiguous_repairs_are_proposed(spark, awkward_dir):
    repairs_df = (
        value_repairs(spark, awkward_dir).select("raw_value", "repaired_value").dropna()
    )
    expected = {
        "7.0": "7",
        "17/05/1990": "1990-05-17",
        "1999-1-1": "1999-01-01",
        "1999-01-01 10:30:00": "1999-01-01",
        "2025-1-5": "2025-01-05",
        "2025-02-28 ": "2025-02-28",
        "$120": "120.00",
        "12,50": "12.50",
        "1.20E+04": "12000.00",
        "35 min": "35.00",
    }
    assert_rows(repairs_df, expected.items())
