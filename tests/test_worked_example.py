"""Tests that check audits and reports against hand-calculated results on a small synthetic dataset."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clientela.feeds import CUSTOMERS, PROFILES, SIGNUPS
from clientela.plans.queries import silver_consolidate
from clientela.quality import queries as quality
from clientela.reports import queries as reports
from tests.compare import assert_rows, collect_rows
from tests.tables import HEADER, DeliveredFile, make_insert_statement, write_data_folder

# Customer 1 fans out to 2 x 1 x 2 Silver rows; customer 2 and the unparseable code produce one row each.
STORED_RECORDS = {
    CUSTOMERS: [
        ("1", "ana", "paz", "macul", "1-9", "1990-05-17", None),
        ("01", "anita", "paz", "MACUL", "1-9", "1990-05-17", "Sin_Dato"),
        ("2", "teo", "paz", "macul", None, "2030-01-01", "atea"),
        ("x", "sol", "paz", "maipú", None, "1850-01-01", "atea"),
    ],
    PROFILES: [("1", "A", "100", "Vegano", None), ("9", "B", "5", None, None)],
    SIGNUPS: [
        (1, "Web", None, "2025-01-20"),
        (1, "App", None, "2025-03-01"),
        (2, "Web", None, "2025-02-10"),
        (None, "Web", None, None),
    ],
}
OTHER_HEADER = "Nota,CODIGO_CLIENTE,tipo_cliente,tipo_alimentacion"
FILES = {
    CUSTOMERS: [
        DeliveredFile(
            "a.sql",
            0,
            [
                make_insert_statement(1),
                "",
                "INSERT INTO t VALUES (1, 2);",
                make_insert_statement(3),
            ],
        )
    ],
    PROFILES: [
        DeliveredFile("a.csv", 0, [HEADER, "1,A,100,Vegano,"]),
        DeliveredFile("b.csv", 0, [OTHER_HEADER, ",3", ",3"]),
    ],
    SIGNUPS: [
        DeliveredFile(name, hour, ["1, Web, , 2025-01-20"])
        for hour, name in enumerate("ba")
    ],
}
EXPECTED = {
    quality.feed_key_audit: [
        ("clientes_sql", 4, 0, 1, 2, 1, 1, 2),
        ("clientes_info", 2, 0, 0, 2, 0, 0, 1),
        ("clientes_extra", 4, 1, 0, 2, 1, 1, 2),
    ],
    quality.join_fanout_keys: [(1, 2, 1, 2, 4)],
    quality.orphan_feed_keys: [("clientes_info", 9, 1), ("clientes_extra", None, 1)],
    quality.feed_coverage: [
        (True, True, True, 1, 1 / 3),
        (True, False, True, 1, 1 / 3),
        (False, True, False, 1, 1 / 3),
    ],
    quality.conflicting_duplicates: [("clientes_sql", 1, "nombre", 2, 2)],
    quality.default_fill_causes: [
        ("religion", 0, 2, 2, 2),
        ("promedio_compras", 2, 0, 0, 4),
        ("tipo_alimentacion", 2, 0, 0, 4),
        ("tiempo_permanencia_min", 2, 4, 0, 0),
        ("canal_registro", 1, 0, 0, 5),
    ],
    quality.implausible_dates: [
        (2, "birth_in_future", 1),
        (2, "signup_before_birth", 1),
        (None, "birth_too_old", 1),
    ],
    quality.silver_snapshot_diff: [
        (1, "changed", 4, 2, 1, 3),
        (2, "removed", 1, 0, 0, 1),
        (3, "added", 0, 2, 2, 0),
    ],
    quality.layer_reconciliation: [("a.sql", 4, 2, 2, 1, 1, 4)],
    quality.resent_files: [("clientes_extra", "a", "b", 1)],
    quality.info_header_check: [
        ("a.csv", HEADER, "", "", 1),
        ("b.csv", OTHER_HEADER, "promedio_compras,tiempo_permanencia_min", "Nota", 2),
    ],
    quality.dump_rejected_lines: [
        (2, "a.sql", 2, "blank", None, ""),
        (3, "a.sql", 3, "field_count", 2, "INSERT INTO t VALUES (1, 2);"),
    ],
    reports.purchases_by_comuna_and_type: [
        ("type", "Macul", "a", 1, 100.0),
        ("type", "Macul", None, 1, None),
        ("comuna", "Macul", None, 2, 100.0),
        ("all", None, None, 2, 100.0),
    ],
    reports.monthly_signups_by_channel: [
        ("web", date(2025, 1, 1), 1, 1),
        ("web", date(2025, 2, 1), 1, 2),
    ],
    reports.diet_by_age_band: [(30, "vegano", 1, 1.0), (None, "sin_dato", 1, 1.0)],
    reports.top_customers_per_comuna: [("Macul", 1, 1, Decimal("100.00"))],
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("example"), STORED_RECORDS, FILES)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(spark, example_dir, job):
    assert_rows(job(spark, example_dir), EXPECTED[job])


def test_audits_reconcile_with_silver_table(spark, sample_dir):
    silver_df = silver_consolidate(spark, sample_dir)
    duplicate_keys_df = (
        silver_df.dropna(subset="id_cliente")
        .groupBy("id_cliente")
        .count()
        .where("count > 1")
    )
    fanout_df = quality.join_fanout_keys(spark, sample_dir)
    assert_rows(
        fanout_df.select("id_cliente", "silver_rows"), collect_rows(duplicate_keys_df)
    )

    causes_df = quality.default_fill_causes(spark, sample_dir)
    joined_df = causes_df.join(
        quality.silver_column_profile(spark, sample_dir), "column_name"
    )
    total_defaults = (
        F.col("no_match") + F.col("null_in_feed") + F.col("delivered_default")
    )
    checks_df = joined_df.select(
        total_defaults == F.col("default_count"), total_defaults + F.col("other_value")
    )
    assert_rows(checks_df, [(True, silver_df.count())] * 5)
