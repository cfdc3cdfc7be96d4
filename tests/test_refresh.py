"""End-to-end tests from raw files to Silver. All customers and corrupt files are synthetic."""

import bz2
import gzip
from datetime import date
from pathlib import Path

import pytest

from clientela.feeds import CUSTOMERS, CUSTOMER_KEY, PROFILES, SIGNUPS
from clientela.plans.bronze import ingest
from clientela.plans.refresh import RefreshFailed, rebuild_silver, refresh
from clientela.plans.silver import SILVER_TABLE, UNPARSEABLE_TABLE
from clientela.sources.lake import TableError
from tests.compare import assert_rows
from tests.tables import (
    HEADER,
    make_insert_statement,
    make_records_df,
    write_delivery,
    write_text,
)

VALUES = [
    "1, '  aNA maría ', 'MUÑOZ', 'ñuñoa', ' 11-K ', '1990-05-17', ' CATÓLICA '",
    "2, 'luis', 'pérez-SOTO', 'LA FLORIDA', '22-2', '2000-02-29', ''",
    "3, 'eva', 'O''Higgins', 'maipú', '33-3', '', NULL",
    "4, 'iván', 'rojas', '', '44-4', '1975-12-31', '  '",
    "5, 'sol', 'vera', 'santiago, centro', '55-5', '1988-08-08', 'atea'",
    "'', 'teo', 'lagos', 'macul', '66-6', '1999-01-01', 'Atea'",
]
DELIVERY = {
    CUSTOMERS: [
        "-- customers",
        *(f"INSERT INTO clientes VALUES ({row});" for row in VALUES),
    ],
    PROFILES: [
        f"{HEADER},no_usada",
        "1, Premium,12500.50, VEGANO ,35,x",
        "002,Normal,,,,x",
        "4,,abc,Normal,0,x",
        "5,Normal,10,Normal,5,x",
        ",Normal,10,Normal,5,x",
    ],
    SIGNUPS: [
        "1, APP, AA01, 2025-01-20",
        "2, Web , AA02, 2025-02-10",
        "2, TIENDA, AA03, 2025-03-15",
        "3, , AA04, 2025-03-31",
        "x, APP, AA05, 2025-04-01",
        "99, APP, AA06, not-a-date",
    ],
}
ANA = (1, "Ana María", "Muñoz", "11-K", "Ñuñoa", date(1990, 5, 17), "católica")
LUIS = (2, "Luis", "Pérez-soto", "22-2", "La Florida", date(2000, 2, 29), "sin_dato")
EVA = (3, "Eva", "O''higgins", "33-3", "Maipú", None, "null")
IVAN = (4, "Iván", "Rojas", "44-4", None, date(1975, 12, 31), "")
TEO = (None, "Teo", "Lagos", "66-6", "Macul", date(1999, 1, 1), "atea")
EXPECTED_SILVER = [
    (*ANA, " Premium", "12500.50", "vegano", "35", "app", date(2025, 1, 20)),
    (*LUIS, "Normal", "0", "sin_dato", "0", "web", date(2025, 2, 10)),
    (*LUIS, "Normal", "0", "sin_dato", "0", "tienda", date(2025, 3, 15)),
    (*EVA, None, "0", "sin_dato", "0", "sin_dato", date(2025, 3, 31)),
    (*IVAN, None, "abc", "normal", "0", "sin_dato", None),
    (*TEO, None, "0", "sin_dato", "0", "sin_dato", None),
]


@pytest.fixture
def raw_dir(tmp_path):
    return write_delivery(tmp_path / "raw", DELIVERY)


@pytest.fixture
def old_lake(spark, lake):
    existing_rows = {
        CUSTOMERS: ("8", "old", None, None, None, None, None),
        PROFILES: ("8", "old", None, None, None),
        SIGNUPS: (1, "old", None, "an orphan's bad date"),
    }
    for feed, row in existing_rows.items():
        lake.table("bronze", feed.name).replace(make_records_df(spark, feed, [row]))
    return lake


def test_refresh_builds_silver_from_raw_files(lake, raw_dir, capsys):
    silver_df, outcomes = refresh(lake, raw_dir)
    assert_rows(silver_df, EXPECTED_SILVER)
    assert outcomes == [
        ("clientes_sql", "landed", 5),
        ("clientes_info", "landed", 5),
        ("clientes_extra", "landed", 6),
        ("clientes_consolidado", "built", 6),
    ]
    assert Path(lake.root, "silver/ventas/clientes_consolidado/_SUCCESS").exists()
    assert (
        "no_usada"
        in lake.spark.read.parquet(f"{lake.root}/bronze/ventas/clientes_info").columns
    )
    assert "fecha_registro: date" in capsys.readouterr().out


def test_ingest_reads_all_matching_files_directories_and_compressed_files(
    lake, tmp_path
):
    write_text(tmp_path / "clientes.sql", [make_insert_statement(1)])
    write_text(tmp_path / "clientes_2.sql" / "part", [make_insert_statement(2)])
    (tmp_path / "clientes_3.sql.gz").write_bytes(
        gzip.compress(make_insert_statement(3).encode())
    )
    (tmp_path / "clientes_4.sql.bz2").write_bytes(
        bz2.compress(make_insert_statement(4).encode())
    )
    write_text(tmp_path / "clientes.sql.bak", [make_insert_statement(5)])
    ingest(lake, str(tmp_path))
    assert_rows(
        lake.table("bronze", CUSTOMERS.name).read().select("codigo"),
        ["1", "2", "3", "4"],
    )


def test_rerun_recovers_from_interrupted_refresh(old_lake, raw_dir):
    def interrupt(outcome):
        raise InterruptedError(outcome.table_name)

    with pytest.raises(InterruptedError):
        refresh(old_lake, raw_dir, listener=interrupt, at_once=1)
    assert old_lake.table("bronze", CUSTOMERS.name).read().count() == 5
    assert old_lake.table("bronze", PROFILES.name).read().count() == 1
    assert_rows(refresh(old_lake, raw_dir).silver, EXPECTED_SILVER)


def test_missing_feed_preserves_existing_table(old_lake, tmp_path, caplog):
    raw_dir = write_delivery(
        tmp_path / "raw",
        {CUSTOMERS: [make_insert_statement(1), make_insert_statement(2)], PROFILES: []},
    )
    silver_df, outcomes = refresh(old_lake, raw_dir)
    assert_rows(
        silver_df.select(CUSTOMER_KEY, "canal_registro"), [(1, "old"), (2, "sin_dato")]
    )
    assert [outcome.status for outcome in outcomes] == [
        "landed",
        "missing",
        "missing",
        "built",
    ]
    assert "clientes_extra: missing" in caplog.text


def test_initial_load_with_missing_feed_ingests_other_feeds_and_fails(lake, tmp_path):
    raw_dir = write_delivery(
        tmp_path / "raw", {CUSTOMERS: [make_insert_statement(1)], SIGNUPS: ["1, App"]}
    )
    with pytest.raises(RefreshFailed) as exc_info:
        refresh(lake, raw_dir)
    statuses = [outcome.status for outcome in exc_info.value.outcomes]
    assert statuses == ["landed", "missing", "landed", "failed"]
    assert lake.table("bronze", CUSTOMERS.name).exists()
    assert not lake.table("silver", SILVER_TABLE).exists()


def test_dump_without_records_produces_empty_silver_table(old_lake, tmp_path):
    refresh(
        old_lake,
        write_delivery(tmp_path / "raw", {CUSTOMERS: ["CREATE TABLE t (a INT);"]}),
    )
    silver_df = old_lake.table("silver", SILVER_TABLE).read()
    assert (silver_df.count(), len(silver_df.columns)) == (0, 13)


def test_non_utf8_dump_fails_and_preserves_existing_table(old_lake, tmp_path):
    (tmp_path / "clientes.sql").write_bytes(
        make_insert_statement(1, "iñigo").encode("latin-1")
    )
    with pytest.raises(UnicodeError, match="clientes.sql"):
        ingest(old_lake, str(tmp_path))
    assert_rows(
        old_lake.table("bronze", CUSTOMERS.name).read().select("nombre"), [("old",)]
    )


def test_missing_column_fails_before_writing(spark, old_lake):
    profiles_df = make_records_df(spark, PROFILES, []).drop("tipo_cliente")
    old_lake.table("bronze", PROFILES.name).replace(profiles_df)
    with pytest.raises(TableError, match="lacks tipo_cliente"):
        rebuild_silver(old_lake)
    assert not old_lake.table("silver", SILVER_TABLE).exists()


def test_strict_mode_publishes_only_when_all_values_parse(old_lake, tmp_path):
    rebuild_silver(old_lake, strict=True)
    raw_dir = write_delivery(
        tmp_path / "raw", {CUSTOMERS: [make_insert_statement("x", born="2023-02-29")]}
    )
    with pytest.raises(RefreshFailed, match="unreadable"):
        refresh(old_lake, raw_dir, strict=True)
    assert_rows(
        old_lake.table("silver", SILVER_TABLE).read().select(CUSTOMER_KEY), [(8,)]
    )
    quarantined_df = old_lake.table("quarantine", UNPARSEABLE_TABLE).read()
    assert_rows(quarantined_df.select("raw_value"), [("x",), ("2023-02-29",)])
