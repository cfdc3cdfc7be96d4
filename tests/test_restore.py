"""Tests for restoring all tables from a synthetic SQL dump."""

from datetime import date
from decimal import Decimal
from itertools import islice, permutations

from clientela.operators.frames import union_by_name
from clientela.plans.queries import dump_restore_all_tables, dump_split_statements
from clientela.plans.restore import UNPARSED_INSERTS_TABLE, restore_tables
from clientela.sources.expected_sql import RECOVERED_RECORDS
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.tables import DeliveredFile, make_lines_df

DUMP = [
    "CREATE TABLE IF NOT EXISTS `Ventas` (id INT NOT NULL, monto DECIMAL(8, 2),",
    "  dia DATE, nota VARCHAR(9) DEFAULT 'a, b', PRIMARY KEY (id, dia));",
    "CREATE TABLE vacia (activa BOOLEAN);",
    "INSERT INTO ventas VALUES (1, 9.5, '2025-01-31', 'x'), (2, 'mucho', NULL, ''), (3);",
    "INSERT INTO ventas (nota, id) VALUES ('y', 4);",
    "INSERT INTO ../../fuera VALUES ('a', 'b');",
]


def test_restored_tables_use_ddl_names_and_types(spark, lake):
    assert_rows(
        restore_tables(lake, make_lines_df(spark, DeliveredFile("dump.sql", 0, DUMP))),
        [
            (
                "ventas",
                True,
                "id int, monto decimal(8,2), dia date, nota string",
                3,
                1,
                1,
                0,
            ),
            ("vacia", True, "activa boolean", 0, 0, 0, 0),
            ("fuera", False, "column_1 string, column_2 string", 1, 0, 0, 0),
        ],
    )
    sales_df = lake.table("bronze", "dump_ventas").read().drop("_origin").orderBy("id")
    assert collect_rows(sales_df) == [
        (1, Decimal("9.50"), date(2025, 1, 31), "x", []),
        (2, None, None, None, [("monto", "mucho")]),
        (4, None, None, "y", []),
    ]
    assert collect_rows(
        lake.table("quarantine", "dump_ventas").read().select("literals")
    ) == [(["3"],)]


def test_every_insert_is_loaded_or_quarantined_and_counted(spark, lake):
    dump = [
        "CREATE TABLE t (key VARCHAR(9), index INT, unique_id ENUM('a'), KEY k (key),",
        "UNIQUE (index), CONSTRAINT c FOREIGN KEY (index) REFERENCES u (id), CHECK (index > 0));",
        "INSERT INTO t VALUES ('a', 1, 'a'); INSERT IGNORE INTO t VALUES ('b', 2, 'a');",
        "INSERT INTO t VALUES (NOW(), 3, 'a');",
        "INSERT INTO t VALUES ('d', 4, 'a')",
        "INSERT INTO t VALUES ('e', 5, 'a');",
        "INSERT INTO u VALUES (6",
    ]
    assert_rows(
        restore_tables(lake, make_lines_df(spark, DeliveredFile("dump.sql", 0, dump))),
        [
            ("t", True, "key string, index int, unique_id string", 2, 0, 0, 3),
            ("u", False, None, 0, 0, 0, 1),
        ],
    )
    unparsed_df = lake.table("quarantine", UNPARSED_INSERTS_TABLE).read()
    assert_rows(unparsed_df.select("statement_no"), [(4,), (5,), (6,)])


def test_restores_inserts_with_many_distinct_column_orders(spark, lake):
    column_orders = list(islice(permutations("abcdefgh"), 10_500))
    inserts = [
        f"INSERT INTO t ({','.join(columns)}) VALUES {columns};"
        for columns in column_orders
    ]
    summary_df = restore_tables(
        lake, make_lines_df(spark, DeliveredFile("dump.sql", 0, inserts))
    )
    assert_rows(
        summary_df.select("row_count", "misfit_rows"), [(len(column_orders), 0)]
    )
    assert_rows(
        lake.table("bronze", "dump_t").read().select(*"abcdefgh").distinct(),
        ["abcdefgh"],
    )


def test_every_sample_insert_is_loaded_or_quarantined(spark, lake, sample_dir):
    restored_df = (
        dump_restore_all_tables(spark, sample_dir, lake.root)
        .dropna()
        .select("table_name")
    )
    key_columns = ["file_name", "statement_no"]
    output_dfs = [lake.table("quarantine", UNPARSED_INSERTS_TABLE).read()]
    for (name,) in collect_rows(restored_df):
        output_dfs.append(
            lake.table("bronze", f"dump_{name}").read().select("_origin.*")
        )
        output_dfs.append(lake.table("quarantine", f"dump_{name}").read())
    inserts_df = dump_split_statements(spark, sample_dir).where(
        "statement_text ILIKE '%insert%'"
    )
    assert_rows(
        union_by_name(output_dfs).select(key_columns).distinct(),
        collect_rows(inserts_df.select(key_columns)),
    )


def test_customer_table_contains_all_recoverable_records(spark, lake, sample_dir):
    dump_restore_all_tables(spark, sample_dir, lake.root)
    restored_df = (
        lake.table("bronze", "dump_clientes").read().select("_origin.*", "nombre")
    )
    sql = f"SELECT file_name, statement_no, tuple_no, nombre FROM ({RECOVERED_RECORDS})"
    assert_matches_sql(restored_df, sql, sample_dir)


def test_empty_dump_restores_no_tables(spark, empty_dir):
    assert_rows(dump_restore_all_tables(spark, empty_dir), [])
