"""Tests for parsing SQL dumps by line and by statement. All lines, including corrupt ones, are synthetic."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clientela.feeds import CUSTOMERS
from clientela.operators.frames import create_local_df
from clientela.sources.sql_dump import unquote
from clientela.sources.sql_statements import recover_records, split_statements
from tests.compare import assert_rows
from tests.tables import DeliveredFile, make_insert_statement, make_lines_df, write_text

ACCEPTED_LINES = {
    "\t INSERT INTO t VALUES (1,\t'a', ' b ', '', 'd', 'e', NULL); -- note": "1|a| b ||d|e|NULL",
    "INSERT INTO other (g,f,e,d,c,b,a) VALUES (1,2,3,4,5,6,7);": "1|2|3|4|5|6|7",
    "INSERT INTO t VALUES (1,'O''H','''q''','x);y',5,\"6\",);": "1|O''H|q|x);y|5|\"6\"|",
    "INSERT INTO t VALUES (1,'a, b',3,4,5,6);": "1|a|b|3|4|5|6",
    "\x1cINSERT INTO t VALUES (1,\xa0'a\u2028b',3,4,5,6,VALUES ();": "1|a\u2028b|3|4|5|6|VALUES (",
}
SKIPPED_LINES = [
    "INSERT INTO t VALUES (1,'a, b',3,4,5,6,7);",
    "INSERT INTO t VALUES (1,2,3,4,5,6);",
    "INSERT INTO t VALUES (1,2,3,4,5,6,7),(1,2,3,4,5,6,7);",
    "INSERT INTO t VALUES (1,2,3,4,5,6,7); INSERT INTO t VALUES (1,2,3,4,5,6,7);",
    "INSERT INTO t VALUES(1,2,3,4,5,6,7);",
    "INSERT INTO t values (1,2,3,4,5,6,7);",
    "INSERT INTO t VALUES (1,2,3,4,5,6,7) ;",
    "INSERT INTO t (a); VALUES (1,2,3,4,5,6,7)",
    "insert into t VALUES (1,2,3,4,5,6,7);",
    "-- INSERT INTO t VALUES (1,2,3,4,5,6,7);",
    "",
]


def test_line_parser_reads_supported_lines_and_skips_others(spark, tmp_path):
    path = write_text(tmp_path / "clientes.sql", [*ACCEPTED_LINES, *SKIPPED_LINES])
    expected = [
        [value or None for value in row.split("|")] for row in ACCEPTED_LINES.values()
    ]
    assert_rows(CUSTOMERS.format.read(spark, path), expected)


def test_ignores_byte_order_mark_and_carriage_returns(spark, tmp_path):
    path = tmp_path / "clientes.sql"
    path.write_bytes(
        f"{make_insert_statement(1)}\r\n{make_insert_statement(2)}".encode("utf-8-sig")
    )
    assert_rows(CUSTOMERS.format.read(spark, str(path)).select("codigo"), ["1", "2"])


def test_invalid_utf8_fails_even_on_skipped_line(spark, tmp_path):
    path = tmp_path / "clientes.sql"
    path.write_bytes(f"{make_insert_statement(1)}\n-- año\n".encode("latin-1"))
    with pytest.raises(Exception, match="clientes.sql is not valid UTF-8"):
        CUSTOMERS.format.read(spark, str(path)).collect()


def test_unquote_strips_whitespace_then_quotes(spark):
    rng = random.Random(1)
    fields = {
        "".join(rng.choices("  ''\tñ\xa0", k=rng.randrange(7))) for _ in range(2_000)
    }
    result_df = create_local_df(spark, zip(fields), "field string").select(
        "*", unquote(F.col("field"))
    )
    assert_rows(
        result_df, [(field, field.strip(" \t\xa0").strip("'")) for field in fields]
    )


def split_statements_reference(lines):
    segments = [""]
    for line in lines:
        in_quotes = False
        for index, character in enumerate(line):
            in_quotes ^= character == "'"
            if not in_quotes and line.startswith("--", index):
                break
            if not in_quotes and character == ";":
                segments.append("")
            else:
                segments[-1] += character
        segments[-1] += " "
    statements = [
        (segment.strip(), index < len(segments) - 1)
        for index, segment in enumerate(segments)
    ]
    return [statement for statement in statements if statement[0]]


@pytest.mark.parametrize("limits", [(1,), (3,), (4_096,), (4_096, 10), (3, 1)])
def test_statement_splitting_is_independent_of_block_boundaries(spark, limits):
    rng = random.Random(2)

    def make_random_line():
        return "".join(rng.choices(";;'--  a\xa0ñ", k=rng.randrange(6)))

    files = [
        DeliveredFile(f"{n}.sql", 0, [make_random_line() for _ in range(n)])
        for n in range(1, 40)
    ]
    expected = [
        (file.name, statement_no, *statement)
        for file in files
        for statement_no, statement in enumerate(
            split_statements_reference(file.lines), start=1
        )
    ]
    assert_rows(split_statements(make_lines_df(spark, *files), *limits), expected)


def test_recovery_maps_columns_by_name_and_rejects_invalid_records(spark):
    lines = [
        "insert into T values (1, 'a, b'), (2), (null, 'NULL');",
        "INSERT INTO t ( B ) VALUES",
        "  ('O''Hara');",
        "INSERT INTO t (a, a) VALUES (1, 2); INSERT INTO t (a, c) VALUES (1, 2);",
        "INSERT INTO t () VALUES (1, 2); INSERT INTO other VALUES (1, 2);",
        "INSERT INTO t VALUES (1, 2) RETURNING a; INSERT INTO t VALUES (1, two words);",
        "INSERT INTO t VALUES (9, 'no semicolon')",
    ]
    records_df = recover_records(
        make_lines_df(spark, DeliveredFile("f", 0, lines)), "t", ("a", "b")
    )
    assert_rows(
        records_df.drop("file_name"),
        [(1, 1, "1", "a, b"), (1, 3, None, "NULL"), (2, 1, None, "O'Hara")],
    )


@given(st.lists(st.text("',;()- \\$añ"), min_size=40, max_size=60))
def test_string_literals_round_trip_through_sql_parser(spark, texts):
    literals = [text.replace("'", "''") for text in texts]
    lines = [f"INSERT INTO t VALUES ('{literal}');" for literal in literals]
    records_df = recover_records(
        make_lines_df(spark, DeliveredFile("f", 0, lines)), "t", ("a",)
    )
    assert_rows(records_df.select("a"), [(text or None,) for text in texts])


def test_parses_all_tuples_of_large_multi_row_insert(spark):
    tuples = ", ".join(f"({n}, 'it''s')" for n in range(5_000))
    lines_df = make_lines_df(
        spark, DeliveredFile("f", 0, [f"INSERT INTO t VALUES {tuples};"])
    )
    records_df = recover_records(lines_df, "t", ("a", "b"))
    assert_rows(records_df.select("a", "b"), [(str(n), "it's") for n in range(5_000)])
