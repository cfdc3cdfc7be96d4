"""Tests for reading delimited text, with and without headers. All input lines are synthetic."""

import gzip

from hypothesis import given
from hypothesis import strategies as st

from clientela.feeds import SIGNUPS
from clientela.sources.delimited import DelimitedText, HeadedCsv
from tests.compare import assert_rows
from tests.tables import DeliveredFile, make_lines_df, session_settings, write_text


def test_parses_headerless_lines(spark, tmp_path):
    expected = {
        "007, APP, A1, 2025-01-20": (7, "APP", "A1", "2025-01-20"),
        " -7,\t Web ,,   ": (-7, "Web ", None, None),
        '7.0, " a, \\"b\\"", "", x, surplus': (None, ' a, "b"', None, "x"),
        "7 , NULL": (None, "NULL", None, None),
        '8, "  ",  ': (8, "  ", None, None),
        "2147483648;a;b;c": (None, None, None, None),
    }
    path = write_text(tmp_path / "extra.txt", [*expected, "", " \t"])
    assert_rows(SIGNUPS.format.read(spark, path), expected.values())


def test_reads_gzipped_tab_separated_file(spark, tmp_path):
    path = tmp_path / "extra.txt.gz"
    path.write_bytes(gzip.compress(b'a\t\t c\n\t "b\tb"\tc\n'))
    records_df = DelimitedText(("x", "y", "z"), separator="\t").read(spark, str(path))
    assert_rows(records_df, [("a", None, "c"), (None, "b\tb", "c")])


def test_parses_each_file_with_its_own_header(spark, tmp_path):
    write_text(tmp_path / "1.csv", ["a,b", "1, 2 ,3", '"x,y",""'])
    write_text(tmp_path / "2.csv", ["", "B,Note.1,A,a,file_name", "4,5,6,7,8", "9"])
    write_text(tmp_path / "3.csv", ["a, b", "NULL,0"])
    records_df = HeadedCsv(("a", "b")).read(spark, str(tmp_path))
    assert records_df.columns == ["a", "b", " b", "a_c3", "file_name_in_file", "note.1"]
    assert_rows(
        records_df,
        [
            ("1", " 2 ", None, None, None, None),
            ("x,y", None, None, None, None, None),
            ("6", "4", None, "7", "8", "5"),
            (None, "9", None, None, None, None),
            ("NULL", None, "0", None, None, None),
        ],
    )


def test_drops_only_first_header_of_multi_split_file(spark, tmp_path):
    rows = [("a", "b") if n % 7 == 0 else (f"{n}", f"{-n}") for n in range(120)]
    lines = [" " * 20] * 15 + ["b,a"] + [f"{b},{a}" for a, b in rows]
    path = write_text(tmp_path / "long.csv", lines)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 200}):
        assert_rows(HeadedCsv(("a", "b")).read(spark, path), rows)


def test_reads_many_headerless_files_alongside_valid_file(spark, tmp_path):
    write_text(tmp_path / "good.csv", ["b,a", "1,2"])
    for n in range(1_100):
        write_text(tmp_path / f"{n}.csv", [f"{n},x{n}", f'{n},,"y,z"'])
    records_df = HeadedCsv(("a", "b")).read(spark, str(tmp_path))
    assert records_df.columns == ["a", "b", "other_values"]
    headerless_rows = [
        (None, None, f'{{"_c0":"{n}","_c2":"y,z"}}') for n in range(1_100)
    ]
    assert_rows(records_df, [("2", "1", None), *headerless_rows])


def test_stores_least_frequent_extra_columns_in_other_values(spark, tmp_path):
    for n in range(3):
        write_text(tmp_path / f"{n}.csv", [f"a,rare {n},usual", f"{n},r,u,surplus"])
    records_df = HeadedCsv(("a",), max_further=1).read(spark, str(tmp_path))
    assert records_df.columns == ["a", "usual", "other_values"]
    assert_rows(records_df, [(f"{n}", "u", f'{{"rare {n}":"r"}}') for n in range(3)])


def test_large_header_lookup_does_not_shuffle_lines(spark, tmp_path, capsys):
    for n in range(30):
        header = ("a,b", "b,a")[n % 2]
        write_text(
            tmp_path / f"file {n}.csv", [header, header.replace("a", f"{n}"), header]
        )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        records_df = HeadedCsv(("a", "b"), lookup_bytes=3_000).read(
            spark, str(tmp_path)
        )
        records_df.explain("formatted")
        assert_rows(records_df, [(f"{n}", "b") for n in range(30)] + [("a", "b")] * 30)
    plan_nodes = capsys.readouterr().out.split("\n\n")[1:]
    assert sum(") BroadcastHashJoin" in node for node in plan_nodes) >= 6
    shuffles = [node for node in plan_nodes if ") Exchange" in node]
    assert not any("line_text" in node or "value#" in node for node in shuffles)


@given(
    st.lists(
        st.tuples(st.text('", \tañ'), st.text('", \tañ')), min_size=30, max_size=40
    )
)
def test_quoted_values_round_trip(spark, rows):
    escaped = [[value.replace('"', '\\"') for value in row] for row in rows]
    lines_df = make_lines_df(
        spark, DeliveredFile("f", 0, [f'"{x}", "{y}"' for x, y in escaped])
    )
    records_df = DelimitedText(("x", "y")).parse(lines_df).select("x", "y")
    assert_rows(records_df, [(x or None, y or None) for x, y in rows])
