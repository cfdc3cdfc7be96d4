"""SQL-aware parsing of a dump into statements and INSERT tuples.

Statements may span lines or share one. Quote state resets at the end of each line, so a truncated
line cannot consume the rest of its file and every line can be processed independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientela.functions.text import WHITESPACE_PATTERN, empty_as_null, strip_whitespace
from clientela.operators.projection import evaluate_once

# Files are shuffled in chunks of CHUNK_LINES lines (the ``stretch`` column). Within a chunk, lines
# are concatenated into blocks of about BLOCK_BYTES bytes.
CHUNK_LINES = 4_096
BLOCK_BYTES = 8 << 20

_CHUNK_KEY = ["file_name", "stretch"]
_OPTIONAL_SPACE = WHITESPACE_PATTERN + "*+"
_BEFORE_COMMENT = r"^(?:[^'-]++|'[^']*+'?+|-(?!-))*+"
_UP_TO_SEMICOLON = r"\G((?:[^';]++|'[^']*+'?+)*+);"
_VALUE = rf"""(?:(?:'[^']*+')++|[^',(){WHITESPACE_PATTERN}]++)"""
_TUPLE = rf"\({_OPTIONAL_SPACE}{_VALUE}(?:{_OPTIONAL_SPACE},{_OPTIONAL_SPACE}{_VALUE})*+{_OPTIONAL_SPACE}\)"
# Captures the table name, the optional column list and the tuples.
_INSERT = (
    rf"(?i)^INSERT{WHITESPACE_PATTERN}++INTO{WHITESPACE_PATTERN}++([^',(){WHITESPACE_PATTERN}]++)"
    rf"{_OPTIONAL_SPACE}(?:\(([^()]++)\))?+{_OPTIONAL_SPACE}VALUES{_OPTIONAL_SPACE}(?-i)({_TUPLE}(?:{_OPTIONAL_SPACE},{_OPTIONAL_SPACE}{_TUPLE})*+)\z"
)


def _has_content(text: Column) -> Column:
    return text.rlike(f"[^{WHITESPACE_PATTERN}]")


def _build_blocks(lines_df: DataFrame, chunk_lines: int, block_bytes: int) -> DataFrame:
    """Strip comments, group lines into blocks and split each block on semicolons into ``pieces``.

    The first fragment may continue an earlier statement and the last is unterminated. Blank
    fragments between those two are dropped. A block is identified by its first line number.
    """
    line = F.col("line_text")
    code = F.when(
        line.contains("--"), F.regexp_extract(line, _BEFORE_COMMENT, 0)
    ).otherwise(line)
    chunk_id = F.floor(F.col("line_no") / chunk_lines)
    # Filter nulls up front. A join would add this filter to only one side, preventing shuffle reuse.
    delimited_df = lines_df.where(
        F.col("file_name").isNotNull() & chunk_id.isNotNull()
    ).select(
        "file_name",
        "line_no",
        chunk_id.alias("stretch"),
        F.regexp_replace(code, _UP_TO_SEMICOLON, "$1\n").alias("code"),
    )
    running_bytes = F.sum(F.octet_length("code")).over(
        Window.partitionBy(_CHUNK_KEY).orderBy("line_no")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "code")))["code"]
    fragments = F.split(F.array_join(sorted_lines, " "), "\n")
    blocks_df = (
        delimited_df.repartition(*_CHUNK_KEY)
        .withColumn("part", F.floor(running_bytes / block_bytes))
        .groupBy(*_CHUNK_KEY, "part")
        .agg(F.min("line_no").alias("block"), fragments.alias("pieces"))
    )
    last_index = F.size("pieces") - 1
    filtered_fragments = F.filter(
        "pieces", lambda text, i: (i == 0) | (i == last_index) | _has_content(text)
    )
    return blocks_df.withColumn("pieces", filtered_fragments)


def _compute_block_offsets(blocks_df: DataFrame) -> DataFrame:
    """For each chunk, map its blocks to their ``continues`` flag and first statement number."""
    block_stats_df = blocks_df.select(
        *_CHUNK_KEY,
        "block",
        (F.size("pieces") - 1).alias("cuts"),
        _has_content(F.col("pieces")[0]).alias("has_head"),
        _has_content(F.element_at("pieces", -1)).alias("has_tail"),
    )
    preceding_window = (
        Window.partitionBy("file_name")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ends_mid_statement = F.when(
        (F.col("cuts") > 0) | F.col("has_tail"), F.col("has_tail")
    )
    is_continuation = F.coalesce(
        F.last(ends_mid_statement, ignorenulls=True).over(preceding_window),
        F.lit(False),
    )
    leading_empty_count = (
        (F.col("cuts") > 0) & ~F.col("continues") & ~F.col("has_head")
    ).cast("int")
    prior_statement_count = F.coalesce(
        F.sum(F.col("cuts") - leading_empty_count).over(preceding_window), F.lit(0)
    )
    block_start = F.struct(
        "continues", (prior_statement_count + 1 - leading_empty_count).alias("first_no")
    )
    return (
        block_stats_df.withColumn("continues", is_continuation)
        .withColumn("start", block_start)
        .groupBy(_CHUNK_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("block", "start"))).alias(
                "starts"
            )
        )
    )


def split_statements(
    lines_df: DataFrame, chunk_lines: int = CHUNK_LINES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Split dump files into statements: file_name, statement_no, statement_text, is_terminated.

    Lines are shuffled into blocks once, regardless of file size. Only per-block statistics are
    sorted across a whole file, and only fragments at block boundaries need reassembly.
    """
    blocks_df = _build_blocks(lines_df, chunk_lines, block_bytes)
    fragments_df = (
        blocks_df.join(
            _compute_block_offsets(blocks_df).hint("shuffle_hash"), _CHUNK_KEY
        )
        .withColumn("start", F.col("starts")[F.col("block")])
        .select("file_name", "block", "pieces", "start.*")
        .withColumn("cuts", F.size("pieces") - 1)
        .select("*", F.posexplode("pieces").alias("at", "text"))
        .withColumns(
            {
                "statement_no": F.col("first_no") + F.col("at"),
                "is_terminated": F.col("at") < F.col("cuts"),
            }
        )
    )
    is_continuation = (F.col("at") == 0) & F.col("continues")
    has_content = _has_content(F.col("text"))
    complete_df = fragments_df.where(
        F.col("is_terminated") & has_content & ~is_continuation
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("block", "text")))["text"]
    reassembled_df = (
        fragments_df.where(is_continuation | (~F.col("is_terminated") & has_content))
        .groupBy("file_name", "statement_no")
        .agg(
            F.array_join(sorted_fragments, " ").alias("text"),
            F.max("is_terminated").alias("is_terminated"),
        )
    )
    return reassembled_df.unionByName(
        complete_df.select(reassembled_df.columns)
    ).select(
        "file_name",
        "statement_no",
        strip_whitespace(F.col("text")).alias("statement_text"),
        "is_terminated",
    )


def is_plain_insert(statement: Column) -> Column:
    """Check whether a statement fully matches ``INSERT INTO ... VALUES`` with literal values."""
    return statement.rlike(_INSERT)


def insert_tuples(statements_df: DataFrame) -> DataFrame:
    """Explode terminated, plain ``INSERT INTO ... VALUES`` statements into one row per tuple.

    Returns file_name, statement_no, tuple_no, table_name, column_names (null without a column list)
    and the raw, quoted ``literals``. Table and column names are lowercased.
    """
    # Statements contain no line feeds, so one regex pass can use them to delimit all three groups.
    parts = F.split(F.regexp_replace("statement_text", _INSERT, "$1\n$2\n$3"), "\n")
    inserts_df = evaluate_once(statements_df.where("is_terminated"), "parts", parts)
    column_list = strip_whitespace(F.lower(empty_as_null(F.get("parts", 1))))
    parsed_df = inserts_df.where(F.size("parts") == 3).withColumns(
        {
            "table_name": F.lower(F.get("parts", 0)),
            "column_names": F.split(
                F.regexp_replace(
                    column_list, f"{_OPTIONAL_SPACE},{_OPTIONAL_SPACE}", ","
                ),
                ",",
            ),
            "tuples": F.get("parts", 2),
        }
    )
    tuple_matches = F.regexp_extract_all(
        "tuples", F.lit(r"\((?:[^')]++|'[^']*+')++\)"), 0
    )
    tuples_df = parsed_df.select("*", F.posexplode(tuple_matches).alias("at", "tuple"))
    literals = F.regexp_extract_all("tuple", F.lit(_VALUE), 0)
    return evaluate_once(tuples_df, "literals", literals).select(
        "file_name",
        "statement_no",
        (F.col("at") + 1).alias("tuple_no"),
        "table_name",
        "column_names",
        "literals",
    )


def parse_literal(literal: Column) -> Column:
    """Parse a SQL literal as a string. Unquoted NULL and empty strings become null."""
    unquoted = literal.substr(F.lit(2), F.length(literal) - 2)
    return (
        F.when(literal == "''", None)
        .when(literal.startswith("'"), F.replace(unquoted, F.lit("''"), F.lit("'")))
        .when(~literal.ilike("null"), literal)
    )


def named_values(columns: Sequence[str]) -> dict[str, Column]:
    """Map columns to tuple values by name if the statement has a column list, else by position."""
    values = {}
    for position, name in enumerate(columns, start=1):
        value_position = F.coalesce(
            F.array_position("column_names", name).cast("int"), F.lit(position)
        )
        values[name] = parse_literal(F.get("literals", value_position - 1))
    return values


def matches_columns(columns: Sequence[str]) -> Column:
    """Check that a tuple has one value per expected column and no unknown or duplicate names."""
    names = F.col("column_names")
    value_count = F.size("literals")
    known_count = F.size(F.array_intersect(names, F.lit(list(columns))))
    return F.when(names.isNull(), value_count == len(columns)).otherwise(
        (F.size(names) == value_count) & (known_count == value_count)
    )


def recover_records(
    lines_df: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Extract a table's records, including those the line-by-line parser skips or misparses."""
    tuples_df = insert_tuples(split_statements(lines_df))
    return tuples_df.where(
        (F.col("table_name") == table_name) & matches_columns(columns)
    ).select(
        "file_name",
        "statement_no",
        "tuple_no",
        *[value.alias(name) for name, value in named_values(columns).items()],
    )
