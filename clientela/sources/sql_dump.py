"""Parse a SQL dump line by line without executing it.

A line is a record if it is a single-line ``INSERT INTO ... VALUES (...);`` with the expected number
of comma-separated fields. Parsing is deliberately naive: commas split fields even inside quotes,
doubled quotes are not unescaped and an unquoted NULL is a string. See ``sql_statements`` for
SQL-aware parsing.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.functions.text import UNICODE_WHITESPACE
from clientela.operators.projection import evaluate_once, extract_named_fields
from clientela.sources.text_files import LineFormat, validate_utf8

# Whitespace in a dump: Unicode whitespace plus the separators U+001C to U+001F.
_SPACE = UNICODE_WHITESPACE + "\x1c\x1d\x1e\x1f"
# The prefix of a record line and the delimiters around its values.
_INSERT = "INSERT INTO"
_VALUES_PREFIX = "VALUES ("
_VALUES_SUFFIX = ");"


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only whitespace."""
    return F.ltrim(line, F.lit(_SPACE)) == ""


def is_insert(line: Column) -> Column:
    """Check whether the line starts with uppercase 'INSERT INTO', ignoring leading whitespace."""
    return line.startswith(_INSERT) | F.ltrim(line, F.lit(_SPACE)).startswith(_INSERT)


def values_payload(line: Column) -> Column:
    """Extract the text between the first 'VALUES (' and the last ');' after it; null if absent."""
    prefix_pos = F.instr(line, _VALUES_PREFIX)
    start_pos = prefix_pos + len(_VALUES_PREFIX)
    suffix_pos = (
        F.length(line) - F.length(F.substring_index(line, _VALUES_SUFFIX, -1)) - 1
    )
    is_closed = line.endswith(_VALUES_SUFFIX) | (suffix_pos >= start_pos)
    return F.when(
        (prefix_pos > 0) & is_closed, line.substr(start_pos, suffix_pos - start_pos)
    )


def has_values(line: Column) -> Column:
    """Check whether the line contains 'VALUES (' and a subsequent ');'."""
    return values_payload(line).isNotNull()


def split_fields(payload: Column) -> Column:
    """Split at every comma, keeping empty fields."""
    return F.split(payload, ",")


def has_arity(fields: Column, expected_count: int) -> Column:
    """Check whether there are exactly ``expected_count`` fields."""
    return F.array_size(fields).eqNullSafe(expected_count)


def unquote(field: Column) -> Column:
    """Strip surrounding whitespace, then all surrounding single quotes.

    Nearly every field is one space followed by a quoted value. A substring fast path handles those
    in half the time of trimming by a character set.
    """
    use_fast_path = field.startswith(" '") & field.endswith("'") & ~field.contains("''")
    stripped = F.btrim(F.btrim(field, F.lit(_SPACE)), F.lit("'"))
    return F.when(use_fast_path, field.substr(F.lit(3), F.length(field) - 3)).otherwise(
        stripped
    )


def with_fields(lines_df: DataFrame) -> DataFrame:
    """Filter to INSERT lines and add their raw, quoted values as the array column ``fields``."""
    line = F.col("line_text")
    return evaluate_once(
        lines_df.where(is_insert(line)), "fields", split_fields(values_payload(line))
    )


@dataclass(frozen=True)
class SqlDump(LineFormat):
    """A SQL dump format that maps values to string columns by position, without a shuffle."""

    def parse(self, lines_df: DataFrame, further_columns: bool = False) -> DataFrame:
        fields = F.col("fields")
        records_df = with_fields(lines_df).where(has_arity(fields, len(self.columns)))
        values = extract_named_fields(fields, self.columns, unquote)
        return records_df.withColumns(values).drop("line_text", "fields")

    def checked(self, raw_df: DataFrame) -> DataFrame:
        return validate_utf8(raw_df)
