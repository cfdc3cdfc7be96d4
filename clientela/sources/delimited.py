"""Parsers for delimited feeds with per-file headers or a declared schema.

Spark's CSV reader applies one header to all files, so reordered columns would be loaded under the
wrong names, and it does not expose a line's field count. Lines are therefore split by a single
expression shared by file reads, line tables, streams and audits.
"""

import math
import re
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType

from clientela.functions.parsing import as_integer
from clientela.functions.text import ASCII_WHITESPACE, empty_as_null
from clientela.operators.frames import union_by_name
from clientela.operators.projection import evaluate_once, extract_named_fields
from clientela.sources.scratch import materialize
from clientela.sources.text_files import LineFormat

# Column that stores unmapped values as a JSON object.
OTHER_VALUES = "other_values"

# These names, and names with a leading underscore, are reserved for columns added by jobs. A
# conflicting header column is renamed to ``<name>_in_file``.
_RESERVED = (
    "batch_id fields file_name header header_no id_cliente key_range line_id line_no line_text "
    "other_names other_values places received_at run_no width"
).split()
_QUOTED = r'"(?:[^"\\]++|\\"?+)*+"'


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only ASCII whitespace."""
    return F.ltrim(line, F.lit(ASCII_WHITESPACE)) == ""


def split_line(line: Column, separator: str = ",", padded: bool = False) -> Column:
    """Split a line on unquoted separators, preserving the quotes around fields.

    If ``padded``, leading whitespace is stripped from fields, though plain spaces may still need
    ``ltrim``. Only lines with a quote or with padding other than spaces use the slower regex.
    """
    escaped_sep = re.escape(separator)
    padding = ASCII_WHITESPACE.replace(separator, "") if padded else ""
    prefix_pattern = f"{escaped_sep}[{padding}]*+" if padded else escaped_sep
    field = rf"{prefix_pattern}({_QUOTED}(?={escaped_sep}|\z)|[^{escaped_sep}]*+)"
    regex_fields = F.regexp_extract_all(F.concat(F.lit(separator), line), F.lit(field))
    needs_regex = reduce(or_, map(line.contains, '"' + padding.replace(" ", "")))
    return F.when(needs_regex, regex_fields).otherwise(F.split(line, escaped_sep))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing double quotes and unescape backslash-escaped quotes within them."""
    content = field.substr(F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.like('"%"')
    return F.when(is_quoted, F.replace(content, F.lit('\\"'), F.lit('"'))).otherwise(
        field
    )


def _drop_blank_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.where(~is_blank(F.col("line_text")))


@dataclass(frozen=True)
class DelimitedText(LineFormat):
    """Headerless delimited format. Fields are left-trimmed and mapped to columns by position."""

    integer_columns: tuple[str, ...] = ()
    separator: str = ","

    def split(self, lines_df: DataFrame) -> DataFrame:
        """Return the data lines with their ``fields``, expected ``width`` and parsed values."""
        fields = split_line(F.col("line_text"), self.separator, padded=True)
        values = extract_named_fields(
            F.col("fields"), self.columns, lambda field: unquote(F.ltrim(field))
        )
        integer_values = {
            name: as_integer(values[name]) for name in self.integer_columns
        }
        return evaluate_once(_drop_blank_lines(lines_df), "fields", fields).withColumns(
            {"width": F.lit(len(self.columns)), **values, **integer_values}
        )

    def parse(self, lines_df: DataFrame, further_columns: bool = False) -> DataFrame:
        return self.split(lines_df).drop("line_text", "fields", "width")

    def type_of(self, column: str) -> DataType:
        return (
            IntegerType() if column in self.integer_columns else super().type_of(column)
        )


def _disambiguate_column_names(names: Column) -> Column:
    """Suffix empty or duplicate names with their index, and reserved names with ``_in_file``."""

    def disambiguate(name: Column, index: Column) -> Column:
        is_empty_or_duplicate = (name == "") | (F.array_position(names, name) <= index)
        return (
            F.when(
                is_empty_or_duplicate, F.concat(name, F.lit("_c"), index.cast("string"))
            )
            .when(
                name.isin(*_RESERVED) | name.startswith("_"),
                F.concat(name, F.lit("_in_file")),
            )
            .otherwise(name)
        )

    return F.transform(names, disambiguate)


def _find_repeated_headers(lines_df: DataFrame) -> DataFrame:
    """Return the lines that duplicate their file's header, excluding the header itself."""
    split_counts_df = (
        lines_df.where(F.col("line_text") == F.col("header"))
        .groupBy("file_name", "split_start", "header", "places", "other_names")
        .count()
    )
    is_first_split = (
        F.row_number().over(Window.partitionBy("file_name").orderBy("split_start")) == 1
    )
    repeat_counts_df = split_counts_df.withColumn(
        "copies", (F.col("count") - is_first_split.cast("int")).cast("int")
    )
    repeated_header = F.explode(F.array_repeat("header", F.col("copies")))
    return repeat_counts_df.select(
        repeated_header.alias("line_text"), "places", "other_names"
    )


def _with_layouts(
    lines_df: DataFrame, layouts_df: DataFrame, num_groups: int
) -> DataFrame:
    """Broadcast-join each file's layout to its lines to avoid shuffling the lines.

    If the layouts are too large for one broadcast, files are range-partitioned by name into
    ``num_groups`` groups. Each scan prunes files outside its range, so each is still read once.
    """
    if num_groups <= 1:
        return lines_df.join(F.broadcast(layouts_df), "file_name")
    file_name, joined_dfs = F.col("file_name"), []
    partitioned_df = layouts_df.select(file_name).repartitionByRange(
        num_groups, file_name
    )
    lower_bounds = (
        partitioned_df.groupBy(F.spark_partition_id())
        .agg(F.min(file_name).alias("name"))
        .collect()
    )
    for low, high in pairwise([*sorted(row.name for row in lower_bounds), None]):
        in_range = (
            file_name >= low
            if high is None
            else (file_name >= low) & (file_name < high)
        )
        joined_dfs.append(
            lines_df.where(in_range).join(
                F.broadcast(layouts_df.where(in_range)), "file_name"
            )
        )
    return union_by_name(joined_dfs)


@dataclass(frozen=True)
class HeadedCsv(LineFormat):
    """CSV format where each file's first non-blank line is its header. Values remain strings.

    To keep malformed data out of the schema, a header with no declared column adds no columns, and
    only the ``max_further`` undeclared names found in the most files become columns. Remaining
    values are stored in ``other_values``, keyed by name, or by position if unnamed.
    Each header broadcast is limited to approximately ``lookup_bytes``.
    """

    separator: str = ","
    max_further: int = 256
    lookup_bytes: int = 32 << 20

    def header_names(self, header: Column) -> Column:
        """Parse the column names in a header line without normalizing them."""
        return F.transform(split_line(header, self.separator), unquote)

    def split(self, lines_df: DataFrame, further_columns: bool = False) -> DataFrame:
        """Return the data lines with their ``fields``, expected ``width`` and parsed values."""
        joined_df, columns = self._laid_out(lines_df, F.col("line_no"), further_columns)
        records_df = self._with_values(
            joined_df.where(F.col("line_no") != F.col("header_no")), columns
        )
        return records_df.drop("header", "header_no", "places", "other_names")

    def parse(self, lines_df: DataFrame, further_columns: bool = False) -> DataFrame:
        return self.split(lines_df, further_columns).drop(
            "line_text", "fields", "width"
        )

    def parse_files(self, scanned_df: DataFrame) -> DataFrame:
        """Parse CSV files into records, with the declared columns followed by any extra columns.

        Line positions can differ between text scans, so headers are filtered out by content.
        Repeated header lines are treated as records, so they are counted and added back.
        """
        joined_df, columns = self._laid_out(
            scanned_df, F.struct("split_start", "scan_order"), True
        )
        repeated_headers_df = _find_repeated_headers(joined_df)
        data_df = joined_df.where(F.col("line_text") != F.col("header")).select(
            repeated_headers_df.columns
        )
        return self._with_values(data_df.union(repeated_headers_df), columns).drop(
            "fields", *repeated_headers_df.columns
        )

    def _laid_out(
        self, lines_df: DataFrame, position: Column, further_columns: bool
    ) -> tuple[DataFrame, tuple[str, ...]]:
        """Return non-blank lines with their file's header and layout, and the output columns."""
        non_blank_df = _drop_blank_lines(lines_df)
        headers_df = self._headers(non_blank_df, position)
        extra_columns, layout_bytes = self._measure(headers_df)
        columns = self.columns + extra_columns if further_columns else self.columns
        output_names = F.lit(list(columns))
        field_indices = F.transform(
            output_names, lambda name: (F.array_position("names", name) - 1).cast("int")
        )
        unmapped_names = F.transform(
            "names", lambda name: F.when(~F.array_contains(output_names, name), name)
        )
        layouts_df = headers_df.withColumns(
            {"places": field_indices, "other_names": unmapped_names}
        ).drop("names")
        return (
            _with_layouts(
                non_blank_df, layouts_df, math.ceil(layout_bytes / self.lookup_bytes)
            ),
            columns,
        )

    def _headers(self, non_blank_df: DataFrame, position: Column) -> DataFrame:
        """Return each file's first line and its ``names`` (null if none is a declared column)."""
        first_line = F.min(
            F.struct(position.alias("header_no"), F.col("line_text").alias("header"))
        )
        names = _disambiguate_column_names(self.header_names(F.lower("header")))
        is_header = F.arrays_overlap("names", F.lit(list(self.columns)))
        return materialize(
            non_blank_df.groupBy("file_name")
            .agg(first_line.alias("first"))
            .select("file_name", "first.*")
            .withColumn("names", names)
            .withColumns(
                {"width": F.size("names"), "names": F.when(is_header, F.col("names"))}
            )
        )

    def _measure(self, headers_df: DataFrame) -> tuple[tuple[str, ...], int]:
        """Return the extra column names and an upper bound on the total layout size in bytes."""
        undeclared = F.array_except("names", F.lit(list(self.columns)))
        # Append a null sentinel name for every file. Its group sorts first and holds the totals.
        candidate_names = F.array_append(
            F.coalesce(undeclared, F.lit([OTHER_VALUES])), F.lit(None)
        )
        layout_bytes = (
            F.octet_length("file_name")
            + 2 * F.octet_length("header")
            + 32 * F.col("width")
        )
        name_stats = (
            headers_df.select(
                F.explode(candidate_names).alias("name"), layout_bytes.alias("size")
            )
            .groupBy("name")
            .agg(F.count("*").alias("files"), F.sum("size").alias("size"))
            .orderBy(F.desc("files"), "name")
            .take(self.max_further + 2)
        )
        top_names = [row.name for row in name_stats[1:] if row.name != OTHER_VALUES][
            : self.max_further
        ]
        extra_columns = (
            *sorted(top_names),
            *[OTHER_VALUES] * (len(top_names) < len(name_stats[1:])),
        )
        file_overhead_bytes = 64 + 4 * len(self.columns + extra_columns)
        return extra_columns, sum(
            row.size + row.files * file_overhead_bytes for row in name_stats[:1]
        )

    def _with_values(
        self, records_df: DataFrame, columns: tuple[str, ...]
    ) -> DataFrame:
        def parse_value(field: Column) -> Column:
            return empty_as_null(unquote(field))

        def build_unmapped_entry(field: Column, index: Column) -> Column:
            positional_name = F.when(
                F.isnull("other_names"), F.concat(F.lit("_c"), index.cast("string"))
            )
            name = F.coalesce(F.get("other_names", index), positional_name)
            return F.when(
                name.isNotNull() & parse_value(field).isNotNull(),
                F.struct(name, parse_value(field)),
            )

        field_indices = F.col("places")
        values = {
            name: parse_value(F.get("fields", field_indices[i]))
            for i, name in enumerate(columns)
        }
        if OTHER_VALUES in columns:
            unmapped_values = F.map_from_entries(
                F.array_compact(F.transform("fields", build_unmapped_entry))
            )
            has_unmapped = F.isnull("other_names") | F.isnotnull(
                F.array_max("other_names")
            )
            values[OTHER_VALUES] = F.when(
                has_unmapped, F.nullif(F.to_json(unmapped_values), F.lit("{}"))
            )
        fields = split_line(F.col("line_text"), self.separator)
        return evaluate_once(records_df, "fields", fields).withColumns(values)
