"""Row-wise helpers to rename, transform, fill and preview columns without a shuffle."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.functions.text import empty_as_null, unchanged

Rule = Callable[[Column], Column]


def evaluate_once(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column and prevent downstream filters from recomputing it.

    Predicate pushdown inlines a projected expression into each filter, but does not inline a
    generator's output. A single-element ``explode`` also starts a new method in the generated code,
    which keeps long transformation chains small enough for the JVM to compile.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))


def extract_named_fields(
    fields: Column, names: Sequence[str], rule: Rule = unchanged
) -> dict[str, Column]:
    """Map names to array elements by position. Those missing, or empty after ``rule``, are null."""
    return {
        name: empty_as_null(rule(F.get(fields, index)))
        for index, name in enumerate(names)
    }


def project(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select, order and rename columns, given as ``{output name: input name}``."""
    return df.select(
        [F.col(source).alias(name) for name, source in column_mapping.items()]
    )


def apply_rules(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Apply each rule to its column, preserving column names and order."""
    return df.withColumns({name: rule(F.col(name)) for name, rule in rules.items()})


def fill_defaults(df: DataFrame, defaults: Mapping[str, str | int]) -> DataFrame:
    """Fill nulls with defaults, ignoring missing columns and preserving column types."""
    applicable = {name: value for name, value in defaults.items() if name in df.columns}
    return df.fillna(applicable) if applicable else df


def preview(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Print up to ``num_rows`` rows and the schema, and return those rows."""
    preview_df = df.sparkSession.createDataFrame(
        df.limit(num_rows).toArrow(), df.schema
    )
    preview_df.show(num_rows)
    preview_df.printSchema()
    return preview_df
