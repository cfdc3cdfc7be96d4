"""Restore each table in a SQL dump as a typed Bronze table, without executing the dump."""

import re
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.operators.frames import create_local_df, union_by_name
from clientela.operators.joins import drop_keys
from clientela.operators.ordered import last_per_group
from clientela.operators.parallel import run_in_parallel
from clientela.sources.lake import Lake
from clientela.sources.scratch import materialize, new_scratch_path, scratch_scope
from clientela.sources.sql_statements import (
    matches_columns,
    insert_tuples,
    is_plain_insert,
    named_values,
    split_statements,
)

UNPARSED_INSERTS_TABLE = "unread_inserts"
LINEAGE_COLUMNS = ("file_name", "statement_no", "tuple_no")
_RESTORED_SCHEMA = (
    "table_name string, has_ddl boolean, columns string, "
    "row_count bigint, misfit_rows bigint, rows_with_uncast_values bigint"
)

# Spark types, matched on the first word of a SQL type. Other types fall back to string.
_SQL_TYPES = {
    "int": ("tinyint", "smallint", "mediumint", "int", "integer", "serial"),
    "bigint": ("bigint", "bigserial"),
    "double": ("real", "float", "double"),
    "boolean": ("bool", "boolean"),
    "date": ("date",),
    "timestamp_ntz": ("datetime", "timestamp"),
}
# A KEY constraint has column names in parentheses, which distinguishes it from a column named
# 'key', whose type has sizes or string literals there.
_CONSTRAINT = (
    r"(?isU)^\s*(?:CONSTRAINT\s+(?:\"[^\"]*\"|`[^`]*`|\S+)\s+)?"
    r"(?:(?:PRIMARY|FOREIGN)\s+KEY\b|CHECK\s*\(|(?:UNIQUE|FULLTEXT|SPATIAL)\s+(?:KEY|INDEX)\b"
    r"|(?:KEY|INDEX|UNIQUE|FULLTEXT)\b\s*(?:`[^`]*`|[^\s(]*)(?:\s+USING\s+\w+)?"
    r"\s*\(\s*+(?![\d']|MAX\s*\)))"
)
# Modifiers that only affect how a database executes an INSERT.
_MODIFIERS = (
    r"(?:\s+(?:IGNORE|LOW_PRIORITY|HIGH_PRIORITY|DELAYED|OR\s+(?:IGNORE|REPLACE)))*"
)
# Matches the start of each INSERT and captures its table name, if present.
_INSERT_START = rf"(?iU)(?:\bINSERT{_MODIFIERS}\s+INTO\s+([^\s',()]+)|^INSERT\b)"
# Number of schemas fetched per batch. Batches repeat until every table is written.
_TABLE_BATCH_SIZE = 1_000
_CREATE_TABLE = (
    r"(?isU)^CREATE\s+TABLE\s+(?:IF\s+NOT\s+EXISTS\s+)?([^\s(]+)\s*\((.+)\)[^)]*\z"
)
_DEFINITION = r"(?:[^,(']++|'[^']*+'|\((?:[^()]++|\([^()]*+\))*+\))++"


class TableSchema(NamedTuple):
    """A table's columns with their Spark types, and whether the dump declares them."""

    table_name: str
    has_ddl: bool
    types: dict[str, str]


def _sanitize_name(name: Column) -> Column:
    """Sanitize an identifier for use as a column or directory name, preventing path traversal."""
    normalized = F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]+", "_")
    return F.coalesce(
        F.nullif(F.btrim(normalized, F.lit("_")), F.lit("")), F.lit("unnamed")
    )


def _to_spark_type(sql_type: str) -> str:
    sql_type = sql_type.lower()
    if decimal_match := re.match(
        r"(?:decimal|numeric)\s*\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\)", sql_type
    ):
        precision = int(decimal_match[1])
        scale = int(decimal_match[2] or 0)
        return (
            f"decimal({precision},{scale})"
            if max(scale, 1) <= precision <= 38
            else "string"
        )
    base_type = re.match(r"[a-z]*", sql_type)[0]
    return next(
        (name for name, aliases in _SQL_TYPES.items() if base_type in aliases), "string"
    )


def _parse_declared_columns(statements: DataFrame) -> DataFrame:
    """Parse ``columns`` from each table's last CREATE TABLE, by file name and statement number."""

    def parse_column(definition: Column) -> Column:
        name = F.regexp_extract(definition, r'(?U)"[^"]*"|`[^`]*`|\S+', 0)
        sql_type = F.regexp_extract(
            definition, r'(?U)(?:"[^"]*"|`[^`]*`|\S+)\s*(.*)', 1
        )
        return F.struct(_sanitize_name(name).alias("name"), sql_type.alias("type"))

    text = F.col("statement_text")
    definitions = F.regexp_extract_all(
        F.regexp_extract(text, _CREATE_TABLE, 2), F.lit(_DEFINITION), 0
    )
    columns = F.transform(
        F.filter(definitions, lambda definition: ~definition.rlike(_CONSTRAINT)),
        parse_column,
    )
    create_statements = statements.where(
        F.col("is_terminated") & text.rlike(_CREATE_TABLE)
    ).select(
        _sanitize_name(F.regexp_extract(text, _CREATE_TABLE, 1)).alias("table_name"),
        columns.alias("columns"),
        "file_name",
        "statement_no",
    )
    latest = last_per_group(
        create_statements, ["table_name"], ["file_name", "statement_no"]
    )
    return latest.where(F.size("columns") > 0).select("table_name", "columns")


def _infer_columns(tuples: DataFrame) -> DataFrame:
    """Infer each table's column ``names`` and most common tuple width from its INSERTs."""
    ordered_names = F.sort_array(F.collect_list(F.struct("place", "name")))["name"]
    names_by_table = (
        tuples.select("table_name", F.posexplode("column_names").alias("place", "name"))
        .groupBy("table_name", "name")
        .agg(F.avg("place").alias("place"))
        .groupBy("table_name")
        .agg(ordered_names.alias("names"))
    )
    modal_width = F.mode(F.size("literals"), deterministic=True).alias("width")
    return (
        tuples.groupBy("table_name")
        .agg(modal_width)
        .join(names_by_table, "table_name", "left")
    )


def _resolve_schemas(statements: DataFrame, tuples: DataFrame) -> Iterator[TableSchema]:
    """Yield each table's schema from its DDL, falling back to inferred string columns.

    DDL parsing and column inference run in Spark.
    """
    declared = materialize(_parse_declared_columns(statements))
    inferred = _infer_columns(drop_keys(tuples, declared, "table_name"))
    for table in materialize(union_by_name([declared, inferred])).toLocalIterator():
        if table.columns:
            types = {name: _to_spark_type(sql_type) for name, sql_type in table.columns}
        else:
            names = table.names or [
                f"column_{index + 1}" for index in range(table.width)
            ]
            types = dict.fromkeys(names, "string")
        yield TableSchema(table.table_name, bool(table.columns), types)


def _strip_insert_modifiers() -> Column:
    return F.regexp_replace("statement_text", rf"(?iU)^INSERT{_MODIFIERS}", "INSERT")


def _find_unparsed_inserts(statements: DataFrame) -> DataFrame:
    """Return statements with an INSERT but no parseable tuple, and each INSERT's target table."""
    table_names = F.regexp_extract_all("statement_text", F.lit(_INSERT_START), 1)
    return (
        statements.where(
            ~(F.col("is_terminated") & is_plain_insert(_strip_insert_modifiers()))
        )
        .withColumn("table_names", F.transform(table_names, _sanitize_name))
        .where(F.size("table_names") > 0)
    )


def _cast_rows(tuples: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast values to their column types, keeping the text of failed casts in the ``_uncast`` map."""
    values = named_values(list(types))
    cast_values = {name: value.try_cast(types[name]) for name, value in values.items()}
    cast_failures = F.map_from_arrays(
        F.lit(list(types)),
        F.array([F.when(cast_values[name].isNull(), values[name]) for name in types]),
    )
    return tuples.select(
        *[value.alias(name) for name, value in cast_values.items()],
        F.map_filter(cast_failures, lambda _, text: text.isNotNull()).alias("_uncast"),
        F.struct(*LINEAGE_COLUMNS).alias("_origin"),
    )


def restore_tables(lake: Lake, lines: DataFrame) -> DataFrame:
    """Write each table of a dump to ``bronze/<domain>/dump_<table>``; return a summary per table.

    Every INSERT is accounted for. Tuples that don't match their table's columns go to a quarantine
    table of the same name. Statements that are truncated, lack a semicolon or use computed values
    go to the quarantine table ``unread_inserts``. The summary counts both. The dump is parsed
    once and partitioned by table, so each write reads only its own tuples.
    """

    def restore_table(schema: TableSchema) -> tuple:
        table_tuples = tuples.where(F.col("table_name") == schema.table_name)
        matches_schema = matches_columns(list(schema.types))
        name = f"dump_{schema.table_name}"
        restored = lake.table("bronze", name).publish(
            _cast_rows(table_tuples.where(matches_schema), schema.types)
        )
        quarantined = lake.table("quarantine", name).publish(
            table_tuples.where(~matches_schema)
        )
        row_count, uncast_count = restored.agg(
            F.count("*"), F.count_if(F.size("_uncast") > 0)
        ).first()
        columns = ", ".join(
            f"{column} {data_type}" for column, data_type in schema.types.items()
        )
        return (
            schema.table_name,
            schema.has_ddl,
            columns,
            row_count,
            quarantined.count(),
            uncast_count,
        )

    with scratch_scope():
        statements = materialize(split_statements(lines))
        unparsed = lake.table("quarantine", UNPARSED_INSERTS_TABLE).publish(
            _find_unparsed_inserts(statements)
        )
        normalized = statements.withColumn("statement_text", _strip_insert_modifiers())
        parsed = insert_tuples(normalized).withColumns(
            {
                "table_name": _sanitize_name(F.col("table_name")),
                "column_names": F.transform("column_names", _sanitize_name),
            }
        )
        staging_path = new_scratch_path(lake.spark)
        parsed.write.partitionBy("table_name").parquet(staging_path)
        tuples = lake.spark.read.schema(parsed.schema).parquet(staging_path)
        schemas, summary_rows = _resolve_schemas(statements, tuples), []
        while batch := list(islice(schemas, _TABLE_BATCH_SIZE)):
            summary_rows += run_in_parallel(lake.spark, restore_table, batch)
    unparsed_counts = (
        unparsed.select(F.explode("table_names").alias("table_name"))
        .groupBy("table_name")
        .agg(F.count("*").alias("unread_inserts"))
    )
    summary = create_local_df(lake.spark, summary_rows, _RESTORED_SCHEMA)
    return summary.join(unparsed_counts, "table_name", "full").fillna(0).fillna(False)
