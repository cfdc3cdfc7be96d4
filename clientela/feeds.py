"""Definitions of the three customer feeds and their mappings to Silver columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from clientela.functions.parsing import as_date, as_key
from clientela.functions.text import lower_cased, title_cased, trimmed, unchanged
from clientela.operators.projection import (
    Rule,
    apply_rules,
    evaluate_once,
    fill_defaults,
)
from clientela.sources.delimited import DelimitedText, HeadedCsv
from clientela.sources.sql_dump import SqlDump
from clientela.sources.text_files import LineFormat

CUSTOMER_KEY = "id_cliente"
NO_DATA = "sin_dato"
# The point-of-sale placeholder for a missing birth date, and the upper bound on plausible ages.
DEFAULT_BIRTH_DATE = date(1900, 1, 1)
MAX_AGE_YEARS = 120
# Glob for the optional compression suffix after a raw file's extension.
_COMPRESSION_SUFFIX_GLOB = "{,.gz,.bz2}"


@dataclass(frozen=True)
class Feed:
    """A raw source feed, named after its Bronze table."""

    name: str
    lines_table: str
    file_pattern: str
    code_column: str
    format: LineFormat

    def files(self, raw_dir: str) -> str:
        """Return the glob matching this feed's files or directories under ``raw_dir``."""
        return f"{raw_dir.rstrip('/')}/{self.file_pattern}{_COMPRESSION_SUFFIX_GLOB}"

    @property
    def schema(self) -> StructType:
        """The declared schema of this feed's records."""
        return StructType(
            [StructField(n, self.format.type_of(n)) for n in self.format.columns]
        )

    def key(self, df: DataFrame) -> Column:
        """Parse the customer code as a 32-bit integer named ``id_cliente``; null if invalid."""
        code = F.col(self.code_column)
        if isinstance(df.select(code).schema[0].dataType, IntegralType):
            return code.try_cast("int").alias(CUSTOMER_KEY)
        return as_key(code).alias(CUSTOMER_KEY)

    def keyed(self, df: DataFrame) -> DataFrame:
        """Add the customer key column, leaving the other columns unchanged."""
        return df.withColumn(CUSTOMER_KEY, self.key(df))

    def keys(self, df: DataFrame) -> DataFrame:
        """Select the non-null customer keys, including duplicates."""
        return df.select(self.key(df)).where(F.col(CUSTOMER_KEY).isNotNull())

    @property
    def silver_columns(self) -> list[str]:
        """The Silver columns sourced from this feed."""
        return [name for name, column in SILVER_COLUMNS.items() if column.feed == self]

    @property
    def categories(self) -> list[str]:
        """The categorical Silver columns sourced from this feed."""
        return [name for name in self.silver_columns if name in CATEGORICAL_COLUMNS]

    def cleaned(
        self,
        df: DataFrame,
        columns: Sequence[str] | None = None,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Return the key, this feed's cleaned Silver columns and ``keep``, without filling nulls."""
        names = self.silver_columns if columns is None else columns
        selected_df = evaluate_once(df, CUSTOMER_KEY, self.key(df)).select(
            CUSTOMER_KEY, *names, *keep
        )
        return apply_rules(
            selected_df, {name: SILVER_COLUMNS[name].clean for name in names}
        )


@dataclass(frozen=True)
class SilverColumn:
    """A Silver column's source feed, cleaning rule and default value for nulls."""

    feed: Feed
    clean: Rule
    default: str | None = None


# One DataFrame per feed: its raw lines, parsed records or Bronze table.
FeedDataFrames = Mapping[Feed, DataFrame]

# File names and columns as the shop's systems export them.
CUSTOMERS = Feed(
    name="clientes_sql",
    lines_table="dump_lines",
    file_pattern="clientes*.sql",
    code_column="codigo",
    format=SqlDump(
        (
            "codigo",
            "nombre",
            "apellido",
            "comuna",
            "rut",
            "fecha_nacimiento",
            "religion",
        )
    ),
)
PROFILES = Feed(
    name="clientes_info",
    lines_table="info_lines",
    file_pattern="clientes_info*.csv",
    code_column="codigo_cliente",
    format=HeadedCsv(
        (
            "codigo_cliente",
            "tipo_cliente",
            "promedio_compras",
            "tipo_alimentacion",
            "tiempo_permanencia_min",
        )
    ),
)
SIGNUPS = Feed(
    name="clientes_extra",
    lines_table="extra_lines",
    file_pattern="clientes_extra*.txt",
    code_column="codigo_cliente",
    format=DelimitedText(
        ("codigo_cliente", "canal_registro", "codigo_interno", "fecha_registro"),
        integer_columns=("codigo_cliente",),
    ),
)
FEEDS = (CUSTOMERS, PROFILES, SIGNUPS)

# Non-key Silver columns, in table order. Both measures remain strings, so their default is '0'.
SILVER_COLUMNS = {
    "nombre": SilverColumn(CUSTOMERS, title_cased),
    "apellido": SilverColumn(CUSTOMERS, title_cased),
    "rut": SilverColumn(CUSTOMERS, trimmed),
    "comuna": SilverColumn(CUSTOMERS, title_cased),
    "fecha_nacimiento": SilverColumn(CUSTOMERS, as_date),
    "religion": SilverColumn(CUSTOMERS, lower_cased, NO_DATA),
    "tipo_cliente": SilverColumn(PROFILES, unchanged),
    "promedio_compras": SilverColumn(PROFILES, unchanged, "0"),
    "tipo_alimentacion": SilverColumn(PROFILES, lower_cased, NO_DATA),
    "tiempo_permanencia_min": SilverColumn(PROFILES, unchanged, "0"),
    "canal_registro": SilverColumn(SIGNUPS, lower_cased, NO_DATA),
    "fecha_registro": SilverColumn(SIGNUPS, as_date),
}
SILVER_DEFAULTS = {
    name: column.default for name, column in SILVER_COLUMNS.items() if column.default
}
# Columns with categorical values.
CATEGORICAL_COLUMNS = (
    "comuna",
    "religion",
    "tipo_cliente",
    "tipo_alimentacion",
    "canal_registro",
)
# Numeric measures stored as strings.
MEASURE_COLUMNS = ("promedio_compras", "tiempo_permanencia_min")
# Line table columns that sort records in arrival order, oldest first.
ARRIVAL_ORDER_COLUMNS = ("received_at", "line_id")


def filled(df: DataFrame) -> DataFrame:
    """Fill nulls with the Silver defaults, skipping columns absent from ``df``."""
    return fill_defaults(df, SILVER_DEFAULTS)


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null customer key."""
    return df.where(F.col(CUSTOMER_KEY).isNotNull())
