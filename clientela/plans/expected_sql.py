"""DuckDB SQL for the expected results of the table-building jobs and their individual steps."""

from clientela.functions.expected_sql import amount, day, key, lowered, titled
from clientela.sources.expected_sql import (
    CUSTOMER_COLUMNS,
    DUMP_RECORDS,
    EXTRA_RECORDS,
    HAS_VALUES,
    INFO_RECORDS,
    IS_INSERT,
    PAYLOAD,
    UNQUOTED_FIELD,
)

DETAILS = "nombre, apellido, rut, comuna, fecha_nacimiento, religion"
CLEAN_DETAILS = f"""
{key("codigo")} AS id_cliente, {titled("nombre")} AS nombre, {titled("apellido")} AS apellido,
trim(rut, ' ') AS rut, {titled("comuna")} AS comuna, {day("fecha_nacimiento")} AS fecha_nacimiento
"""
FILLED_DETAILS = (
    f"{CLEAN_DETAILS}, coalesce({lowered('religion')}, 'sin_dato') AS religion"
)
FILLED_SIGNUP = f"""
coalesce({lowered("canal_registro")}, 'sin_dato') AS canal_registro,
{day("fecha_registro")} AS fecha_registro
"""


def join_feeds_sql(
    customers: str = "clientes_sql",
    profiles: str = "clientes_info",
    signups: str = "clientes_extra",
) -> str:
    return f"""
    (SELECT *, {key("codigo")} AS s_key FROM {customers}) s
    LEFT JOIN (SELECT *, {key("codigo_cliente")} AS i_key FROM {profiles}) i ON s_key = i_key
    LEFT JOIN (SELECT *, {key("codigo_cliente")} AS e_key FROM {signups}) e ON s_key = e_key
    """


def build_silver_sql(*tables: str) -> str:
    return f"""
    SELECT {FILLED_DETAILS}, tipo_cliente, coalesce(promedio_compras, '0') AS promedio_compras,
           coalesce({lowered("tipo_alimentacion")}, 'sin_dato') AS tipo_alimentacion,
           coalesce(tiempo_permanencia_min, '0') AS tiempo_permanencia_min, {FILLED_SIGNUP}
    FROM {join_feeds_sql(*tables)}
    """


SILVER = build_silver_sql()
DELIVERED_SILVER = build_silver_sql(
    f"({DUMP_RECORDS})", f"({INFO_RECORDS})", f"({EXTRA_RECORDS})"
)

CODES_AND_KEYS = f"""
SELECT feed, code, {key("code")} AS id_cliente FROM (
    SELECT 'clientes_sql' AS feed, codigo AS code FROM clientes_sql
    UNION ALL SELECT 'clientes_info', codigo_cliente FROM clientes_info
    UNION ALL SELECT 'clientes_extra', CAST(codigo_cliente AS VARCHAR) FROM clientes_extra
)
"""

UNPARSEABLE_VALUES = f"""
SELECT *, count(*) AS row_count FROM (
    SELECT feed, if(feed = 'clientes_sql', 'codigo', 'codigo_cliente') AS column_name,
           code AS raw_value
    FROM ({CODES_AND_KEYS}) WHERE id_cliente IS NULL
    UNION ALL
    SELECT 'clientes_sql', 'fecha_nacimiento', fecha_nacimiento
    FROM clientes_sql WHERE {day("fecha_nacimiento")} IS NULL
    UNION ALL
    SELECT 'clientes_extra', 'fecha_registro', fecha_registro FROM clientes_extra
    WHERE {day("fecha_registro")} IS NULL
      AND {key("codigo_cliente")} IN (SELECT {key("codigo")} FROM clientes_sql)
)
WHERE raw_value IS NOT NULL GROUP BY ALL
"""

_TEXT_COLUMNS = (
    "nombre apellido rut comuna religion tipo_cliente tipo_alimentacion canal_registro"
)
_FILLED_TEXT_COLUMNS = ", ".join(
    f"if({lowered(name)} NOT IN ('', 'null'), trim({name}, ' '), 'sin_dato') AS {name}"
    for name in _TEXT_COLUMNS.split()
)
TYPED_SILVER = f"""
SELECT * REPLACE (
    {_FILLED_TEXT_COLUMNS},
    coalesce({amount("promedio_compras")}, 0) AS promedio_compras,
    coalesce({amount("tiempo_permanencia_min")}, 0) AS tiempo_permanencia_min
) FROM ({SILVER})
"""


def _first_per_key(records_sql: str, code_column: str, order_by: str) -> str:
    row_number = (
        f"row_number() OVER (PARTITION BY {key(code_column)} ORDER BY {order_by})"
    )
    return f"(SELECT * FROM ({records_sql}) WHERE {key(code_column)} IS NOT NULL QUALIFY {row_number} = 1)"


LATEST_DUMP_RECORDS = _first_per_key(
    DUMP_RECORDS, "codigo", "received_at DESC, line_id DESC"
)
ONE_ROW_PER_CUSTOMER = build_silver_sql(
    LATEST_DUMP_RECORDS,
    _first_per_key(INFO_RECORDS, "codigo_cliente", "received_at DESC, line_id DESC"),
    _first_per_key(
        EXTRA_RECORDS, "codigo_cliente", f"{day('fecha_registro')} NULLS LAST, line_id"
    ),
)

CUSTOMER_HISTORY = f"""
WITH states AS (
    SELECT * FROM (SELECT {FILLED_DETAILS}, received_at, line_id FROM ({DUMP_RECORDS}))
    WHERE id_cliente IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY id_cliente, received_at)
), changes AS (
    SELECT * FROM states
    QUALIFY struct_pack({DETAILS}) IS DISTINCT FROM
            lag(struct_pack({DETAILS})) OVER (PARTITION BY id_cliente ORDER BY received_at)
)
SELECT id_cliente, (row_number() OVER life)::INTEGER AS version_no, {DETAILS},
       received_at AS valid_from, lead(received_at) OVER life AS valid_to
FROM changes WINDOW life AS (PARTITION BY id_cliente ORDER BY received_at)
"""

MASKED_SILVER = f"""
SELECT sha256('demo-secret:' || id_cliente) AS customer_token, comuna,
       year(fecha_nacimiento)::INTEGER AS birth_year, tipo_cliente, promedio_compras,
       tipo_alimentacion, tiempo_permanencia_min, canal_registro, fecha_registro
FROM ({SILVER})
"""

INSERT_LINES = f"SELECT line_id, line_text FROM dump_lines WHERE {IS_INSERT}"
LINES_WITH_VALUES = f"SELECT line_id, line_text FROM dump_lines WHERE {HAS_VALUES}"
VALUES_PAYLOADS = f"SELECT line_id, {PAYLOAD} AS payload FROM ({LINES_WITH_VALUES})"
RAW_FIELDS = f"""
SELECT line_id, (generate_subscripts(fields, 1) - 1)::INTEGER AS place, unnest(fields) AS field
FROM (SELECT line_id, string_split(payload, ',') AS fields FROM ({VALUES_PAYLOADS}))
"""
UNQUOTED_FIELDS = f"SELECT *, {UNQUOTED_FIELD} AS value FROM ({RAW_FIELDS})"
COMPLETE_LINES = f"SELECT line_id, line_text FROM ({DUMP_RECORDS})"
NAMED_FIELDS = f"SELECT line_id, {CUSTOMER_COLUMNS} FROM ({DUMP_RECORDS})"
STORED_CUSTOMERS = "SELECT * FROM clientes_sql"
STORED_SIGNUPS = "SELECT * FROM clientes_extra"

_PROFILE = "tipo_cliente, promedio_compras, tipo_alimentacion, tiempo_permanencia_min"
CUSTOMERS_WITH_PROFILES = f"""
SELECT {key("codigo")} AS id_cliente, {DETAILS}, {_PROFILE}
FROM clientes_sql LEFT JOIN clientes_info ON {key("codigo")} = {key("codigo_cliente")}
"""
CUSTOMERS_WITH_ALL_FEEDS = f"""
SELECT s_key AS id_cliente, {DETAILS}, {_PROFILE}, canal_registro, fecha_registro FROM {join_feeds_sql()}
"""
CUSTOMERS_IN_SILVER_ORDER = f"SELECT codigo AS id_cliente, {DETAILS} FROM clientes_sql"
CLEANED_CUSTOMERS = (
    f"SELECT {CLEAN_DETAILS}, {lowered('religion')} AS religion FROM clientes_sql"
)


def _before_after_sql(rule, **table_by_column: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, {name} AS raw_value, {rule(name)} AS clean_value "
        f"FROM {table}"
        for name, table in table_by_column.items()
    )


TRIMMED_VALUES = _before_after_sql("trim({}, ' ')".format, rut="clientes_sql")
TITLE_CASED_VALUES = _before_after_sql(
    titled, nombre="clientes_sql", apellido="clientes_sql", comuna="clientes_sql"
)
LOWER_CASED_VALUES = _before_after_sql(
    lowered,
    religion="clientes_sql",
    tipo_alimentacion="clientes_info",
    canal_registro="clientes_extra",
)
PARSED_DATES = _before_after_sql(
    day, fecha_nacimiento="clientes_sql", fecha_registro="clientes_extra"
)
FILLED_CATEGORIES = f"""
SELECT id_cliente, coalesce(religion, 'sin_dato') AS religion,
       coalesce(tipo_alimentacion, 'sin_dato') AS tipo_alimentacion,
       coalesce(canal_registro, 'sin_dato') AS canal_registro
FROM ({CUSTOMERS_WITH_ALL_FEEDS})
"""
FILLED_MEASURES = f"""
SELECT id_cliente, coalesce(promedio_compras, '0') AS promedio_compras,
       coalesce(tiempo_permanencia_min, '0') AS tiempo_permanencia_min
FROM ({CUSTOMERS_WITH_PROFILES})
"""
