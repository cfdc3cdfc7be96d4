"""DuckDB reference queries that define the expected results of the audits."""

from collections.abc import Callable

from clientela.functions.expected_sql import (
    amount,
    day,
    key,
    lowered,
    strip_chars,
    titled,
)
from clientela.plans.expected_sql import (
    CLEANED_CUSTOMERS,
    CODES_AND_KEYS,
    DELIVERED_SILVER,
    DETAILS,
    SILVER,
    join_feeds_sql,
)
from clientela.sources.expected_sql import (
    DUMP_RECORDS,
    DUMP_SPACE,
    EXTRA_RECORDS,
    HAS_VALUES,
    INFO_HEADERS,
    INFO_RECORDS,
    IS_INSERT,
    PAYLOAD,
    PROFILE_COLUMNS,
    csv_fields,
)

_REQUIRED = PROFILE_COLUMNS.split(", ")
_DEFAULTS = {
    "religion": "sin_dato",
    "tipo_alimentacion": "sin_dato",
    "canal_registro": "sin_dato",
    "promedio_compras": "0",
    "tiempo_permanencia_min": "0",
}

REJECTED_DUMP_LINES = f"""
SELECT line_id, file_name, line_no,
       CASE WHEN regexp_full_match(line_text, '[{DUMP_SPACE}]*') THEN 'blank'
            WHEN NOT {IS_INSERT} THEN 'not_insert'
            WHEN NOT {HAS_VALUES} THEN 'no_values'
            ELSE 'field_count' END AS reason,
       if(reason = 'field_count', len(string_split({PAYLOAD}, ',')), NULL)::INTEGER AS field_count,
       line_text
FROM dump_lines WHERE line_id NOT IN (SELECT line_id FROM ({DUMP_RECORDS}))
"""

MALFORMED_LINES = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, line_id, field_count::INTEGER AS field_count,
           expected_count::INTEGER AS expected_count,
           {key("codigo_cliente")} IS NULL AS bad_code, line_text
    FROM ({records}) WHERE field_count <> expected_count OR bad_code
    """
    for feed, records in (
        ("clientes_info", INFO_RECORDS),
        ("clientes_extra", EXTRA_RECORDS),
    )
)

HEADER_REPORT = f"""
SELECT file_name, header,
       coalesce(array_to_string(list_filter({_REQUIRED},
           lambda r: NOT list_contains(list_transform(names, lambda n: lower(n)), r)), ','), '')
           AS missing_columns,
       coalesce(array_to_string(list_filter(names,
           lambda n: n <> '' AND NOT list_contains({_REQUIRED}, lower(n))), ','), '')
           AS further_columns,
       coalesce(records, 0) AS records
FROM (
    SELECT *, coalesce({csv_fields("header")}, []) AS names
    FROM (SELECT DISTINCT file_name FROM info_lines) LEFT JOIN ({INFO_HEADERS}) USING (file_name)
)
LEFT JOIN (SELECT file_name, count(*) AS records FROM ({INFO_RECORDS}) GROUP BY 1) USING (file_name)
"""

ALL_LINES = """
SELECT 'clientes_sql' AS feed, * FROM dump_lines
UNION ALL SELECT 'clientes_info', * FROM info_lines
UNION ALL SELECT 'clientes_extra', * FROM extra_lines
"""

RESENT_FILES = f"""
SELECT feed, file_name,
       first(file_name) OVER (PARTITION BY feed, content ORDER BY arrival, file_name)
           AS original_file,
       line_count
FROM (
    SELECT feed, file_name, min(received_at) AS arrival, count(*) AS line_count,
           list(line_text ORDER BY line_no) AS content
    FROM ({ALL_LINES}) GROUP BY feed, file_name
)
QUALIFY original_file <> file_name
"""


def _rows_per_key(records: str, name: str) -> str:
    return f"(SELECT {key('codigo_cliente')} AS k, count(*) AS {name} FROM ({records}) GROUP BY k)"


LAYER_RECONCILIATION = f"""
WITH landed AS (
    SELECT line_id, coalesce(i, 1) AS i, coalesce(e, 1) AS e
    FROM (SELECT line_id, {key("codigo")} AS k FROM ({DUMP_RECORDS}))
    LEFT JOIN {_rows_per_key(INFO_RECORDS, "i")} USING (k)
    LEFT JOIN {_rows_per_key(EXTRA_RECORDS, "e")} USING (k)
)
SELECT file_name, count(*) AS line_count, count(*) - count(i) AS skipped, count(i) AS records,
       coalesce(sum(i - 1), 0)::BIGINT AS added_by_info,
       coalesce(sum(i * (e - 1)), 0)::BIGINT AS added_by_extra,
       coalesce(sum(i * e), 0)::BIGINT AS silver_rows
FROM dump_lines LEFT JOIN landed USING (line_id) GROUP BY file_name
"""

KEY_AUDIT = f"""
SELECT feed, count(n) AS row_count, count(n) - count(code) AS null_codes,
       count(code) - count(id_cliente) AS unreadable_codes,
       count(DISTINCT id_cliente) AS distinct_keys,
       count(DISTINCT id_cliente) FILTER (n > 1) AS repeated_keys,
       count(id_cliente) - count(DISTINCT id_cliente) AS surplus_rows,
       coalesce(max(n), 0) AS max_rows_per_key
FROM (VALUES ('clientes_sql'), ('clientes_info'), ('clientes_extra')) feeds(feed)
LEFT JOIN (
    SELECT *, count(id_cliente) OVER (PARTITION BY feed, id_cliente) AS n FROM ({CODES_AND_KEYS})
) USING (feed)
GROUP BY feed
"""

_ROWS_PER_KEY = f"""
SELECT id_cliente, count(*) FILTER (feed = 'clientes_sql') AS sql_rows,
       count(*) FILTER (feed = 'clientes_info') AS info_rows,
       count(*) FILTER (feed = 'clientes_extra') AS extra_rows
FROM ({CODES_AND_KEYS}) WHERE id_cliente IS NOT NULL GROUP BY id_cliente
"""

FANOUT_KEYS = f"""
SELECT * FROM ({_ROWS_PER_KEY})
JOIN (SELECT id_cliente, count(*) AS silver_rows FROM ({SILVER}) GROUP BY 1) USING (id_cliente)
WHERE silver_rows > 1
"""

ORPHAN_KEYS = f"""
SELECT feed, id_cliente, count(*) AS row_count
FROM ({CODES_AND_KEYS})
ANTI JOIN (SELECT {key("codigo")} AS id_cliente FROM clientes_sql) USING (id_cliente)
WHERE feed <> 'clientes_sql' GROUP BY ALL
"""

FEED_COVERAGE = f"""
SELECT sql_rows > 0 AS in_sql, info_rows > 0 AS in_info, extra_rows > 0 AS in_extra,
       count(*) AS customers, count(*) / sum(count(*)) OVER () AS share
FROM ({_ROWS_PER_KEY}) GROUP BY 1, 2, 3
"""

_CLEANED_PROFILES = f"""
SELECT {key("codigo_cliente")} AS id_cliente,
       * REPLACE ({lowered("tipo_alimentacion")} AS tipo_alimentacion)
FROM clientes_info
"""
CONFLICTS = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, id_cliente, '{name}' AS column_name,
           count(DISTINCT {name}) AS distinct_values, count(*) AS row_count
    FROM ({rows}) WHERE id_cliente IS NOT NULL GROUP BY id_cliente HAVING distinct_values > 1
    """
    for feed, rows, names in (
        ("clientes_sql", CLEANED_CUSTOMERS, DETAILS.split(", ")),
        ("clientes_info", _CLEANED_PROFILES, _REQUIRED[1:]),
    )
    for name in names
)


def _column_profile_sql(name: str) -> str:
    text = "NULL::VARCHAR" if name.startswith(("id_", "fecha_")) else name
    default = f"'{_DEFAULTS[name]}'" if name in _DEFAULTS else "NULL"
    return f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(*) FILTER ({text} = '') AS empty_count,
           count(*) FILTER ({text} = {default}) AS default_count,
           count(DISTINCT {name}) AS distinct_count, max(length({text}))::INTEGER AS max_length
    FROM silver
    """


_COLUMNS = [
    "id_cliente",
    *DETAILS.split(", "),
    *_REQUIRED[1:],
    "canal_registro",
    "fecha_registro",
]
COLUMN_PROFILE = f"WITH silver AS ({SILVER})" + " UNION ALL ".join(
    map(_column_profile_sql, _COLUMNS)
)


def _default_causes_sql(name: str, match_condition: str, cleaned_expr: str) -> str:
    return f"""
    SELECT '{name}' AS column_name, count(*) FILTER (NOT {match_condition}) AS no_match,
           count(*) FILTER ({match_condition} AND {name} IS NULL) AS null_in_feed,
           count(*) FILTER ({cleaned_expr} = '{_DEFAULTS[name]}') AS delivered_default,
           count(*) FILTER ({cleaned_expr} <> '{_DEFAULTS[name]}') AS other_value
    FROM {join_feeds_sql()}
    """


DEFAULT_CAUSES = " UNION ALL ".join(
    [
        _default_causes_sql("religion", "true", lowered("religion")),
        _default_causes_sql(
            "tipo_alimentacion", "(i_key IS NOT NULL)", lowered("tipo_alimentacion")
        ),
        _default_causes_sql(
            "canal_registro", "(e_key IS NOT NULL)", lowered("canal_registro")
        ),
        _default_causes_sql(
            "promedio_compras", "(i_key IS NOT NULL)", "promedio_compras"
        ),
        _default_causes_sql(
            "tiempo_permanencia_min", "(i_key IS NOT NULL)", "tiempo_permanencia_min"
        ),
    ]
)

CUSTOMERS_WITH_RUT = """
SELECT *, if(status = 'valid', bare[:-2] || '-' || bare[-1], NULL) AS rut_normal FROM (
    SELECT *,
           replace(regexp_replace(rut, '[. -]', '', 'g'), 'k', 'K') AS bare,
           11 - list_sum(list_transform(regexp_extract_all(reverse(bare[:-2]), '[0-9]'),
                                        lambda digit, n: digit::INTEGER * (2 + (n - 1) % 6))) % 11
               AS expected,
           CASE WHEN rut IS NULL OR lower(bare) IN ('', 'null') THEN 'missing'
                WHEN NOT regexp_full_match(bare, '[1-9][0-9]{6,8}[0-9K]') THEN 'malformed'
                WHEN bare[-1] = CASE expected WHEN 11 THEN '0' WHEN 10 THEN 'K'
                                              ELSE expected::VARCHAR END THEN 'valid'
                ELSE 'wrong_check' END AS status
    FROM clientes_sql
)
"""
RUT_VALIDATION = f"SELECT codigo, rut, rut_normal, status FROM ({CUSTOMERS_WITH_RUT})"

IMPLAUSIBLE_DATES = f"""
SELECT id_cliente, problem, count(*) AS row_count FROM (
    SELECT id_cliente, unnest([
        if(fecha_nacimiento > DATE '2026-01-01', 'birth_in_future', NULL),
        if(fecha_nacimiento < DATE '1906-01-01', 'birth_too_old', NULL),
        if(fecha_registro > DATE '2026-01-01', 'signup_in_future', NULL),
        if(fecha_registro < fecha_nacimiento, 'signup_before_birth', NULL)
    ]) AS problem
    FROM ({SILVER})
)
WHERE problem IS NOT NULL GROUP BY ALL
"""

PURCHASE_OUTLIERS = f"""
WITH amounts AS (
    SELECT codigo_cliente, {lowered("tipo_cliente")} AS customer_type,
           {amount("promedio_compras")} AS amount
    FROM clientes_info WHERE amount IS NOT NULL
), quartiles AS (
    SELECT customer_type,
           list(amount ORDER BY amount)[ceil(count(*) / 4)::BIGINT] AS q1,
           list(amount ORDER BY amount)[ceil(3 * count(*) / 4)::BIGINT] AS q3
    FROM amounts GROUP BY customer_type
)
SELECT a.*, q1, q3 FROM amounts a JOIN quartiles q
  ON a.customer_type IS NOT DISTINCT FROM q.customer_type
WHERE amount < q1 - 3 * (q3 - q1) OR amount > q3 + 3 * (q3 - q1)
"""

SNAPSHOT_DIFF = f"""
WITH before AS ({SILVER}), later AS ({DELIVERED_SILVER}), tagged AS (
    SELECT id_cliente, 'old' AS side FROM before
    UNION ALL SELECT id_cliente, 'new' FROM later
    UNION ALL SELECT id_cliente, 'added' FROM (FROM later EXCEPT ALL FROM before)
    UNION ALL SELECT id_cliente, 'removed' FROM (FROM before EXCEPT ALL FROM later)
), counted AS (
    SELECT id_cliente, count(*) FILTER (side = 'old') AS old_rows,
           count(*) FILTER (side = 'new') AS new_rows,
           count(*) FILTER (side = 'added') AS rows_added,
           count(*) FILTER (side = 'removed') AS rows_removed
    FROM tagged WHERE id_cliente IS NOT NULL GROUP BY id_cliente
)
SELECT id_cliente,
       CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END
           AS change_type,
       old_rows, new_rows, rows_added, rows_removed
FROM counted WHERE rows_added + rows_removed > 0
"""


def _drift_sql(
    name: str, value_expr: str, existing_table: str, incoming_sql: str
) -> str:
    return f"""
    SELECT '{name}' AS column_name,
           coalesce(sum(o), 0)::BIGINT AS old_rows, coalesce(sum(n), 0)::BIGINT AS new_rows,
           count(*) FILTER (o = 0) AS values_added, count(*) FILTER (n = 0) AS values_gone,
           sum(gap) / 2 AS distance
    FROM (
        SELECT count(*) FILTER (NOT is_new) AS o, count(*) FILTER (is_new) AS n,
               abs(o / nullif(sum(o) OVER (), 0) - n / nullif(sum(n) OVER (), 0)) AS gap
        FROM (SELECT {value_expr} AS v, false AS is_new FROM {existing_table}
              UNION ALL SELECT {value_expr}, true FROM ({incoming_sql}))
        GROUP BY v
    )
    """


def _fill_default_sql(name: str) -> str:
    return f"coalesce({lowered(name)}, 'sin_dato')"


CATEGORY_DRIFT = " UNION ALL ".join(
    [
        _drift_sql("comuna", titled("comuna"), "clientes_sql", DUMP_RECORDS),
        _drift_sql(
            "religion", _fill_default_sql("religion"), "clientes_sql", DUMP_RECORDS
        ),
        _drift_sql("tipo_cliente", "tipo_cliente", "clientes_info", INFO_RECORDS),
        _drift_sql(
            "tipo_alimentacion",
            _fill_default_sql("tipo_alimentacion"),
            "clientes_info",
            INFO_RECORDS,
        ),
        _drift_sql(
            "canal_registro",
            _fill_default_sql("canal_registro"),
            "clientes_extra",
            EXTRA_RECORDS,
        ),
    ]
)


def _repairs_sql(
    feed: str, name: str, parse: Callable[[str], str], repair_expr: str
) -> str:
    return f"""
    SELECT '{feed}' AS feed, '{name}' AS column_name, raw_value, count(*) AS row_count,
           ({parse("rewritten")})::VARCHAR AS repaired_value
    FROM (SELECT {name}::VARCHAR AS raw_value, {strip_chars("raw_value")} AS bare,
                 {repair_expr} AS rewritten FROM {feed})
    WHERE raw_value IS NOT NULL AND {parse("raw_value")} IS NULL GROUP BY raw_value, rewritten
    """


def _padded_date(
    pattern: str, year_group: int, month_group: int, day_group: int
) -> str:
    parts = [
        f"lpad(nullif(regexp_extract(bare, '^{pattern}(?:[ T][0-9:]+)?$', {group}), ''), {width}, '0')"
        for group, width in ((year_group, 4), (month_group, 2), (day_group, 2))
    ]
    return " || '-' || ".join(parts)


_REWRITTEN_CODE = r"regexp_replace(bare, '\.0+$', '')"
_REWRITTEN_DATE = "coalesce({}, {})".format(
    _padded_date(r"(\d{4})[-/.](\d\d?)[-/.](\d\d?)", 1, 2, 3),
    _padded_date(r"(\d\d?)[-/.](\d\d?)[-/.](\d{4})", 3, 2, 1),
)
_REWRITTEN_AMOUNT = r"""
CASE WHEN regexp_full_match(bare, '-?\d\.\d+E\+?\d\d?')
     THEN TRY_CAST(bare AS DECIMAL(14, 2))::VARCHAR
     ELSE regexp_replace(regexp_replace(bare, '^\$ *| *min$', '', 'g'), ',(\d\d?)$', '.\1') END
"""
PROPOSED_REPAIRS = " UNION ALL ".join(
    [
        _repairs_sql("clientes_sql", "codigo", key, _REWRITTEN_CODE),
        _repairs_sql("clientes_sql", "fecha_nacimiento", day, _REWRITTEN_DATE),
        _repairs_sql("clientes_info", "codigo_cliente", key, _REWRITTEN_CODE),
        _repairs_sql("clientes_info", "promedio_compras", amount, _REWRITTEN_AMOUNT),
        _repairs_sql(
            "clientes_info", "tiempo_permanencia_min", amount, _REWRITTEN_AMOUNT
        ),
        _repairs_sql("clientes_extra", "codigo_cliente", key, _REWRITTEN_CODE),
        _repairs_sql("clientes_extra", "fecha_registro", day, _REWRITTEN_DATE),
    ]
)
