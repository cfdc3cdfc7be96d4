"""DuckDB reference queries that parse the raw feed formats from the line tables."""

from clientela.functions.expected_sql import WHITESPACE_CHARS, strip_chars

DUMP_SPACE = WHITESPACE_CHARS + r"\x1c-\x1f"
IS_INSERT = f"regexp_matches(line_text, '^[{DUMP_SPACE}]*INSERT INTO')"
HAS_VALUES = r"regexp_matches(line_text, 'VALUES \(.*\);')"
PAYLOAD = r"regexp_extract(line_text, 'VALUES \((.*)\);', 1)"
UNQUOTED_FIELD = f"trim({strip_chars('field', DUMP_SPACE)}, '''')"
CUSTOMER_COLUMNS = "codigo, nombre, apellido, comuna, rut, fecha_nacimiento, religion"
PROFILE_COLUMNS = "codigo_cliente, tipo_cliente, promedio_compras, tipo_alimentacion, tiempo_permanencia_min"
SIGNUP_COLUMNS = "codigo_cliente, canal_registro, codigo_interno, fecha_registro"
_IS_NON_BLANK = r"regexp_matches(line_text, '[^ \t\v\f]')"


def csv_fields(text: str, padding: str = "") -> str:
    raw_fields = rf"""regexp_extract_all({text} || ',', '{padding}("(?:\\"|[^"])*"|[^,]*),', 1)"""
    unquoted_value = (
        r"""CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '\"', '"') ELSE f END"""
    )
    return f"list_transform({raw_fields}, lambda f: {unquoted_value})"


def _format_select_list(columns: str, template: str) -> str:
    indexed_names = enumerate(columns.split(", "), start=1)
    return ", ".join(
        f"{template.format(name=name, at=index)} AS {name}"
        for index, name in indexed_names
    )


DUMP_RECORDS = f"""
SELECT line_id, file_name, received_at, line_text,
       {_format_select_list(CUSTOMER_COLUMNS, "nullif(fields[{at}], '')")}
FROM (
    SELECT *, list_transform(string_split({PAYLOAD}, ','), lambda field: {UNQUOTED_FIELD}) AS fields
    FROM dump_lines WHERE {IS_INSERT}
)
WHERE len(fields) = 7
"""

INFO_HEADERS = f"""
SELECT file_name, min(line_no) AS header_no, arg_min(line_text, line_no) AS header
FROM info_lines WHERE {_IS_NON_BLANK} GROUP BY file_name
"""

INFO_RECORDS = f"""
SELECT line_id, file_name, received_at, line_text,
       len(fields) AS field_count, len(names) AS expected_count,
       {_format_select_list(PROFILE_COLUMNS, "nullif(fields[list_position(names, '{name}')], '')")}
FROM (
    SELECT *, {csv_fields("line_text")} AS fields, {csv_fields("lower(header)")} AS names
    FROM info_lines JOIN ({INFO_HEADERS}) USING (file_name)
    WHERE {_IS_NON_BLANK} AND line_no > header_no
)
"""

_PADDED_FIELDS = csv_fields("line_text", r"[ \t\v\f]*")
EXTRA_RECORDS = f"""
SELECT line_id, file_name, received_at, line_text, len(fields) AS field_count, 4 AS expected_count,
       TRY_CAST(regexp_extract(fields[1], '^[+-]?[0-9]+$') AS INTEGER) AS codigo_cliente,
       nullif(fields[2], '') AS canal_registro,
       nullif(fields[3], '') AS codigo_interno,
       nullif(fields[4], '') AS fecha_registro
FROM (SELECT *, {_PADDED_FIELDS} AS fields FROM extra_lines WHERE {_IS_NON_BLANK})
"""

DUMP_STATEMENTS = f"""
WITH marked AS (
    SELECT file_name, line_no, coalesce(array_to_string(list_transform(
        regexp_extract_all(line_text, '''[^'']*''?|--.*|[^'';-]+|.'),
        lambda t: CASE WHEN t = ';' THEN chr(10) WHEN t LIKE '--%' THEN '' ELSE t END
    ), ''), '') AS code
    FROM dump_lines
), files AS (
    SELECT file_name, string_split(string_agg(code, ' ' ORDER BY line_no), chr(10)) AS pieces
    FROM marked GROUP BY file_name
), pieces AS (
    SELECT file_name, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS n,
           len(pieces) AS last
    FROM files
)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY n) AS statement_no,
       {strip_chars("piece")} AS statement_text, n < last AS is_terminated
FROM pieces WHERE {strip_chars("piece")} <> ''
"""

_OPTIONAL_SPACE = f"[{WHITESPACE_CHARS}]*"
_VALUE = f"(?:''(?:[^'']|'''')*''|[^'',(){WHITESPACE_CHARS}]+)"
_TUPLE = rf"\({_OPTIONAL_SPACE}{_VALUE}(?:{_OPTIONAL_SPACE},{_OPTIONAL_SPACE}{_VALUE})*{_OPTIONAL_SPACE}\)"
_INSERT = (
    rf"(?i)^insert[{WHITESPACE_CHARS}]+into[{WHITESPACE_CHARS}]+clientes(?:{_OPTIONAL_SPACE}\(([^()]+)\){_OPTIONAL_SPACE}|[{WHITESPACE_CHARS}]+)"
    rf"values{_OPTIONAL_SPACE}({_TUPLE}(?:{_OPTIONAL_SPACE},{_OPTIONAL_SPACE}{_TUPLE})*)$"
)
_KNOWN_COLUMNS = str(CUSTOMER_COLUMNS.split(", "))
RECOVERED_RECORDS = f"""
WITH inserts AS (
    SELECT file_name, statement_no, regexp_extract(statement_text, '{_INSERT}', 1) AS listed,
           regexp_extract_all(regexp_extract(statement_text, '{_INSERT}', 2), '{_TUPLE}') AS tuples
    FROM ({DUMP_STATEMENTS}) WHERE is_terminated
), tuples AS (
    SELECT file_name, statement_no, generate_subscripts(tuples, 1)::INTEGER AS tuple_no,
           unnest(tuples) AS tuple,
           CASE WHEN listed = '' THEN {_KNOWN_COLUMNS}
                ELSE list_transform(string_split(lower(listed), ','), lambda n: {strip_chars("n")})
           END AS names
    FROM inserts
), decoded AS (
    SELECT *, list_transform(regexp_extract_all(tuple, '{_VALUE}'), lambda v:
        CASE WHEN v LIKE '''%' THEN nullif(replace(v[2:-2], '''''', ''''), '')
             WHEN lower(v) <> 'null' THEN v END) AS fields
    FROM tuples
)
SELECT file_name, statement_no, tuple_no,
       {_format_select_list(CUSTOMER_COLUMNS, "fields[list_position(names, '{name}')]")}
FROM decoded
WHERE len(fields) = len(names) AND list_unique(names) = len(names) AND list_has_all({_KNOWN_COLUMNS}, names)
"""
