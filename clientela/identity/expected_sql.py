"""DuckDB reference queries for the rule-based identity resolution jobs."""

from clientela.functions.expected_sql import WHITESPACE_CHARS, day, key, lowered, titled
from clientela.quality.expected_sql import CUSTOMERS_WITH_RUT

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE people AS (
    SELECT {key("codigo")} AS id, rut_normal, {day("fecha_nacimiento")} AS birth,
           {lowered("nombre")} AS given, {lowered("apellido")} AS family
    FROM ({CUSTOMERS_WITH_RUT}) WHERE id IS NOT NULL
), links AS (
    SELECT a.id AS source, b.id AS target FROM people a JOIN people b USING (rut_normal)
    UNION
    SELECT a.id, b.id FROM people a JOIN people b USING (given, family, birth)
    WHERE given NOT IN ('', 'null') AND family NOT IN ('', 'null') AND birth <> DATE '1900-01-01'
), reached(id, other) AS (
    SELECT id, id FROM people
    UNION
    SELECT id, target FROM reached JOIN links ON other = source
)
SELECT id AS id_cliente, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY id
"""

CANONICAL_SPELLINGS = f"""
SELECT *, first(raw_value) OVER (
           PARTITION BY column_name, folded ORDER BY row_count DESC, raw_value) AS canonical
FROM (
    SELECT column_name, raw_value, count(*) AS row_count,
           trim(regexp_replace(strip_accents(lower(raw_value)), '[{WHITESPACE_CHARS}]+', ' ', 'g'), ' ')
               AS folded
    FROM (
        SELECT 'comuna' AS column_name, comuna AS raw_value FROM clientes_sql
        UNION ALL SELECT 'religion', religion FROM clientes_sql
        UNION ALL SELECT 'tipo_cliente', tipo_cliente FROM clientes_info
        UNION ALL SELECT 'tipo_alimentacion', tipo_alimentacion FROM clientes_info
        UNION ALL SELECT 'canal_registro', canal_registro FROM clientes_extra
    )
    WHERE raw_value IS NOT NULL GROUP BY column_name, raw_value
)
"""


def _majority_vote_join_sql(column_name: str, value_expr: str) -> str:
    return f"""
    LEFT JOIN (
        SELECT cluster_id, choice AS {column_name}
        FROM (SELECT cluster_id, {value_expr} AS choice, count(*) AS votes FROM members GROUP BY 1, 2)
        WHERE lower(choice::VARCHAR) NOT IN ('', 'null', 'sin_dato')
        QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY votes DESC, choice) = 1
    ) USING (cluster_id)
    """


MERGED_RECORDS = f"""
WITH members AS (
    SELECT * FROM ({CUSTOMERS_WITH_RUT}) JOIN ({IDENTITY_CLUSTERS}) ON id_cliente = {key("codigo")}
    WHERE cluster_size > 1
)
SELECT * FROM (SELECT DISTINCT cluster_id, cluster_size FROM members)
{_majority_vote_join_sql("nombre", titled("nombre"))}
{_majority_vote_join_sql("apellido", titled("apellido"))}
{_majority_vote_join_sql("rut", "rut_normal")}
{_majority_vote_join_sql("comuna", titled("comuna"))}
{_majority_vote_join_sql("fecha_nacimiento", day("nullif(fecha_nacimiento, '1900-01-01')"))}
{_majority_vote_join_sql("religion", lowered("religion"))}
"""
