"""DuckDB reference queries for the reports and for the exact values that the sketches estimate."""

from clientela.functions.expected_sql import amount, key, lowered, positive_amount
from clientela.plans.expected_sql import CODES_AND_KEYS, FILLED_SIGNUP, SILVER
from clientela.sources.expected_sql import DUMP_RECORDS, EXTRA_RECORDS, INFO_RECORDS

_PURCHASES = f"""
SELECT DISTINCT id_cliente, comuna, {lowered("tipo_cliente")} AS customer_type,
       {positive_amount("promedio_compras")} AS amount
FROM ({SILVER}) WHERE id_cliente IS NOT NULL
"""

PURCHASES_BY_COMUNA_AND_TYPE = f"""
SELECT CASE grouping(comuna, customer_type) WHEN 0 THEN 'type' WHEN 1 THEN 'comuna' ELSE 'all' END
           AS grouping_level,
       comuna, customer_type, count(DISTINCT id_cliente) AS customers, avg(amount) AS mean_purchases
FROM ({_PURCHASES}) GROUP BY ROLLUP (comuna, customer_type)
"""

MONTHLY_SIGNUPS = f"""
SELECT canal_registro, date_trunc('month', fecha_registro)::DATE AS signup_month,
       count(*) AS new_customers,
       (sum(count(*)) OVER (PARTITION BY canal_registro ORDER BY signup_month))::BIGINT
           AS total_customers
FROM (
    SELECT * FROM ({SILVER}) WHERE id_cliente IS NOT NULL AND fecha_registro IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY fecha_registro, canal_registro) = 1
)
GROUP BY 1, 2
"""

DIETS_BY_AGE_BAND = f"""
SELECT if(age BETWEEN 0 AND 119, age // 10 * 10, NULL)::INTEGER AS age_band, tipo_alimentacion,
       count(DISTINCT id_cliente) AS customers,
       customers / sum(customers) OVER (PARTITION BY age_band) AS share
FROM (
    SELECT *, 2026 - year(fecha_nacimiento) - if(dayofyear(fecha_nacimiento) > 1, 1, 0) AS age
    FROM ({SILVER}) WHERE id_cliente IS NOT NULL
)
GROUP BY 1, 2
"""

TOP_CUSTOMERS = f"""
SELECT comuna,
       (row_number() OVER (PARTITION BY comuna ORDER BY max(amount) DESC, id_cliente))::INTEGER
           AS rank_no,
       id_cliente, max(amount) AS amount
FROM ({_PURCHASES}) WHERE comuna IS NOT NULL AND amount IS NOT NULL
GROUP BY comuna, id_cliente QUALIFY rank_no <= 10
"""

EXACT_DISTINCT_CUSTOMERS = f"""
SELECT CASE grouping(canal_registro, signup_month) WHEN 0 THEN 'month' WHEN 1 THEN 'channel'
            ELSE 'all' END AS grouping_level,
       canal_registro, signup_month, count(DISTINCT id) AS customers
FROM (
    SELECT *, date_trunc('month', fecha_registro)::DATE AS signup_month
    FROM (SELECT {key("codigo_cliente")} AS id, {FILLED_SIGNUP} FROM clientes_extra)
)
WHERE id IS NOT NULL AND signup_month IS NOT NULL
GROUP BY ROLLUP (canal_registro, signup_month)
"""

SORTED_MEASURES = " UNION ALL ".join(f"""
    SELECT {lowered("tipo_cliente")} AS customer_type, '{name}' AS measure_name,
           list_sort(list({amount(name)})) AS numbers
    FROM clientes_info WHERE {amount(name)} IS NOT NULL GROUP BY 1
    """ for name in ("promedio_compras", "tiempo_permanencia_min"))

EXACT_KEY_COUNTS = f"""
SELECT feed, id_cliente, count(*) AS key_rows, sum(count(*)) OVER (PARTITION BY feed) AS feed_rows
FROM ({CODES_AND_KEYS}) WHERE id_cliente IS NOT NULL GROUP BY 1, 2
"""

EXACT_DELIVERY_OVERLAP = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, count(s) AS stored_keys, count(d) AS delivered_keys,
           count(*) FILTER (s = d) AS shared_keys
    FROM (SELECT DISTINCT {key(key_column)} AS s FROM {feed})
    FULL JOIN (SELECT DISTINCT {key(key_column)} AS d FROM ({records_sql})) ON s = d
    """
    for feed, key_column, records_sql in (
        ("clientes_sql", "codigo", DUMP_RECORDS),
        ("clientes_info", "codigo_cliente", INFO_RECORDS),
        ("clientes_extra", "codigo_cliente", EXTRA_RECORDS),
    )
)
