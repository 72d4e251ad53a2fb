"""DuckDB reference SQL for the death report queries."""

from tallyhouse.functions.rules_sql import INT_MAX
from tallyhouse.plans.register.queries_sql import (
    INT_RANGE,
    LATEST_RECORDS,
    USABLE_RECORDS,
)

IS_USABLE = f"(codigo_municipio IS NOT NULL AND fecha IS NOT NULL AND muertes BETWEEN 0 AND {INT_MAX})"

USABLE_REPORTS = f"SELECT DISTINCT * FROM death_reports WHERE {IS_USABLE}"

LATEST_REPORTS = f"""
SELECT * FROM ({USABLE_REPORTS})
QUALIFY row_number() OVER (
  PARTITION BY codigo_municipio, fecha ORDER BY received_at DESC, report_id DESC) = 1"""

IS_ORPHAN = f"""(codigo_municipio IS NOT NULL
  AND codigo_municipio NOT IN (SELECT codigo_municipio FROM ({USABLE_RECORDS})))"""

CHECK_DEATH_REPORTS = f"""
FROM (
  SELECT report_id, codigo_municipio, copies,
         codigo_municipio IS NULL OR fecha IS NULL OR muertes IS NULL AS has_null,
         (muertes < 0) IS TRUE AS negative,
         (codigo_municipio NOT BETWEEN {INT_RANGE}
           OR muertes NOT BETWEEN {INT_RANGE}) IS TRUE AS out_of_range,
         {IS_ORPHAN} AS no_parent
  FROM (SELECT *, count(*) AS copies FROM death_reports GROUP BY ALL))
WHERE has_null OR negative OR out_of_range OR no_parent"""

UPSERT_DEATH_COUNTS = f"""
SELECT codigo_municipio, fecha, muertes::INT AS muertes, report_id FROM ({LATEST_REPORTS})"""

REPORTS_WITH_RECORD_IN_FORCE = f"""
SELECT report_id, r.codigo_municipio, record_id, codigo_departamento, poblacion,
       1e5 * muertes / nullif(poblacion, 0) AS deaths_per_100k
FROM ({USABLE_REPORTS}) r LEFT JOIN ({USABLE_RECORDS}) m
  ON m.codigo_municipio = r.codigo_municipio AND m.received_at <= r.received_at
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY m.received_at DESC, record_id DESC) = 1
"""

DEATH_SPIKE_ALERTS = f"""
WITH counts AS ({LATEST_REPORTS})
SELECT a.codigo_municipio, a.fecha, a.muertes, coalesce(sum(b.muertes), 0)::BIGINT AS previous_28d
FROM counts a LEFT JOIN counts b
  ON b.codigo_municipio = a.codigo_municipio AND b.fecha BETWEEN a.fecha - 28 AND a.fecha - 1
WHERE a.muertes >= 5 GROUP BY 1, 2, 3 HAVING 7 * a.muertes > previous_28d"""

DEATHS_AS_KNOWN = f"""
WITH known AS (
  SELECT known_on::DATE AS known_on, fecha, arg_max(muertes, (received_at, report_id)) AS latest
  FROM ({USABLE_REPORTS})
  JOIN generate_series(DATE '2020-12-01', DATE '2022-04-01', INTERVAL 1 MONTH) cutoffs(known_on)
    ON received_at < known_on
  GROUP BY known_on, codigo_municipio, fecha)
SELECT known_on, date_trunc('month', fecha)::DATE AS death_month, count(*) AS n_counts,
       sum(latest)::BIGINT AS muertes
FROM known GROUP BY 1, 2"""

EXACT_REPORTING_COVERAGE = f"""
SELECT grain, date_trunc(grain, fecha)::DATE AS period_start,
       count(DISTINCT codigo_municipio) AS municipalities
FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS grain FROM ({USABLE_REPORTS}))
GROUP BY 1, 2"""

SORTED_DELAYS = f"""
WITH delays AS (
  SELECT codigo_municipio, fecha, (epoch_us(min(received_at)) - epoch_us(fecha)) / 3.6e9 AS delay
  FROM ({USABLE_REPORTS}) GROUP BY 1, 2)
SELECT coalesce(codigo_departamento, -1) AS codigo_departamento,
       date_trunc('month', fecha)::DATE AS death_month, list(delay ORDER BY delay) AS delays
FROM delays LEFT JOIN ({LATEST_RECORDS}) USING (codigo_municipio) GROUP BY 1, 2"""
