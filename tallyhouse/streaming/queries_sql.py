"""DuckDB SQL for the expected results of the streaming queries once all input is processed."""

from tallyhouse.plans.deliveries.queries_sql import (
    MUNICIPAL_VERSIONS,
    files_with_status,
)
from tallyhouse.plans.national.queries_sql import COUNT_LIST, DEDUPLICATED_LINES
from tallyhouse.plans.register.queries_sql import LATEST_RECORDS
from tallyhouse.plans.reports.queries_sql import IS_USABLE, IS_ORPHAN, LATEST_REPORTS
from tallyhouse.sources.feeds import MUNICIPAL

STREAM_CLEAN_NATIONAL = f"""
SELECT country_code, date_reported, line_no, {COUNT_LIST} FROM ({DEDUPLICATED_LINES})
WHERE year(date_reported) = 2021"""

STREAM_MUNICIPAL_FILES = f"""
SELECT file_id, status = 'ok' AS accepted, count(fecha) AS n_rows,
       coalesce(sum(muertes), 0)::BIGINT AS muertes,
       min(fecha) AS first_date, max(fecha) AS last_date
FROM (SELECT file_id, status FROM ({files_with_status(MUNICIPAL)}))
LEFT JOIN ({MUNICIPAL_VERSIONS}) USING (file_id) GROUP BY 1, 2"""

STREAM_CHECKED_LOAD = f"""
WITH judged AS (
  SELECT *, CASE WHEN codigo_municipio IS NULL OR fecha IS NULL OR muertes IS NULL THEN 'null_value'
                 WHEN NOT {IS_USABLE} THEN 'bad_count'
                 WHEN {IS_ORPHAN} THEN 'no_parent'
                 ELSE 'loaded' END AS outcome
  FROM (SELECT DISTINCT * FROM death_reports))
SELECT received_at::DATE AS received_date, outcome, count(*) AS n_reports,
       (sum(muertes) FILTER (outcome = 'loaded'))::BIGINT AS muertes
FROM judged GROUP BY 1, 2"""

STREAM_REGIONAL_TOTALS = f"""
SELECT fecha, (sum(muertes) FILTER (codigo_departamento = 1))::BIGINT AS muertes_capital,
       (sum(muertes) FILTER (codigo_departamento <> 1))::BIGINT AS muertes_interior,
       count(*) AS n_municipalities
FROM ({LATEST_REPORTS}) JOIN ({LATEST_RECORDS}) USING (codigo_municipio) GROUP BY 1"""

STREAM_ARRIVAL_WINDOWS = f"""
WITH placed AS (
  SELECT time_bucket(INTERVAL 6 HOUR, received_at) - to_hours(unnest([0, 6, 12, 18]))
           AS window_start,
         CASE WHEN {IS_USABLE} THEN received_at::DATE - fecha END AS delay
  FROM death_reports)
SELECT window_start, count(*) AS n_rows, count(*) - count(delay) AS n_unusable,
       count(*) FILTER (delay > 7) AS n_late, max(delay)::INT AS max_delay_days
FROM placed GROUP BY 1"""

STREAM_REPORTING_SPELLS = """
WITH moments AS (
  SELECT codigo_municipio, received_at, count(*) AS n,
         received_at > INTERVAL 336 HOUR + lag(received_at) OVER (
           PARTITION BY codigo_municipio ORDER BY received_at) AS opens
  FROM death_reports WHERE codigo_municipio IS NOT NULL GROUP BY 1, 2),
spells AS (
  SELECT *, count(*) FILTER (opens) OVER (
           PARTITION BY codigo_municipio ORDER BY received_at) AS spell
  FROM moments)
SELECT codigo_municipio, min(received_at) AS spell_start, max(received_at) AS spell_end,
       sum(n)::BIGINT AS n_rows
FROM spells GROUP BY codigo_municipio, spell"""
