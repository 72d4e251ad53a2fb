"""DuckDB reference SQL for the parts of the model outputs that can be computed exactly."""

from tallyhouse.plans.municipal.queries_sql import PLACE_KEY, PLAUSIBLE_DEATHS
from tallyhouse.plans.national.queries_sql import CLEAN_NATIONAL_ALL
from tallyhouse.plans.register.queries_sql import LATEST_RECORDS
from tallyhouse.plans.reports.queries_sql import LATEST_REPORTS, USABLE_REPORTS

UNOBSERVED_CELLS = f"""
WITH observed AS ({PLAUSIBLE_DEATHS})
FROM (SELECT DISTINCT {PLACE_KEY} FROM observed)
SELECT {PLACE_KEY}, unnest((SELECT list(DISTINCT fecha) FROM observed)) AS fecha
EXCEPT SELECT {PLACE_KEY}, fecha FROM observed"""

_MONTHLY_SHARES = ", ".join(
    f"sum(if(month(fecha) = {n}, muertes, 0)) / sum(muertes)" for n in range(1, 13)
)

MONTHLY_CURVES = f"""
SELECT codigo_municipio, sum(muertes)::BIGINT AS total_deaths, [{_MONTHLY_SHARES}] AS curve
FROM ({LATEST_REPORTS}) WHERE year(fecha) = 2021 GROUP BY 1 HAVING total_deaths >= 20"""

FORECAST_WEEKS = f"""
WITH weeks AS (
  SELECT country_code, date_trunc('week', date_reported)::DATE AS week_start,
         avg(new_deaths) AS deaths
  FROM ({CLEAN_NATIONAL_ALL}) GROUP BY 1, 2)
SELECT a.country_code, a.week_start, a.deaths AS actual_deaths,
       arg_max(b.deaths, b.week_start) AS baseline_deaths
FROM weeks a JOIN weeks b
  ON a.country_code = b.country_code AND a.week_start - b.week_start IN (7, 14, 21)
WHERE a.week_start >= DATE '2021-10-04' GROUP BY 1, 2, 3 HAVING count(*) = 3"""

KNOWN_AND_FINAL_DEATHS = f"""
WITH grid AS (
  SELECT known_on, side, known_on - unnest(range(1, 15))::INT AS fecha
  FROM (SELECT make_date(2021, m, 1) AS known_on, unnest(['capital', 'interior']) AS side
        FROM range(7, 13) months(m))),
reports AS (
  SELECT r.*, if(codigo_departamento = 1, 'capital', 'interior') AS side
  FROM ({USABLE_REPORTS}) r JOIN ({LATEST_RECORDS}) USING (codigo_municipio)),
counts AS (
  SELECT known_on, side, fecha, arg_max(muertes, (received_at, report_id)) AS latest,
         arg_max(muertes, (received_at, report_id)) FILTER (received_at < known_on) AS known
  FROM grid LEFT JOIN reports USING (side, fecha) GROUP BY known_on, side, fecha, codigo_municipio)
SELECT known_on, side, fecha, coalesce(sum(known), 0)::BIGINT AS known_deaths,
       coalesce(sum(latest), 0)::BIGINT AS final_deaths
FROM counts GROUP BY 1, 2, 3"""
