"""DuckDB SQL equivalents of the municipal feed queries."""

from tallyhouse.functions.rules_sql import (
    INT_MAX,
    digits,
    missing,
    is_valid_name,
    parse_integer,
)

PLACE_KEY = "codigo_departamento, codigo_municipio"
_LABELS = "departamento, codigo_departamento, municipio, codigo_municipio, poblacion"


def _first_invalid_label(last_code: int = 22) -> str:
    return f"""CASE
    WHEN NOT {digits("codigo_departamento")}
      OR try_cast(codigo_departamento AS BIGINT) NOT BETWEEN 1 AND {last_code}
      THEN 'department_code'
    WHEN NOT {is_valid_name("departamento")} THEN 'department_name'
    WHEN NOT {is_valid_name("municipio")} THEN 'municipality_name'
    WHEN NOT {digits("codigo_municipio")} THEN 'municipality_code'
    WHEN NOT {digits("poblacion")} THEN 'population' END"""


def _valid_lines(source: str, last_code: int = 22) -> str:
    return f"""
    SELECT DISTINCT sheet, line_no, departamento, municipio,
           try_cast(codigo_departamento AS BIGINT) AS codigo_departamento,
           try_cast(codigo_municipio AS BIGINT) AS codigo_municipio,
           try_cast(poblacion AS BIGINT) AS poblacion
    FROM (FROM {source} WHERE {_first_invalid_label(last_code)} IS NULL)"""


def _lines_with_modal_code(source: str, last_code: int = 22) -> str:
    return f"""
    SELECT *, first_value(codigo_departamento) OVER (
             PARTITION BY sheet, departamento ORDER BY votes DESC, codigo_departamento) AS winner
    FROM (SELECT *, count(*) OVER (PARTITION BY sheet, departamento, codigo_departamento) AS votes
          FROM ({_valid_lines(source, last_code)}))"""


def clean_cells(cells_sql: str, last_code: int = 22, origin: str = "sheet") -> str:
    """Build SQL that validates and deduplicates raw cells within each ``sheet``."""
    return f"""
    WITH raw_cells AS ({cells_sql}),
    first_cells AS (
      SELECT l.*, fecha, {parse_integer("c.muertes")} AS muertes
      FROM ({_lines_with_modal_code("raw_cells", last_code)}) l JOIN raw_cells c USING (sheet, line_no)
      WHERE l.codigo_departamento = winner
      QUALIFY row_number() OVER (
        PARTITION BY sheet, l.codigo_departamento, l.codigo_municipio, fecha ORDER BY line_no) = 1)
    SELECT {origin}, codigo_departamento, upper(departamento) AS departamento, codigo_municipio,
           upper(municipio) AS municipio, poblacion, fecha, muertes
    FROM first_cells WHERE muertes >= 0"""


SHEET_CELLS = f"""
SELECT 0 AS sheet, line_no, {_LABELS}, day_column,
       strptime(day_column, 'd_%m_%d_%Y')::DATE AS fecha, muertes
FROM municipal_feed UNPIVOT INCLUDE NULLS (muertes FOR day_column IN (COLUMNS('^d_')))"""


def clean_municipal(year: int = 2021) -> str:
    """Build SQL that selects the cleaned municipal rows for one year."""
    return f"SELECT * EXCLUDE (sheet) FROM ({clean_cells(SHEET_CELLS)}) WHERE year(fecha) = {year}"


def daily_summary(
    national_source: str,
    municipal_source: str,
    sums: str = "DECIMAL(38, 0)",
    capital: int = 1,
) -> str:
    """Build SQL that joins the cleaned national series to daily capital and interior deaths."""
    return f"""
    SELECT date_reported AS fecha, new_cases AS casos_nuevos, cumulative_cases AS casos_acumulados,
           new_deaths AS muertes_nuevas, cumulative_deaths AS muertes_acumuladas,
           (sum(muertes) FILTER (codigo_departamento = {capital}))::{sums} AS muertes_capital,
           (sum(muertes) FILTER (codigo_departamento <> {capital}))::{sums} AS muertes_interior
    FROM {national_source} n LEFT JOIN {municipal_source} m ON m.fecha = date_reported GROUP BY 1, 2, 3, 4, 5"""


CLEAN_MUNICIPAL = clean_municipal()

PLAUSIBLE_DEATHS = f"SELECT * FROM ({CLEAN_MUNICIPAL}) WHERE muertes <= {INT_MAX}"

LINES_WITH_MODAL_CODE = _lines_with_modal_code(
    f"(SELECT 0 AS sheet, line_no, {_LABELS} FROM municipal_feed)"
)

LINES_MATCHING_MODAL_CODE = (
    f"SELECT * FROM ({LINES_WITH_MODAL_CODE}) WHERE codigo_departamento = winner"
)

MUNICIPAL_REJECTS = f"""
SELECT line_no, {_first_invalid_label()} AS reason, NULL::BIGINT AS expected_code
FROM municipal_feed WHERE reason IS NOT NULL
UNION ALL
SELECT line_no, 'minority_code', winner FROM ({LINES_WITH_MODAL_CODE}) WHERE codigo_departamento <> winner"""

DEPARTMENT_CODE_VOTES = f"""
WITH tally AS (
  SELECT DISTINCT departamento, codigo_departamento, votes, winner FROM ({LINES_WITH_MODAL_CODE}))
SELECT departamento, codigo_departamento, votes, codigo_departamento = winner AS wins,
       votes = max(votes) OVER (PARTITION BY departamento)
         AND count(*) OVER (PARTITION BY departamento, votes) > 1 AS tied
FROM tally"""

MUNICIPAL_CELL_OUTCOMES = f"""
WITH agreed AS (
  SELECT *, line_no > min(line_no) OVER (PARTITION BY {PLACE_KEY}) AS is_repeat FROM ({LINES_MATCHING_MODAL_CODE})),
outcomes AS (
  SELECT l.codigo_departamento, fecha,
         CASE WHEN is_repeat THEN 'repeated'
              WHEN {missing("muertes")} THEN 'missing'
              WHEN {parse_integer("muertes")} IS NULL THEN 'unreadable'
              WHEN {parse_integer("muertes")} < 0 THEN 'negative'
              ELSE 'kept' END AS outcome
  FROM agreed l JOIN ({SHEET_CELLS}) USING (line_no) WHERE year(fecha) = 2021)
SELECT codigo_departamento, fecha,
       count(*) FILTER (outcome = 'repeated') AS n_repeated,
       count(*) FILTER (outcome = 'missing') AS n_missing,
       count(*) FILTER (outcome = 'unreadable') AS n_unreadable,
       count(*) FILTER (outcome = 'negative') AS n_negative,
       count(*) FILTER (outcome = 'kept') AS n_kept
FROM outcomes GROUP BY 1, 2"""

_VARIANTS = """
unnest(['departamento', 'municipio']) AS table_name,
unnest([codigo_departamento, codigo_municipio]) AS codigo,
unnest([{n: upper(departamento), d: 0, p: 0},
        {n: upper(municipio), d: codigo_departamento, p: poblacion}]) AS v"""

DIMENSION_CONFLICTS = f"""
WITH lines AS (
  SELECT *, first_value(v) OVER (PARTITION BY table_name, codigo ORDER BY line_no) AS first_v
  FROM (SELECT line_no, {_VARIANTS} FROM ({LINES_MATCHING_MODAL_CODE}))),
offered AS (
  SELECT table_name, codigo, count(DISTINCT v) AS n_offered
  FROM (SELECT {_VARIANTS} FROM (SELECT DISTINCT {_LABELS} FROM ({CLEAN_MUNICIPAL})))
  GROUP BY 1, 2)
SELECT table_name, codigo, count(DISTINCT v) AS n_variants,
       count(DISTINCT v.n) > 1 AS name_differs, count(DISTINCT v.d) > 1 AS department_differs,
       count(DISTINCT v.p) > 1 AS population_differs, min(line_no) AS first_line_no,
       min(line_no) FILTER (v <> first_v) AS clash_line_no,
       coalesce(max(n_offered), 0) > 1 AS breaks_key
FROM lines LEFT JOIN offered USING (table_name, codigo) GROUP BY 1, 2 HAVING n_variants > 1"""

MUNICIPAL_REPORTING_GAPS = f"""
WITH deaths AS ({CLEAN_MUNICIPAL}),
calendar AS (
  SELECT {PLACE_KEY}, DATE '2021-01-01' + unnest(range(365))::INT AS fecha FROM deaths GROUP BY 1, 2),
lacking AS (
  SELECT *, fecha - (row_number() OVER (PARTITION BY {PLACE_KEY} ORDER BY fecha))::INT AS run
  FROM calendar ANTI JOIN deaths USING ({PLACE_KEY}, fecha))
SELECT {PLACE_KEY}, min(fecha) AS gap_start, max(fecha) AS gap_end, count(*)::INT AS n_days
FROM lacking GROUP BY {PLACE_KEY}, run"""

DEATHS_ROLLUP = f"""
WITH periods AS (
  SELECT {PLACE_KEY}, poblacion, period, sum(muertes) AS deaths
  FROM (SELECT *, unnest([strftime(fecha, '%Y-%m'), '2021']) AS period FROM ({PLAUSIBLE_DEATHS}))
  GROUP BY ALL),
areas AS (
  SELECT unnest(['municipality', 'department', 'country']) AS scope,
         unnest([p.codigo_departamento, p.codigo_departamento, -1]) AS codigo_departamento,
         unnest([p.codigo_municipio, -1, -1]) AS codigo_municipio,
         period, deaths, poblacion AS people
  FROM periods p)
SELECT scope, {PLACE_KEY}, period, sum(deaths)::BIGINT AS muertes, count(*) AS n_municipalities,
       sum(people)::BIGINT AS poblacion, 1e5 * muertes / nullif(poblacion, 0) AS deaths_per_100k
FROM areas GROUP BY 1, 2, 3, 4"""

MORTALITY_RANKING = f"""
WITH rates AS (
  SELECT {PLACE_KEY}, municipio, poblacion, sum(d.muertes)::BIGINT AS muertes,
         1e5 * sum(d.muertes) / poblacion AS deaths_per_100k
  FROM ({PLAUSIBLE_DEATHS}) d WHERE poblacion > 0 GROUP BY 1, 2, 3, 4)
SELECT codigo_departamento,
       (row_number() OVER (PARTITION BY codigo_departamento
                           ORDER BY deaths_per_100k DESC, codigo_municipio))::INT AS rank_no,
       * EXCLUDE (codigo_departamento)
FROM rates QUALIFY rank_no <= 10"""

MUNICIPAL_RUNNING_DEATHS = f"""
SELECT {PLACE_KEY}, fecha, (sum(muertes) OVER so_far)::BIGINT AS deaths_to_date,
       (sum(muertes) OVER seven_days)::BIGINT AS deaths_7d, count(*) OVER seven_days AS days_7d
FROM ({PLAUSIBLE_DEATHS})
WINDOW so_far AS (PARTITION BY {PLACE_KEY} ORDER BY fecha),
       seven_days AS (PARTITION BY {PLACE_KEY} ORDER BY fecha RANGE INTERVAL 6 DAYS PRECEDING)"""

CAPITAL_INTERIOR_RATES = f"""
SELECT date_trunc('week', fecha)::DATE AS week_start,
       (sum(muertes) FILTER (capital))::BIGINT AS muertes_capital,
       (sum(muertes) FILTER (NOT capital))::BIGINT AS muertes_interior,
       1e5 * muertes_capital / nullif(sum(poblacion) FILTER (capital), 0) AS rate_capital,
       1e5 * muertes_interior / nullif(sum(poblacion) FILTER (NOT capital), 0) AS rate_interior,
       rate_capital / nullif(rate_interior, 0) AS rate_ratio
FROM (SELECT *, codigo_departamento = 1 AS capital FROM ({PLAUSIBLE_DEATHS})) GROUP BY 1"""

BACKFILL_ALL_YEARS = f"""
SELECT year(fecha)::INT AS report_year, {PLACE_KEY}, count(*) AS n_days,
       sum(muertes)::BIGINT AS muertes, min(fecha) AS first_date, max(fecha) AS last_date
FROM ({clean_cells(SHEET_CELLS)}) GROUP BY 1, 2, 3"""

_MONTHLY_SUMS = ", ".join(
    f"(sum(muertes) FILTER (month(fecha) = {month}))::BIGINT AS m{month:02d}"
    for month in range(1, 13)
)

EXPORT_MONTHLY_SHEET = f"""
SELECT {PLACE_KEY}, municipio, poblacion, {_MONTHLY_SUMS} FROM ({PLAUSIBLE_DEATHS}) GROUP BY ALL"""
