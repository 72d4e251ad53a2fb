"""DuckDB reference SQL for the single-step queries."""

from tallyhouse.functions.rules_sql import (
    digits,
    parse_feed_date,
    has_only_name_chars,
    null_if_missing,
)
from tallyhouse.plans.deliveries.queries_sql import data_lines, files_with_status
from tallyhouse.plans.municipal.queries_sql import (
    LINES_MATCHING_MODAL_CODE,
    CLEAN_MUNICIPAL,
    SHEET_CELLS,
    LINES_WITH_MODAL_CODE,
)
from tallyhouse.plans.national.queries_sql import (
    CLEAN_NATIONAL,
    COUNT_LIST,
    SERIES_WITH_NULLS,
)
from tallyhouse.plans.register.queries_sql import INT_RANGE, USABLE_RECORDS
from tallyhouse.plans.reports.queries_sql import IS_ORPHAN
from tallyhouse.sources.feeds import COUNT_COLUMNS, LABEL_COLUMNS, MUNICIPAL, NATIONAL

_NATIONAL_COLUMNS = list(NATIONAL.columns.values())
_LABELS = f"line_no, {', '.join(LABEL_COLUMNS)}"
_LOAD_ORDER = "ORDER BY fecha, codigo_municipio, muertes, report_id"
_HAS_NULL = "codigo_municipio IS NULL OR fecha IS NULL OR muertes IS NULL"

CSV_TEXT_PARSE = f"""
SELECT file_id, line_no, (generate_subscripts(fields, 1) - 1)::INT AS place, unnest(fields) AS field
FROM ({data_lines(MUNICIPAL)}) WHERE NOT malformed"""

HEADER_REPAIR = rf"""
SELECT file_id, if(csv_text = '', NULL, regexp_replace(lines[1], '^(\x{{FEFF}}|ï»¿)', '')) AS header
FROM ({files_with_status(NATIONAL)})"""

NULL_TOKENS = f"""
SELECT line_no, {", ".join(f"{null_if_missing(name)} AS {name}" for name in _NATIONAL_COLUMNS)} FROM national_feed"""

RENAME_COLUMNS = """
SELECT line_no, date_reported AS fecha, country_code, country, who_region,
       new_cases AS casos_nuevos, cumulative_cases AS casos_acumulados,
       new_deaths AS muertes_nuevas, cumulative_deaths AS muertes_acumuladas
FROM national_feed"""

DROP_COLUMNS = f"SELECT line_no, date_reported, {COUNT_LIST} FROM national_feed"

PROJECT_COLUMNS = f"""
SELECT * EXCLUDE (line_no, country_code, country, who_region) FROM ({RENAME_COLUMNS})"""

UNPIVOT_WIDE = f"SELECT {_LABELS}, day_column, muertes FROM ({SHEET_CELLS})"

PARSE_DATE_LENIENT = f"""
SELECT line_no, date_reported, {parse_feed_date("date_reported")} AS fecha FROM national_feed"""

PARSE_DATE_STRICT = (
    f"SELECT fecha, count(muertes) AS cells FROM ({SHEET_CELLS}) GROUP BY 1"
)

FILTER_DIGITS = f"FROM national_feed WHERE {digits(*COUNT_COLUMNS)}"

CAST_INTEGERS = f"""
SELECT * REPLACE ({", ".join(f"{name}::BIGINT AS {name}" for name in COUNT_COLUMNS)})
FROM ({FILTER_DIGITS})"""

# Sharp s (U+00DF) is the only Latin-1 character that uppercases to two characters.
UPPER_CASE = f"""
SELECT * REPLACE (upper(replace(departamento, 'ß', 'ss')) AS departamento,
                  upper(replace(municipio, 'ß', 'ss')) AS municipio)
FROM (SELECT {_LABELS} FROM municipal_feed)"""

FORMAT_DATE = (
    "SELECT * REPLACE (strftime(fecha, '%Y-%m-%d') AS fecha) FROM death_reports"
)

FILTER_EQUALS = "FROM national_feed WHERE country_code = 'GT'"

FILTER_BETWEEN = f"""
SELECT {_LABELS} FROM municipal_feed
WHERE {digits("codigo_departamento")} AND try_cast(codigo_departamento AS BIGINT) BETWEEN 1 AND 22
"""

FILTER_YEAR = "FROM death_reports WHERE year(fecha) = 2021"

FILTER_NON_NEGATIVE = "FROM death_reports WHERE muertes >= 0"

FILTER_REGEX = f"""
SELECT {_LABELS} FROM municipal_feed
WHERE {has_only_name_chars("departamento")} AND {has_only_name_chars("municipio")}"""

DROP_NULL_KEYS = (
    "FROM death_reports WHERE codigo_municipio IS NOT NULL AND fecha IS NOT NULL"
)

DROP_EMPTY_ROWS = (
    f"FROM ({NULL_TOKENS}) WHERE coalesce({', '.join(_NATIONAL_COLUMNS)}) IS NOT NULL"
)

FILL_CONSTANT = f"""
SELECT * REPLACE (coalesce(new_cases, 0) AS new_cases, coalesce(new_deaths, 0) AS new_deaths)
FROM ({SERIES_WITH_NULLS})"""

FORWARD_FILL = f"""
SELECT * REPLACE (last_value(cumulative_cases IGNORE NULLS) OVER so_far AS cumulative_cases,
                  last_value(cumulative_deaths IGNORE NULLS) OVER so_far AS cumulative_deaths)
FROM ({SERIES_WITH_NULLS}) WINDOW so_far AS (PARTITION BY country_code ORDER BY date_reported)"""

SPLIT_BY_PREDICATE = """
SELECT *, if(codigo_departamento = 1, 'capital', 'other') AS side FROM municipality_records"""

GROUP_SUM = (
    f"SELECT fecha, sum(muertes)::BIGINT AS muertes FROM ({CLEAN_MUNICIPAL}) GROUP BY 1"
)

GROUP_MODE = f"SELECT DISTINCT departamento, winner AS codigo_departamento FROM ({LINES_WITH_MODAL_CODE})"

KEEP_MODAL_ROWS = f"SELECT {_LABELS} FROM ({LINES_MATCHING_MODAL_CODE})"

DISTINCT_ROWS = (
    "SELECT DISTINCT * EXCLUDE (record_id, received_at) FROM municipality_records"
)

DEDUP_KEEP_FIRST = """
FROM national_feed
QUALIFY row_number() OVER (PARTITION BY country_code, date_reported ORDER BY line_no) = 1"""

LEFT_JOIN = f"""
SELECT n.*, muertes FROM ({CLEAN_NATIONAL}) n LEFT JOIN ({GROUP_SUM}) ON fecha = date_reported"""

ATTACH_MEASURES = f"""
SELECT j.* EXCLUDE (muertes), muertes AS sheet_deaths, n_reports
FROM ({LEFT_JOIN}) j
LEFT JOIN (SELECT fecha, count(*) AS n_reports FROM death_reports GROUP BY 1)
  ON fecha = date_reported"""

CHECK_NOT_NULL = f"SELECT *, {_HAS_NULL} AS has_null FROM death_reports"

CHECK_DOMAIN = f"""
SELECT *, (length(nombre_municipio) > 50) IS TRUE AS too_long,
       (codigo_municipio NOT BETWEEN {INT_RANGE}
         OR poblacion NOT BETWEEN {INT_RANGE}) IS TRUE AS out_of_range
FROM municipality_records"""

CHECK_PRIMARY_KEY = """
SELECT *, codigo_municipio IS NOT NULL AND rank() OVER (
         PARTITION BY codigo_municipio ORDER BY received_at, record_id) > 1 AS repeated_key
FROM municipality_records"""

CHECK_FOREIGN_KEY = f"SELECT *, {IS_ORPHAN} AS no_parent FROM death_reports"

SORT_ROWS = f"SELECT DISTINCT * FROM death_reports {_LOAD_ORDER}"

SURROGATE_KEY = f"""
SELECT row_number() OVER ({_LOAD_ORDER}) AS id_muertes_municipio, * FROM ({SORT_ROWS})"""

ASSIGN_BATCHES = f"""
SELECT *, row_number() OVER ({_LOAD_ORDER}) AS row_no, (row_no - 1) // 50 + 1 AS batch_id
FROM ({SORT_ROWS})"""

ATOMIC_BATCHES = f"""
WITH checked AS (
  SELECT *, CASE WHEN {_HAS_NULL} THEN 'null_value'
                 WHEN codigo_municipio NOT BETWEEN {INT_RANGE}
                   OR muertes NOT BETWEEN {INT_RANGE} THEN 'out_of_range'
                 WHEN {IS_ORPHAN} THEN 'no_parent' END AS fault
  FROM ({ASSIGN_BATCHES})),
judged AS (SELECT *, count(fault) OVER (PARTITION BY batch_id) = 0 AS inserted FROM checked)
SELECT report_id, batch_id,
       if(inserted, row_number() OVER (PARTITION BY inserted ORDER BY row_no), NULL) AS accepted_no,
       if(inserted, NULL, coalesce(fault, 'batch_mate')) AS reason
FROM judged"""

LOAD_REPORT = f"""
SELECT unnest(['muertes_municipio', 'total']) AS table_name, count(*) AS rows_offered,
       count(accepted_no) AS rows_loaded,
       count(DISTINCT batch_id) FILTER (reason IS NULL) AS batches_inserted,
       count(DISTINCT batch_id) FILTER (reason IS NOT NULL) AS batches_failed
FROM ({ATOMIC_BATCHES})"""

TABLE_REFRESH = "SELECT DISTINCT * FROM municipality_records"

JDBC_APPEND = (
    f"SELECT record_id, codigo_municipio, nombre_municipio FROM ({USABLE_RECORDS})"
)
