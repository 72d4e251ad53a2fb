"""Expected results of the warehouse queries, expressed in DuckDB SQL.

Each load is a chain of CTEs with its own name prefix, such as ``a_municipio`` for a table's
validated rows and ``a_municipio_stored`` for its contents after the load.
Dimensions are validated batch by batch in a recursive CTE, mirroring sequential database inserts.
"""

from tallyhouse.functions.rules_sql import INT_MAX
from tallyhouse.plans.deliveries.queries_sql import (
    CLEAN_MUNICIPAL_FILES,
    CLEAN_NATIONAL_FILES,
)
from tallyhouse.plans.municipal.queries_sql import (
    CLEAN_MUNICIPAL,
    SHEET_CELLS,
    clean_cells,
    clean_municipal,
    daily_summary,
)
from tallyhouse.plans.national.queries_sql import (
    CLEAN_NATIONAL,
    CLEAN_NATIONAL_FILLED,
    clean_national,
)
from tallyhouse.plans.reports.queries_sql import LATEST_REPORTS
from tallyhouse.plans.warehouse.tables import DEATHS, SUMMARY, TABLES, WarehouseTable

_DEPARTMENTS_SELECT = (
    "SELECT DISTINCT codigo_departamento, departamento AS nombre_departamento"
)
_MUNICIPALITIES_SELECT = """
SELECT DISTINCT codigo_municipio, municipio AS nombre_municipio, codigo_departamento, poblacion"""
_FACTS_SELECT = "SELECT codigo_municipio, fecha, muertes"
_LOAD_SORT_KEYS = {
    "departamento": "codigo_departamento, nombre_departamento",
    "municipio": "codigo_municipio, nombre_municipio, codigo_departamento, poblacion",
    "muertes_municipio": "fecha, codigo_municipio, muertes",
    "general_data_by_fecha": "fecha",
}


def build_input_ctes(
    prefix: str, national_sql: str, municipal_sql: str, capital: int = 1
) -> str:
    """Build a ``<prefix>_<table>_offered`` CTE with the numbered input rows of each table."""
    deaths_cte = f"{prefix}_deaths"
    queries = [
        f"{select} FROM {deaths_cte}"
        for select in (_DEPARTMENTS_SELECT, _MUNICIPALITIES_SELECT, _FACTS_SELECT)
    ]
    queries.append(daily_summary(f"({national_sql})", deaths_cte, capital=capital))
    numbered_ctes = (
        f"""{prefix}_{table}_offered AS MATERIALIZED (
          SELECT *, row_number() OVER (ORDER BY {sort_keys}) AS row_no FROM ({query}))"""
        for (table, sort_keys), query in zip(
            _LOAD_SORT_KEYS.items(), queries, strict=True
        )
    )
    return f"{deaths_cte} AS MATERIALIZED ({municipal_sql}), {', '.join(numbered_ctes)}"


def _build_table_load_ctes(
    table: WarehouseTable, prefix: str, source: str, size: int, before: str | None
) -> str:
    cte_name = f"{prefix}_{table.name}"
    key = table.key
    columns = table.offered_columns
    column_list = ", ".join(columns)
    dtypes = table.columns
    existing_rows = (
        f"{before}_{table.name}_stored" if before else f"(SELECT 0 AS {key} LIMIT 0)"
    )
    orphan_check = "false"
    if parent := table.parent:
        orphan_check = f"{parent.key} NOT IN (SELECT {parent.key} FROM {prefix}_{parent.name}_stored)"
    length_checks = "".join(
        f"length({c}) > 50 OR " for c in columns if dtypes[c] == "string"
    )
    int_columns = ", ".join(c for c in columns if dtypes[c] == "int")
    validation_ctes = f"""{cte_name}_flagged AS MATERIALIZED (
      SELECT {column_list}, row_no, (row_no - 1) // {size} + 1 AS batch_id, {orphan_check} AS orphan,
             CASE WHEN {" OR ".join(f"{c} IS NULL" for c in columns)} THEN 'null_value'
                  WHEN {length_checks} false THEN 'too_long'
                  WHEN greatest({int_columns}) > {INT_MAX} THEN 'out_of_range' END AS fault
      FROM {source.format(table=table.name)})"""
    if table.has_generated_key:
        from_clause = f"{cte_name}_flagged"
        duplicate_check = "false"
        key_expr = f"row_number() OVER (ORDER BY row_no) + (SELECT count(*) FROM {existing_rows})"
    else:
        validation_ctes += f""", {cte_name}_turns(batch_id, held) AS (
          SELECT 1::BIGINT, (SELECT coalesce(list({key}::BIGINT), []) FROM {existing_rows})
          UNION ALL
          SELECT t.batch_id + 1,
                 if(sound AND list_unique(ks) = len(ks) AND NOT list_has_any(held, ks),
                    held || ks, held)
          FROM {cte_name}_turns t LEFT JOIN (
            SELECT batch_id, list({key}) AS ks, bool_and(fault IS NULL AND NOT orphan) AS sound
            FROM {cte_name}_flagged GROUP BY 1) b ON b.batch_id = t.batch_id
          WHERE t.batch_id < (SELECT max(batch_id) FROM {cte_name}_flagged))"""
        from_clause, key_expr = (
            f"{cte_name}_flagged JOIN {cte_name}_turns USING (batch_id)",
            key,
        )
        duplicate_check = f"""list_contains(held, {key})
          OR row_number() OVER (PARTITION BY batch_id, {key} ORDER BY row_no) > 1"""
    cast_columns = ", ".join(
        f"({key_expr if c == key else c})::{dtypes[c]} AS {c}" for c in dtypes
    )
    return f"""{validation_ctes}, {cte_name} AS MATERIALIZED (
      SELECT *, count(reason) OVER (PARTITION BY batch_id) = 0 AS inserted
      FROM (SELECT {column_list}, row_no, batch_id, coalesce(fault, CASE
              WHEN {duplicate_check} THEN 'repeated_key' WHEN orphan THEN 'no_parent' END) AS reason
            FROM {from_clause})),
    {cte_name}_stored AS MATERIALIZED (
      SELECT {cast_columns} FROM {cte_name} WHERE inserted {f"UNION ALL FROM {existing_rows}" if before else ""})"""


def build_load_ctes(
    prefix: str,
    source: str = "a_{table}_offered",
    size: int = 50,
    before: str | None = None,
) -> str:
    """Build the CTEs that load each table from ``source``, on top of load ``before`` if given."""
    return ", ".join(
        _build_table_load_ctes(table, prefix, source, size, before) for table in TABLES
    )


def _union_per_table(template: str) -> str:
    def render_select(table: WarehouseTable) -> str:
        code_expr = {DEATHS: "codigo_municipio", SUMMARY: "NULL"}.get(table, table.key)
        date_expr = "fecha" if table.has_generated_key else "NULL::DATE"
        select_body = template.format(
            table=table.name, key=table.key, code=code_expr, day=date_expr
        )
        return f"SELECT '{table.name}' AS table_name, {select_body}"

    return " UNION ALL ".join(map(render_select, TABLES))


def _build_load_stats_sql(prefix: str) -> str:
    return _union_per_table(
        f"""
    count(*) AS rows_offered, count(*) FILTER (inserted) AS rows_loaded,
    count(DISTINCT batch_id) FILTER (inserted) AS batches_inserted,
    count(DISTINCT batch_id) FILTER (NOT inserted) AS batches_failed FROM {prefix}_{{table}}"""
    )


def _build_table_stats_sql(prefix: str) -> str:
    return _union_per_table(
        f"""
    count(*) AS rows_stored, min({{key}})::BIGINT AS min_key, max({{key}})::BIGINT AS max_key,
    min({{day}}) AS first_date, max({{day}}) AS last_date FROM {prefix}_{{table}}_stored"""
    )


def build_load_report_sql(national_sql: str, municipal_sql: str) -> str:
    """Build the load report query, with a total row, for cleaned national and municipal data."""
    return f"""
    WITH RECURSIVE {build_input_ctes("a", national_sql, municipal_sql)}, {build_load_ctes("a")}, report AS ({_build_load_stats_sql("a")})
    FROM report UNION ALL SELECT 'total', sum(COLUMNS(* EXCLUDE table_name))::BIGINT FROM report"""


_INPUT_CTES = f"WITH RECURSIVE {build_input_ctes('a', CLEAN_NATIONAL, CLEAN_MUNICIPAL)}"
_LOAD_CTES = f"{_INPUT_CTES}, {build_load_ctes('a')}"
_NEXT_YEAR_INPUT_CTES = build_input_ctes(
    "b", clean_national(year=2022), clean_municipal(2022)
)

DIM_DEPARTMENT = f"{_DEPARTMENTS_SELECT} FROM ({CLEAN_MUNICIPAL})"

DIM_MUNICIPALITY = f"{_MUNICIPALITIES_SELECT} FROM ({CLEAN_MUNICIPAL})"

FACT_MUNICIPAL_DEATHS = f"{_FACTS_SELECT} FROM ({CLEAN_MUNICIPAL})"

DAILY_SUMMARY = daily_summary(f"({CLEAN_NATIONAL})", f"({CLEAN_MUNICIPAL})")

RECONCILE_NATIONAL_MUNICIPAL = f"""
SELECT coalesce(date_reported, m.fecha) AS fecha, min(new_deaths) AS national_deaths,
       sum(muertes)::BIGINT AS municipal_deaths, count(muertes) AS n_municipal_rows,
       national_deaths - municipal_deaths AS difference,
       CASE WHEN municipal_deaths IS NULL THEN 'national_only'
            WHEN national_deaths IS NULL THEN 'municipal_only'
            WHEN difference = 0 THEN 'equal' ELSE 'different' END AS status
FROM ({CLEAN_NATIONAL}) FULL JOIN ({CLEAN_MUNICIPAL}) m ON m.fecha = date_reported GROUP BY 1"""

LOAD_WAREHOUSE = build_load_report_sql(CLEAN_NATIONAL, CLEAN_MUNICIPAL)

# An empty database with no concurrent writers rejects the same batches as the constraint checks.
LOAD_INTO_LIVE_DATABASE = LOAD_WAREHOUSE

LOAD_BATCH_LOG = _LOAD_CTES + _union_per_table("""
batch_id, count(*) AS n_rows, count(reason) AS bad_rows, bool_and(inserted) AS inserted
FROM a_{table} GROUP BY batch_id""")

LOAD_REJECTED_ROWS = _LOAD_CTES + _union_per_table("""
row_no, batch_id, {code} AS codigo, {day} AS fecha, coalesce(reason, 'batch_mate') AS reason
FROM a_{table} WHERE NOT inserted""")

WAREHOUSE_AUDIT = f"""{_LOAD_CTES}
SELECT fecha, coalesce(o.n, 0) AS offered_rows, coalesce(o.total, 0)::BIGINT AS offered_deaths,
       coalesce(s.n, 0) AS stored_rows, coalesce(s.total, 0)::BIGINT AS stored_deaths,
       muertes_capital::BIGINT + muertes_interior AS summary_deaths,
       CASE WHEN summary_deaths IS NULL THEN 'no_summary'
            WHEN summary_deaths = stored_deaths THEN 'agrees' ELSE 'facts_lost' END AS status
FROM (SELECT fecha FROM a_deaths UNION SELECT fecha FROM a_general_data_by_fecha)
LEFT JOIN (SELECT fecha, count(*) AS n, sum(muertes) AS total FROM a_deaths GROUP BY 1) o
  USING (fecha)
LEFT JOIN (SELECT fecha, count(*) AS n, sum(muertes) AS total
           FROM a_muertes_municipio_stored GROUP BY 1) s USING (fecha)
LEFT JOIN a_general_data_by_fecha_stored USING (fecha)"""

LOAD_DIMENSIONS = f"""{_LOAD_CTES}
SELECT codigo_municipio, nombre_municipio, codigo_departamento, nombre_departamento, poblacion
FROM a_municipio_stored JOIN a_departamento_stored USING (codigo_departamento)"""

LOAD_MUNICIPAL_DEATHS = f"{_LOAD_CTES} FROM a_muertes_municipio_stored"

LOAD_DAILY_SUMMARY = f"{_LOAD_CTES} FROM a_general_data_by_fecha_stored"

LOAD_RESUME_AFTER_STOP = f"""{_LOAD_CTES}
SELECT fecha, count(*) AS n_rows, sum(muertes)::BIGINT AS muertes,
       min(id_muertes_municipio) AS first_id, max(id_muertes_municipio) AS last_id
FROM a_muertes_municipio_stored GROUP BY 1"""

LOAD_RETRY_BY_ROW = f"""{_LOAD_CTES}, {build_load_ctes("b", "(FROM a_{table} WHERE NOT inserted)", 1, "a")}
SELECT table_name, a.rows_offered, a.rows_loaded AS loaded_in_batches, b.rows_loaded AS recovered,
       b.batches_failed AS still_rejected
FROM ({_build_load_stats_sql("a")}) a JOIN ({_build_load_stats_sql("b")}) b USING (table_name)"""

_BATCH_SIZES = (1, 10, 50, 500)

LOAD_DRY_RUN = f"""{_INPUT_CTES}, {", ".join(build_load_ctes(f"s{n}", size=n) for n in _BATCH_SIZES)}
{" UNION ALL ".join(f"SELECT {n} AS batch_size, * FROM ({_build_load_stats_sql(f's{n}')})" for n in _BATCH_SIZES)}"""

WAREHOUSE_REFRESH = f"""
WITH RECURSIVE {_NEXT_YEAR_INPUT_CTES}, {build_load_ctes("b", "b_{table}_offered")} {_build_table_stats_sql("b")}"""

WAREHOUSE_APPEND_YEAR = f"""{_LOAD_CTES}, {_NEXT_YEAR_INPUT_CTES}, {build_load_ctes("b", "b_{table}_offered", before="a")}
SELECT 2021 AS load_year, r.*, rows_stored, max_key
FROM ({_build_load_stats_sql("a")}) r JOIN ({_build_table_stats_sql("a")}) USING (table_name)
UNION ALL
SELECT 2022, r.*, rows_stored, max_key
FROM ({_build_load_stats_sql("b")}) r JOIN ({_build_table_stats_sql("b")}) USING (table_name)"""

APPLY_DEATH_CORRECTIONS = f"""{_LOAD_CTES},
corrections AS (
  SELECT codigo_municipio, fecha, muertes AS reported FROM ({LATEST_REPORTS})
  SEMI JOIN a_municipio_stored USING (codigo_municipio) WHERE year(fecha) = 2021)
SELECT id_muertes_municipio, f.codigo_municipio, fecha, coalesce(reported, muertes)::INT AS muertes,
       if(reported <> f.muertes, 'updated', 'kept') AS outcome
FROM a_muertes_municipio_stored f LEFT JOIN corrections USING (codigo_municipio, fecha)
UNION ALL
SELECT row_number() OVER (ORDER BY fecha, codigo_municipio)
         + (SELECT count(*) FROM a_muertes_municipio_stored),
       codigo_municipio::INT, fecha, reported::INT, 'inserted'
FROM corrections ANTI JOIN a_muertes_municipio_stored USING (codigo_municipio, fecha)"""

WAREHOUSE_TO_DATABASE = f"""{_LOAD_CTES}
SELECT table_name, rows_stored, max_key, (CASE table_name
  WHEN 'departamento' THEN (SELECT sum(length(nombre_departamento)) FROM a_departamento_stored)
  WHEN 'municipio' THEN (SELECT sum(poblacion) FROM a_municipio_stored)
  WHEN 'muertes_municipio' THEN (SELECT sum(muertes) FROM a_muertes_municipio_stored)
  ELSE (SELECT sum(muertes_capital) + sum(muertes_interior) FROM a_general_data_by_fecha_stored)
  END)::BIGINT AS control_total
FROM ({_build_table_stats_sql("a")})"""

_LOCAL_RULES_INPUT_CTES = build_input_ctes(
    "a",
    f"FROM ({CLEAN_NATIONAL_FILLED}) WHERE country_code = 'GT'",
    f"FROM ({clean_cells(SHEET_CELLS, last_code=99)}) WHERE year(fecha) = 2021",
    capital=2,
)

LOAD_WITH_LOCAL_RULES = f"""WITH RECURSIVE {_LOCAL_RULES_INPUT_CTES}, {build_load_ctes("a")}
SELECT *, (SELECT count(*) FROM a_muertes_municipio_stored WHERE fecha = s.fecha) AS stored_facts
FROM a_general_data_by_fecha_stored s"""

PUBLISH_ANALYSIS_TABLE = f"""{_LOAD_CTES}
SELECT id_muertes_municipio, fecha, codigo_municipio, nombre_municipio, poblacion,
       codigo_departamento, nombre_departamento,
       if(codigo_departamento = 1, 'capital', 'interior') AS side, muertes,
       if(codigo_departamento = 1, muertes_capital, muertes_interior) AS side_deaths,
       casos_nuevos, casos_acumulados, muertes_nuevas, muertes_acumuladas
FROM a_muertes_municipio_stored JOIN a_municipio_stored USING (codigo_municipio)
JOIN a_departamento_stored USING (codigo_departamento)
LEFT JOIN a_general_data_by_fecha_stored USING (fecha)"""


def _build_table_diff_sql(table: str, row_key: str, *value_columns: str) -> str:
    list_aggs = ", ".join(
        f"list({name} ORDER BY {name}) AS {name}" for name in value_columns
    )
    old_sql, new_sql = (
        f"(SELECT {row_key} AS row_key, count(*) AS n, {list_aggs} FROM {prefix}_{table}_stored GROUP BY 1)"
        for prefix in "ab"
    )
    change_exprs = ", ".join(
        f"if(o.{name} <> n.{name}, '{name}', NULL)" for name in value_columns
    )
    return f"""
    SELECT '{table}' AS table_name, row_key,
           if(o.n IS NULL, 'added', if(n.n IS NULL, 'removed', 'changed')) AS change,
           coalesce(o.n, 0) AS old_rows, coalesce(n.n, 0) AS new_rows,
           nullif(concat_ws(',', {change_exprs}), '') AS changed_columns
    FROM {old_sql} o FULL JOIN {new_sql} n USING (row_key)
    WHERE change <> 'changed' OR changed_columns IS NOT NULL"""


WAREHOUSE_DIFF = f"""{_LOAD_CTES}, {build_input_ctes("b", CLEAN_NATIONAL_FILES, CLEAN_MUNICIPAL_FILES)},
{build_load_ctes("b", "b_{table}_offered")}
{_build_table_diff_sql("departamento", "codigo_departamento::TEXT", "nombre_departamento")}
UNION ALL {_build_table_diff_sql(
    "municipio", "codigo_municipio::TEXT", "codigo_departamento", "nombre_municipio", "poblacion")}
UNION ALL {_build_table_diff_sql("muertes_municipio", "codigo_municipio || '/' || fecha", "muertes")}
UNION ALL {_build_table_diff_sql(
    "general_data_by_fecha", "fecha::TEXT", "casos_acumulados", "casos_nuevos",
    "muertes_acumuladas", "muertes_capital", "muertes_interior", "muertes_nuevas")}"""

TRACE_LOAD_LOSSES = f"""{_LOAD_CTES},
cells AS MATERIALIZED (
  FROM ({clean_cells(SHEET_CELLS, origin="line_no")}) WHERE year(fecha) = 2021),
lost AS MATERIALIZED (
  SELECT 'departamento' AS table_name, 0 AS depth, row_no, batch_id, reason,
         codigo_departamento AS codigo, NULL::DATE AS fecha, NULL::BIGINT AS parent,
         (SELECT min(line_no) FROM cells WHERE (codigo_departamento, departamento)
            = (r.codigo_departamento, r.nombre_departamento)) AS line_no
  FROM a_departamento r WHERE NOT inserted
  UNION ALL
  SELECT 'municipio', 1, row_no, batch_id, reason, codigo_municipio, NULL, codigo_departamento,
         (SELECT min(line_no) FROM cells
          WHERE codigo_municipio = r.codigo_municipio AND municipio = r.nombre_municipio
            AND codigo_departamento = r.codigo_departamento AND poblacion = r.poblacion)
  FROM a_municipio r WHERE NOT inserted
  UNION ALL
  SELECT 'muertes_municipio', 2, row_no, batch_id, reason, codigo_municipio, fecha,
         codigo_municipio,
         (SELECT min(line_no) FROM cells
          WHERE codigo_municipio = r.codigo_municipio AND fecha = r.fecha AND muertes = r.muertes)
  FROM a_muertes_municipio r WHERE NOT inserted
  UNION ALL
  SELECT 'general_data_by_fecha', 3, row_no, batch_id, reason, NULL, fecha, NULL, NULL
  FROM a_general_data_by_fecha WHERE NOT inserted),
failures AS MATERIALIZED (
  SELECT *, count(*) OVER batch AS n FROM lost WINDOW batch AS (PARTITION BY depth, batch_id)
  QUALIFY row_no = min(row_no) FILTER (reason IS NOT NULL) OVER batch),
blame(lost_depth, n, depth, batch_id) AS (
  SELECT depth, n, depth, batch_id FROM failures
  UNION ALL
  SELECT lost_depth, b.n, p.depth, p.batch_id
  FROM blame b JOIN failures f USING (depth, batch_id)
  JOIN (SELECT depth, codigo, min(batch_id) AS batch_id FROM lost GROUP BY 1, 2) p
    ON p.depth = b.depth - 1 AND p.codigo = f.parent
  WHERE f.reason = 'no_parent')
SELECT table_name, row_no, codigo, fecha, reason, line_no, count(*) AS batches_lost,
       sum(if(lost_depth = 0, b.n, 0))::BIGINT AS departments_lost,
       sum(if(lost_depth = 1, b.n, 0))::BIGINT AS municipalities_lost,
       sum(if(lost_depth = 2, b.n, 0))::BIGINT AS facts_lost,
       sum(if(lost_depth = 3, b.n, 0))::BIGINT AS summary_days_lost
FROM blame b JOIN failures USING (depth, batch_id) WHERE reason <> 'no_parent' GROUP BY ALL"""
