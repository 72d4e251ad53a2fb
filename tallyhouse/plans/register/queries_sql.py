"""DuckDB reference SQL for the register queries."""

from tallyhouse.functions.rules_sql import INT_MAX, normalize_name, is_valid_name

INT_RANGE = f"{-INT_MAX - 1} AND {INT_MAX}"

USABLE_RECORDS = f"""
SELECT DISTINCT * FROM municipality_records
WHERE codigo_municipio IS NOT NULL AND {is_valid_name("nombre_municipio")}
  AND length(nombre_municipio) <= 50 AND codigo_departamento BETWEEN 1 AND 22
  AND poblacion BETWEEN 0 AND {INT_MAX}"""

LATEST_RECORDS = f"""
SELECT * FROM ({USABLE_RECORDS})
QUALIFY row_number() OVER (
  PARTITION BY codigo_municipio ORDER BY received_at DESC, record_id DESC) = 1"""

CHECK_MUNICIPALITY_RECORDS = f"""
SELECT record_id, copies,
       codigo_municipio IS NULL OR nombre_municipio IS NULL
         OR codigo_departamento IS NULL OR poblacion IS NULL AS has_null,
       (length(nombre_municipio) > 50) IS TRUE AS too_long,
       (codigo_municipio NOT BETWEEN {INT_RANGE}
         OR poblacion NOT BETWEEN {INT_RANGE}) IS TRUE AS out_of_range,
       (codigo_departamento NOT BETWEEN 1 AND 22) IS TRUE AS no_parent,
       codigo_municipio IS NOT NULL AND row_number() OVER (
         PARTITION BY codigo_municipio ORDER BY received_at, record_id) > 1 AS repeated_key
FROM (SELECT *, count(*) AS copies FROM municipality_records GROUP BY ALL)"""

UPSERT_MUNICIPALITIES = f"""
SELECT codigo_municipio, upper(nombre_municipio) AS nombre_municipio, codigo_departamento,
       poblacion::INT AS poblacion, record_id
FROM ({LATEST_RECORDS})"""

MUNICIPALITY_HISTORY = f"""
WITH changes AS (
  SELECT *, (upper(nombre_municipio), codigo_departamento, poblacion) AS entry
  FROM ({USABLE_RECORDS})
  QUALIFY entry IS DISTINCT FROM
    lag(entry) OVER (PARTITION BY codigo_municipio ORDER BY received_at, record_id))
SELECT codigo_municipio, row_number() OVER w AS version_no,
       upper(nombre_municipio) AS nombre_municipio, codigo_departamento,
       poblacion::INT AS poblacion, received_at AS valid_from, lead(received_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY codigo_municipio ORDER BY received_at, record_id)"""

MUNICIPALITY_NAME_VARIANTS = f"""
WITH named AS (
  SELECT *, {normalize_name("nombre_municipio")} AS name FROM ({LATEST_RECORDS}) WHERE name <> '')
SELECT a.codigo_municipio AS code_a, b.codigo_municipio AS code_b, codigo_departamento,
       levenshtein(a.name, b.name)::INT AS distance
FROM named a JOIN named b USING (codigo_departamento) WHERE code_a < code_b AND distance <= 1"""

MUNICIPALITY_IDENTITY_GROUPS = f"""
WITH RECURSIVE named AS (SELECT *, {normalize_name("nombre_municipio")} AS name FROM ({USABLE_RECORDS})),
links AS (
  SELECT DISTINCT a.codigo_municipio AS source, b.codigo_municipio AS neighbour
  FROM named a JOIN named b USING (codigo_departamento, name) WHERE name <> ''),
reach(code, other) AS (
  SELECT codigo_municipio, codigo_municipio FROM named
  UNION
  SELECT code, neighbour FROM reach JOIN links ON source = other)
SELECT code AS codigo_municipio, min(other) AS group_code, count(*) AS group_size,
       arg_max(other, (received_at, record_id)) AS current_code
FROM reach JOIN ({LATEST_RECORDS}) r ON r.codigo_municipio = other GROUP BY 1"""
