"""DuckDB reference SQL for the queries over delivered files."""

from tallyhouse.functions.rules_sql import parse_feed_date, null_if_missing
from tallyhouse.plans.municipal.queries_sql import PLACE_KEY, clean_cells, daily_summary
from tallyhouse.plans.national.queries_sql import (
    COUNT_LIST,
    clean_national,
    valid_lines,
)
from tallyhouse.sources.feeds import (
    COUNT_COLUMNS,
    LABEL_COLUMNS,
    MUNICIPAL,
    NATIONAL,
    FeedSchema,
)

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*)'


def _parse_csv_fields(line: str) -> str:
    return f"""CASE WHEN regexp_full_match({line}, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN [
      if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
      FOR f IN regexp_extract_all({line} || ',', '{_CSV_FIELD_PATTERN},', 1)] END"""


def files_with_status(feed: FeedSchema) -> str:
    """Build a query for a feed's files with their lines, header names and validation status."""
    required = list(feed.columns)
    days = f"[{parse_feed_date('n')} FOR n IN names IF {feed.has_days} AND n NOT IN {tuple(required)}]"
    header = "regexp_replace(lines[1], '^(\\x{FEFF}|ï»¿)', '')"
    return f"""
    SELECT *, CASE
      WHEN coalesce(csv_text, '') = '' THEN 'empty'
      WHEN names IS NULL OR NOT list_has_all(names, {required}) THEN 'missing_column'
      WHEN list_unique(names) < len(names) OR list_unique(days) < list_count(days)
        THEN 'repeated_column'
      WHEN list_count(days) < len(days) THEN 'bad_date_header'
      ELSE 'ok' END AS status
    FROM (SELECT *, {days} AS days
          FROM (SELECT *, {_parse_csv_fields(header)} AS names
                FROM (SELECT *, string_split(replace(csv_text, e'\\r\\n', e'\\n'), e'\\n') AS lines
                      FROM {feed.name}_files)))"""


def data_lines(feed: FeedSchema) -> str:
    """Build a query that splits the data lines of a feed's valid files into fields."""
    return f"""
    SELECT *, {_parse_csv_fields("line")} AS fields, coalesce(len(fields) > len(names), true) AS malformed
    FROM (SELECT file_id, fetched_at, names, unnest(lines) AS line,
                 generate_subscripts(lines, 1) AS line_no
          FROM ({files_with_status(feed)}) WHERE status = 'ok')
    WHERE line_no > 1 AND line <> ''"""


def _named_fields(feed: FeedSchema) -> str:
    field_exprs = {
        name: f"fields[list_position(names, '{header}')]"
        for header, name in feed.columns.items()
    }
    return ", ".join(
        f"{null_if_missing(expr, name)} AS {name}" for name, expr in field_exprs.items()
    )


def _audit(feed: FeedSchema) -> str:
    return f"""
    SELECT '{feed.name}' AS feed, file_id, status,
           if(status = 'ok', coalesce(n, 0), NULL) AS data_lines,
           if(status = 'ok', coalesce(n_malformed, 0), NULL) AS malformed_lines,
           if(status = 'ok', coalesce(n_short, 0), NULL) AS short_lines,
           if(status = 'empty', NULL, nullif(first_value(file_id) OVER (
             PARTITION BY csv_text ORDER BY fetched_at, file_id), file_id)) AS copy_of
    FROM ({files_with_status(feed)}) LEFT JOIN (
      SELECT file_id, count(*) AS n, count(*) FILTER (malformed) AS n_malformed,
             count(*) FILTER (len(fields) < len(names)) AS n_short
      FROM ({data_lines(feed)}) GROUP BY 1) USING (file_id)"""


NATIONAL_RECORDS = f"""
SELECT fetched_at, file_id, line_no, {_named_fields(NATIONAL)}
FROM ({data_lines(NATIONAL)}) WHERE NOT malformed"""

MUNICIPAL_RECORDS = f"""
SELECT fetched_at, file_id, line_no, {", ".join(LABEL_COLUMNS)}, {parse_feed_date("header_name")} AS fecha,
       {null_if_missing("cell")} AS muertes
FROM (SELECT fetched_at, file_id, line_no, {_named_fields(MUNICIPAL)},
             unnest(names) AS header_name, unnest(fields) AS cell
      FROM ({data_lines(MUNICIPAL)}) WHERE NOT malformed)
WHERE header_name NOT IN {LABEL_COLUMNS}"""

READ_NATIONAL_FILES = f"SELECT * EXCLUDE (fetched_at) FROM ({NATIONAL_RECORDS})"

READ_MUNICIPAL_FILES = f"SELECT * EXCLUDE (fetched_at) FROM ({MUNICIPAL_RECORDS})"

AUDIT_FEED_FILES = f"{_audit(NATIONAL)} UNION ALL {_audit(MUNICIPAL)}"

NATIONAL_VERSIONS = f"""
SELECT * FROM ({valid_lines(f"({NATIONAL_RECORDS})")})
QUALIFY row_number() OVER (PARTITION BY file_id, country_code, date_reported ORDER BY line_no) = 1
"""

MUNICIPAL_VERSIONS = f"""
SELECT c.*, file_id, fetched_at
FROM ({clean_cells(f"SELECT file_id AS sheet, * FROM ({MUNICIPAL_RECORDS})")}) c
JOIN municipal_files ON file_id = sheet"""

NATIONAL_REVISIONS = f"""
SELECT country_code, date_reported, file_id, measure, lag(file_id) OVER w AS previous_file_id,
       lag(new_value) OVER w AS old_value, new_value
FROM (SELECT *, unnest({list(COUNT_COLUMNS)}) AS measure, unnest([{COUNT_LIST}]) AS new_value
      FROM ({NATIONAL_VERSIONS}))
WINDOW w AS (PARTITION BY country_code, date_reported, measure ORDER BY fetched_at, file_id)
QUALIFY old_value <> new_value"""

MERGE_NATIONAL_FILES = f"""
SELECT country_code, date_reported, {COUNT_LIST}, file_id FROM ({NATIONAL_VERSIONS})
QUALIFY row_number() OVER (
  PARTITION BY country_code, date_reported ORDER BY fetched_at DESC, file_id DESC) = 1"""

MERGE_MUNICIPAL_FILES = f"""
SELECT {PLACE_KEY}, fecha, muertes, file_id FROM ({MUNICIPAL_VERSIONS})
QUALIFY row_number() OVER (PARTITION BY {PLACE_KEY}, fecha ORDER BY fetched_at DESC, file_id DESC) = 1
"""

UPDATE_DAILY_SUMMARY = daily_summary(
    f"(FROM ({MERGE_NATIONAL_FILES}) WHERE country_code = 'GT' AND year(date_reported) = 2021)",
    f"({MERGE_MUNICIPAL_FILES})",
    sums="BIGINT",
)

_AS_ONE_FEED = "SELECT 0 AS sheet, * REPLACE ({t: fetched_at, f: file_id, n: line_no} AS line_no) FROM"

CLEAN_NATIONAL_FILES = clean_national(f"({_AS_ONE_FEED} ({NATIONAL_RECORDS}))")

CLEAN_MUNICIPAL_FILES = f"""
FROM ({clean_cells(f"{_AS_ONE_FEED} ({MUNICIPAL_RECORDS})")}) WHERE year(fecha) = 2021"""
