"""DuckDB SQL equivalents of the national feed queries."""

from tallyhouse.functions.rules_sql import (
    digits,
    parse_feed_date,
    missing,
    null_if_missing,
)
from tallyhouse.sources.feeds import COUNT_COLUMNS, NATIONAL

COUNT_LIST = ", ".join(COUNT_COLUMNS)
_TYPED_COUNTS = ", ".join(
    f"try_cast({name} AS BIGINT) AS {name}" for name in COUNT_COLUMNS
)
_QUALIFY_FIRST_LINE = "QUALIFY row_number() OVER (PARTITION BY country_code, date_reported ORDER BY line_no) = 1"


def valid_lines(source: str) -> str:
    """Build SQL that selects and casts lines with a country, a valid date and four valid counts."""
    return f"""
    SELECT * REPLACE ({parse_feed_date("date_reported")} AS date_reported, {_TYPED_COUNTS})
    FROM {source}
    WHERE NOT {missing("country_code")} AND {parse_feed_date("date_reported")} IS NOT NULL
      AND {digits(*COUNT_COLUMNS)}"""


def clean_national(source: str = "national_feed", year: int = 2021) -> str:
    """Build SQL that selects one year of cleaned rows for Guatemala (GT) from ``source``."""
    return f"""
    SELECT date_reported, {COUNT_LIST} FROM ({valid_lines(source)})
    WHERE country_code = 'GT' AND year(date_reported) = {year} {_QUALIFY_FIRST_LINE}"""


VALID_LINES = valid_lines("national_feed")

DEDUPLICATED_LINES = f"SELECT * FROM ({VALID_LINES}) {_QUALIFY_FIRST_LINE}"

CLEAN_NATIONAL = clean_national()

CLEAN_NATIONAL_ALL = f"""
SELECT country_code, date_reported, {null_if_missing("who_region")} AS who_region, {COUNT_LIST}
FROM ({DEDUPLICATED_LINES})"""

SERIES_WITH_NULLS = f"""
SELECT country_code, date_reported, {COUNT_LIST}
FROM (SELECT line_no, country_code, {parse_feed_date("date_reported")} AS date_reported, {_TYPED_COUNTS}
      FROM national_feed
      WHERE NOT {missing("country_code")}
        AND {" AND ".join(f"({digits(name)} OR {missing(name)})" for name in COUNT_COLUMNS)})
WHERE year(date_reported) = 2021 {_QUALIFY_FIRST_LINE}"""

CLEAN_NATIONAL_FILLED = f"""
SELECT country_code, date_reported,
       coalesce(new_cases, 0) AS new_cases,
       last_value(cumulative_cases IGNORE NULLS) OVER so_far AS cumulative_cases,
       coalesce(new_deaths, 0) AS new_deaths,
       last_value(cumulative_deaths IGNORE NULLS) OVER so_far AS cumulative_deaths,
       {" OR ".join(f"s.{name} IS NULL" for name in COUNT_COLUMNS)} AS had_missing
FROM ({SERIES_WITH_NULLS}) s
WINDOW so_far AS (PARTITION BY country_code ORDER BY date_reported)"""

NATIONAL_FULL_CALENDAR = f"""
WITH series AS ({CLEAN_NATIONAL_ALL}),
calendar AS (
  SELECT country_code,
         unnest(generate_series(min(date_reported), max(date_reported), INTERVAL 1 DAY))::DATE AS d
  FROM series GROUP BY 1)
SELECT c.country_code, d AS date_reported,
       if(d = s.date_reported, new_cases, 0) AS new_cases, cumulative_cases,
       if(d = s.date_reported, new_deaths, 0) AS new_deaths, cumulative_deaths,
       d = s.date_reported AS reported
FROM calendar c ASOF JOIN series s ON c.country_code = s.country_code AND d >= s.date_reported"""

NATIONAL_REJECTS = f"""
WITH judged AS (
  SELECT line_no, CASE
    WHEN {" AND ".join(map(missing, NATIONAL.columns.values()))} THEN 'empty_row'
    WHEN {missing("country_code")} THEN 'no_country'
    WHEN {parse_feed_date("date_reported")} IS NULL THEN 'bad_date'
    WHEN {" OR ".join(map(missing, COUNT_COLUMNS))} THEN 'missing_count'
    WHEN NOT {digits(*COUNT_COLUMNS)} THEN 'bad_count' END AS reason
  FROM national_feed)
SELECT line_no, reason, NULL::BIGINT AS kept_line_no FROM judged WHERE reason IS NOT NULL
UNION ALL
SELECT line_no, 'repeated_date', min(line_no) OVER (PARTITION BY country_code, date_reported) AS k
FROM ({VALID_LINES}) QUALIFY k < line_no"""

NATIONAL_CONFLICTING_REPEATS = f"""
SELECT country_code, date_reported, count(*) AS n_lines,
       count(DISTINCT ({COUNT_LIST})) AS n_versions,
       arg_min(new_cases, line_no) AS first_new_cases,
       arg_max(new_cases, line_no) AS last_new_cases,
       arg_min(new_deaths, line_no) AS first_new_deaths,
       arg_max(new_deaths, line_no) AS last_new_deaths
FROM ({VALID_LINES}) GROUP BY 1, 2 HAVING n_versions > 1"""

CUMULATIVE_BREAKS = f"""
WITH measures AS (
  SELECT country_code, date_reported, unnest(['cases', 'deaths']) AS measure,
         unnest([cumulative_cases, cumulative_deaths]) AS total,
         unnest([new_cases, new_deaths]) AS new_count
  FROM ({CLEAN_NATIONAL_ALL}))
SELECT country_code, date_reported, measure, lag(date_reported) OVER w AS previous_date,
       total - lag(total) OVER w AS total_change, new_count,
       CASE WHEN total_change < 0 THEN 'decrease'
            WHEN date_reported - previous_date = 1 AND total_change <> new_count THEN 'mismatch'
       END AS problem
FROM measures WINDOW w AS (PARTITION BY country_code, measure ORDER BY date_reported)
QUALIFY problem IS NOT NULL"""

REGION_WEEKLY_TOTALS = f"""
WITH scoped AS (
  SELECT unnest(['region', 'world']) AS scope,
         unnest([coalesce(s.who_region, 'UNKNOWN'), 'ALL']) AS who_region,
         date_trunc('week', date_reported)::DATE AS week_start, country_code, new_cases, new_deaths
  FROM ({CLEAN_NATIONAL_ALL}) s)
SELECT scope, who_region, week_start, count(DISTINCT country_code) AS n_countries,
       sum(new_cases)::BIGINT AS new_cases, sum(new_deaths)::BIGINT AS new_deaths
FROM scoped GROUP BY 1, 2, 3"""

NATIONAL_TRENDS = f"""
WITH series AS ({CLEAN_NATIONAL_ALL}),
pairs AS (
  SELECT a.*, b.new_cases AS cases, b.new_deaths AS deaths,
         a.date_reported - b.date_reported < 7 AS recent
  FROM series a JOIN series b
    ON a.country_code = b.country_code AND a.date_reported - b.date_reported BETWEEN 0 AND 13)
SELECT country_code, date_reported, count(*) FILTER (recent) AS n_days,
       avg(cases) FILTER (recent) AS avg_cases, avg(deaths) FILTER (recent) AS avg_deaths,
       avg_cases / nullif(avg(cases) FILTER (NOT recent), 0) AS case_growth,
       min(cumulative_deaths) / nullif(min(cumulative_cases), 0) AS fatality_ratio
FROM pairs GROUP BY 1, 2"""

NATIONAL_PEAKS = f"""
WITH weeks AS (
  SELECT country_code, date_trunc('week', date_reported)::DATE AS peak_week,
         unnest(['cases', 'deaths']) AS measure,
         unnest([sum(new_cases), sum(new_deaths)])::BIGINT AS peak_count
  FROM ({CLEAN_NATIONAL_ALL}) GROUP BY 1, 2)
SELECT country_code, year(peak_week)::INT AS report_year, measure, peak_week, peak_count,
       (sum(peak_count) OVER w)::BIGINT AS year_count
FROM weeks WINDOW w AS (PARTITION BY country_code, year(peak_week), measure)
QUALIFY row_number() OVER (w ORDER BY peak_count DESC, peak_week) = 1"""

CASE_DEATH_LAG = f"""
WITH series AS ({CLEAN_NATIONAL_ALL}),
lagged AS (SELECT *, unnest(range(29))::INT AS lag_days FROM series)
SELECT a.country_code, lag_days, count(b.new_deaths) AS n_pairs,
       CASE WHEN n_pairs >= 3 AND count(DISTINCT b.new_deaths) > 1
             AND count(DISTINCT a.new_cases) FILTER (b.new_deaths IS NOT NULL) > 1
            THEN corr(a.new_cases, b.new_deaths) END AS correlation
FROM lagged a LEFT JOIN series b
  ON a.country_code = b.country_code AND b.date_reported = a.date_reported + lag_days
GROUP BY 1, 2"""

EXPORT_NATIONAL_CSV = f"""
SELECT year(s.date_reported)::INT AS report_year,
       row_number() OVER (
         PARTITION BY report_year ORDER BY country_code, s.date_reported) AS row_no,
       country_code, strftime(s.date_reported, '%Y-%m-%d') AS date_reported, {COUNT_LIST}
FROM ({CLEAN_NATIONAL_ALL}) s"""

REPLAY_NATIONAL_QUARANTINE = f"""
WITH offered AS (
  SELECT line_no, country_code, {_TYPED_COUNTS},
         {digits(*(f"f.{name}" for name in COUNT_COLUMNS))} AS sound,
         CASE WHEN regexp_full_match(date_reported, '(19|20|21)[0-9]{{2}}(-[0-9]{{2}}){{2}}')
                THEN try_cast(date_reported AS DATE)
              WHEN regexp_full_match(date_reported, '([0-9]{{1,2}}/){{2}}[0-9]{{2}}')
                THEN {parse_feed_date("date_reported[:-3] || '20' || date_reported[-2:]")} END AS day
  FROM national_feed f JOIN ({NATIONAL_REJECTS}) USING (line_no) WHERE reason = 'bad_date')
SELECT line_no, o.country_code, day AS date_reported,
       CASE WHEN day IS NULL THEN 'bad_date' WHEN NOT sound THEN 'bad_count'
            WHEN s.country_code IS NOT NULL
              OR line_no > min(line_no) OVER (PARTITION BY o.country_code, day, sound)
            THEN 'repeated_date' ELSE 'recovered' END AS outcome,
       {", ".join(f"if(outcome = 'recovered', o.{name}, NULL) AS {name}" for name in COUNT_COLUMNS)}
FROM offered o LEFT JOIN ({CLEAN_NATIONAL_ALL}) s
  ON s.country_code = o.country_code AND s.date_reported = day"""
