"""DuckDB SQL that profiles both feeds with exact distinct counts."""

from tallyhouse.functions.rules_sql import digits, missing


def _profile(feed_name: str) -> str:
    return f"""
    SELECT '{feed_name}' AS feed, column_name, count(*) FILTER (absent) AS n_missing,
           count(*) FILTER ({digits("cell")}) AS n_digits,
           count(*) FILTER (NOT absent AND NOT {digits("cell")}) AS n_other,
           (max(length(cell)) FILTER (NOT absent))::INT AS max_length,
           count(DISTINCT cell) FILTER (NOT absent) AS n_distinct
    FROM (SELECT column_name, cell, if(column_name = 'country_code',
                   {missing("cell", "country_code")}, {missing("cell")}) AS absent
          FROM {feed_name}_feed
          UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE line_no))))
    GROUP BY column_name"""


EXACT_FEED_PROFILE = f"{_profile('national')} UNION ALL {_profile('municipal')}"
