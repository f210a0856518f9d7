"""Reference SQL for the snapshot jobs, for checking them on another engine.

Each constant is a DuckDB query over views named after the raw tables
(``station_snapshots``).  They state what the Spark jobs return, written
independently and plainly; the tests compare the two.
"""

from __future__ import annotations

from velocast.functions.text import COMPANY_REPAIRS


def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _repair(expr: str) -> str:
    for old, new in COMPANY_REPAIRS:
        expr = f"replace({expr}, {_sql_text(old)}, {_sql_text(new)})"
    return expr


# The collection-time parse: yyyy-M-d H:m:s with an optional 1-6 digit fraction.
PARSED_SNAPSHOTS_CTE = r"""
parsed_raw AS (
  SELECT *,
    CASE WHEN regexp_full_match(collect_time, '(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})(\.\d{1,6})?')
      THEN regexp_extract(collect_time, '(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})(\.\d{1,6})?',
                          ['y', 'mo', 'd', 'h', 'mi', 's', 'f'])
    END AS _p
  FROM station_snapshots
),
parsed AS (
  SELECT * EXCLUDE (_p),
    CASE WHEN _p IS NOT NULL AND CAST(_p.s AS INTEGER) < 60 THEN
      try(make_timestamp(CAST(_p.y AS BIGINT), CAST(_p.mo AS BIGINT), CAST(_p.d AS BIGINT),
                         CAST(_p.h AS BIGINT), CAST(_p.mi AS BIGINT), CAST(_p.s AS DOUBLE))
          + to_microseconds(CASE WHEN _p.f = '' THEN 0 ELSE CAST(rpad(substr(_p.f, 2), 6, '0') AS BIGINT) END))
    END AS ts
  FROM parsed_raw
)
"""

NORMALIZED_CTE = (
    "WITH "
    + PARSED_SNAPSHOTS_CTE
    + """,
normalized AS (
  SELECT address, available_bike_stands, available_bikes, banking, bike_stands, bonus,
    """
    + _repair("company")
    + """ AS company,
    contract_name, country, name, number, status,
    ts AS "timestamp", CAST(ts AS DATE) AS date,
    CAST(isodow(CAST(ts AS DATE)) - 1 AS INTEGER) AS day_dig,
    dayname(CAST(ts AS DATE)) AS day
  FROM parsed
)
"""
)

NORMALIZED_SNAPSHOTS_SQL = NORMALIZED_CTE + "SELECT * FROM normalized"


def _count_sql(keys: tuple[str, ...]) -> str:
    cols = ", ".join(keys)
    return NORMALIZED_CTE + f"SELECT {cols}, count(*) AS count FROM normalized GROUP BY {cols}"


def count_sql_for(keys: tuple[str, ...]) -> str:
    """Row counts per key combination over the normalised snapshots."""
    return _count_sql(keys)


NETWORK_PROFILE_SQL = NORMALIZED_CTE + """
SELECT CAST(CASE GROUPING(country, company, contract_name, name, bonus, banking, status, bike_stands)
         WHEN 127 THEN 1 WHEN 63 THEN 2 WHEN 31 THEN 3 WHEN 15 THEN 4 WHEN 7 THEN 5
         WHEN 3 THEN 6 WHEN 1 THEN 7 WHEN 0 THEN 8 WHEN 2 THEN 9 END AS INTEGER) AS level,
       country, company, contract_name, name, bonus, banking, status, bike_stands,
       count(*) AS count
FROM normalized
GROUP BY GROUPING SETS (
  (country), (country, company), (country, contract_name, company),
  (country, contract_name, name, company), (country, contract_name, name, company, bonus),
  (country, contract_name, name, company, bonus, banking),
  (country, contract_name, name, company, bonus, banking, status),
  (country, contract_name, name, company, bonus, banking, status, bike_stands),
  (country, contract_name, name, company, bonus, banking, bike_stands))
"""

EXTRACT_CONTRACT_SQL = NORMALIZED_CTE + "SELECT * FROM normalized WHERE contract_name = 'Paris'"

EXTRACT_DAY_SQL = NORMALIZED_CTE + "SELECT * FROM normalized WHERE date = DATE '2016-08-24'"

EXTRACT_DATE_RANGE_SQL = NORMALIZED_CTE + (
    "SELECT * FROM normalized WHERE date > DATE '2016-08-23' AND date < DATE '2016-08-31'"
)

EXTRACT_ROW_COUNT_SQL = NORMALIZED_CTE + (
    "SELECT count(*) AS count FROM normalized WHERE date > DATE '2016-08-23' AND date < DATE '2016-08-31'"
)

CONTRACT_WEEK_SQL = NORMALIZED_CTE + (
    "SELECT * FROM normalized WHERE contract_name = 'Paris' "
    "AND date > DATE '2016-08-23' AND date < DATE '2016-08-31'"
)

STATION_LOCATIONS_SQL = """
SELECT banking, bike_stands, bonus, contract_name, country, name, number,
       CAST(position.lat AS DOUBLE) AS lat, CAST(position.lng AS DOUBLE) AS lng
FROM (SELECT DISTINCT banking, bike_stands, bonus, contract_name, country, name, number, position
      FROM station_snapshots)
"""

SNAPSHOT_PREVIEW_SQL = "SELECT * FROM station_snapshots ORDER BY _id LIMIT 10"

LAND_SNAPSHOTS_SQL = "SELECT * FROM station_snapshots"

# The normalised table with _id kept and one row per record id (rows equal
# in _id are copies).
DISTINCT_NORMALIZED_RECORDS_SQL = (
    NORMALIZED_CTE.replace("SELECT address,", "SELECT _id, address,") + "SELECT DISTINCT * FROM normalized"
)

# Raw snapshots with one row per record id.
DISTINCT_RAW_RECORDS_SQL = "SELECT DISTINCT * FROM station_snapshots"
