"""Reference SQL (DuckDB) for the station-level jobs, over the raw ``station_snapshots`` view."""

from __future__ import annotations

from velocast.plans.snapshots_sql import NORMALIZED_CTE, PARSED_SNAPSHOTS_CTE, _repair

# Deduplicated snapshots: per (contract_name, number, collect_time), nulls
# equal, the row with the smallest _id; then typed like the normalised table.
DEDUP_CTE = """
dedup AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY contract_name, number, collect_time ORDER BY _id) AS _rn
    FROM station_snapshots) WHERE _rn = 1
)
"""

TYPED_DEDUP_CTE = (
    "WITH "
    + DEDUP_CTE
    + ","
    + PARSED_SNAPSHOTS_CTE.replace("FROM station_snapshots", "FROM dedup")
    + """,
typed AS (
  SELECT _id, address, available_bike_stands, available_bikes, banking, bike_stands, bonus,
    """
    + _repair("company")
    + """ AS company, contract_name, country, name, number, status, position,
    ts AS "timestamp", CAST(ts AS DATE) AS date,
    CASE WHEN status = 'OPEN' AND available_bikes IS NOT NULL AND bike_stands IS NOT NULL AND bike_stands > 0
         THEN available_bikes / bike_stands END AS occ
  FROM parsed
)
"""
)

DEDUP_SNAPSHOTS_SQL = "WITH " + DEDUP_CTE + "SELECT * FROM dedup"

SNAPSHOT_DUPLICATES_REPORT_SQL = """
SELECT contract_name, count(*) AS rows, count(DISTINCT _id) AS records,
       count(*) - count(DISTINCT _id) AS repeated_rows,
       count(DISTINCT _id) - count(DISTINCT (number, collect_time)) AS restored
FROM station_snapshots GROUP BY contract_name
"""

LATE_ARRIVALS_REPORT_SQL = "WITH " + PARSED_SNAPSHOTS_CTE + """
, lagged AS (
  SELECT contract_name, CAST(ts AS DATE) AS date,
         CAST(('0x' || substr(_id, 1, 8))::BIGINT - epoch(date_trunc('second', ts)) AS BIGINT) AS lag
  FROM parsed WHERE ts IS NOT NULL)
SELECT contract_name, date, count(*) AS rows, count(*) FILTER (WHERE lag > 3600) AS late_rows,
       max(lag) AS max_lag_seconds
FROM lagged GROUP BY contract_name, date
"""

COLLECT_TIME_QUARANTINE_SQL = "WITH " + PARSED_SNAPSHOTS_CTE + """
SELECT _id, contract_name, number, collect_time,
       CASE WHEN collect_time IS NULL THEN 'missing' ELSE 'unparseable' END AS reason
FROM parsed WHERE ts IS NULL
"""

STALE_STATION_REPORT_SQL = "WITH " + PARSED_SNAPSHOTS_CTE + """
, staled AS (
  SELECT contract_name, number,
         CAST(floor((epoch_us(ts) - TRY_CAST(last_update."$numberLong" AS BIGINT) * 1000) / 1000000.0) AS BIGINT) AS s
  FROM parsed)
SELECT contract_name, number, count(*) AS snapshots, count(*) FILTER (WHERE s > 3600) AS stale_snapshots,
       max(s) AS max_staleness_seconds
FROM staled WHERE s IS NOT NULL GROUP BY contract_name, number
"""

COMPANY_NAME_AUDIT_SQL = (
    "SELECT company, "
    + _repair("company")
    + " AS repaired, "
    + _repair("company")
    + """ IS DISTINCT FROM company AS changed,
  count(*) AS rows, count(DISTINCT contract_name) AS contracts
FROM station_snapshots GROUP BY company
"""
)

STATIONS_PER_CONTRACT_SQL = "WITH " + PARSED_SNAPSHOTS_CTE + """
SELECT contract_name, country, count(DISTINCT number) AS stations, count(*) AS snapshots,
       min(CAST(ts AS DATE)) AS first_seen, max(CAST(ts AS DATE)) AS last_seen
FROM parsed GROUP BY contract_name, country
"""

WEEKDAY_PROFILE_SQL = NORMALIZED_CTE + """
SELECT contract_name, day_dig, day, count(*) AS snapshots, count(DISTINCT number) AS stations
FROM normalized WHERE date IS NOT NULL GROUP BY contract_name, day_dig, day
"""

DAILY_SNAPSHOTS_BY_CONTRACT_SQL = NORMALIZED_CTE + """
SELECT contract_name, date, count(*) AS snapshots, count(DISTINCT number) AS stations,
       count(*) FILTER (WHERE status = 'CLOSED') AS closed_snapshots
FROM normalized WHERE date IS NOT NULL GROUP BY contract_name, date
"""

STATION_DAILY_AVAILABILITY_SQL = TYPED_DEDUP_CTE + """
SELECT contract_name, number, date, count(*) AS snapshots, avg(available_bikes) AS mean_bikes,
       min(available_bikes) AS min_bikes, max(available_bikes) AS max_bikes,
       count(*) FILTER (WHERE status = 'OPEN' AND available_bikes = 0) AS empty_snapshots,
       count(*) FILTER (WHERE status = 'OPEN' AND available_bike_stands = 0) AS full_snapshots
FROM typed WHERE date IS NOT NULL GROUP BY contract_name, number, date
"""

HOURLY_AVAILABILITY_PROFILE_SQL = TYPED_DEDUP_CTE + """
SELECT contract_name, CAST(hour("timestamp") AS INTEGER) AS hour, count(*) AS snapshots, avg(occ) AS mean_occupancy
FROM typed WHERE "timestamp" IS NOT NULL GROUP BY contract_name, hour("timestamp")
"""

STATION_ACTIVITY_SPAN_SQL = TYPED_DEDUP_CTE + """
SELECT contract_name, number, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       count(DISTINCT date) AS days_seen, count(*) AS snapshots,
       CASE WHEN count(status) > 0 THEN (count(*) FILTER (WHERE status = 'CLOSED')) / count(status) END AS closed_share
FROM typed WHERE "timestamp" IS NOT NULL GROUP BY contract_name, number
"""

TOP_EMPTY_STATIONS_SQL = TYPED_DEDUP_CTE + """
, counts AS (
  SELECT contract_name, number, count(*) AS empty_snapshots FROM typed
  WHERE contract_name IS NOT NULL AND status = 'OPEN' AND available_bikes = 0
  GROUP BY contract_name, number)
SELECT CAST(row_number() OVER (ORDER BY empty_snapshots DESC, contract_name, number) AS INTEGER) AS rank,
       contract_name, number, empty_snapshots
FROM counts ORDER BY rank LIMIT 20
"""

LOCATION_CHANGE_REPORT_SQL = """
WITH loc AS (
  SELECT DISTINCT banking, bike_stands, bonus, contract_name, country, name, number, position
  FROM station_snapshots)
SELECT contract_name, number,
       count(DISTINCT (CAST(position.lat AS DOUBLE), CAST(position.lng AS DOUBLE))) AS locations,
       count(DISTINCT {'n': name}) AS names, count(*) AS variants
FROM loc GROUP BY contract_name, number HAVING count(*) > 1
"""
