"""Reference SQL (DuckDB) for the per-station history jobs, written with plain windows."""

from __future__ import annotations

from velocast.plans.stations_sql import TYPED_DEDUP_CTE

STATION_CAPACITY_CHANGES_SQL = TYPED_DEDUP_CTE + """
, seq AS (
  SELECT contract_name, number, "timestamp", bike_stands,
         lag(bike_stands) OVER (PARTITION BY contract_name, number ORDER BY "timestamp", _id) AS prev
  FROM typed WHERE contract_name IS NOT NULL AND "timestamp" IS NOT NULL AND bike_stands IS NOT NULL)
SELECT contract_name, number, "timestamp" AS changed_at, prev AS old_stands, bike_stands AS new_stands
FROM seq WHERE prev IS NOT NULL AND prev <> bike_stands
"""

STATION_USAGE_RANKING_SQL = TYPED_DEDUP_CTE + """
, seq AS (
  SELECT contract_name, number, available_bikes,
         lag(available_bikes) OVER (PARTITION BY contract_name, number ORDER BY "timestamp", _id) AS prev
  FROM typed WHERE contract_name IS NOT NULL AND "timestamp" IS NOT NULL AND available_bikes IS NOT NULL),
moves AS (
  SELECT contract_name, number, CAST(sum(abs(available_bikes - prev)) AS BIGINT) AS movement, count(*) AS pairs
  FROM seq WHERE prev IS NOT NULL GROUP BY contract_name, number)
SELECT contract_name, number, movement, pairs,
       CAST(rank() OVER (PARTITION BY contract_name ORDER BY movement DESC) AS INTEGER) AS rank_in_contract
FROM moves
"""

STATION_CLOSURE_PERIODS_SQL = TYPED_DEDUP_CTE + """
, seq AS (
  SELECT contract_name, number, "timestamp", _id, status,
         lag(status) OVER w AS prev_status, lead("timestamp") OVER w AS next_ts
  FROM typed WHERE contract_name IS NOT NULL AND "timestamp" IS NOT NULL AND status IS NOT NULL
  WINDOW w AS (PARTITION BY contract_name, number ORDER BY "timestamp", _id)),
runs AS (
  SELECT *, sum(CASE WHEN status = 'CLOSED' AND (prev_status IS NULL OR prev_status <> 'CLOSED') THEN 1 ELSE 0 END)
            OVER (PARTITION BY contract_name, number ORDER BY "timestamp", _id) AS run
  FROM seq)
SELECT contract_name, number, min("timestamp") AS closed_from, max("timestamp") AS closed_to,
       arg_max(next_ts, "timestamp") AS reopened_at, count(*) AS snapshots
FROM runs WHERE status = 'CLOSED' GROUP BY contract_name, number, run
"""

STATION_ATTRIBUTE_HISTORY_SQL = TYPED_DEDUP_CTE + """
, seq AS (
  SELECT contract_name, number, "timestamp", _id, name, bike_stands, position.lat AS lat, position.lng AS lng,
         lag(struct_pack(name, bike_stands, lat := position.lat, lng := position.lng))
           OVER (PARTITION BY contract_name, number ORDER BY "timestamp", _id) AS prev
  FROM typed WHERE contract_name IS NOT NULL AND "timestamp" IS NOT NULL AND name IS NOT NULL
    AND bike_stands IS NOT NULL AND position IS NOT NULL),
flagged AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR prev.name IS DISTINCT FROM name OR prev.bike_stands IS DISTINCT FROM bike_stands
                          OR prev.lat IS DISTINCT FROM lat OR prev.lng IS DISTINCT FROM lng THEN 1 ELSE 0 END)
            OVER (PARTITION BY contract_name, number ORDER BY "timestamp", _id) AS version
  FROM seq),
versions AS (
  SELECT contract_name, number, version, arg_min(name, "timestamp") AS name,
         arg_min(bike_stands, "timestamp") AS bike_stands, arg_min(lat, "timestamp") AS lat,
         arg_min(lng, "timestamp") AS lng, min("timestamp") AS valid_from
  FROM flagged GROUP BY contract_name, number, version)
SELECT contract_name, number, CAST(version AS INTEGER) AS version, name, bike_stands, lat, lng, valid_from,
       lead(valid_from) OVER (PARTITION BY contract_name, number ORDER BY version) AS valid_to
FROM versions
"""

STATION_STATUS_CHANGES_SQL = TYPED_DEDUP_CTE + """
, seq AS (
  SELECT contract_name, number, "timestamp", status,
         lag(status) OVER (PARTITION BY contract_name, number ORDER BY "timestamp", _id) AS prev
  FROM typed WHERE contract_name IS NOT NULL AND "timestamp" IS NOT NULL AND status IS NOT NULL)
SELECT contract_name, number, "timestamp" AS changed_at, prev AS old_status, status AS new_status
FROM seq WHERE prev IS NOT NULL AND prev <> status
"""
