"""Reference SQL (DuckDB) for the jobs on last known station states, by comparing all pairs."""

from __future__ import annotations

from velocast.plans.geography_sql import _HAVERSINE, LATEST_POSITIONS_CTE
from velocast.plans.stations_sql import TYPED_DEDUP_CTE

DOCKED_BIKES_HOURLY_SQL = TYPED_DEDUP_CTE + """
, state AS (
  SELECT contract_name, number, "timestamp" AS ts, _id, available_bikes FROM typed
  WHERE contract_name IS NOT NULL AND "timestamp" IS NOT NULL AND available_bikes IS NOT NULL),
hours AS (SELECT DISTINCT contract_name, date_trunc('hour', ts) AS hour FROM state),
last AS (
  SELECT h.contract_name, h.hour, s.number, max(s.ts) AS ts, arg_max(s.available_bikes, (s.ts, s._id)) AS bikes
  FROM hours h JOIN state s ON h.contract_name = s.contract_name
    AND s.ts < h.hour + INTERVAL 1 HOUR AND s.ts >= h.hour + INTERVAL 1 HOUR - INTERVAL 24 HOUR
  GROUP BY ALL)
SELECT contract_name, hour, count(*) AS stations, count(*) FILTER (WHERE ts >= hour) AS reporting_stations,
  CAST(sum(bikes) AS BIGINT) AS bikes
FROM last GROUP BY contract_name, hour
"""

EMPTY_STATION_ALTERNATIVES_SQL = LATEST_POSITIONS_CTE + f"""
, state AS (
  SELECT _id, contract_name, number, "timestamp" AS ts, status, available_bikes AS bikes FROM typed
  WHERE contract_name IS NOT NULL AND "timestamp" IS NOT NULL),
empty AS (SELECT s.*, lat, lng FROM state s JOIN pos USING (contract_name, number) WHERE status = 'OPEN' AND bikes = 0),
known AS (
  SELECT a._id, b.number AS other, {_HAVERSINE} AS d, arg_max((s.status, s.bikes), (s.ts, s._id)) AS last
  FROM empty a JOIN pos b ON a.contract_name = b.contract_name AND a.number <> b.number
  JOIN state s ON s.contract_name = b.contract_name AND s.number = b.number AND s.ts <= a.ts AND s.ts >= a.ts - INTERVAL 24 HOUR
  GROUP BY ALL),
best AS (
  SELECT _id, arg_min(other, (d, other)) AS alternative_number, min(d) AS distance_m, arg_min(last[2], (d, other)) AS alternative_bikes
  FROM known WHERE last[1] = 'OPEN' AND last[2] > 0 GROUP BY _id)
SELECT _id, contract_name, number, ts AS "timestamp", alternative_number, distance_m, alternative_bikes
FROM empty LEFT JOIN best USING (_id)
"""
