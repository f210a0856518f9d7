"""Reference SQL (DuckDB) for the geography jobs; brute force over all pairs is fine at test size."""

from __future__ import annotations

from velocast.plans.stations_sql import TYPED_DEDUP_CTE

LATEST_POSITIONS_CTE = TYPED_DEDUP_CTE + """
, valid AS (
  SELECT contract_name, number, "timestamp", _id, position.lat AS lat, position.lng AS lng
  FROM typed WHERE contract_name IS NOT NULL AND position IS NOT NULL
    AND NOT (coalesce(position.lat = 0, false) AND coalesce(position.lng = 0, false))),
pos AS (
  SELECT contract_name, number, lat, lng FROM (
    SELECT *, row_number() OVER (PARTITION BY contract_name, number ORDER BY "timestamp" DESC NULLS LAST, _id) AS rn
    FROM valid) WHERE rn = 1)
"""

_HAVERSINE = """2 * 6371000 * asin(least(1, sqrt(pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lng) - radians(a.lng)) / 2), 2))))"""

NEAREST_STATION_SQL = LATEST_POSITIONS_CTE + f"""
, pairs AS (
  SELECT a.contract_name, a.number, b.number AS other, {_HAVERSINE} AS d
  FROM pos a JOIN pos b ON a.contract_name = b.contract_name AND a.number <> b.number)
SELECT contract_name, number, arg_min(other, (d, other)) AS nearest_number, min(d) AS distance_m
FROM pairs GROUP BY contract_name, number
"""

STATION_DENSITY_GRID_SQL = LATEST_POSITIONS_CTE + """
SELECT CAST(floor(lat * 100) AS INTEGER) AS cell_lat, CAST(floor(lng * 100) AS INTEGER) AS cell_lng,
       count(*) AS stations, count(DISTINCT contract_name) AS contracts
FROM pos GROUP BY ALL
"""

STATION_PROXIMITY_COMPONENTS_SQL = "WITH RECURSIVE " + LATEST_POSITIONS_CTE.split("WITH ", 1)[1] + f"""
, edges AS (
  SELECT a.contract_name AS ac, a.number AS an, b.contract_name AS bc, b.number AS bn
  FROM pos a JOIN pos b ON NOT (a.contract_name = b.contract_name AND a.number = b.number)
  WHERE {_HAVERSINE} <= 300),
walk AS (
  SELECT contract_name AS sc, number AS sn, contract_name AS rc, number AS rn FROM pos
  UNION
  SELECT w.sc, w.sn, e.bc, e.bn FROM walk w JOIN edges e ON w.rc = e.ac AND w.rn = e.an),
comp AS (
  SELECT sc, sn, min((rc, rn)) AS root FROM walk GROUP BY sc, sn)
SELECT sc AS contract_name, sn AS number, root[1] AS component_contract, root[2] AS component_number,
       count(*) OVER (PARTITION BY root) AS component_size
FROM comp
"""
