"""Reference SQL (DuckDB) for the weather of each snapshot's moment; nearest stations by comparing all."""

from __future__ import annotations

from velocast.plans.geography_sql import _HAVERSINE, LATEST_POSITIONS_CTE
from velocast.plans.weather_sql import PARSED_CTE

_MEASURES = "ff, temperature, humidite, rr1, rr3, rr6, rr12, rr24"

CORRECTED_CTE = PARSED_CTE.replace("parsed AS", "observed AS") + f""",
measured AS (
  SELECT file_name, line_no, numer_sta,
    CASE WHEN regexp_full_match(date, '\\d{{14}}') THEN try_strptime(date, '%Y%m%d%H%M%S') END AS "timestamp",
    TRY_CAST(ff AS DOUBLE) AS ff, TRY_CAST(t AS DOUBLE) - 273.15 AS temperature, TRY_CAST(u AS DOUBLE) / 100 AS humidite,
    TRY_CAST(rr1 AS DOUBLE) AS rr1, TRY_CAST(rr3 AS DOUBLE) AS rr3, TRY_CAST(rr6 AS DOUBLE) AS rr6,
    TRY_CAST(rr12 AS DOUBLE) AS rr12, TRY_CAST(rr24 AS DOUBLE) AS rr24
  FROM observed),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY numer_sta, "timestamp", {_MEASURES} ORDER BY file_name, line_no) AS occurrence
  FROM measured WHERE numer_sta IS NOT NULL AND "timestamp" IS NOT NULL),
corrected AS (
  SELECT * EXCLUDE (place) FROM (
    SELECT numer_sta, "timestamp", {_MEASURES}, count(*) OVER same AS versions,
      row_number() OVER (PARTITION BY numer_sta, "timestamp" ORDER BY file_name DESC, line_no DESC) AS place
    FROM numbered WHERE occurrence = 1 WINDOW same AS (PARTITION BY numer_sta, "timestamp"))
  WHERE place = 1)
"""

CORRECTED_OBSERVATIONS_SQL = "WITH " + CORRECTED_CTE + "SELECT * FROM corrected"

LINK_CTE = LATEST_POSITIONS_CTE + "," + CORRECTED_CTE + f""",
centre AS (SELECT contract_name, avg(lat) AS lat, avg(lng) AS lng FROM pos GROUP BY contract_name),
reporting AS (
  SELECT numer_sta, latitude AS lat, longitude AS lng FROM weather_stations
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND numer_sta IN (SELECT numer_sta FROM observed)),
link AS (
  SELECT contract_name, arg_min(numer_sta, (d, numer_sta)) AS numer_sta, min(d) AS distance_m
  FROM (SELECT a.contract_name, b.numer_sta, {_HAVERSINE} AS d FROM centre a CROSS JOIN reporting b) GROUP BY contract_name)
"""

CONTRACT_WEATHER_LINK_SQL = LINK_CTE + "SELECT * FROM link"

SNAPSHOT_WEATHER_SQL = LINK_CTE + f"""
SELECT s._id, s.contract_name, s.number, s."timestamp", s.status, s.bike_stands, s.available_bikes, s.numer_sta,
  o."timestamp" AS observed_at, {_MEASURES}
FROM (SELECT typed.*, link.numer_sta FROM typed LEFT JOIN link USING (contract_name)) s
ASOF LEFT JOIN corrected o ON s.numer_sta = o.numer_sta AND s."timestamp" >= o."timestamp"
"""
