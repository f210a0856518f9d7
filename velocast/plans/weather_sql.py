"""Reference SQL (DuckDB) for the weather-observation jobs over the ``synop_lines`` view.

The files are parsed with DuckDB list functions: each line is split on
``;`` and paired with its file's header by position (the test files hold
no quoted fields).
"""

from __future__ import annotations

_COLUMNS = ("numer_sta", "date", "pmer", "tend", "dd", "ff", "raf10", "t", "td", "u", "vv", "n", "pres",
            "rr1", "rr3", "rr6", "rr12", "rr24")


PARSED_CTE = r"""
headers AS (SELECT file_name, line AS header FROM synop_lines WHERE line_no = 1),
body AS (
  SELECT s.file_name, s.line_no, string_split(h.header, ';') AS names, string_split(s.line, ';') AS fields
  FROM synop_lines s JOIN headers h USING (file_name) WHERE s.line <> h.header),
parsed AS (
  SELECT file_name, line_no, """ + ",\n    ".join(
    f"CASE WHEN list_position(names, '{c}') > 0 THEN fields[list_position(names, '{c}')] END AS {c}" for c in _COLUMNS
) + r"""
  FROM body)
"""

READ_OBSERVATION_FILES_SQL = "WITH " + PARSED_CTE + "SELECT * FROM parsed"

TYPED_CTE = PARSED_CTE + r""",
typed AS (
  SELECT file_name, numer_sta,
    CASE WHEN regexp_full_match(date, '\d{14}') THEN try_strptime(date, '%Y%m%d%H%M%S') END AS ts,
    TRY_CAST(ff AS DOUBLE) AS ff, TRY_CAST(rr1 AS DOUBLE) AS rr1, TRY_CAST(rr3 AS DOUBLE) AS rr3,
    TRY_CAST(rr6 AS DOUBLE) AS rr6, TRY_CAST(rr12 AS DOUBLE) AS rr12, TRY_CAST(rr24 AS DOUBLE) AS rr24,
    TRY_CAST(t AS DOUBLE) - 273.15 AS temperature, TRY_CAST(u AS DOUBLE) / 100 AS humidite
  FROM parsed)
"""

CLEAN_OBSERVATIONS_SQL = "WITH " + TYPED_CTE + """
SELECT CAST(ts AS DATE) AS date, ff, rr1, rr3, rr6, rr12, rr24, ts AS "timestamp", temperature, humidite
FROM typed WHERE numer_sta = '07149'
"""

_MEANS = ("avg(ff) AS avg_ff, avg(temperature) AS avg_temperature, avg(humidite) AS avg_humidite, "
          "avg(rr1) AS avg_rr1, avg(rr3) AS avg_rr3, avg(rr6) AS avg_rr6, avg(rr12) AS avg_rr12, avg(rr24) AS avg_rr24")

LOAD_WEATHER_MONTHS_SQL = "WITH " + TYPED_CTE + f"""
SELECT CAST(ts AS DATE) AS date, {_MEANS}
FROM typed WHERE numer_sta = '07149' AND ts IS NOT NULL GROUP BY CAST(ts AS DATE)
"""

DAILY_WEATHER_MEANS_SQL = "WITH " + TYPED_CTE + f"""
SELECT numer_sta, CAST(ts AS DATE) AS date, {_MEANS}, count(*) AS observations
FROM typed WHERE ts IS NOT NULL GROUP BY numer_sta, CAST(ts AS DATE)
"""

UNION_MONTHLY_SUMMARIES_SQL = "WITH " + TYPED_CTE + f"""
SELECT CAST(ts AS DATE) AS date, {_MEANS}
FROM typed WHERE numer_sta = '07149' AND ts IS NOT NULL GROUP BY file_name, CAST(ts AS DATE)
"""

MONTHLY_WEATHER_SUMMARY_SQL = "WITH " + TYPED_CTE + """
SELECT numer_sta, CAST(date_trunc('month', ts) AS DATE) AS month, avg(temperature) AS mean_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(humidite) AS mean_humidite, avg(rr24) AS mean_rr24, count(*) AS observations
FROM typed WHERE ts IS NOT NULL GROUP BY ALL
"""

OBSERVATION_COVERAGE_SQL = "WITH " + TYPED_CTE + """,
days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2016-08-01', DATE '2016-11-01', INTERVAL 1 DAY) r(d)),
stations AS (SELECT DISTINCT numer_sta FROM typed),
counts AS (SELECT numer_sta, CAST(ts AS DATE) AS date, count(*) AS n, count(DISTINCT ts) AS k
           FROM typed WHERE ts IS NOT NULL GROUP BY ALL)
SELECT s.numer_sta, d.date, coalesce(c.n, 0) AS observations, coalesce(c.k, 0) AS distinct_times
FROM stations s CROSS JOIN days d
LEFT JOIN counts c ON c.numer_sta IS NOT DISTINCT FROM s.numer_sta AND c.date = d.date
"""

OBSERVATION_MISSING_RATES_SQL = "WITH " + PARSED_CTE + """
, long AS (
  SELECT numer_sta, unnest(['ff', 't', 'u', 'rr1', 'rr3', 'rr6', 'rr12', 'rr24']) AS measure,
         unnest([ff, t, u, rr1, rr3, rr6, rr12, rr24]) AS v
  FROM parsed)
SELECT numer_sta, measure, count(*) AS lines, count(*) FILTER (WHERE TRY_CAST(v AS DOUBLE) IS NULL) AS missing,
       (count(*) FILTER (WHERE TRY_CAST(v AS DOUBLE) IS NULL)) / count(*) AS missing_share
FROM long GROUP BY numer_sta, measure
"""

OBSERVATION_GAP_FILL_SQL = "WITH " + TYPED_CTE + """,
pts AS (SELECT numer_sta, ts, avg(temperature) AS temperature FROM typed
        WHERE ts IS NOT NULL GROUP BY numer_sta, ts),
nb AS (
  SELECT *,
    last_value(CASE WHEN temperature IS NOT NULL THEN {'t': ts, 'v': temperature} END IGNORE NULLS)
      OVER (PARTITION BY numer_sta ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS b,
    first_value(CASE WHEN temperature IS NOT NULL THEN {'t': ts, 'v': temperature} END IGNORE NULLS)
      OVER (PARTITION BY numer_sta ORDER BY ts ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS a
  FROM pts)
SELECT numer_sta, ts AS "timestamp",
  CASE WHEN temperature IS NOT NULL THEN temperature
       WHEN b IS NOT NULL AND a IS NOT NULL THEN
         b.v + (a.v - b.v) * (epoch_us(ts) - epoch_us(b.t)) / (epoch_us(a.t) - epoch_us(b.t)) END AS temperature,
  temperature IS NULL AND b IS NOT NULL AND a IS NOT NULL AS filled
FROM nb
"""
