"""Whole workflows: each raw table is read once, and later tables are made from the saved ones.

Every table is saved below one run folder, under the name of the job that
makes it on its own.  Both workflows return a report with a row per table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.config import cut_lineage, fresh_dir
from velocast.operators.relational import filter_date_range, filter_equals, union_by_name
from velocast.plans.calendar import daily_calendar
from velocast.plans.mix import mixed_weather
from velocast.plans.outputs import save_result
from velocast.plans.snapshots import (
    COUNT_LEVELS,
    HOT_CONTRACT,
    WEEK_BOUNDS,
    network_profile_table,
    normalize_snapshots,
    station_locations,
)
from velocast.plans.weather import HOME_STATION, daily_means, station_lines, typed_observations
from velocast.sources import files


def _report(tables: dict[str, DataFrame], measures: dict[str, dict[str, Column]]) -> DataFrame:
    """One row per table with its name, its number of rows and its ``measures``; an empty table has one too."""
    return union_by_name([
        t.agg(F.count(F.lit(1)).alias("rows"), *[m.alias(k) for k, m in measures[name].items()])
        .select(F.lit(name).alias("table_name"), "rows", *measures[name])
        for name, t in tables.items()
    ])


def refresh_bike_tables(
    spark: SparkSession,
    data_dir: str,
    contract: str = HOT_CONTRACT,
    bounds: tuple[str, str] = WEEK_BOUNDS,
    out_dir: str | None = None,
) -> DataFrame:
    """Normalise the raw snapshots once, save them, and make all count tables and extracts from the saved table.

    The nine count tables come from one count at the finest level.  Only the
    station locations need raw values.  Counts, extracts and locations are
    saved as semicolon CSV too.  ``snapshots`` tells how many snapshot rows a
    table stands for, which is null for the locations.
    """
    base = out_dir or fresh_dir(spark, "refresh_bike_tables")
    normalized = normalize_snapshots(spark, data_dir, out_dir=f"{base}/normalize_snapshots")
    profile = save_result(network_profile_table(normalized), "network_profile", f"{base}/network_profile")
    week = filter_date_range(normalized, *bounds)
    made = {
        name: profile.where(F.col("level") == level).select(*keys, "count") for level, (name, keys) in enumerate(COUNT_LEVELS.items(), start=1)
    } | {"extract_date_range": week, "contract_week": filter_equals(week, "contract_name", contract)}

    def save(item: tuple[str, DataFrame]) -> tuple[str, DataFrame]:
        name, table = item
        return name, save_result(table, name, f"{base}/{name}", csv=True)

    with ThreadPoolExecutor(max_workers=len(made)) as pool:
        saved = dict(pool.map(save, made.items()))
    tables = {"normalize_snapshots": normalized, **saved, "station_locations": station_locations(spark, data_dir, f"{base}/station_locations")}
    whole = F.count(F.lit(1))
    counted = F.coalesce(F.sum("count"), F.lit(0))
    stands_for = {name: counted if name in COUNT_LEVELS else whole for name in tables} | {"station_locations": F.lit(None).cast("bigint")}
    return _report(tables, {name: {"snapshots": stands_for[name]} for name in tables})


def refresh_weather_tables(spark: SparkSession, data_dir: str, station: str = HOME_STATION, out_dir: str | None = None) -> DataFrame:
    """Load all observation files, save daily means and the daily calendar, and join the saved tables into the weather mix.

    Observation lines and pages are each parsed once; the mix comes from the
    saved means and the saved calendar CSV.  ``dates`` counts the distinct dates of a table.
    """
    base = out_dir or fresh_dir(spark, "refresh_weather_tables")
    typed = cut_lineage(typed_observations(station_lines(spark, data_dir, station), keep=("file_name",)))
    detail = save_result(typed.drop("file_name"), "clean_observations", f"{base}/clean_observations")
    by_month = daily_means(typed, ()).withColumn("month", F.date_format("date", "yyyy-MM"))
    means = save_result(by_month, "load_weather_months", f"{base}/load_weather_months", partition_by=["month"]).drop("month")
    by_file = daily_means(typed, ("file_name",)).drop("file_name")
    monthly = save_result(by_file, "union_monthly_summaries", f"{base}/union_monthly_summaries")
    calendar = daily_calendar(spark, data_dir, f"{base}/daily_calendar")
    saved_calendar = files.read_csv(spark, f"{base}/daily_calendar/calendar/csv", calendar.schema)
    mix = save_result(mixed_weather(means, saved_calendar, station), "weather_mix", f"{base}/weather_mix")
    tables = {
        "clean_observations": detail, "load_weather_months": means, "union_monthly_summaries": monthly, "daily_calendar": calendar, "weather_mix": mix
    }
    dates = {"dates": F.count_distinct("date"), "first_date": F.min("date"), "last_date": F.max("date")}
    return _report(tables, dict.fromkeys(tables, dates))
