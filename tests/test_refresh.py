from __future__ import annotations

import os

import pytest
from comparing import sort_key, spark_rows
from pyspark.sql import functions as F

from velocast.plans import calendar, mix, refresh, snapshots, weather
from velocast.sources import files


def rows_of(df):
    return sorted(spark_rows(df), key=sort_key)


@pytest.fixture(scope="module")
def bikes(spark, sf_dir, tmp_path_factory):
    """Raw snapshots with a column that the jobs do not know, and the workflow run over them."""
    data, out = str(tmp_path_factory.mktemp("raw")), str(tmp_path_factory.mktemp("runs") / "bikes")
    raw = spark.read.parquet(f"{sf_dir}/station_snapshots.parquet").withColumn("extra", F.length("name"))
    raw.write.parquet(f"{data}/station_snapshots.parquet")
    return data, out, {r["table_name"]: r for r in refresh.refresh_bike_tables(spark, data, out_dir=out).collect()}


def test_bike_tables_equal_those_made_one_by_one(spark, bikes):
    data, out, report = bikes
    assert len(report) == 13
    for name in report:
        one = getattr(snapshots, name)(spark, data, **({"show": False} if name in ("extract_date_range", "contract_week") else {}))
        saved = spark.read.parquet(f"{out}/{name}/table")
        assert sorted(saved.columns) == sorted({*one.columns, *(["extra"] if name == "contract_week" else [])}), name
        assert rows_of(saved.select(one.columns)) == rows_of(one), name
        assert report[name]["rows"] == one.count()
        assert name == "normalize_snapshots" or os.path.isdir(f"{out}/{name}/csv")
    assert "extra" in spark.read.parquet(f"{out}/extract_date_range/table").columns


def test_bike_report_stands_for_all_snapshots(spark, bikes):
    data, _, report = bikes
    total = spark.read.parquet(f"{data}/station_snapshots.parquet").count()
    whole = [n for n in report if n.startswith("count_by_")] + ["normalize_snapshots"]
    assert {report[n]["snapshots"] for n in whole} == {total} and len(whole) == 10
    assert report["station_locations"]["snapshots"] is None
    assert report["contract_week"]["snapshots"] == report["contract_week"]["rows"]


def test_no_snapshots_give_empty_tables(spark, bikes, tmp_path):
    spark.read.parquet(f"{bikes[0]}/station_snapshots.parquet").limit(0).write.parquet(str(tmp_path / "station_snapshots.parquet"))
    report = refresh.refresh_bike_tables(spark, str(tmp_path)).collect()
    assert [(r["rows"], r["snapshots"] or 0) for r in report] == [(0, 0)] * 13


def test_weather_tables_equal_those_made_one_by_one(spark, sf_dir, tmp_path):
    out = str(tmp_path / "weather")
    report = {r["table_name"]: r for r in refresh.refresh_weather_tables(spark, sf_dir, out_dir=out).collect()}
    makers = {
        "clean_observations": weather.clean_observations, "load_weather_months": weather.load_weather_months,
        "union_monthly_summaries": weather.union_monthly_summaries, "daily_calendar": calendar.daily_calendar, "weather_mix": mix.weather_mix,
    }
    assert report.keys() == makers.keys()
    for name, job in makers.items():
        one = job(spark, sf_dir)
        path = f"{out}/daily_calendar/calendar/table" if name == "daily_calendar" else f"{out}/{name}/table"
        assert rows_of(spark.read.parquet(path).select(one.columns)) == rows_of(one), name
        dates = [r[0] for r in one.select("date").distinct().collect() if r[0]]
        assert tuple(report[name])[1:] == (one.count(), len(dates), min(dates), max(dates))


def test_a_saved_calendar_is_read_back_unchanged(spark, tmp_path):
    # Made-up conditions with separators, quotes, line breaks and spaces.
    texts = ["Éclaircies, puis; pluie", ' "fine" ', "two\nlines", "", None, "  "]
    table = spark.createDataFrame([(t, None if i % 2 else 1.5) for i, t in enumerate(texts)], "weather string, tempMax double")
    files.write_csv(table, str(tmp_path / "csv"))
    assert rows_of(files.read_csv(spark, str(tmp_path / "csv"), table.schema)) == rows_of(table)
