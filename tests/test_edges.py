"""Edge cases of the building blocks, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from velocast.functions import html as H
from velocast.functions import numbers as N
from velocast.functions import text as T
from velocast.functions import times as TM
from velocast.operators import relational as R
from velocast.sources import files


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("o")).first().o


def test_collect_time_forms(spark):
    assert one(spark, TM.parse_wallclock, "2016-08-01 10:00:00.5") == dt.datetime(2016, 8, 1, 10, 0, 0, 500000)
    assert one(spark, TM.parse_wallclock, "2016-08-01 10:00:00") == dt.datetime(2016, 8, 1, 10, 0, 0)
    assert one(spark, TM.parse_wallclock, None) is None
    assert one(spark, TM.parse_wallclock, "junk") is None


def test_wall_clock_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        assert one(spark, TM.parse_wallclock, "2016-03-27 02:30:00.0") == dt.datetime(2016, 3, 27, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_weekday(spark):
    d = dt.date(2016, 8, 22)
    assert one(spark, TM.weekday_number, d, "v date") == 0
    assert one(spark, TM.weekday_name, d, "v date") == "Monday"


def test_company_repair(spark):
    assert one(spark, T.repair_company, "VÃ©loCitÃ©") == "VéloCité"
    assert one(spark, T.repair_company, "VéloCité") == "VéloCité"
    assert one(spark, T.repair_company, "Li bia vÃ©lo") == "Li bia vÃ©lo"
    assert one(spark, T.repair_company, None) is None


def test_unit_conversions(spark):
    assert abs(one(spark, N.kelvin_to_celsius, "293.15") - 20.0) < 1e-9
    assert one(spark, N.percent_to_fraction, "65") == 0.65
    assert one(spark, N.to_double, "NA") is None
    assert one(spark, N.to_double, "") is None
    assert one(spark, N.to_double, "-0.1") == -0.1


def test_calendar_cell_text(spark):
    assert one(spark, H.every_other, ["a", "b", "c", "d", "e"], "v array<string>") == ["a", "c", "e"]
    assert one(spark, H.condition, "no newline") is None
    assert one(spark, H.degrees, "-3°") == -3.0
    assert one(spark, H.precipitation, "\n  T\n\t\t") is None


def test_positional_zip_pads_short_lists(spark):
    from velocast.plans.calendar import positional_rows

    df = spark.createDataFrame(
        [(["\n  A\n  ", "\n  B\n  "], ["1°"], [], [])], "_c array<string>, _h array<string>, _l array<string>, _p array<string>"
    )
    rows = positional_rows(df, []).collect()
    assert [(r.pos, r.weather, r.tempMax) for r in rows] == [(0, "A", 1.0), (1, "B", None)]


def test_date_spine(spark):
    df = spark.createDataFrame(
        [("a", "2016-08-01", "2016-11-01"), ("b", "2016-08-01", "2016-08-01"), ("c", "2016-09-01", "2016-08-01")],
        "k string, s string, e string",
    )
    counts = {r.k: r["count"] for r in R.date_spine(df, "s", "e").groupBy("k").count().collect()}
    assert counts == {"a": 92}


def test_filters_and_columns(spark):
    df = spark.createDataFrame([("Paris", 1), ("paris", 2), (None, 3)], "contract_name string, x int")
    assert [r.x for r in R.filter_equals(df, "contract_name", "Paris").collect()] == [1]
    assert R.keep_columns(df, ["x", "nope", "contract_name"]).columns == ["contract_name", "x"]
    assert R.drop_columns(df, ["nope", "x"]).columns == ["contract_name"]
    days = spark.createDataFrame([(dt.date(2016, 8, d),) for d in range(20, 32)] + [(None,)], "date date")
    kept = sorted(r.date.day for r in R.filter_date_range(days, "2016-08-23", "2016-08-31").collect())
    assert kept == list(range(24, 31))


def test_daily_mean_skips_nulls(spark):
    from velocast.plans.weather import daily_means

    rows = [(dt.date(2016, 8, 1), v) for v in (1.0, None, 3.0)] + [(dt.date(2016, 8, 2), None)]
    df = spark.createDataFrame(rows, "date date, ff double").withColumns(
        {c: F.lit(None).cast("double") for c in ("temperature", "humidite", "rr1", "rr3", "rr6", "rr12", "rr24")}
    )
    got = {r.date.day: r.avg_ff for r in daily_means(df, ()).collect()}
    assert got == {1: 2.0, 2: None}


def test_union_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    assert R.union_by_name([a, a]).count() == 2


def test_csv_round_trip(spark, tmp_path):
    # Made-up values: a quote and separator, padded text, a null, microseconds.
    rows = [('a;"b', "  padded  ", None, dt.datetime(2016, 8, 1, 0, 0, 0, 123456))]
    df = spark.createDataFrame(rows, "a string, b string, c string, t timestamp_ntz")
    path = str(tmp_path / "out")
    files.write_csv(df, path, single_file=True)
    back = files.read_csv(spark, path, df.schema).first()
    assert tuple(back) == rows[0]


def test_parquet_sink_refuses_existing_path(spark, tmp_path):
    df = spark.range(3)
    path = str(tmp_path / "p")
    files.write_parquet(df, path)
    with pytest.raises(Exception):
        files.write_parquet(df, path)


def test_semicolon_csv_files_by_own_header(spark, tmp_path):
    # Made-up files: different column orders, a repeated header, a trailing separator, a leading zero.
    one_file = tmp_path / "m1.csv"
    one_file.write_text("numer_sta;date;t\n07149;20160801000000;290.1\nnumer_sta;date;t\n07150;20160801030000;mq\n")
    two_file = tmp_path / "m2.csv"
    two_file.write_text("t;numer_sta;date;\n291.5;07149;20160901000000;\n")
    df = files.read_semicolon_csv(spark, [str(one_file), str(two_file)])
    got = sorted((r.numer_sta, r.date, r.t) for r in df.collect())
    assert got == [("07149", "20160801000000", "290.1"), ("07149", "20160901000000", "291.5"), ("07150", "20160801030000", "mq")]


def test_semicolon_csv_reads_each_layout_once(spark, tmp_path):
    # Made-up files: five in one column order, three in another, one with a column of its own, one empty.
    headers = ["a;b"] * 5 + ["b;a"] * 3 + ["a;c"]
    paths = []
    for i, header in enumerate(headers):
        path = tmp_path / f"part {i}.csv"
        path.write_text(f"{header}\n" + ";".join(f"{c}{i}" for c in header.split(";")) + "\n")
        paths.append(str(path))
    (tmp_path / "empty.csv").write_text("")
    df = files.read_semicolon_csv(spark, [*paths, str(tmp_path / "empty.csv")])
    want = {(f"a{i}", f"b{i}" if "b" in h else None, f"c{i}" if "c" in h else None) for i, h in enumerate(headers)}
    assert {(r.a, r.b, r.c) for r in df.collect()} == want
    assert df._jdf.queryExecution().executedPlan().toString().count("FileScan csv") == 3


def test_station_with_changed_capacity_has_two_location_rows(spark):
    from velocast.plans.snapshots import station_locations_table

    pos = {"lat": 48.0, "lng": 2.0}
    rows = [(True, 20, False, "Paris", "FR", "S1", 1, pos), (True, 25, False, "Paris", "FR", "S1", 1, pos)] * 2
    schema = (
        "banking boolean, bike_stands bigint, bonus boolean, contract_name string, country string, "
        "name string, number bigint, position struct<lat:double,lng:double>"
    )
    assert station_locations_table(spark.createDataFrame(rows, schema)).count() == 2


def test_null_key_is_its_own_group(spark):
    df = spark.createDataFrame([("FR",), (None,), (None,)], "country string")
    got = {r.country: r["count"] for r in R.count_rows(df, ["country"]).collect()}
    assert got == {"FR": 1, None: 2}


def test_land_json_keeps_values(spark, tmp_path, sf_dir):
    from velocast.plans.snapshots import land_snapshots

    raw = spark.read.parquet(os.path.join(sf_dir, "station_snapshots.parquet"))
    files.write_json_lines(raw, str(tmp_path / "json"))
    landed = land_snapshots(spark, str(tmp_path / "json"), out_dir=str(tmp_path / "landed"))
    assert landed.columns == raw.columns
    assert landed.exceptAll(raw).count() == 0 and raw.exceptAll(landed).count() == 0


def test_export_extract_modes(spark, sf_dir):
    from velocast.plans.snapshots import export_extract

    assert export_extract(spark, sf_dir, "one-day", "2016-08-24", show=False).count() >= 0
    with pytest.raises(ValueError):
        export_extract(spark, sf_dir, "three-day", None)


def test_iso_date(spark):
    assert one(spark, TM.parse_iso_date, "2016-8-1") == dt.date(2016, 8, 1)
    assert one(spark, TM.parse_iso_date, "2016-02-30") is None
    assert one(spark, TM.parse_iso_date, "01/08/2016") is None


def test_daily_calendar_csv_reads_back_typed(spark, sf_dir, tmp_path):
    from velocast.plans import calendar as C

    saved = C.daily_calendar(spark, sf_dir, out_dir=str(tmp_path / "cal"))
    back = C.read_daily_calendar_csv(spark, str(tmp_path / "cal" / "calendar" / "csv"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, saved.collect()), key=str)


def test_join_small_falls_back_beyond_its_bound(spark):
    from velocast.operators.joins import join_small

    big = spark.range(100).withColumnRenamed("id", "k")
    small = spark.range(0, 100, 10).withColumnRenamed("id", "k")
    broadcast = join_small(big, small, on=["k"], max_rows=1000)
    shuffled = join_small(big, small, on=["k"], max_rows=3)
    assert sorted(r.k for r in broadcast.collect()) == sorted(r.k for r in shuffled.collect()) == list(range(0, 100, 10))


def test_sample_fraction_must_be_a_probability(spark):
    from velocast.operators.sampling import hash_sample

    with pytest.raises(ValueError):
        hash_sample(spark.range(3), ["id"], 1.5, seed=1)
