"""Weather mixes and bike-weather joins, checked against pandas computations of their inputs."""

from __future__ import annotations

import numpy as np
import pandas as pd

from velocast.plans import calendar as C
from velocast.plans import mix as M
from velocast.plans import weather as W


def _pdf(df):
    return df.toPandas()


def test_weather_mix_is_inner_join_on_date(spark, sf_dir):
    means = _pdf(M.station_daily_means(spark, sf_dir))
    cal = _pdf(C.daily_calendar_table(spark, sf_dir))
    cal = cal[cal.wmo == "07149"]
    want = means.merge(cal, on="date")[list(M.MIX_COLUMNS)]
    got = _pdf(M.weather_mix(spark, sf_dir))
    assert len(got) == len(want)
    key = ["date", "weather"]
    pd.testing.assert_frame_equal(
        got.sort_values(key).reset_index(drop=True), want.sort_values(key).reset_index(drop=True), check_dtype=False
    )


def test_weather_mix_all_stations_and_agreement(spark, sf_dir):
    means = _pdf(W.daily_weather_means(spark, sf_dir))
    cal = _pdf(C.daily_calendar_table(spark, sf_dir))
    want = means.merge(cal, left_on=["numer_sta", "date"], right_on=["wmo", "date"])
    got = _pdf(M.weather_mix_all_stations(spark, sf_dir))
    assert len(got) == len(want)
    ok = want.dropna(subset=["avg_temperature", "tempMin", "tempMax"])
    agree = _pdf(M.weather_source_agreement(spark, sf_dir)).set_index(["numer_sta", "station"])
    for (sta, st), g in ok.groupby(["numer_sta", "station"]):
        inside = ((g.tempMin <= g.avg_temperature) & (g.avg_temperature <= g.tempMax)).sum()
        gap = (g.avg_temperature - (g.tempMin + g.tempMax) / 2).mean()
        r = agree.loc[(sta, st)]
        assert r.days == len(g) and r.inside_days == inside and abs(r.mean_gap - gap) < 1e-9


def test_bikes_weather_rain_and_regression(spark, sf_dir):
    daily = _pdf(M.bikes_weather_daily(spark, sf_dir))
    occ = _pdf(M.contract_daily_occupancy(spark, sf_dir))
    mix = _pdf(M.weather_mix_table(spark, sf_dir))
    assert len(daily) == len(occ.merge(mix, on="date"))

    use = daily.dropna(subset=["mean_occupancy", "precipitation"])
    rain = _pdf(M.rain_vs_dry_occupancy(spark, sf_dir)).set_index("rain_class")
    for cls, g in use.groupby(np.where(use.precipitation > 0, "rainy", "dry")):
        assert rain.loc[cls, "days"] == len(g)
        assert abs(rain.loc[cls, "mean_occupancy"] - g.mean_occupancy.mean()) < 1e-9

    fit = use.dropna(subset=["avg_temperature"])
    row = M.occupancy_weather_regression(spark, sf_dir).first()
    if len(fit) >= 3:
        x = np.column_stack([np.ones(len(fit)), fit.avg_temperature, fit.precipitation])
        beta, *_ = np.linalg.lstsq(x, fit.mean_occupancy, rcond=None)
        assert row.days == len(fit)
        assert np.allclose([row.intercept, row.coef_temperature, row.coef_precipitation], beta, atol=1e-6)


def test_least_squares_recovers_a_known_plane(spark):
    # Made-up data on an exact plane y = 1 + 2a - 3b.
    rows = [(float(a), float(b), float(1 + 2 * a - 3 * b)) for a in range(5) for b in range(4)]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    beta, n, r2 = M.least_squares(df, "y", ["a", "b"])
    assert n == 20 and np.allclose(beta, [1, 2, -3]) and abs(r2 - 1) < 1e-12
    flat = spark.createDataFrame([(1.0, 1.0, 2.0)] * 5, "a double, b double, y double")
    assert M.least_squares(flat, "y", ["a", "b"])[0] is None


def test_contract_weather_daily_matches_pandas(spark, sf_dir):
    from urllib.parse import unquote_plus

    from velocast.plans.stations import occupancy, typed_deduplicated

    typed = typed_deduplicated(spark, sf_dir, ["status", "available_bikes", "bike_stands"])
    rows = _pdf(typed.select("contract_name", "date", occupancy(typed).alias("occ")).where("contract_name IS NOT NULL AND date IS NOT NULL"))
    bikes = rows.groupby(["contract_name", "date"]).agg(snapshots=("occ", "size"), mean_occupancy=("occ", "mean")).reset_index()
    cal = _pdf(C.calendar_rows(C.latest_checked_pages(spark.read.parquet(f"{sf_dir}/calendar_pages.parquet")), keep=("url",)))
    cal["city"] = cal.url.str.extract(r"[?&]req_city=([^&#]*)", expand=False).map(lambda v: unquote_plus(v) if isinstance(v, str) else v)
    want = bikes.merge(cal, left_on=["contract_name", "date"], right_on=["city", "date"])
    got = _pdf(M.contract_weather_daily(spark, sf_dir))
    assert len(got) == len(want)
    key = ["contract_name", "station", "date"]
    g = got.sort_values(key).reset_index(drop=True)
    w = want.sort_values(key).reset_index(drop=True)
    assert list(g.snapshots) == list(w.snapshots)
    assert np.allclose(g.mean_occupancy.fillna(-1), w.mean_occupancy.fillna(-1))
