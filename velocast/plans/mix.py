"""Weather mixes: observed daily means joined to the scraped daily calendar, and bikes joined to weather.

Joins are equi-joins on (station, date) or date between tables with one
row per station and day, so their size grows with stations x days, not
with snapshots; adaptive execution picks broadcast or sort-merge at run
time from the measured sizes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from velocast.plans.calendar import daily_calendar_table
from velocast.plans.outputs import save_result
from velocast.plans.snapshots import HOT_CONTRACT
from velocast.plans.stations import occupancy, typed_deduplicated
from velocast.plans.weather import (
    HOME_STATION,
    station_lines,
    daily_means,
    daily_weather_means,
    typed_observations,
)

MIX_COLUMNS = ("date", "avg_ff", "avg_temperature", "avg_humidite", "weather", "tempMax", "tempMin", "precipitation")


def station_daily_means(spark: SparkSession, data_dir: str, station: str = HOME_STATION) -> DataFrame:
    """One station's daily means, grouped across files (one row per date)."""
    return daily_means(typed_observations(station_lines(spark, data_dir, station), keep=()), ())


def mixed_weather(means: DataFrame, calendar: DataFrame, station: str) -> DataFrame:
    """A station's daily means joined on date to the calendar rows that name it."""
    return means.join(calendar.where(F.col("wmo") == F.lit(station)), on="date", how="inner").select(*MIX_COLUMNS)


def weather_mix_table(spark: SparkSession, data_dir: str, station: str = HOME_STATION) -> DataFrame:
    means = station_daily_means(spark, data_dir, station)
    return mixed_weather(means, daily_calendar_table(spark, data_dir, station), station)


def weather_mix(
    spark: SparkSession, data_dir: str, station: str = HOME_STATION, out_dir: str | None = None
) -> DataFrame:
    """One station's daily observation means joined on date to its airport's calendar, saved as Parquet."""
    return save_result(weather_mix_table(spark, data_dir, station), "weather_mix", out_dir)


def weather_mix_all_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station's daily means joined to the calendars of the airports that name it."""
    means = daily_weather_means(spark, data_dir)
    calendar = daily_calendar_table(spark, data_dir)
    joined = means.join(
        calendar, on=[means["numer_sta"] == calendar["wmo"], means["date"] == calendar["date"]], how="inner"
    )
    return joined.select(
        means["numer_sta"],
        calendar["station"],
        means["date"],
        "avg_ff",
        "avg_temperature",
        "avg_humidite",
        "weather",
        "tempMax",
        "tempMin",
        "precipitation",
    )


def weather_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and airport: how often the observed mean temperature lies within the calendar's range."""
    mix = weather_mix_all_stations(spark, data_dir).where(
        F.col("avg_temperature").isNotNull() & F.col("tempMin").isNotNull() & F.col("tempMax").isNotNull()
    )
    inside = (F.col("tempMin") <= F.col("avg_temperature")) & (F.col("avg_temperature") <= F.col("tempMax"))
    gap = F.col("avg_temperature") - (F.col("tempMin") + F.col("tempMax")) / 2
    return mix.groupBy("numer_sta", "station").agg(
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(inside, 1)).alias("inside_days"),
        F.avg(gap).alias("mean_gap"),
    )


def contract_daily_occupancy(spark: SparkSession, data_dir: str, contract: str = HOT_CONTRACT) -> DataFrame:
    """Per date: the contract's deduplicated snapshot rows and their mean occupancy."""
    typed = typed_deduplicated(spark, data_dir, ["status", "available_bikes", "bike_stands"])
    rows = typed.where((F.col("contract_name") == F.lit(contract)) & F.col("date").isNotNull())
    return rows.groupBy("date").agg(
        F.count(F.lit(1)).alias("snapshots"), F.avg(occupancy(rows)).alias("mean_occupancy")
    )


def bikes_weather_daily(spark: SparkSession, data_dir: str, contract: str = HOT_CONTRACT) -> DataFrame:
    """The hot contract's daily occupancy joined on date to its city's weather mix."""
    bikes = contract_daily_occupancy(spark, data_dir, contract)
    mix = weather_mix_table(spark, data_dir)
    return bikes.join(mix, on="date", how="inner").select(
        "date", "snapshots", "mean_occupancy", "avg_temperature", "avg_humidite", "weather", "precipitation"
    )


def rain_vs_dry_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily occupancy of the hot contract on rainy (precipitation > 0) and dry days."""
    daily = bikes_weather_daily(spark, data_dir).where(
        F.col("mean_occupancy").isNotNull() & F.col("precipitation").isNotNull()
    )
    cls = F.when(F.col("precipitation") > 0, F.lit("rainy")).otherwise(F.lit("dry"))
    return daily.groupBy(cls.alias("rain_class")).agg(
        F.count(F.lit(1)).alias("days"), F.avg("mean_occupancy").alias("mean_occupancy")
    )


def contract_weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every contract's daily occupancy joined to the calendar weather of its own city.

    A calendar page names the city it was fetched for; contracts are named
    after their city.  One row per contract, date and airport calendar of
    that city (inner join: days without weather, or contracts without a
    calendar, are left out).
    """
    from velocast.plans.calendar import city_calendar

    typed = typed_deduplicated(spark, data_dir, ["status", "available_bikes", "bike_stands"])
    rows = typed.where(F.col("contract_name").isNotNull() & F.col("date").isNotNull())
    bikes = rows.groupBy("contract_name", "date").agg(
        F.count(F.lit(1)).alias("snapshots"), F.avg(occupancy(rows)).alias("mean_occupancy")
    )
    weather = city_calendar(spark, data_dir)
    joined = bikes.join(
        weather, on=[bikes["contract_name"] == weather["city"], bikes["date"] == weather["date"]], how="inner"
    )
    return joined.select(
        "contract_name", weather["station"], bikes["date"], "snapshots", "mean_occupancy",
        "weather", "tempMax", "tempMin", "precipitation",
    )


REGRESSION_SCHEMA = StructType(
    [
        StructField("intercept", DoubleType()),
        StructField("coef_temperature", DoubleType()),
        StructField("coef_precipitation", DoubleType()),
        StructField("days", LongType()),
        StructField("r2", DoubleType()),
    ]
)


def least_squares(df: DataFrame, y: str, xs: list[str]) -> tuple[list[float] | None, int, float | None]:
    """Ordinary least squares with an intercept from one distributed aggregation.

    The cross-products of ``[1, xs..., y]`` are summed by the executors (a
    fixed-size result whatever the row count); the small normal equations
    are solved on the driver.  Returns (coefficients or None if the fit is
    not unique, rows used, R^2).
    """
    cols = [F.lit(1.0), *[F.col(x).cast("double") for x in xs], F.col(y).cast("double")]
    names = ["one", *xs, y]
    sums = []
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            sums.append(F.sum(cols[i] * cols[j]).alias(f"s_{i}_{j}"))
    row = df.agg(F.count(F.lit(1)).alias("n"), *sums).first()
    n = int(row["n"])
    k = len(names)
    m = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            v = row[f"s_{i}_{j}"]
            m[i, j] = m[j, i] = 0.0 if v is None else float(v)
    p = k - 1
    xtx, xty, yty = m[:p, :p], m[:p, p], m[p, p]
    if n < p or np.linalg.matrix_rank(xtx) < p:
        return None, n, None
    beta = np.linalg.solve(xtx, xty)
    sse = yty - 2 * beta @ xty + beta @ xtx @ beta
    mean_y = xty[0] / n
    sst = yty - n * mean_y * mean_y
    r2 = float(1 - sse / sst) if sst > 0 else None
    return [float(b) for b in beta], n, r2


def occupancy_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of the hot contract's daily occupancy on temperature and precipitation, as one row."""
    daily = bikes_weather_daily(spark, data_dir).where(
        F.col("mean_occupancy").isNotNull() & F.col("avg_temperature").isNotNull() & F.col("precipitation").isNotNull()
    )
    beta, n, r2 = least_squares(daily, "mean_occupancy", ["avg_temperature", "precipitation"])
    if beta is None or n < 3:
        row = (None, None, None, None, None)
    else:
        row = (beta[0], beta[1], beta[2], n, r2)
    return spark.createDataFrame([row], REGRESSION_SCHEMA)
