"""Predictive jobs: closure risk and short-term bike-count forecasts.

Both learn with Spark ML estimators (distributed L-BFGS over the training
rows), train on the earlier part of the period and report their accuracy
on held-out later days, so their quality is measured and not assumed.

Weather per contract comes from the daily calendar: a calendar page names
the city it was fetched for (``req_city`` in its URL), which is the
contract's city.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.config import cut_lineage
from velocast.operators.sequence import with_previous
from velocast.plans.calendar import calendar_rows, latest_checked_pages
from velocast.plans.stations import STATION_KEY, occupancy, typed_deduplicated
from velocast.sources.tables import read_calendar_pages

HOLDOUT_FROM = "2016-10-15"


def city_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city (the contract name) and date: the calendar's high temperature and precipitation."""
    rows = calendar_rows(latest_checked_pages(read_calendar_pages(spark, data_dir)), keep=("url",))
    city = F.try_url_decode(F.regexp_extract(F.col("url"), r"[?&]req_city=([^&#]*)", 1))
    per_city = rows.select(city.alias("contract_name"), "date", "tempMax", "precipitation").where(
        F.col("contract_name") != ""
    )
    return per_city.groupBy("contract_name", "date").agg(
        F.avg("tempMax").alias("temp_max"), F.avg("precipitation").alias("precipitation")
    )


def _weather_features(df: DataFrame, weather: DataFrame) -> DataFrame:
    joined = df.join(weather, on=["contract_name", "date"], how="left")
    return joined.withColumns(
        {
            "weather_known": F.col("temp_max").isNotNull().cast("double"),
            "temp_max": F.coalesce(F.col("temp_max"), F.lit(0.0)),
            "rain": F.coalesce((F.col("precipitation") > 0).cast("double"), F.lit(0.0)),
        }
    )


def closure_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One example per OPEN snapshot that has a next snapshot: features of the OPEN row, label = next is CLOSED."""
    typed = typed_deduplicated(spark, data_dir, ["status", "available_bikes", "bike_stands"]).where(
        F.col("contract_name").isNotNull() & F.col("timestamp").isNotNull() & F.col("status").isNotNull()
    )
    rows = typed.select(
        *STATION_KEY, "timestamp", "_id", "date", "status", "bike_stands",
        F.coalesce(occupancy(typed), F.lit(0.0)).alias("occ"),
    )
    seq = with_previous(rows, STATION_KEY, ["timestamp", "_id"], ["status", "bike_stands", "occ", "timestamp", "date"])
    examples = seq.where(F.col("prev_exists") & (F.col("prev_status") == "OPEN")).select(
        *STATION_KEY,
        F.col("prev_date").alias("date"),
        F.col("prev_timestamp").alias("at"),
        F.coalesce(F.col("prev_bike_stands"), F.lit(0)).cast("double").alias("capacity"),
        F.col("prev_occ").alias("occupancy"),
        (F.col("status") == "CLOSED").cast("double").alias("label"),
    )
    # History: the station's closed share on earlier days (a per-station daily table, windowed by day).
    daily = typed.groupBy(*STATION_KEY, "date").agg(
        F.count(F.when(F.col("status") == "CLOSED", 1)).alias("_c"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy(*STATION_KEY).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    history = daily.select(
        *STATION_KEY, "date",
        F.coalesce(F.sum("_c").over(w) / F.sum("_n").over(w), F.lit(0.0)).alias("closed_share_before"),
    )
    out = examples.join(history, on=[*STATION_KEY, "date"], how="left")
    out = out.withColumns(
        {"hour": F.hour("at").cast("double"), "weekend": (F.weekday("date") >= 5).cast("double")}
    )
    return _weather_features(out, city_daily_weather(spark, data_dir))


CLOSURE_FEATURES = ["capacity", "occupancy", "closed_share_before", "hour", "weekend", "weather_known", "temp_max", "rain"]


def closure_risk_model(spark: SparkSession, data_dir: str, holdout_from: str = HOLDOUT_FROM) -> DataFrame:
    """Logistic model of 'closed at the next snapshot' for OPEN snapshots, with held-out quality.

    Returns one row per feature with its coefficient, and the model's
    intercept, training and held-out row counts, held-out base rate and
    area under the ROC curve repeated on every row.
    """
    # Fitting, counting and scoring all read the examples: build them once.
    examples = cut_lineage(closure_examples(spark, data_dir))
    cut = F.lit(dt.date.fromisoformat(holdout_from))
    train, test = examples.where(F.col("date") < cut), examples.where(F.col("date") >= cut)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=CLOSURE_FEATURES, outputCol="features"),
            LogisticRegression(maxIter=100, regParam=0.001, tol=1e-4, standardization=True),
        ]
    )
    model = pipeline.fit(train)
    lr = model.stages[-1]
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored) if not test.isEmpty() else None
    counts = test.agg(F.count(F.lit(1)), F.avg("label")).first()
    n_train = train.count()
    rows = [
        (name, float(coef), float(lr.intercept), n_train, int(counts[0]), counts[1], auc)
        for name, coef in zip(CLOSURE_FEATURES, lr.coefficients.toArray())
    ]
    schema = (
        "feature string, coefficient double, intercept double, train_rows bigint, "
        "test_rows bigint, test_base_rate double, test_auc double"
    )
    return spark.createDataFrame(rows, schema)


def bike_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive snapshot pairs per station: the earlier bike count, the gap, and the later count."""
    typed = typed_deduplicated(spark, data_dir, ["available_bikes"]).where(
        F.col("contract_name").isNotNull() & F.col("timestamp").isNotNull() & F.col("available_bikes").isNotNull()
    )
    rows = typed.select(*STATION_KEY, "timestamp", "_id", "date", F.col("available_bikes").cast("double").alias("bikes"))
    seq = with_previous(rows, STATION_KEY, ["timestamp", "_id"], ["bikes", "timestamp"])
    gap = F.timestamp_diff("SECOND", F.col("prev_timestamp"), F.col("timestamp")) / F.lit(3600.0)
    return seq.where(F.col("prev_exists")).select(
        *STATION_KEY, "date", "timestamp", "bikes",
        F.col("prev_bikes").alias("last_bikes"), gap.alias("gap_hours"),
    )


FORECAST_FEATURES = ["last_bikes", "profile", "gap_hours", "weather_known", "temp_max", "rain"]


def _forecast_features(df: DataFrame, profile: DataFrame, weather: DataFrame) -> DataFrame:
    out = df.withColumn("hod", F.hour("timestamp")).join(profile, on=[*STATION_KEY, "hod"], how="left")
    out = out.withColumns(
        {
            "profile": F.coalesce(F.col("profile"), F.col("last_bikes")),
            "gap_hours": F.least(F.col("gap_hours"), F.lit(72.0)),
        }
    )
    return _weather_features(out, weather)


def occupancy_forecast(
    spark: SparkSession, data_dir: str, horizons: tuple[int, ...] = (1, 2, 3), holdout_from: str = HOLDOUT_FROM
) -> DataFrame:
    """Forecast each station's bike count 1, 2 and 3 hours after its last snapshot.

    A linear model predicts a snapshot's bike count from the station's
    previous count, the time since it, the station's mean count at that
    hour of day (from training days) and the city's weather.  It is fitted
    on snapshot pairs before ``holdout_from``; the held-out mean absolute
    error of the model and of the persistence forecast (no change) are
    reported with every forecast row.
    """
    pairs = cut_lineage(bike_pairs(spark, data_dir))
    cut = F.lit(dt.date.fromisoformat(holdout_from))
    profile = (
        pairs.where(F.col("date") < cut)
        .groupBy(*STATION_KEY, F.hour("timestamp").alias("hod"))
        .agg(F.avg("bikes").alias("profile"))
    )
    weather = city_daily_weather(spark, data_dir)
    examples = cut_lineage(_forecast_features(pairs, profile, weather))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features"),
            LinearRegression(labelCol="bikes", regParam=0.0, maxIter=50),
        ]
    ).fit(examples.where(F.col("date") < cut))
    errors = (
        model.transform(examples.where(F.col("date") >= cut))
        .agg(
            F.avg(F.abs(F.col("prediction") - F.col("bikes"))).alias("mae"),
            F.avg(F.abs(F.col("last_bikes") - F.col("bikes"))).alias("naive"),
        )
        .first()
    )
    latest = pairs.groupBy(*STATION_KEY).agg(F.max(F.struct("timestamp", "bikes")).alias("_l")).select(
        *STATION_KEY, F.col("_l.timestamp").alias("base_time"), F.col("_l.bikes").alias("last_bikes")
    )
    ahead = latest.select(
        "*", F.explode(F.array(*[F.lit(float(h)) for h in horizons])).alias("gap_hours")
    ).withColumn("timestamp", F.col("base_time") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("gap_hours").cast("int") * 60))
    ahead = _forecast_features(ahead.withColumn("date", F.col("timestamp").cast("date")), profile, weather)
    return model.transform(ahead).select(
        *STATION_KEY,
        "base_time",
        F.col("gap_hours").cast("int").alias("horizon_hours"),
        F.col("timestamp").alias("forecast_time"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_bikes"),
        F.lit(errors["mae"]).cast("double").alias("holdout_mae"),
        F.lit(errors["naive"]).cast("double").alias("holdout_naive_mae"),
    )
