"""Weather at the moment of each snapshot: corrected observations, each contract's weather station, and their as-of join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.config import cut_lineage
from velocast.operators.asof import with_latest_event
from velocast.operators.joins import join_small
from velocast.operators.spatial import nearest_point
from velocast.plans.geography import latest_positions, latest_positions_of
from velocast.plans.outputs import save_result
from velocast.plans.stations import typed_deduplicated
from velocast.plans.weather import MEASURES, read_observation_files, typed_observations
from velocast.sources.tables import read_weather_stations

SNAPSHOT_COLUMNS = ("_id", "contract_name", "number", "timestamp", "status", "bike_stands", "available_bikes")


def latest_corrections(typed: DataFrame) -> DataFrame:
    """One row per weather station and time from typed rows that carry ``file_name`` and ``line_no``.

    Only the first occurrence of a set of values is news; the latest news
    holds.  A later file that repeats old values therefore undoes nothing.
    """
    rows = typed.where(F.col("numer_sta").isNotNull() & F.col("timestamp").isNotNull())
    news = rows.groupBy("numer_sta", "timestamp", *MEASURES).agg(F.min(F.struct("file_name", "line_no")).alias("first"))
    last = news.groupBy("numer_sta", "timestamp").agg(
        F.max(F.struct("first", *MEASURES)).alias("last"), F.count(F.lit(1)).alias("versions")
    )
    return last.select("numer_sta", "timestamp", *[F.col(f"last.{m}").alias(m) for m in MEASURES], "versions")


def corrected_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid observation per weather station and time: late corrections win, repeated lines change nothing."""
    return latest_corrections(typed_observations(read_observation_files(spark, data_dir), keep=("file_name", "line_no", "numer_sta")))


def nearest_reporting_station(positions: DataFrame, observed: DataFrame, stations: DataFrame) -> DataFrame:
    """Each contract with the weather station that is nearest to the mean of its bike stations' positions.

    Only stations that occur in ``observed`` and are listed with both
    coordinates can be linked.
    """
    centres = positions.groupBy("contract_name").agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))
    listed = stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "numer_sta", F.col("latitude").alias("lat"), F.col("longitude").alias("lng")
    )
    reporting = listed.join(observed.select("numer_sta").distinct(), "numer_sta", "left_semi")
    near = nearest_point(centres.where("lat is not null and lng is not null"), reporting, ["contract_name"], ["numer_sta"])
    return near.select("contract_name", F.col("nearest_numer_sta").alias("numer_sta"), "distance_m")


def contract_weather_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contract's weather station: the nearest one that reports observations."""
    return nearest_reporting_station(
        latest_positions(spark, data_dir), read_observation_files(spark, data_dir), read_weather_stations(spark, data_dir)
    )


def snapshot_weather(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every deduplicated snapshot with the latest observation at its contract's weather station, saved as Parquet."""
    typed = cut_lineage(typed_deduplicated(spark, data_dir, ["position", *SNAPSHOT_COLUMNS]))
    observations = cut_lineage(corrected_observations(spark, data_dir))
    link = nearest_reporting_station(latest_positions_of(typed), observations, read_weather_stations(spark, data_dir))
    linked = join_small(typed.select(*SNAPSHOT_COLUMNS), link.select("contract_name", "numer_sta"), ["contract_name"], "left")
    seen = observations.withColumn("observed_at", F.col("timestamp"))
    told = with_latest_event(linked.select(*SNAPSHOT_COLUMNS, "numer_sta"), seen, ["numer_sta"], "timestamp", ["observed_at", *MEASURES], "weather")
    rows = told.select(*SNAPSHOT_COLUMNS, "numer_sta", "weather.*")
    return save_result(rows, "snapshot_weather", out_dir)
