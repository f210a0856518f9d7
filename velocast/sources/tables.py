"""Readers for the three raw inputs and writers for job outputs.

A *data folder* holds one Parquet dataset per input table, named
``<table>.parquet``.  Readers only build scans; Catalyst prunes the columns
and pushes the filters of each job into them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SNAPSHOTS = "station_snapshots"
SYNOP_LINES = "synop_lines"
CALENDAR_PAGES = "calendar_pages"
WEATHER_STATIONS = "weather_stations"


def table_path(data_dir: str, name: str) -> str:
    if "://" in data_dir:
        return f"{data_dir.rstrip('/')}/{name}.parquet"
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw station snapshots, as landed from the JSON export."""
    return read_table(spark, data_dir, SNAPSHOTS)


def read_synop_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines of the monthly observation files: ``file_name, line_no, line``."""
    return read_table(spark, data_dir, SYNOP_LINES)


def read_calendar_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched calendar pages: ``url, fetched_at, http_status, html``."""
    return read_table(spark, data_dir, CALENDAR_PAGES)


def read_weather_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed weather stations: ``numer_sta, name, latitude, longitude, altitude``."""
    return read_table(spark, data_dir, WEATHER_STATIONS)
