"""Weather-observation jobs: parse the monthly files, clean, and summarise per station and day.

Typed observations: ``timestamp`` is the ``date`` field read as
``yyyyMMddHHmmss`` (wall clock, no zone) and ``date`` its calendar day,
both null for any other text; ``temperature`` is ``t`` in Celsius,
``humidite`` is ``u`` as a fraction, wind and rainfall are doubles; text
that is not a number (``mq``, empty, garbled) is null.  Station ids are
text, so ``07149`` and ``7149`` are different stations.  Rainfall is
averaged, not summed, as the daily summaries have always done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.functions.numbers import is_missing, kelvin_to_celsius, percent_to_fraction, to_double
from velocast.functions.times import parse_compact
from velocast.operators.sequence import time_chunk, with_nearest_valid
from velocast.plans.outputs import new_table_path, save_result
from velocast.sources import files, ledger
from velocast.sources.observations import parse_observation_lines
from velocast.sources.tables import read_synop_lines

HOME_STATION = "07149"
RAIN = ("rr1", "rr3", "rr6", "rr12", "rr24")
MEASURES = ("ff", "temperature", "humidite", *RAIN)
RAW_MEASURES = ("ff", "t", "u", *RAIN)
PERIOD = ("2016-08-01", "2016-10-31")


def typed_observations(parsed: DataFrame, keep: tuple[str, ...] = ("numer_sta",)) -> DataFrame:
    """Typed observation rows: ``keep`` columns, then date, ff, rr*, timestamp, temperature, humidite."""
    stamped = parsed.select(*keep, *RAW_MEASURES, parse_compact(F.col("date")).alias("_ts"))
    ts = F.col("_ts")
    return stamped.select(
        *keep,
        ts.cast("date").alias("date"),
        to_double(F.col("ff")).alias("ff"),
        *[to_double(F.col(r)).alias(r) for r in RAIN],
        ts.alias("timestamp"),
        kelvin_to_celsius(F.col("t")).alias("temperature"),
        percent_to_fraction(F.col("u")).alias("humidite"),
    )


def daily_means(typed: DataFrame, keys: tuple[str, ...], count: bool = False) -> DataFrame:
    """Unweighted means of every measure per key and date (rows with null date left out)."""
    aggs = [F.avg(m).alias(f"avg_{m}") for m in MEASURES]
    if count:
        aggs.append(F.count(F.lit(1)).alias("observations"))
    return typed.where(F.col("date").isNotNull()).groupBy(*keys, "date").agg(*aggs)


# ---------------------------------------------------------------------------
# jobs


def read_observation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation line as named text columns, each file read by its own header."""
    return parse_observation_lines(read_synop_lines(spark, data_dir))


def station_lines(spark: SparkSession, data_dir: str, station: str) -> DataFrame:
    """Parsed lines of one station.  Lines that cannot hold the id are skipped before parsing."""
    lines = read_synop_lines(spark, data_dir)
    candidates = lines.where((F.col("line_no") == 1) | F.col("line").contains(station))
    parsed = parse_observation_lines(candidates)
    return parsed.where(F.col("numer_sta") == F.lit(station))


def clean_observations(spark: SparkSession, data_dir: str, station: str = HOME_STATION) -> DataFrame:
    """One station's observations, typed; repeated lines and late corrections stay."""
    return typed_observations(station_lines(spark, data_dir, station), keep=())


def load_weather_months(
    spark: SparkSession, data_dir: str, station: str = HOME_STATION, out_dir: str | None = None
) -> DataFrame:
    """Save one station's cleaned rows and its daily means (one row per date across files), by month."""
    detail = typed_observations(station_lines(spark, data_dir, station), keep=())
    base = out_dir or new_table_path(spark, "load_weather_months").rsplit("/", 1)[0]
    month = F.date_format(F.col("date"), "yyyy-MM")
    files.write_parquet(detail.withColumn("month", month), f"{base}/detail", partition_by=["month"])
    saved = spark.read.parquet(f"{base}/detail").drop("month")
    means = daily_means(saved, ())
    out = save_result(means.withColumn("month", month), "daily", base, partition_by=["month"])
    return out.drop("month")


def daily_weather_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and date: means of wind, temperature, humidity and rainfall, and the row count."""
    typed = typed_observations(read_observation_files(spark, data_dir))
    return daily_means(typed, ("numer_sta",), count=True)


def union_monthly_summaries(
    spark: SparkSession, data_dir: str, station: str = HOME_STATION, out_dir: str | None = None
) -> DataFrame:
    """Daily means per monthly file, appended without removing duplicates, saved as Parquet.

    One aggregation keyed by file and date computes every file's summary at
    once; dropping the file column appends them.
    """
    typed = typed_observations(station_lines(spark, data_dir, station), keep=("file_name",))
    per_file = daily_means(typed, ("file_name",)).drop("file_name")
    return save_result(per_file, "union_monthly_summaries", out_dir)


def monthly_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month of observation: temperature mean/min/max, mean humidity and rainfall."""
    typed = typed_observations(read_observation_files(spark, data_dir)).where(F.col("date").isNotNull())
    return typed.groupBy("numer_sta", F.trunc("date", "month").alias("month")).agg(
        F.avg("temperature").alias("mean_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("humidite").alias("mean_humidite"),
        F.avg("rr24").alias("mean_rr24"),
        F.count(F.lit(1)).alias("observations"),
    )


def observation_coverage(spark: SparkSession, data_dir: str, period: tuple[str, str] = PERIOD) -> DataFrame:
    """Observation rows and distinct times per station and day, every day of the period included.

    The day spine is generated per station (a ``sequence`` explode), so no
    cross join is needed; counts are joined to it on (station, date).
    """
    parsed = read_observation_files(spark, data_dir).select("numer_sta", parse_compact(F.col("date")).alias("ts"))
    counts = (
        parsed.where(F.col("ts").isNotNull())
        .groupBy("numer_sta", F.col("ts").cast("date").alias("date"))
        .agg(F.count(F.lit(1)).alias("observations"), F.count_distinct("ts").alias("distinct_times"))
    )
    start, end = (F.lit(p).cast("date") for p in period)
    spine = parsed.select("numer_sta").distinct().select(
        "numer_sta", F.explode(F.sequence(start, end)).alias("date")
    )
    joined = spine.join(
        counts.withColumnRenamed("numer_sta", "_s").withColumnRenamed("date", "_d"),
        on=(F.col("numer_sta").eqNullSafe(F.col("_s")) & (F.col("date") == F.col("_d"))),
        how="left",
    )
    return joined.select(
        "numer_sta",
        "date",
        F.coalesce(F.col("observations"), F.lit(0)).alias("observations"),
        F.coalesce(F.col("distinct_times"), F.lit(0)).alias("distinct_times"),
    )


def observation_missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values (null, empty or not a number) per station and measure.

    Counted in one aggregation per station, then unpivoted: the unpivot
    runs over one row per station, not over the lines.
    """
    parsed = read_observation_files(spark, data_dir)
    per_station = parsed.groupBy("numer_sta").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count(F.when(is_missing(F.col(m)), 1)).alias(m) for m in RAW_MEASURES],
    )
    long = per_station.unpivot(["numer_sta", "lines"], list(RAW_MEASURES), "measure", "missing")
    return long.select(
        "numer_sta", "measure", "lines", "missing", (F.col("missing") / F.col("lines")).alias("missing_share")
    )


def observation_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and time: temperature as observed, else linearly interpolated between neighbours."""
    typed = typed_observations(read_observation_files(spark, data_dir)).where(F.col("timestamp").isNotNull())
    points = typed.groupBy("numer_sta", "timestamp").agg(F.avg("temperature").alias("temperature"))
    observed = F.struct(F.col("timestamp").alias("t"), F.col("temperature").alias("v"))
    # Lines without a station form a series of their own; a struct around the null makes it a key that joins.
    points = points.withColumns({
        "_station": F.struct("numer_sta"), "_obs": F.when(F.col("temperature").isNotNull(), observed)
    })
    both = with_nearest_valid(
        points, ["_station"], "timestamp", "_obs", before="_before", after="_after", chunk=time_chunk("timestamp", "MONTH")
    )
    # Differences of wall-clock times: the session's zone and its clock changes do not matter.
    passed = F.timestamp_diff("MICROSECOND", F.col("_before.t"), F.col("timestamp"))
    gap = F.timestamp_diff("MICROSECOND", F.col("_before.t"), F.col("_after.t"))
    interpolated = F.col("_before.v") + (F.col("_after.v") - F.col("_before.v")) * (passed / gap)
    filled = F.col("temperature").isNull() & F.col("_before").isNotNull() & F.col("_after").isNotNull()
    return both.select(
        "numer_sta",
        "timestamp",
        F.when(F.col("temperature").isNotNull(), F.col("temperature"))
        .when(filled, interpolated)
        .alias("temperature"),
        filled.alias("filled"),
    )


def upsert_daily_means(typed: DataFrame, detail_table: str, daily_table: str, batch_id: int) -> None:
    """Append one delivery's typed rows and merge them into the (station, date) keys that they touch.

    The daily table holds each delivery's own sums and counts of a key.  They
    add up to those of all rows delivered so far, so no delivery reads
    earlier ones again.  Both tables commit per batch, so repeating a batch
    after a failure changes nothing.
    """
    spark = typed.sparkSession
    if batch_id in ledger.committed_batches(spark, daily_table):
        return
    ledger.write_batch(typed.where(F.col("date").isNotNull()), detail_table, batch_id)
    # Read from the saved rows, so that a delivery is parsed only once.
    saved = ledger.read_batch(spark, detail_table, batch_id)
    sums = [f(m).alias(f"{name}_{m}") for m in MEASURES for f, name in ((F.sum, "sum"), (F.count, "count"))]
    ledger.write_batch(saved.groupBy("numer_sta", "date").agg(*sums, F.count(F.lit(1)).alias("observations")), daily_table, batch_id)


def current_daily_means(spark: SparkSession, daily_table: str) -> DataFrame:
    """The upserted daily table: for every (station, date), the means of all rows delivered so far."""
    means = [(F.sum(f"sum_{m}") / F.nullif(F.sum(f"count_{m}"), F.lit(0))).alias(f"avg_{m}") for m in MEASURES]
    merged = ledger.read_committed(spark, daily_table).groupBy("numer_sta", "date")
    return merged.agg(*means, F.sum("observations").alias("observations"))


def daily_summary_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Maintain the per-station daily table as monthly files arrive, one delivery per file in name order.

    Each delivery appends its typed lines to a detail table and merges them
    into the (station, date) keys that they touch, whose means are always
    those of all lines delivered so far; a re-run or a restart leaves the
    same tables.
    """
    from velocast.sources.observations import header_layouts, merged_columns

    lines = read_synop_lines(spark, data_dir)
    base = table or new_table_path(spark, "daily_summary_upsert").rsplit("/", 1)[0]
    detail_table, daily_table = f"{base}/detail", f"{base}/daily"
    names = [r[0] for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    columns = merged_columns(header_layouts(lines))
    for batch, name in enumerate(names):
        delivery = parse_observation_lines(lines.where(F.col("file_name") == name), columns)
        upsert_daily_means(typed_observations(delivery), detail_table, daily_table, batch)
    return current_daily_means(spark, daily_table)
