"""Station-level jobs over snapshots: deduplication, data-quality reports and activity.

Deduplicated jobs first collapse repeated snapshots - rows with equal
``contract_name``, ``number`` and ``collect_time`` text (nulls equal) - to
the row with the smallest ``_id``.  That collapse is an aggregation with a
map-side partial step, carrying only the columns the job needs.

Occupancy is ``available_bikes / bike_stands`` for rows whose status is
``OPEN`` with both values present and a positive capacity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.functions.text import repair_company
from velocast.functions.times import epoch_seconds_utc, parse_wallclock, stored_epoch_seconds
from velocast.operators.relational import first_by_order
from velocast.operators.sampling import hash_sample
from velocast.plans.outputs import save_result
from velocast.plans.snapshots import normalize, normalized_snapshots
from velocast.sources.tables import read_snapshots

SNAPSHOT_KEY = ("contract_name", "number", "collect_time")
STATION_KEY = ("contract_name", "number")
LATE_SECONDS = 3600


def deduplicate(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per snapshot (contract_name, number, collect_time): the one with the smallest ``_id``."""
    return first_by_order(raw, SNAPSHOT_KEY, "_id", columns)


def deduplicated(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    raw = read_snapshots(spark, data_dir)
    if columns is not None:
        columns = [c for c in raw.columns if c in set(columns) | set(SNAPSHOT_KEY) | {"_id"}]
    return deduplicate(raw, columns)


def typed_deduplicated(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    """Deduplicated snapshots, normalised (``_id`` kept), carrying only ``columns``."""
    keep = [c for c in columns if c in ("position", "last_update")]
    return normalize(deduplicated(spark, data_dir, columns), keep_id=True, keep=keep)


def occupancy(df: DataFrame) -> Column:
    bikes, stands = F.col("available_bikes"), F.col("bike_stands")
    ok = (F.col("status") == "OPEN") & bikes.isNotNull() & stands.isNotNull() & (stands > 0)
    return F.when(ok, bikes / stands)


# ---------------------------------------------------------------------------
# deduplication and data quality


def dedup_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw snapshots with repeats removed, all raw columns unchanged."""
    raw = read_snapshots(spark, data_dir)
    return deduplicate(raw).select(*raw.columns)


def snapshot_duplicates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contract: rows, distinct records, exact repeats, and records re-stored under a new id.

    Three shrinking aggregations instead of several distinct counts: rows
    per record, then records per snapshot (number, collect_time), then per
    contract.  Each has a partial step, so a hot contract is pre-reduced.
    """
    raw = read_snapshots(spark, data_dir).select("contract_name", "number", "collect_time", "_id")
    per_record = raw.groupBy("contract_name", "number", "collect_time", "_id").agg(F.count(F.lit(1)).alias("n"))
    per_snapshot = per_record.groupBy("contract_name", "number", "collect_time").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("records")
    )
    out = per_snapshot.groupBy("contract_name").agg(
        F.sum("rows").alias("rows"), F.sum("records").alias("records"), F.count(F.lit(1)).alias("snapshots")
    )
    return out.select(
        "contract_name",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("records").cast("bigint").alias("records"),
        (F.col("rows") - F.col("records")).cast("bigint").alias("repeated_rows"),
        (F.col("records") - F.col("snapshots")).cast("bigint").alias("restored"),
    )


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contract and collection date: rows, rows stored over an hour late, and the largest lag."""
    raw = read_snapshots(spark, data_dir)
    parsed = raw.select("contract_name", "_id", parse_wallclock(F.col("collect_time")).alias("ts"))
    rows = parsed.where(F.col("ts").isNotNull()).select(
        "contract_name",
        F.col("ts").cast("date").alias("date"),
        (stored_epoch_seconds(F.col("_id")) - epoch_seconds_utc(F.col("ts"))).alias("lag"),
    )
    return rows.groupBy("contract_name", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("lag") > LATE_SECONDS, 1)).alias("late_rows"),
        F.max("lag").alias("max_lag_seconds"),
    )


def quarantined_collect_times(raw: DataFrame) -> DataFrame:
    """Rows whose collect_time is missing or does not parse, with the reason."""
    ct = F.col("collect_time")
    return raw.where(parse_wallclock(ct).isNull()).select(
        "_id",
        "contract_name",
        "number",
        "collect_time",
        F.when(ct.isNull(), F.lit("missing")).otherwise(F.lit("unparseable")).alias("reason"),
    )


def collect_time_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine snapshot rows with a missing or unparseable collect_time into their own table."""
    return save_result(quarantined_collect_times(read_snapshots(spark, data_dir)), "collect_time_quarantine", out_dir)


def stale_station_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: snapshots whose own last report lags collection by over an hour."""
    raw = read_snapshots(spark, data_dir).select(
        "contract_name", "number", "last_update", parse_wallclock(F.col("collect_time")).alias("ts")
    )
    ts = F.col("ts")
    report_ms = F.col("last_update")["$numberLong"].try_cast("bigint")
    collect_us = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
    staleness = F.floor((collect_us - report_ms * F.lit(1000)) / F.lit(1_000_000)).cast("bigint")
    rows = raw.select("contract_name", "number", staleness.alias("staleness")).where(
        F.col("staleness").isNotNull()
    )
    return rows.groupBy("contract_name", "number").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count(F.when(F.col("staleness") > LATE_SECONDS, 1)).alias("stale_snapshots"),
        F.max("staleness").alias("max_staleness_seconds"),
    )


def company_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw operator name with its repaired form, row count and contract count."""
    raw = read_snapshots(spark, data_dir).select("company", "contract_name")
    per_pair = raw.groupBy("company", "contract_name").agg(F.count(F.lit(1)).alias("n"))
    out = per_pair.groupBy("company").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count("contract_name").alias("contracts")
    )
    repaired = repair_company(F.col("company"))
    return out.select(
        "company",
        repaired.alias("repaired"),
        (~repaired.eqNullSafe(F.col("company"))).alias("changed"),
        "rows",
        "contracts",
    )


# ---------------------------------------------------------------------------
# activity and availability


def _distinct_stations(df: DataFrame, keys: Sequence[str], extra: dict[str, Column]) -> DataFrame:
    """Rows and distinct non-null station numbers per group, in two partial-aggregate steps."""
    cols = list(keys)
    per_station = df.groupBy(*cols, "number").agg(
        F.count(F.lit(1)).alias("_rows"), *[e.alias(n) for n, e in extra.items()]
    )
    return per_station.groupBy(*cols).agg(
        F.sum("_rows").cast("bigint").alias("snapshots"),
        F.count("number").alias("stations"),
        *[F.sum(n).cast("bigint").alias(n) for n in extra],
    )


def stations_per_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contract and country: distinct stations, snapshot rows, first and last collection date."""
    raw = read_snapshots(spark, data_dir).select(
        "contract_name", "country", "number", parse_wallclock(F.col("collect_time")).cast("date").alias("_d")
    )
    d = F.col("_d")
    per_station = raw.groupBy("contract_name", "country", "number").agg(
        F.count(F.lit(1)).alias("_rows"), F.min(d).alias("_first"), F.max(d).alias("_last")
    )
    return per_station.groupBy("contract_name", "country").agg(
        F.count("number").alias("stations"),
        F.sum("_rows").cast("bigint").alias("snapshots"),
        F.min("_first").alias("first_seen"),
        F.max("_last").alias("last_seen"),
    )


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows and distinct stations per contract and weekday (Monday 0)."""
    rows = normalized_snapshots(spark, data_dir).where(F.col("date").isNotNull())
    out = _distinct_stations(rows, ["contract_name", "day_dig", "day"], {})
    return out.select("contract_name", "day_dig", "day", "snapshots", "stations")


def daily_snapshots_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contract and date: snapshot rows, distinct stations reporting and CLOSED rows."""
    rows = normalized_snapshots(spark, data_dir).where(F.col("date").isNotNull())
    closed = F.count(F.when(F.col("status") == "CLOSED", 1))
    out = _distinct_stations(rows, ["contract_name", "date"], {"closed_snapshots": closed})
    return out.select("contract_name", "date", "snapshots", "stations", "closed_snapshots")


def approx_distinct_stations(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per contract and date: a HyperLogLog++ estimate of distinct stations, and exact rows.

    The sketch is mergeable, so every executor summarises its share of a
    hot contract before the shuffle; memory per group is fixed by ``rsd``.
    """
    rows = normalized_snapshots(spark, data_dir).where(F.col("date").isNotNull())
    return rows.groupBy("contract_name", "date").agg(
        F.approx_count_distinct("number", rsd).alias("stations_estimate"),
        F.count(F.lit(1)).alias("snapshots"),
    )


def approx_occupancy_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per contract: approximate 10th, 50th and 90th percentiles of occupancy (mergeable sketch)."""
    typed = typed_deduplicated(spark, data_dir, ["status", "available_bikes", "bike_stands"])
    occ = typed.select("contract_name", occupancy(typed).alias("occ")).where(F.col("occ").isNotNull())
    q = F.percentile_approx("occ", [0.1, 0.5, 0.9], accuracy)
    out = occ.groupBy("contract_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(
        "contract_name", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")
    )


def sample_snapshots_by_contract(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A ``fraction`` Bernoulli sample of deduplicated snapshots, independent per row.

    Whether a row is kept depends only on its snapshot key and the seed, so
    the sample does not depend on partitioning or executor loss.
    """
    dedup = dedup_snapshots(spark, data_dir)
    return hash_sample(dedup, list(SNAPSHOT_KEY), fraction, seed)


def station_daily_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and date: snapshots, mean/min/max bikes, and OPEN snapshots found empty or full."""
    typed = typed_deduplicated(spark, data_dir, ["status", "available_bikes", "available_bike_stands"])
    is_open = F.col("status") == "OPEN"
    rows = typed.where(F.col("date").isNotNull())
    return rows.groupBy("contract_name", "number", "date").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.avg("available_bikes").alias("mean_bikes"),
        F.min("available_bikes").alias("min_bikes"),
        F.max("available_bikes").alias("max_bikes"),
        F.count(F.when(is_open & (F.col("available_bikes") == 0), 1)).alias("empty_snapshots"),
        F.count(F.when(is_open & (F.col("available_bike_stands") == 0), 1)).alias("full_snapshots"),
    )


def hourly_availability_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contract and hour of day: snapshots and mean occupancy over the whole period."""
    typed = typed_deduplicated(spark, data_dir, ["status", "available_bikes", "bike_stands"])
    rows = typed.where(F.col("timestamp").isNotNull()).select(
        "contract_name", F.hour("timestamp").alias("hour"), occupancy(typed).alias("occ")
    )
    return rows.groupBy("contract_name", "hour").agg(
        F.count(F.lit(1)).alias("snapshots"), F.avg("occ").alias("mean_occupancy")
    )


def station_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: first and last seen, days seen, snapshots and share of CLOSED status."""
    typed = typed_deduplicated(spark, data_dir, ["status"]).where(F.col("timestamp").isNotNull())
    per_day = typed.groupBy("contract_name", "number", "date").agg(
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(F.col("status") == "CLOSED", 1)).alias("_closed"),
        F.count("status").alias("_with_status"),
    )
    out = per_day.groupBy("contract_name", "number").agg(
        F.min("_first").alias("first_seen"),
        F.max("_last").alias("last_seen"),
        F.count(F.lit(1)).alias("days_seen"),
        F.sum("_rows").cast("bigint").alias("snapshots"),
        F.sum("_closed").alias("_closed"),
        F.sum("_with_status").alias("_with_status"),
    )
    return out.select(
        "contract_name", "number", "first_seen", "last_seen", "days_seen", "snapshots",
        F.when(F.col("_with_status") > 0, F.col("_closed") / F.col("_with_status")).alias("closed_share"),
    )


def top_empty_stations(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` stations most often OPEN with no bikes; ties by contract then number.

    A top-k: each partition keeps its best ``top`` stations before a single
    small merge, so no full sort of the station table is needed.
    """
    typed = typed_deduplicated(spark, data_dir, ["status", "available_bikes"])
    empty = typed.where(
        F.col("contract_name").isNotNull() & (F.col("status") == "OPEN") & (F.col("available_bikes") == 0)
    )
    counts = empty.groupBy("contract_name", "number").agg(F.count(F.lit(1)).alias("empty_snapshots"))
    order = [F.col("empty_snapshots").desc(), F.col("contract_name").asc(), F.col("number").asc()]
    best = counts.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "contract_name", "number", "empty_snapshots")


def location_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations listed with more than one location or name among the station locations."""
    from velocast.plans.snapshots import station_locations_table

    loc = station_locations_table(read_snapshots(spark, data_dir))
    out = loc.groupBy("contract_name", "number").agg(
        F.count_distinct(F.struct("lat", "lng")).alias("locations"),
        F.count_distinct(F.struct("name")).alias("names"),
        F.count(F.lit(1)).alias("variants"),
    )
    return out.where(F.col("variants") > 1)
