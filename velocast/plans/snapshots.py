"""Station-snapshot jobs: landing, normalisation, network counts and extracts.

The raw snapshot table is open-schema: columns this module does not know
pass through normalisation unchanged.  Every job reads the raw Parquet table
and lets Catalyst prune it to the columns the job uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.functions.text import COMPANY_REPAIRS, repair_company
from velocast.functions.times import parse_wallclock, weekday_name, weekday_number
from velocast.operators.relational import (
    count_rows,
    filter_date_range,
    filter_day,
    filter_equals,
    keep_columns,
)
from velocast.plans.outputs import report, save_result
from velocast.sources import files
from velocast.sources.tables import read_snapshots

# Raw fields that normalisation removes; collect_time is replaced by the
# parsed timestamp, date and weekday columns appended at the end.
DROPPED_FIELDS = ("_id", "position", "last_update", "collect_time")

# Grouping columns of the nine network count levels, in output order.
COUNT_LEVELS: dict[str, tuple[str, ...]] = {
    "count_by_country": ("country",),
    "count_by_company": ("country", "company"),
    "count_by_contract": ("country", "contract_name", "company"),
    "count_by_station": ("country", "contract_name", "name", "company"),
    "count_by_bonus": ("country", "contract_name", "name", "company", "bonus"),
    "count_by_banking": ("country", "contract_name", "name", "company", "bonus", "banking"),
    "count_by_status": ("country", "contract_name", "name", "company", "bonus", "banking", "status"),
    "count_by_status_capacity": (
        "country", "contract_name", "name", "company", "bonus", "banking", "status", "bike_stands",
    ),
    "count_by_capacity": ("country", "contract_name", "name", "company", "bonus", "banking", "bike_stands"),
}

# Network profile output columns: level, then every grouping column, then count.
PROFILE_COLUMNS = (
    "country", "company", "contract_name", "name", "bonus", "banking", "status", "bike_stands",
)

# Station location attributes, in raw table order.
LOCATION_FIELDS = ("banking", "bike_stands", "bonus", "contract_name", "country", "name", "number", "position")

# Columns of the normalised table, in order.
NORMALIZED_COLUMNS = (
    "address", "available_bike_stands", "available_bikes", "banking", "bike_stands", "bonus", "company",
    "contract_name", "country", "name", "number", "status", "timestamp", "date", "day_dig", "day",
)

HOT_CONTRACT = "Paris"
WEEK_BOUNDS = ("2016-08-23", "2016-08-31")
EXTRACT_DAY = "2016-08-24"


# ---------------------------------------------------------------------------
# transforms


def normalize(
    raw: DataFrame,
    keep_id: bool = False,
    repairs: Sequence[tuple[str, str]] = COMPANY_REPAIRS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Normalise raw snapshots.

    Drops ``_id`` (unless ``keep_id``), ``position``, ``last_update`` and
    ``collect_time``; every other column passes through in table order,
    with ``company`` repaired; then ``timestamp`` (collection time, wall
    clock), ``date``, ``day_dig`` (Monday 0) and ``day`` (weekday name).
    A collection time that does not parse makes all four null.  No shuffle.
    ``keep`` names raw fields to carry along (for jobs that also need
    ``position`` or ``last_update``).
    """
    dropped = set(DROPPED_FIELDS) - ({"_id"} if keep_id else set()) - set(keep)
    cols: list[Column] = []
    if keep_id and "_id" in raw.columns:
        cols.append(F.col("_id"))
    for c in raw.columns:
        if c in dropped or c == "_id":
            continue
        if c == "company":
            cols.append(repair_company(F.col("company"), repairs).alias("company"))
        else:
            cols.append(F.col(f"`{c}`"))
    ts = parse_wallclock(F.col("collect_time")) if "collect_time" in raw.columns else F.lit(None).cast("timestamp_ntz")
    out = raw.select(*cols, ts.alias("timestamp"))
    date = F.col("timestamp").cast("date")
    return out.withColumns(
        {"date": date, "day_dig": weekday_number(date), "day": weekday_name(date)}
    )


def normalized_snapshots(spark: SparkSession, data_dir: str, keep_id: bool = False) -> DataFrame:
    """The normalised rows of the raw snapshot table (lazy, not saved)."""
    return normalize(read_snapshots(spark, data_dir), keep_id=keep_id)


def network_counts(normalized: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Snapshot rows per key combination; nulls form their own groups."""
    return count_rows(normalized, keys)


def network_profile_table(normalized: DataFrame) -> DataFrame:
    """All nine count levels in one table.

    The rows are counted once at the finest grain (level 8), a result the
    size of the station catalogue, and the nine levels are grouping sets
    over that small table: the snapshots are scanned and shuffled once.
    ``level`` tells a rolled-up column (null) from a real null key.
    """
    finest = count_rows(normalized, COUNT_LEVELS["count_by_status_capacity"], name="n")
    sets = [list(keys) for keys in COUNT_LEVELS.values()]
    cols = list(PROFILE_COLUMNS)
    grouped = finest.groupingSets(sets, *cols).agg(
        F.sum("n").alias("count"), F.grouping_id(*cols).alias("_gid")
    )
    level_of = {}
    for level, keys in enumerate(COUNT_LEVELS.values(), start=1):
        gid = 0
        for i, c in enumerate(cols):
            if c not in keys:
                gid |= 1 << (len(cols) - 1 - i)
        level_of[gid] = level
    level = F.lit(None).cast("int")
    for gid, lvl in level_of.items():
        level = F.when(F.col("_gid") == gid, F.lit(lvl)).otherwise(level)
    return grouped.select(level.alias("level"), *cols, F.col("count").cast("bigint").alias("count"))


def station_locations_table(raw: DataFrame) -> DataFrame:
    """Distinct station attribute combinations with latitude and longitude (raw values)."""
    located = keep_columns(raw, LOCATION_FIELDS).distinct()
    pos = F.col("position")
    return located.select(
        *[F.col(c) for c in located.columns if c != "position"],
        pos["lat"].try_cast("double").alias("lat"),
        pos["lng"].try_cast("double").alias("lng"),
    )


# ---------------------------------------------------------------------------
# jobs


def land_snapshots(spark: SparkSession, json_path: str, out_dir: str | None = None) -> DataFrame:
    """Land the line-delimited JSON snapshot export as a raw Parquet table.

    The schema is inferred (fields sorted by name, whole numbers bigint,
    nested objects structs); values are kept exactly.  The Parquet target
    must not exist.
    """
    raw = files.read_json_lines(spark, json_path)
    return save_result(raw, "land_snapshots", out_dir)


def normalize_snapshots(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalise the landed raw table and save it as a new Parquet table, partitioned by date.

    The date partitions let later date filters (the extracts, daily jobs)
    skip every other day's files instead of scanning the whole table.
    """
    return save_result(normalized_snapshots(spark, data_dir), "normalize_snapshots", out_dir, partition_by=["date"])


def normalized_source(spark: SparkSession, data_dir: str, normalized_path: str | None = None) -> DataFrame:
    """Normalised snapshots: a saved date-partitioned table when given, else the raw table normalised on the fly."""
    if normalized_path is None:
        return normalized_snapshots(spark, data_dir)
    return spark.read.parquet(normalized_path).select(*NORMALIZED_COLUMNS)


def _count_job(level: str):
    keys = COUNT_LEVELS[level]

    def job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
        counts = network_counts(normalized_snapshots(spark, data_dir), keys)
        return save_result(counts, level, out_dir, csv=True)

    job.__name__ = level
    job.__doc__ = (
        f"Snapshot rows per {', '.join(keys)} over normalised snapshots, saved as semicolon CSV."
    )
    return job


count_by_country = _count_job("count_by_country")
count_by_company = _count_job("count_by_company")
count_by_contract = _count_job("count_by_contract")
count_by_station = _count_job("count_by_station")
count_by_bonus = _count_job("count_by_bonus")
count_by_banking = _count_job("count_by_banking")
count_by_status = _count_job("count_by_status")
count_by_status_capacity = _count_job("count_by_status_capacity")
count_by_capacity = _count_job("count_by_capacity")


def network_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nine count levels from one scan; each level is also saved as its own CSV table.

    The nine CSV writes read the small saved profile and are submitted
    together, so they share the cluster instead of queueing one by one.
    """
    from concurrent.futures import ThreadPoolExecutor

    profile = save_result(network_profile_table(normalized_snapshots(spark, data_dir)), "network_profile", out_dir)
    base = out_dir or files_base(profile)

    def write_level(item: tuple[int, tuple[str, tuple[str, ...]]]) -> None:
        level, (name, keys) = item
        one = profile.where(F.col("level") == level).select(*keys, "count")
        files.write_csv(one, f"{base}/levels/{name}", single_file=True)

    with ThreadPoolExecutor(max_workers=len(COUNT_LEVELS)) as pool:
        list(pool.map(write_level, enumerate(COUNT_LEVELS.items(), start=1)))
    return profile


def files_base(saved: DataFrame) -> str:
    """The run folder of a table saved by :func:`save_result`."""
    path = saved.inputFiles()[0] if saved.inputFiles() else ""
    return path.rsplit("/table/", 1)[0] if "/table/" in path else path.rsplit("/", 1)[0]


def extract_contract(
    spark: SparkSession,
    data_dir: str,
    contract: str = HOT_CONTRACT,
    out_dir: str | None = None,
    show: bool = True,
    normalized_path: str | None = None,
) -> DataFrame:
    """One contract's normalised snapshots (exact name match), saved as new Parquet."""
    rows = filter_equals(normalized_source(spark, data_dir, normalized_path), "contract_name", contract)
    saved = save_result(rows, "extract_contract", out_dir)
    if show:
        report(saved, f"contract {contract}")
    return saved


def extract_day(
    spark: SparkSession,
    data_dir: str,
    day: str = EXTRACT_DAY,
    out_dir: str | None = None,
    show: bool = True,
    normalized_path: str | None = None,
) -> DataFrame:
    """Normalised snapshots of one calendar day, saved as semicolon CSV."""
    rows = filter_day(normalized_source(spark, data_dir, normalized_path), day)
    saved = save_result(rows, "extract_day", out_dir, csv=True, csv_single_file=False)
    if show:
        report(saved, f"day {day}")
    return saved


def date_range_rows(
    spark: SparkSession, data_dir: str, bounds: tuple[str, str] = WEEK_BOUNDS, normalized_path: str | None = None
) -> DataFrame:
    return filter_date_range(normalized_source(spark, data_dir, normalized_path), *bounds)


def extract_date_range(
    spark: SparkSession,
    data_dir: str,
    bounds: tuple[str, str] = WEEK_BOUNDS,
    out_dir: str | None = None,
    show: bool = True,
    normalized_path: str | None = None,
) -> DataFrame:
    """Normalised snapshots strictly between two dates, saved as semicolon CSV."""
    rows = date_range_rows(spark, data_dir, bounds, normalized_path)
    saved = save_result(rows, "extract_date_range", out_dir, csv=True, csv_single_file=False)
    if show:
        report(saved, f"dates strictly between {bounds[0]} and {bounds[1]}")
    return saved


def extract_row_count(spark: SparkSession, data_dir: str, bounds: tuple[str, str] = WEEK_BOUNDS) -> DataFrame:
    """Row count of the date-range extract, as a one-row table."""
    return date_range_rows(spark, data_dir, bounds).agg(F.count(F.lit(1)).alias("count"))


def contract_week(
    spark: SparkSession,
    data_dir: str,
    contract: str = HOT_CONTRACT,
    bounds: tuple[str, str] = WEEK_BOUNDS,
    out_dir: str | None = None,
    show: bool = True,
    normalized_path: str | None = None,
) -> DataFrame:
    """One contract's snapshots strictly between two dates, saved as semicolon CSV."""
    source = normalized_source(spark, data_dir, normalized_path)
    rows = filter_date_range(filter_equals(source, "contract_name", contract), *bounds)
    saved = save_result(rows, "contract_week", out_dir, csv=True)
    if show:
        report(saved, f"{contract} between {bounds[0]} and {bounds[1]}")
    return saved


def station_locations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct raw station attribute combinations with lat and lng, saved as semicolon CSV."""
    return save_result(station_locations_table(read_snapshots(spark, data_dir)), "station_locations", out_dir, csv=True)


def snapshot_preview(spark: SparkSession, data_dir: str, rows: int = 10, show: bool = True) -> DataFrame:
    """The raw table's first rows by ``_id`` (a top-k, not a full sort), with its schema printed."""
    raw = read_snapshots(spark, data_dir)
    if show:
        raw.printSchema()
    first = raw.orderBy("_id").limit(rows)
    if show:
        report(first, "snapshot preview", rows)
    return first


EXTRACT_MODES = ("contract", "one-day", "two-day")


def export_extract(
    spark: SparkSession, data_dir: str, mode: str, condition, out_dir: str | None = None, show: bool = True
) -> DataFrame:
    """Run one of the extract jobs by mode name.

    ``contract``: ``condition`` is a contract name, saved as Parquet;
    ``one-day``: a date, saved as CSV; ``two-day``: a pair of exclusive
    bounds, saved as CSV.  An unknown mode is an error rather than a
    silent no-op.
    """
    if mode == "contract":
        return extract_contract(spark, data_dir, condition, out_dir, show)
    if mode == "one-day":
        return extract_day(spark, data_dir, condition, out_dir, show)
    if mode == "two-day":
        return extract_date_range(spark, data_dir, tuple(condition), out_dir, show)
    raise ValueError(f"unknown extract mode {mode!r}; expected one of {', '.join(EXTRACT_MODES)}")
