"""Per-station histories: capacity changes, closed spells, attribute versions, usage.

All work on deduplicated, typed snapshots in timestamp order per station
``(contract_name, number)``, ordered by ``(timestamp, _id)`` so that the
order is total.  Previous-row values and the next row of another kind
come from the skew-safe chunked operators in
:mod:`velocast.operators.sequence`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.operators.sequence import with_nearest_valid, with_previous
from velocast.plans.snapshots import normalize
from velocast.plans.stations import STATION_KEY, typed_deduplicated
from velocast.sources import ledger

ORDER = ("timestamp", "_id")
VERSION_FIELDS = ("name", "bike_stands", "lat", "lng")


def _station_rows(spark: SparkSession, data_dir: str, columns: list[str], required: list[str]) -> DataFrame:
    typed = typed_deduplicated(spark, data_dir, columns)
    cond = F.col("contract_name").isNotNull() & F.col("timestamp").isNotNull()
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return typed.where(cond)


def station_capacity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a station's number of docks, with old and new values."""
    rows = _station_rows(spark, data_dir, ["bike_stands"], ["bike_stands"]).select(
        *STATION_KEY, *ORDER, "bike_stands"
    )
    seq = with_previous(rows, STATION_KEY, ORDER, ["bike_stands"])
    changed = seq.where(F.col("prev_exists") & (F.col("bike_stands") != F.col("prev_bike_stands")))
    return changed.select(
        *STATION_KEY,
        F.col("timestamp").alias("changed_at"),
        F.col("prev_bike_stands").alias("old_stands"),
        F.col("bike_stands").alias("new_stands"),
    )


def station_usage_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations ranked within their contract by total absolute change of their bike count."""
    rows = _station_rows(spark, data_dir, ["available_bikes"], ["available_bikes"]).select(
        *STATION_KEY, *ORDER, "available_bikes"
    )
    seq = with_previous(rows, STATION_KEY, ORDER, ["available_bikes"]).where(F.col("prev_exists"))
    moves = seq.groupBy(*STATION_KEY).agg(
        F.sum(F.abs(F.col("available_bikes") - F.col("prev_available_bikes"))).cast("bigint").alias("movement"),
        F.count(F.lit(1)).alias("pairs"),
    )
    w = Window.partitionBy("contract_name").orderBy(F.col("movement").desc())
    return moves.select(*STATION_KEY, "movement", "pairs", F.rank().over(w).cast("int").alias("rank_in_contract"))


def station_closure_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of consecutive CLOSED snapshots per station, with when the station reopened.

    Every CLOSED row of one run has the same next non-CLOSED row - the
    reopening - and rows of different runs have different ones (a
    non-CLOSED row separates them; a run that ends the data has none).  So
    one nearest-value pass and one aggregation find all runs.
    """
    rows = _station_rows(spark, data_dir, ["status"], ["status"]).select(*STATION_KEY, *ORDER, "status")
    closed = F.col("status") == "CLOSED"
    marked = rows.withColumn("_open_at", F.when(~closed, F.col("timestamp")))
    seq = with_nearest_valid(marked, STATION_KEY, ORDER, "_open_at", after="reopened_at")
    runs = seq.where(closed).groupBy(*STATION_KEY, "reopened_at").agg(
        F.min("timestamp").alias("closed_from"),
        F.max("timestamp").alias("closed_to"),
        F.count(F.lit(1)).alias("snapshots"),
    )
    return runs.select(*STATION_KEY, "closed_from", "closed_to", "reopened_at", "snapshots")


def station_versions(typed: DataFrame) -> DataFrame:
    """One row per run of unchanged name, capacity and location per station (versions from 1).

    ``typed`` carries ``lat``, ``lng`` and ``_has_position`` (the raw
    position struct was present) next to the normalised columns.
    """
    rows = typed.where(
        F.col("contract_name").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("name").isNotNull()
        & F.col("bike_stands").isNotNull()
        & F.col("_has_position")
    ).select(*STATION_KEY, *ORDER, *VERSION_FIELDS)
    seq = with_previous(rows, STATION_KEY, ORDER, list(VERSION_FIELDS))
    same = F.lit(True)
    for f in VERSION_FIELDS:
        same = same & F.col(f).eqNullSafe(F.col(f"prev_{f}"))
    # A version is identified by its first row: the station's first row, or
    # a row whose attributes differ from the row before.
    firsts = seq.where(~(F.col("prev_exists") & same))
    numbered = firsts.withColumn(
        "version", F.row_number().over(Window.partitionBy(*STATION_KEY).orderBy(*ORDER))
    )
    return numbered.select(
        *STATION_KEY,
        F.col("version").cast("int").alias("version"),
        *VERSION_FIELDS,
        F.col("timestamp").alias("valid_from"),
    )


def close_versions(versions: DataFrame) -> DataFrame:
    """Number versions per station in time order and set ``valid_to`` to the next ``valid_from``.

    The window runs over the version table (a few rows per station), not over snapshots.
    """
    w = Window.partitionBy(*STATION_KEY).orderBy("valid_from")
    return versions.select(
        *STATION_KEY,
        F.row_number().over(w).cast("int").alias("version"),
        *VERSION_FIELDS,
        "valid_from",
        F.lead("valid_from").over(w).alias("valid_to"),
    )


def merge_history(current: DataFrame | None, versions: DataFrame) -> DataFrame:
    """Merge new versions into a history table keyed by (contract_name, number, valid_from).

    A version already present keeps one row; the open version of a station
    is closed when a newer one starts.  When late snapshots show that a
    version began earlier, its old start is no change any more and goes.
    Merging the same input twice gives the same table.
    """
    cols = [*STATION_KEY, *VERSION_FIELDS, "valid_from"]
    incoming = versions.select(*cols)
    merged = incoming if current is None else current.select(*cols).unionByName(incoming)
    unique = merged.groupBy(*STATION_KEY, "valid_from").agg(
        F.min(F.struct(*VERSION_FIELDS)).alias("_v")
    ).select(*STATION_KEY, *[F.col(f"_v.{f}").alias(f) for f in VERSION_FIELDS], "valid_from")
    if current is None:
        return close_versions(unique)
    values = F.struct(*VERSION_FIELDS)
    before = F.lag(values).over(Window.partitionBy(*STATION_KEY).orderBy("valid_from"))
    return close_versions(unique.withColumn("_same", before.eqNullSafe(values)).where(~F.col("_same")))


def station_attribute_history(spark: SparkSession, data_dir: str, history_table: str | None = None) -> DataFrame:
    """Station dimension with validity intervals, merged into a batch-committed history table."""
    from velocast.plans.outputs import new_table_path

    typed = normalize(_dedup_for_history(spark, data_dir), keep_id=True)
    versions = station_versions(typed)
    table = history_table or new_table_path(spark, "station_attribute_history")
    existing = ledger.read_committed(spark, table)
    current = ledger.latest_batch(existing) if existing is not None else None
    merged = merge_history(current, versions)
    ledger.write_batch(merged, table, ledger.next_batch_id(spark, table))
    return ledger.latest_batch(ledger.read_committed(spark, table)).select(
        *STATION_KEY, "version", *VERSION_FIELDS, "valid_from", "valid_to"
    )


def _dedup_for_history(spark: SparkSession, data_dir: str) -> DataFrame:
    from velocast.plans.stations import deduplicated

    rows = deduplicated(spark, data_dir, ["name", "bike_stands", "position"])
    pos = F.col("position")
    return rows.withColumns({"lat": pos["lat"], "lng": pos["lng"], "_has_position": pos.isNotNull()})


def station_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a station's status (open to closed and back), in timestamp order."""
    return status_changes(typed_deduplicated(spark, data_dir, ["status"]))


def status_changes(typed: DataFrame) -> DataFrame:
    """Rows whose status differs from the station's previous row, in timestamp order."""
    rows = typed.where(
        F.col("contract_name").isNotNull() & F.col("timestamp").isNotNull() & F.col("status").isNotNull()
    ).select(*STATION_KEY, *ORDER, "status")
    seq = with_previous(rows, STATION_KEY, ORDER, ["status"])
    return seq.where(F.col("prev_exists") & (F.col("status") != F.col("prev_status"))).select(
        *STATION_KEY,
        F.col("timestamp").alias("changed_at"),
        F.col("prev_status").alias("old_status"),
        F.col("status").alias("new_status"),
    )

