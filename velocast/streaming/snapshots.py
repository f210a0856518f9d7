"""Structured Streaming jobs over the snapshot feed.

The feed is a folder of Parquet files of raw snapshots that grows as
deliveries land; files are picked up in arrival order, ``files_per_trigger``
per micro-batch.  Every job keeps its state and progress in a checkpoint
folder below its output folder, so a stopped job started again with the
same output folder resumes where it stopped: nothing is lost or counted
twice.

Sinks:

* appends go to the Parquet file sink, which commits each micro-batch
  exactly once through its metadata log;
* updated aggregates go through ``foreachBatch`` into a batch-committed
  table keyed by the micro-batch id (:mod:`velocast.sources.ledger`); a
  re-executed micro-batch overwrites its own uncommitted files, and the
  current table is the latest row per key.

Event time is the wall-clock collection time read as UTC: watermarks need
an instant, and windows are computed on it and mapped back to wall clock
without the session time zone.  Rows arrive up to 72 hours after they
were collected, so the event-time watermark trails by 74 hours and no row
is dropped as late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.config import fresh_dir
from velocast.functions.times import parse_wallclock, stored_epoch_seconds
from velocast.plans.snapshots import normalize
from velocast.plans.stations import SNAPSHOT_KEY, occupancy
from velocast.sources import ledger

LATENESS = "74 hours"
WINDOWS = (
    "contract_name string, window_start timestamp_ntz, window_end timestamp_ntz, snapshots long, mean_occupancy double"
)


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_instant(wallclock: Column) -> Column:
    """A wall-clock timestamp_ntz as the instant it names in UTC."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), wallclock))


def wallclock_of(instant: Column) -> Column:
    """An instant back as its UTC wall clock (timestamp_ntz)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def snapshot_feed(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """The snapshot feed as a stream (schema read once from the files present)."""
    schema = spark.read.parquet(source_dir).schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )


def _folders(spark: SparkSession, name: str, out_dir: str | None) -> tuple[str, str, str]:
    base = out_dir or fresh_dir(spark, name)
    return base, f"{base}/table", f"{base}/checkpoint"


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def _upsert_sink(table: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        ledger.write_batch(batch, table, int(epoch_id))

    return write


def stream_normalize_snapshots(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, files_per_trigger: int = 1
) -> DataFrame:
    """Normalise every arriving snapshot and append it to a Parquet table."""
    _, table, checkpoint = _folders(spark, "stream_normalize_snapshots", out_dir)
    feed = normalize(snapshot_feed(spark, source_dir, files_per_trigger))
    _run(feed.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", table))
    return spark.read.parquet(table)


def stream_dedup_snapshots(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, files_per_trigger: int = 1
) -> DataFrame:
    """Drop records whose ``_id`` was already seen; keep all raw columns.

    Copies of a record share its id and so its stored time, which arrives
    in order: a one-hour watermark on stored time bounds the seen-id state.
    """
    _, table, checkpoint = _folders(spark, "stream_dedup_snapshots", out_dir)
    feed = snapshot_feed(spark, source_dir, files_per_trigger)
    cols = feed.columns
    stored = F.timestamp_seconds(stored_epoch_seconds(F.col("_id")))
    unique = (
        feed.withColumn("_stored", stored)
        .withWatermark("_stored", "1 hour")
        .dropDuplicates(["_id", "_stored"])
        .select(*cols)
    )
    _run(unique.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", table))
    return spark.read.parquet(table)


def _with_event_time(feed: DataFrame) -> DataFrame:
    return feed.withColumn("_event", utc_instant(parse_wallclock(F.col("collect_time"))))


def stream_contract_hourly_counts(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, files_per_trigger: int = 1
) -> DataFrame:
    """Snapshots per contract and event-time hour, emitted as they change."""
    _, table, checkpoint = _folders(spark, "stream_contract_hourly_counts", out_dir)
    feed = _with_event_time(snapshot_feed(spark, source_dir, files_per_trigger)).where(F.col("_event").isNotNull())
    counts = (
        feed.withWatermark("_event", LATENESS)
        .groupBy("contract_name", F.window("_event", "1 hour"))
        .agg(F.count(F.lit(1)).alias("snapshots"))
        .select(
            "contract_name",
            wallclock_of(F.col("window.start")).alias("window_start"),
            wallclock_of(F.col("window.end")).alias("window_end"),
            "snapshots",
        )
    )
    _run(
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_sink(table))
    )
    return _current(spark, table, ["contract_name", "window_start"])


def stream_late_row_monitor(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, files_per_trigger: int = 1
) -> DataFrame:
    """Per stored hour: rows that arrived, rows over an hour late, and the largest lag."""
    _, table, checkpoint = _folders(spark, "stream_late_row_monitor", out_dir)
    feed = snapshot_feed(spark, source_dir, files_per_trigger)
    secs = stored_epoch_seconds(F.col("_id"))
    collected = F.timestamp_diff("SECOND", _epoch(), parse_wallclock(F.col("collect_time")))
    rows = feed.select(
        F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600))).alias("stored_hour"),
        (secs - collected).alias("lag"),
    )
    monitor = (
        rows.withWatermark("stored_hour", "2 hours")
        .groupBy("stored_hour")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("lag") > 3600, 1)).alias("late_rows"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )
    _run(
        monitor.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_sink(table))
    )
    return _current(spark, table, ["stored_hour"])


def stream_occupancy_windows(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, files_per_trigger: int = 1
) -> DataFrame:
    """Mean occupancy per contract in one-hour event-time windows sliding every 15 minutes.

    Of repeats of a snapshot the one with the smallest id counts, whichever
    delivery brought it.  Every micro-batch stores its snapshots and
    recomputes the windows that they fall into, reading only stored rows of
    that time span.  A window that loses its last value is left out.
    """
    from velocast.operators.relational import first_by_order

    base, table, checkpoint = _folders(spark, "stream_occupancy_windows", out_dir)
    rows_table = f"{base}/rows"
    feed = _with_event_time(snapshot_feed(spark, source_dir, files_per_trigger)).where(F.col("_event").isNotNull())

    def process(batch: DataFrame, epoch_id: int) -> None:
        epoch = int(epoch_id)
        if epoch in ledger.committed_batches(spark, table):
            return
        typed = batch.select("_id", *SNAPSHOT_KEY, "_event", occupancy(batch).alias("occ"))
        ledger.write_batch(first_by_order(typed, SNAPSHOT_KEY, "_id"), rows_table, epoch)
        stored = ledger.read_committed(spark, rows_table).where(F.col(ledger.BATCH) <= epoch)
        fresh = stored.where(F.col(ledger.BATCH) == epoch)
        if fresh.isEmpty():
            ledger.write_batch(spark.createDataFrame([], WINDOWS), table, epoch)
            return
        low, high = fresh.agg(F.min(F.unix_micros("_event")), F.max(F.unix_micros("_event"))).first()
        hour = F.expr("INTERVAL 1 HOUR")
        near = stored.where(
            F.col("_event").between(F.timestamp_micros(F.lit(low)) - hour, F.timestamp_micros(F.lit(high)) + hour)
        ).drop(ledger.BATCH)
        values = first_by_order(near, SNAPSHOT_KEY, "_id").select("contract_name", "_event", "occ", F.lit(False).alias("new"))
        touched = fresh.select("contract_name", "_event", F.lit(None).cast("double").alias("occ"), F.lit(True).alias("new"))
        windows = (
            values.unionByName(touched)
            .groupBy("contract_name", F.window("_event", "1 hour", "15 minutes"))
            .agg(F.count("occ").alias("snapshots"), F.avg("occ").alias("mean_occupancy"), F.max("new").alias("new"))
            .where("new")
            .select(
                "contract_name",
                wallclock_of(F.col("window.start")).alias("window_start"),
                wallclock_of(F.col("window.end")).alias("window_end"),
                "snapshots",
                "mean_occupancy",
            )
        )
        ledger.write_batch(windows, table, epoch)

    _run(feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process))
    return _current(spark, table, ["contract_name", "window_start"]).where("snapshots > 0")


def _current(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    rows = ledger.read_committed(spark, table)
    if rows is None:
        raise ValueError(f"no micro-batch was committed to {table}")
    return ledger.latest_per_key(rows, keys)



CHANGE_KEY = ["contract_name", "number", "changed_at"]


def stream_station_status_changes(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, files_per_trigger: int = 1
) -> DataFrame:
    """Each station's status changes in collection-time order, corrected when late rows arrive.

    Every micro-batch stores its new snapshots.  Of repeats of a snapshot the
    one with the smallest id counts, whichever delivery brought it.  For each
    station it touched, the changes from its earliest new row on are
    recomputed from the stored rows, starting at the row just before; those
    replace the changes emitted earlier for that span, and emitted changes
    that no longer hold are written as deletions.  All of it is committed
    under the micro-batch id.
    """
    from velocast.operators.relational import first_by_order
    from velocast.plans.history import status_changes

    base, changes_table, checkpoint = _folders(spark, "stream_station_status_changes", out_dir)
    rows_table = f"{base}/rows"
    feed = snapshot_feed(spark, source_dir, files_per_trigger)

    def process(batch: DataFrame, epoch_id: int) -> None:
        epoch = int(epoch_id)
        if epoch in ledger.committed_batches(spark, changes_table):
            return
        typed = normalize(
            first_by_order(batch, SNAPSHOT_KEY, "_id", ["_id", *SNAPSHOT_KEY, "status"]), keep_id=True, keep=["collect_time"]
        ).where(F.col("contract_name").isNotNull() & F.col("timestamp").isNotNull())
        fresh = typed.select("_id", *SNAPSHOT_KEY, "timestamp", "status")
        stored = ledger.read_committed(spark, rows_table)
        if stored is not None:
            earlier = stored.where(F.col(ledger.BATCH) < epoch).select(F.col("_id").alias("_stored_id"), *SNAPSHOT_KEY).alias("e")
            same = [F.col(f"f.{c}") == F.col(f"e.{c}") for c in SNAPSHOT_KEY]
            fresh = fresh.alias("f").join(earlier, on=[*same, F.col("_stored_id") <= F.col("_id")], how="left_anti")
        ledger.write_batch(fresh, rows_table, epoch)
        kept = ledger.read_committed(spark, rows_table).where(F.col(ledger.BATCH) <= epoch).drop(ledger.BATCH)
        everything = first_by_order(kept, SNAPSHOT_KEY, "_id").where(F.col("status").isNotNull())
        new_rows = ledger.read_committed(spark, rows_table).where(F.col(ledger.BATCH) == epoch)
        first_new = new_rows.groupBy("contract_name", "number").agg(F.min("timestamp").alias("_from"))
        with_from = everything.join(first_new, on=["contract_name", "number"])
        start = with_from.where(F.col("timestamp") < F.col("_from")).groupBy("contract_name", "number").agg(
            F.max("timestamp").alias("_start")
        )
        span = with_from.join(start, on=["contract_name", "number"], how="left").where(
            F.col("timestamp") >= F.coalesce(F.col("_start"), F.col("_from"))
        )
        recomputed = status_changes(span.drop("_from", "_start")).join(first_new, on=["contract_name", "number"]).where(
            F.col("changed_at") >= F.col("_from")
        ).drop("_from").withColumn("deleted", F.lit(False))
        emitted = ledger.read_committed(spark, changes_table)
        out = recomputed
        if emitted is not None:
            current = ledger.latest_per_key(emitted.where(F.col(ledger.BATCH) < epoch), CHANGE_KEY)
            stale = current.where(~F.col("deleted")).join(first_new, on=["contract_name", "number"]).where(
                F.col("changed_at") >= F.col("_from")
            ).drop("_from").join(recomputed.select(*CHANGE_KEY), on=CHANGE_KEY, how="left_anti")
            out = recomputed.unionByName(stale.withColumn("deleted", F.lit(True)))
        ledger.write_batch(out, changes_table, epoch)

    query = (
        feed.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    current = _current(spark, changes_table, CHANGE_KEY)
    return current.where(~F.col("deleted")).drop("deleted")
