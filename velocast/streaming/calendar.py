"""Keep the daily calendar current as fetched pages arrive.

A successful fetch that is newer than every earlier successful fetch of
its URL is parsed and checked; it then owns its station's month: its rows
replace the month's rows if it passes, and it leaves the month empty if it
fails (the page goes to the quarantine table).  Accepted fetches,
their rows and the quarantine are committed per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.config import fresh_dir
from velocast.plans.calendar import calendar_rows, checked_pages, latest_successful_fetch
from velocast.sources import ledger

LENGTHS = ("days", "n_weather", "n_high", "n_low", "n_precip")


def stream_calendar_ingest(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, files_per_trigger: int = 1
) -> DataFrame:
    """The daily calendar, updated fetch by fetch; equals the batch daily calendar."""
    base = out_dir or fresh_dir(spark, "stream_calendar_ingest")
    accepted_table, rows_table, quarantine_table = f"{base}/accepted", f"{base}/rows", f"{base}/quarantine"
    schema = spark.read.parquet(source_dir).schema
    feed = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)

    def process(batch: DataFrame, epoch_id: int) -> None:
        epoch = int(epoch_id)
        if epoch in ledger.committed_batches(spark, quarantine_table):
            return
        latest = latest_successful_fetch(batch)
        before = ledger.read_committed(spark, accepted_table)
        if before is not None:
            newest = before.where(F.col(ledger.BATCH) < epoch).groupBy("url").agg(F.max("fetched_at").alias("_seen"))
            latest = latest.join(newest, "url", "left").where(
                F.col("_seen").isNull() | (F.col("fetched_at") > F.col("_seen"))
            ).drop("_seen")
        # Pages are extracted once; rows and quarantine are read from the saved pages.
        ledger.write_batch(checked_pages(latest).drop("html"), accepted_table, epoch)
        saved = ledger.read_committed(spark, accepted_table).where(F.col(ledger.BATCH) == epoch).drop(ledger.BATCH)
        ledger.write_batch(calendar_rows(saved, keep=("url",)), rows_table, epoch)
        ledger.write_batch(
            saved.where(~F.col("_passes")).select("url", "fetched_at", *LENGTHS), quarantine_table, epoch
        )

    query = (
        feed.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_calendar(spark, accepted_table, rows_table)


def current_calendar(spark: SparkSession, accepted_table: str, rows_table: str) -> DataFrame:
    """Rows of the newest accepted fetch of every station and month."""
    accepted = ledger.read_committed(spark, accepted_table)
    rows = ledger.read_committed(spark, rows_table)
    if accepted is None or rows is None:
        raise ValueError("no micro-batch was committed")
    accepted = accepted.withColumnRenamed("_month", "month")
    owner = accepted.groupBy("station", "month").agg(
        F.max(F.struct("fetched_at", ledger.BATCH, "url")).alias("_o")
    ).select("station", "month", F.col(f"_o.{ledger.BATCH}").alias("_owner_batch"), F.col("_o.url").alias("_owner_url"))
    tagged = rows.withColumn("month", F.trunc("date", "month"))
    kept = tagged.join(
        owner,
        on=[tagged["station"].eqNullSafe(owner["station"]), tagged["month"] == owner["month"],
            tagged[ledger.BATCH] == owner["_owner_batch"], tagged["url"] == owner["_owner_url"]],
        how="left_semi",
    )
    return kept.select("station", "wmo", "date", "weather", "tempMax", "tempMin", "precipitation")
