"""Daily weather means kept current from observation-file lines as they arrive.

The feed is a folder of Parquet files of ``(file_name, line_no, line)``
rows; a file's header line arrives before its other lines.  Every
micro-batch records the headers it carries, parses its lines by their
file's header, appends the typed rows and upserts the (station, date) keys
it touched, all committed under the micro-batch id, so a restart repeats
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.config import fresh_dir
from velocast.plans.weather import RAW_MEASURES, current_daily_means, typed_observations, upsert_daily_means
from velocast.sources import ledger
from velocast.sources.observations import header_layouts, merged_columns, parse_observation_lines

REQUIRED = ("numer_sta", "date", *RAW_MEASURES)


def stream_observation_daily_means(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, files_per_trigger: int = 1
) -> DataFrame:
    """Per-station daily means, updated as observation lines arrive; equals the batch daily means."""
    base = out_dir or fresh_dir(spark, "stream_observation_daily_means")
    headers_table, detail_table, daily_table = f"{base}/headers", f"{base}/detail", f"{base}/daily"
    schema = spark.read.parquet(source_dir).schema
    feed = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)

    def process(batch: DataFrame, epoch_id: int) -> None:
        epoch = int(epoch_id)
        lines = batch.select("file_name", "line_no", "line")
        ledger.write_batch(lines.where(F.col("line_no") == 1), headers_table, epoch)
        headers = ledger.read_committed(spark, headers_table).drop(ledger.BATCH).dropDuplicates(["file_name"])
        names = merged_columns(header_layouts(headers))
        columns = names + [c for c in REQUIRED if c not in names]
        known = headers.join(lines.select("file_name").distinct(), "file_name", "left_semi")
        parsed = parse_observation_lines(lines.where(F.col("line_no") != 1).unionByName(known), columns)
        upsert_daily_means(typed_observations(parsed), detail_table, daily_table, epoch)

    query = (
        feed.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_daily_means(spark, daily_table)
