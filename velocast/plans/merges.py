"""Incremental merges into batch-committed tables.

Snapshot deliveries are merged into the normalised table by record id:
an ``_id`` already in the table is never inserted again, so repeated
records, re-runs of a delivery and restarts after a failure add nothing
twice.  Record ids start with their insertion time, so a delivery only
has to be compared with the stored ids inside its own id range; stored
batches are written sorted by id, which lets Parquet statistics skip
everything outside that range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.functions.times import stored_time
from velocast.plans.outputs import new_table_path
from velocast.plans.snapshots import normalize
from velocast.sources import ledger
from velocast.sources.tables import read_snapshots

RECORD_ID = "_id"
SECOND_DELIVERY = "2016-09-15"


def merge_new_records(batch: DataFrame, table: str, batch_id: int, key: str = RECORD_ID) -> None:
    """Insert the rows of ``batch`` whose ``key`` the table does not hold yet, as batch ``batch_id``."""
    spark = batch.sparkSession
    if batch_id in ledger.committed_batches(spark, table):
        return
    fresh = batch.dropDuplicates([key])
    existing = ledger.read_committed(spark, table)
    if existing is not None:
        lo, hi = fresh.agg(F.min(key), F.max(key)).first()
        if lo is not None:
            seen = existing.where((F.col(key) >= F.lit(lo)) & (F.col(key) <= F.lit(hi))).select(key)
            fresh = fresh.join(seen, on=key, how="left_anti")
    ledger.write_batch(fresh.sortWithinPartitions(key), table, batch_id)


def read_merged(spark: SparkSession, table: str) -> DataFrame | None:
    merged = ledger.read_committed(spark, table)
    return None if merged is None else merged.drop(ledger.BATCH)


def incremental_snapshot_merge(
    spark: SparkSession,
    data_dir: str,
    split_at: str = SECOND_DELIVERY,
    table: str | None = None,
    reverse: bool = False,
) -> DataFrame:
    """Merge the snapshot table, delivered in two parts by stored time, into the normalised table.

    Part one holds the records stored before ``split_at`` (UTC), part two
    the rest; ``reverse`` merges them in the other order.  The result is
    one row per distinct ``_id`` with ``_id`` and the normalised columns.
    """
    raw = read_snapshots(spark, data_dir)
    cut = F.lit(dt.datetime.fromisoformat(split_at)).cast("timestamp_ntz")
    early = stored_time(F.col(RECORD_ID)) < cut
    parts = [raw.where(early), raw.where(~early)]
    if reverse:
        parts.reverse()
    target = table or new_table_path(spark, "incremental_snapshot_merge")
    for batch_id, part in enumerate(parts):
        merge_new_records(normalize(part, keep_id=True), target, batch_id)
    return read_merged(spark, target)
