"""Batch-committed Parquet tables: idempotent appends and upserts without a table format.

A ledger table is a folder of batch partitions,
``<table>/batch_id=<id>/attempt=<uuid>/``, plus commit markers in
``<table>/_commits/``.  Every write of a batch goes to a new attempt
folder and is then committed by a marker naming that attempt; readers see
committed attempts only.  A batch that is already committed is not
written again, so a re-run of a batch, or a restart after a failure at
any point, leaves the same committed table; files of an attempt that
never committed are ignored (nothing is deleted).  Spark skips
``_``-prefixed folders when it reads the table itself, and only public
DataFrame I/O is used.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

BATCH = "batch_id"
ATTEMPT = "attempt"


def _commits(table: str) -> str:
    return f"{table.rstrip('/')}/_commits"


def committed_attempts(spark: SparkSession, table: str) -> dict[int, str]:
    """The committed attempt of every batch (the least one if a batch was committed twice)."""
    try:
        # With a given schema, a folder left by a first commit that failed reads as no commits.
        marks = spark.read.schema(f"{BATCH} long, {ATTEMPT} string").parquet(_commits(table))
    except AnalysisException as error:
        # Any other error must not pass for an empty table, or every batch would be written again.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    rows = marks.groupBy(BATCH).agg(F.min(ATTEMPT).alias(ATTEMPT)).collect()
    return {int(r[BATCH]): r[ATTEMPT] for r in rows}


def committed_batches(spark: SparkSession, table: str) -> list[int]:
    """Ids of the committed batches, ascending."""
    return sorted(committed_attempts(spark, table))


def read_committed(spark: SparkSession, table: str, schema: StructType | None = None) -> DataFrame | None:
    """All committed batches of the table (with ``batch_id``), or None when there is none.

    The filter is on partition columns, so uncommitted attempts are never read.
    """
    attempts = committed_attempts(spark, table)
    if not attempts:
        return None
    reader = spark.read.option("basePath", table)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table)
    keys = [f"{b}/{a}" for b, a in attempts.items()]
    chosen = F.concat_ws("/", F.col(BATCH).cast("string"), F.col(ATTEMPT).cast("string")).isin(keys)
    return df.where(chosen).drop(ATTEMPT)


def read_batch(spark: SparkSession, table: str, batch_id: int) -> DataFrame:
    """The rows of one committed batch; files of other batches are not even listed."""
    attempt = committed_attempts(spark, table)[batch_id]
    return spark.read.parquet(f"{table.rstrip('/')}/{BATCH}={batch_id}/{ATTEMPT}={attempt}")


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one batch to a new attempt folder and commit it; a committed batch is left as it is."""
    spark = df.sparkSession
    if batch_id in committed_attempts(spark, table):
        return
    # A letter first, so partition discovery always reads the attempt as text.
    attempt = "a" + uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{table.rstrip('/')}/{BATCH}={batch_id}/{ATTEMPT}={attempt}")
    marker = spark.range(1).select(F.lit(1).alias("_committed"))
    marker.write.mode("errorifexists").parquet(f"{_commits(table)}/{BATCH}={batch_id}/{ATTEMPT}={attempt}")


def latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert view: for every key, the row of the highest batch (ties are equal rows)."""
    cols = [c for c in df.columns if c != BATCH]
    carried = [c for c in cols if c not in keys]
    packed = F.max(F.struct(F.col(BATCH), *[F.col(c) for c in carried])).alias("_v")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*[F.col(c) if c in keys else F.col(f"_v.{c}").alias(c) for c in cols])


def latest_batch(df: DataFrame) -> DataFrame:
    """Snapshot view: only the rows of the newest committed batch."""
    newest = df.agg(F.max(BATCH)).first()[0]
    return df.where(F.col(BATCH) == F.lit(newest)).drop(BATCH)


def next_batch_id(spark: SparkSession, table: str) -> int:
    ids = committed_batches(spark, table)
    return (ids[-1] + 1) if ids else 0
