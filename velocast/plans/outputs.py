"""How jobs save their results.

A job's result is first written as Parquet below the session's work root:
that cuts the lineage (a lost executor does not replay the whole input
scan) and keeps exact types.  Human-facing CSV copies are then written from
that small saved table, and the job returns the saved table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.config import fresh_dir
from velocast.sources import files


def _join(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}"


def save_result(
    df: DataFrame,
    name: str,
    out_dir: str | None = None,
    csv: bool = False,
    csv_single_file: bool = False,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` to ``<out_dir>/<name>`` (Parquet), optionally a CSV copy, and return it re-read.

    ``out_dir`` defaults to a fresh run folder under the work root.  The
    Parquet path must not exist yet.
    """
    spark = df.sparkSession
    base = out_dir or fresh_dir(spark, name)
    table = _join(base, "table")
    files.write_parquet(df, table, partition_by=partition_by)
    if partition_by:
        # An empty partitioned table has no file that could tell its schema.
        saved = spark.read.schema(df.schema).parquet(table).select(*[F.col(f"`{c}`") for c in df.columns])
    else:
        saved = spark.read.parquet(table)
    if csv:
        files.write_csv(saved, _join(base, "csv"), single_file=csv_single_file)
    return saved


def report(df: DataFrame, label: str, rows: int = 10) -> None:
    """Print the row count and show the first rows of a saved result."""
    print(f"{label}: {df.count()} rows")
    df.show(rows, truncate=False)


def new_table_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    base = out_dir or fresh_dir(spark, name)
    return _join(base, "table")
