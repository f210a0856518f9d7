"""Writers and readers for job outputs: Parquet, semicolon CSV, JSON lines.

Outputs are written by the executors in parallel (no collection to the
driver).  A CSV output is a folder of part files; ``single_file=True``
coalesces a small result to one part.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Options that make a semicolon CSV round-trip exactly: quotes are escaped
# by doubling, spaces are kept, an empty string differs from null, and
# timestamps keep their microseconds.
CSV_OPTIONS: dict[str, str] = {
    "sep": ";",
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}

_CSV_READ_OPTIONS: dict[str, str] = {
    **CSV_OPTIONS,
    # An unquoted empty field takes this value, which stands for null, and a quoted one stays an empty text.
    "nullValue": "\u0000",
    "emptyValue": "",
    "multiLine": "true",
    "mode": "FAILFAST",
}


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write Parquet; by default fail when the path exists."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> None:
    """Write a semicolon-separated UTF-8 CSV with a header and no index column; the path must be new."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back a CSV written by :func:`write_csv`, with its known schema."""
    return spark.read.schema(schema).options(**_CSV_READ_OPTIONS).csv(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One JSON object per line; null fields are left out."""
    df.write.mode(mode).option("ignoreNullFields", "true").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Line-delimited JSON; the schema is inferred (fields sorted by name) unless given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("mode", "PERMISSIVE").json(path)


def file_headers(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``file_name`` and ``header``: the first line of every file that is not blank, found in one pass over them all."""
    # Row ids grow within a task, and one task reads a file's first block from its start.
    first_blocks = (
        spark.read.text(paths)
        .select("value", "_metadata.file_path", "_metadata.file_block_start")
        .where((F.col("file_block_start") == 0) & (F.trim("value") != ""))
        .withColumn("_row", F.monotonically_increasing_id())
    )
    return first_blocks.groupBy(F.col("file_path").alias("file_name")).agg(F.min_by("value", "_row").alias("header"))


def read_semicolon_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read ``;``-separated files, each by its own header, every value as text.

    Files with the same header line are read together, so there is one scan
    per layout however many files there are, and layouts are combined by
    column name (a column a layout lacks is null): files that list their
    columns in different orders never have their values swapped.  Values
    keep leading zeros; a trailing ``;`` adds no column; lines repeating the
    header anywhere in a file are dropped; empty files give no rows.
    ``file_name`` is the full path of each row's file.  Tables of lines, as
    produced by an ingestion step, are read with
    :func:`velocast.sources.observations.parse_observation_lines` instead.
    """
    layouts = (
        file_headers(spark, paths)
        .groupBy("header")
        .agg(F.sort_array(F.collect_list("file_name")).alias("files"))
        .orderBy(F.col("files")[0])
        .collect()
    )
    frames = []
    for header, names in layouts:
        df = (
            spark.read.option("sep", ";")
            .option("header", "true")
            .option("inferSchema", "false")
            .option("quote", '"')
            .option("escape", '"')
            .option("nullValue", "\u0000")
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv([unquote(name) for name in names])
        )
        named = [c for c in df.columns if not (c.startswith("_c") and c[2:].isdigit())]
        repeated = F.lit(True)
        for c in named:
            repeated = repeated & F.col(f"`{c}`").eqNullSafe(F.lit(c))
        file_name = F.col("_metadata.file_path").alias("file_name")
        frames.append(df.where(~repeated).select(*[F.col(f"`{c}`") for c in named], file_name))
    if not frames:
        return spark.createDataFrame([], "file_name string")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
