"""Shared pieces of the document operators: table access, null ids and Arrow slices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.sources.tables import read_table

#: Stands for a null ``doc_id`` while documents are joined and ordered; it sorts before every other id.
NULL_ID = -(2**63)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def id_columns() -> list[Column]:
    """``doc_id`` with nulls replaced by :data:`NULL_ID`, and ``text`` with nulls as empty texts."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    ]


def id_and_text(documents: DataFrame) -> DataFrame:
    """Only the columns of :func:`id_columns`."""
    return documents.select(*id_columns())


def real_id(column: str = "doc_id") -> Column:
    """The id as the caller gave it: :data:`NULL_ID` becomes null again."""
    return F.nullif(F.col(column), F.lit(NULL_ID)).alias(column)


def small_slices(batches: Iterator[pa.RecordBatch], max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the ``text`` of a slice stays below ``max_bytes``, or is one document.

    Memory of array work on a slice then follows the longest document and
    not the number of rows that Spark puts into a batch.
    """
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column("text")).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
