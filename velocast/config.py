"""Where jobs put what they write, and session settings they rely on.

Jobs that save results (CSV extracts, Parquet tables, checkpoints of
iterative algorithms, streaming state) write below one shared *work root*.
On a cluster that must be a folder every executor can reach, so the work
root is the folder the cluster names in ``spark.checkpoint.dir``.  Only a
local-mode session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


# Session key remembering the private folder of a local session that has no checkpoint folder.
LOCAL_ROOT_CONF = "velocast.local.workRoot"


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for job outputs and materialised intermediates.

    This is the folder the cluster names in ``spark.checkpoint.dir``.  When
    it is unset and the session runs in local mode, a private temporary
    folder is created once per session (remembered in a session setting of
    this library; Spark's own setting cannot change at run time).  On a
    cluster an unset value is an error, because a machine-local folder
    would not survive executor loss.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.conf.get(LOCAL_ROOT_CONF, None)
    if root:
        return root
    if not _is_local(spark):
        raise ValueError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs on a cluster")
    root = tempfile.mkdtemp(prefix="velocast-")
    spark.conf.set(LOCAL_ROOT_CONF, root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path below the work root for one job run."""
    root = work_root(spark)
    return _join(root, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def _join(root: str, *parts: str) -> str:
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)


# Tables to delete at the end of each open ``temporary_tables`` block, the outermost first.
_TEMPORARY: ContextVar[tuple[list[tuple[SparkSession, str]], ...]] = ContextVar("temporary_tables", default=())


def cut_lineage(df: DataFrame, lasting: bool = False) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared work folder and read it back.

    Used where a result is read more than once (iterations, branches that
    prune different columns) so that its lineage is computed once, a lost
    executor does not replay it, and plans do not grow with every
    iteration.  Unlike an eager RDD checkpoint, the input is computed once.
    A ``lasting`` table outlives the innermost :func:`temporary_tables` block
    and is deleted with the block around that, if there is one.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "materialized")
    blocks = _TEMPORARY.get()[: -1 if lasting else None]
    if blocks:
        blocks[-1].append((spark, path))
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the tables that :func:`cut_lineage` writes in this block once it ends.

    What is still needed afterwards must be written as a lasting table, and
    nothing may read the others any more.
    """
    made: list[tuple[SparkSession, str]] = []
    outer = _TEMPORARY.set((*_TEMPORARY.get(), made))
    try:
        yield
    finally:
        _TEMPORARY.reset(outer)
        for spark, path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
