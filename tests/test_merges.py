from __future__ import annotations

import pytest
from comparing import assert_same_rows

from velocast.plans import merges as M
from velocast.plans.snapshots_sql import DISTINCT_NORMALIZED_RECORDS_SQL as MERGED_SQL


def test_merge_equals_distinct_normalised_records(spark, sf_dir, duck, tmp_path):
    table = str(tmp_path / "merged")
    got = M.incremental_snapshot_merge(spark, sf_dir, table=table)
    assert got.columns[0] == "_id"
    assert_same_rows(got, duck, MERGED_SQL)
    again = M.incremental_snapshot_merge(spark, sf_dir, table=table)
    assert again.count() == got.count()


def test_merge_order_does_not_matter(spark, sf_dir, tmp_path):
    a = M.incremental_snapshot_merge(spark, sf_dir, table=str(tmp_path / "a"))
    b = M.incremental_snapshot_merge(spark, sf_dir, table=str(tmp_path / "b"), reverse=True)
    assert sorted(a.collect()) == sorted(b.collect())


def test_restart_after_uncommitted_batch(spark, sf_dir, tmp_path):
    """Files of a batch that never committed are replaced, not added to."""
    from velocast.sources import ledger

    table = str(tmp_path / "restart")
    part = M.normalize(M.read_snapshots(spark, sf_dir), keep_id=True)
    # A failed attempt: batch 0's files are written but its commit marker is not.
    part.limit(5).write.parquet(f"{table}/{ledger.BATCH}=0/{ledger.ATTEMPT}=afailed")
    assert ledger.read_committed(spark, table) is None
    got = M.incremental_snapshot_merge(spark, sf_dir, table=table)
    assert got.count() == got.select("_id").distinct().count()


def test_only_a_missing_commit_folder_is_an_empty_table(spark, tmp_path):
    from velocast.sources import ledger

    table = str(tmp_path / "table")
    assert ledger.committed_batches(spark, table) == []
    # Made-up leftovers: a first commit that failed before its marker was written, then a damaged marker.
    marker = tmp_path / "table" / "_commits" / "batch_id=0" / "attempt=afailed"
    (marker / "_temporary").mkdir(parents=True)
    assert ledger.committed_batches(spark, table) == []
    ledger.write_batch(spark.range(3), table, 0)
    assert ledger.committed_batches(spark, table) == [0]
    assert ledger.read_committed(spark, table).count() == 3
    (marker / "part-0.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception, match="part-0.parquet"):
        ledger.write_batch(spark.range(3), table, 1)
