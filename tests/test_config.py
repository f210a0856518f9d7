from __future__ import annotations

import os

from velocast.config import cut_lineage, temporary_tables


def folder(table):
    return os.path.dirname(table.inputFiles()[0].removeprefix("file://"))


def test_temporary_tables_are_deleted_and_lasting_ones_stay(spark):
    before = cut_lineage(spark.range(2))
    with temporary_tables():
        gone = folder(cut_lineage(spark.range(3)))
        kept = cut_lineage(spark.range(4), lasting=True)
        with temporary_tables():
            inner = folder(cut_lineage(spark.range(1)))
        assert os.path.isdir(gone) and not os.path.exists(inner)
    assert not os.path.exists(gone)
    assert (before.count(), kept.count(), cut_lineage(spark.range(5)).count()) == (2, 4, 5)


def test_a_lasting_table_goes_with_the_block_around(spark):
    with temporary_tables():
        with temporary_tables():
            table = cut_lineage(spark.range(3), lasting=True)
        assert table.count() == 3
    assert not os.path.exists(folder(table))
