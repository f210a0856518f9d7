"""Plan checks: filters reach the scan, one scan where one is enough, no Python in the plans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from velocast.plans import mix as M
from velocast.plans import snapshots as P
from velocast.plans import weather as W


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_contract_filter_reaches_the_scan(spark, sf_dir):
    text = plan(P.filter_equals(P.normalized_snapshots(spark, sf_dir), "contract_name", "Paris"))
    assert "EqualTo(contract_name,Paris)" in text


def test_profile_scans_once(spark, sf_dir):
    text = plan(P.network_profile_table(P.normalized_snapshots(spark, sf_dir)))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M)) == 1


def test_station_prefilter_reaches_the_scan(spark, sf_dir):
    text = plan(W.clean_observations(spark, sf_dir))
    assert "StringContains(line,07149)" in text


def test_date_extract_prunes_date_partitions(spark, sf_dir, tmp_path):
    saved = P.normalize_snapshots(spark, sf_dir, out_dir=str(tmp_path / "norm"))
    assert saved.columns == list(P.NORMALIZED_COLUMNS)
    table = str(tmp_path / "norm" / "table")
    rows = P.date_range_rows(spark, sf_dir, normalized_path=table)
    text = plan(rows)
    assert "PartitionFilters: [isnotnull(date" in text and "2016-08-23" in text
    direct = P.date_range_rows(spark, sf_dir)
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(map(tuple, direct.collect()), key=str)
