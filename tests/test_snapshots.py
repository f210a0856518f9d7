from __future__ import annotations

import pytest
from comparing import assert_same_rows

from velocast.plans import snapshots as S
from velocast.plans import snapshots_sql as Q


def test_normalize_matches_reference(spark, sf_dir, duck):
    df = S.normalize_snapshots(spark, sf_dir)
    assert df.columns == [
        "address", "available_bike_stands", "available_bikes", "banking", "bike_stands", "bonus",
        "company", "contract_name", "country", "name", "number", "status", "timestamp", "date",
        "day_dig", "day",
    ]
    assert_same_rows(df, duck, Q.NORMALIZED_SNAPSHOTS_SQL)


@pytest.mark.parametrize("level", list(S.COUNT_LEVELS))
def test_count_levels(spark, sf_dir, duck, level):
    df = getattr(S, level)(spark, sf_dir)
    assert df.columns == [*S.COUNT_LEVELS[level], "count"]
    assert_same_rows(df, duck, Q.count_sql_for(S.COUNT_LEVELS[level]))


def test_network_profile(spark, sf_dir, duck):
    df = S.network_profile(spark, sf_dir)
    assert_same_rows(df, duck, Q.NETWORK_PROFILE_SQL)
    total = spark.read.parquet(f"{sf_dir}/station_snapshots.parquet").count()
    sums = {r["level"]: r["s"] for r in df.groupBy("level").sum("count").withColumnRenamed("sum(count)", "s").collect()}
    assert sums == {lvl: total for lvl in range(1, 10)}


@pytest.mark.parametrize(
    "job,sql",
    [
        ("extract_contract", Q.EXTRACT_CONTRACT_SQL),
        ("extract_day", Q.EXTRACT_DAY_SQL),
        ("extract_date_range", Q.EXTRACT_DATE_RANGE_SQL),
        ("contract_week", Q.CONTRACT_WEEK_SQL),
        ("extract_row_count", Q.EXTRACT_ROW_COUNT_SQL),
        ("station_locations", Q.STATION_LOCATIONS_SQL),
        ("snapshot_preview", Q.SNAPSHOT_PREVIEW_SQL),
    ],
)
def test_extracts(spark, sf_dir, duck, job, sql):
    df = getattr(S, job)(spark, sf_dir)
    assert_same_rows(df, duck, sql)
