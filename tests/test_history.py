from __future__ import annotations

import datetime as dt

import pytest
from comparing import assert_same_rows

from velocast.plans import history as H
from velocast.plans import history_sql as Q
from velocast.plans.stations import typed_deduplicated

CASES = [
    ("station_capacity_changes", Q.STATION_CAPACITY_CHANGES_SQL),
    ("station_usage_ranking", Q.STATION_USAGE_RANKING_SQL),
    ("station_closure_periods", Q.STATION_CLOSURE_PERIODS_SQL),
    ("station_attribute_history", Q.STATION_ATTRIBUTE_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, sf_dir, duck, job, sql):
    assert_same_rows(getattr(H, job)(spark, sf_dir), duck, sql)


def test_status_changes(spark, sf_dir, duck):
    assert_same_rows(H.station_status_changes(spark, sf_dir), duck, Q.STATION_STATUS_CHANGES_SQL)
    typed = typed_deduplicated(spark, sf_dir, ["status"])
    assert_same_rows(H.status_changes(typed), duck, Q.STATION_STATUS_CHANGES_SQL)


def test_history_merge_is_idempotent(spark, sf_dir, tmp_path):
    table = str(tmp_path / "history")
    first = sorted(H.station_attribute_history(spark, sf_dir, table).collect())
    again = sorted(H.station_attribute_history(spark, sf_dir, table).collect())
    assert first == again


def test_merged_history_keeps_only_real_changes(spark):
    from velocast.plans.history import merge_history

    def versions(*rows):
        schema = "contract_name string, number long, name string, bike_stands long, lat double, lng double, valid_from timestamp_ntz"
        return spark.createDataFrame(
            [("Paris", 1, "S", stands, None, 2.0, dt.datetime(2016, 8, day)) for day, stands in rows], schema
        )

    def starts(history):
        rows = history.orderBy("version").collect()
        assert [r.version for r in rows] == list(range(1, len(rows) + 1))
        assert [r.valid_to for r in rows] == [r.valid_from for r in rows[1:]] + [None]
        return [(r.valid_from.day, r.bike_stands) for r in rows]

    first = merge_history(None, versions((5, 20), (9, 25), (12, 20)))
    assert starts(first) == [(5, 20), (9, 25), (12, 20)]
    # Late snapshots show that the first and the second version began earlier.
    late = merge_history(first, versions((3, 20), (8, 25)))
    assert starts(late) == [(3, 20), (8, 25), (12, 20)]
    assert starts(merge_history(late, versions((3, 20), (8, 25)))) == [(3, 20), (8, 25), (12, 20)]
