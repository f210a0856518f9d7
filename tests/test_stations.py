from __future__ import annotations

import math

import pytest
from comparing import assert_same_rows, duck_rows

from velocast.plans import stations as S
from velocast.plans import stations_sql as Q

CASES = [
    ("dedup_snapshots", Q.DEDUP_SNAPSHOTS_SQL),
    ("snapshot_duplicates_report", Q.SNAPSHOT_DUPLICATES_REPORT_SQL),
    ("late_arrivals_report", Q.LATE_ARRIVALS_REPORT_SQL),
    ("collect_time_quarantine", Q.COLLECT_TIME_QUARANTINE_SQL),
    ("stale_station_report", Q.STALE_STATION_REPORT_SQL),
    ("company_name_audit", Q.COMPANY_NAME_AUDIT_SQL),
    ("stations_per_contract", Q.STATIONS_PER_CONTRACT_SQL),
    ("weekday_profile", Q.WEEKDAY_PROFILE_SQL),
    ("daily_snapshots_by_contract", Q.DAILY_SNAPSHOTS_BY_CONTRACT_SQL),
    ("station_daily_availability", Q.STATION_DAILY_AVAILABILITY_SQL),
    ("hourly_availability_profile", Q.HOURLY_AVAILABILITY_PROFILE_SQL),
    ("station_activity_span", Q.STATION_ACTIVITY_SPAN_SQL),
    ("top_empty_stations", Q.TOP_EMPTY_STATIONS_SQL),
    ("location_change_report", Q.LOCATION_CHANGE_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, sf_dir, duck, job, sql):
    assert_same_rows(getattr(S, job)(spark, sf_dir), duck, sql)


def test_approx_distinct_within_tolerance(spark, sf_dir, duck):
    from velocast.plans.snapshots_sql import NORMALIZED_CTE

    exact = {
        (r[0], r[1]): (r[2], r[3])
        for r in duck_rows(
            duck,
            NORMALIZED_CTE
            + "SELECT contract_name, date, count(DISTINCT number), count(*) FROM normalized "
            "WHERE date IS NOT NULL GROUP BY ALL",
        )
    }
    got = {(r[0], r[1]): (r[2], r[3]) for r in S.approx_distinct_stations(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for k, (est, rows) in got.items():
        true, true_rows = exact[k]
        assert rows == true_rows
        assert abs(est - true) <= (1 if true < 20 else 0.05 * true)


def test_occupancy_quantiles_have_close_ranks(spark, sf_dir, duck):
    occ = {}
    for c, o in duck_rows(duck, Q.TYPED_DEDUP_CTE + "SELECT contract_name, occ FROM typed WHERE occ IS NOT NULL", 12):
        occ.setdefault(c, []).append(o)
    got = S.approx_occupancy_quantiles(spark, sf_dir).collect()
    assert {r["contract_name"] for r in got} == set(occ)
    for r in got:
        values = sorted(occ[r["contract_name"]])
        n = len(values)
        assert r["n"] == n
        for p, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-12]
            assert ranks, "quantile must be an occurring value"
            tol = max(1, 0.01 * n)
            assert min(abs(k - target) for k in ranks) <= tol


def test_sample_is_a_subset_with_plausible_size(spark, sf_dir):
    dedup = S.dedup_snapshots(spark, sf_dir)
    sample = S.sample_snapshots_by_contract(spark, sf_dir, fraction=0.2, seed=3)
    assert sample.subtract(dedup).count() == 0
    per = {r[0]: r[1] for r in dedup.groupBy("contract_name").count().collect()}
    got = {r[0]: r[1] for r in sample.groupBy("contract_name").count().collect()}
    for c, m in per.items():
        assert abs(got.get(c, 0) - 0.2 * m) <= 5 * math.sqrt(0.2 * m) + 1
    again = S.sample_snapshots_by_contract(spark, sf_dir, fraction=0.2, seed=3)
    assert sorted(again.select("_id").collect()) == sorted(sample.select("_id").collect())
    other = S.sample_snapshots_by_contract(spark, sf_dir, fraction=0.2, seed=4)
    assert sorted(other.select("_id").collect()) != sorted(sample.select("_id").collect())
