from __future__ import annotations

import datetime as dt
import random

import pytest
from comparing import assert_same_rows
from velocast.plans import moments as M
from velocast.plans import moments_sql as Q

CASES = [
    ("corrected_observations", Q.CORRECTED_OBSERVATIONS_SQL),
    ("contract_weather_link", Q.CONTRACT_WEATHER_LINK_SQL),
    ("snapshot_weather", Q.SNAPSHOT_WEATHER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, sf_dir, duck, job, sql):
    assert_same_rows(getattr(M, job)(spark, sf_dir), duck, sql)


def test_corrections_are_not_undone_by_repeats(spark):
    # Made-up observations of one moment: a correction, then a later file that repeats the old values.
    at = dt.datetime(2016, 8, 31, 21)
    same = (1.0, None, 0.5, 0.0, 0.0, 0.0, 0.0, 0.0)
    rows = [("a", 1, "1", at, *same), ("a", 9, "1", at, 2.0, *same[1:]), ("b", 1, "1", at, *same), ("b", 2, None, at, *same), ("b", 3, "1", None, *same)]
    schema = "file_name string, line_no int, numer_sta string, timestamp timestamp_ntz, " + ", ".join(f"{m} double" for m in M.MEASURES)
    (row,) = M.latest_corrections(spark.createDataFrame(rows, schema)).collect()
    assert (row["ff"], row["temperature"], row["versions"]) == (2.0, None, 2)
