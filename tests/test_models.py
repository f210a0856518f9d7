"""Model jobs: trained on earlier days, judged on held-out later days."""

from __future__ import annotations

from velocast.plans import models as M


def test_closure_model_ranks_held_out_closures(spark):
    import os

    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = M.closure_risk_model(spark, data).collect()
    assert {r.feature for r in out} == set(M.CLOSURE_FEATURES)
    r = out[0]
    assert r.train_rows > 0 and r.test_rows > 0
    assert r.test_auc is not None and r.test_auc > 0.55


def test_forecast_beats_or_matches_persistence(spark):
    import os

    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = M.occupancy_forecast(spark, data)
    rows = out.collect()
    stations = M.bike_pairs(spark, data).select("contract_name", "number").distinct().count()
    assert len(rows) == 3 * stations
    assert {x.horizon_hours for x in rows} == {1, 2, 3}
    assert rows[0].holdout_mae <= rows[0].holdout_naive_mae * 1.05
    assert all(x.predicted_bikes >= 0 for x in rows)
