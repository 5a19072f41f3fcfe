"""The whole batch job: nine results rows, then the final validation error."""

from __future__ import annotations

import pytest

from reelstat.plans import modeling, report
from reelstat.operators.quality import DataQualityError, check_quality


def test_report_rows_and_reuse(spark, sf0001):
    rows = report.rating_model_report(spark, sf0001).orderBy("step").collect()
    assert [r.step for r in rows] == list(range(1, 11))
    assert rows[-1].method == "Final Validation (lam 5)"
    comparison = {r.step: r.rmse for r in modeling.model_comparison(spark, sf0001).collect()}
    for r in rows[:9]:
        assert r.rmse == pytest.approx(comparison[r.step])
    assert rows[-1].rmse == pytest.approx(modeling.final_validation_rmse(spark, sf0001).first()["rmse"])
    # Steps 5 and 4 include penalty 0 in their grids, so they never lose to steps 3 and 2.
    assert rows[4].rmse <= rows[2].rmse + 1e-12
    assert rows[3].rmse <= rows[1].rmse + 1e-12


def test_quality_limits_flag_or_fail():
    # A made-up report with too many repeated rows.
    counts = {"n_rows": 100, "n_repeat_rows": 5, "n_rerated_pairs": 0, "n_null_ts": 0,
              "n_unknown_movie": 0, "n_off_scale": 0}
    assert set(check_quality(counts)) == {"n_repeat_rows"}
    with pytest.raises(DataQualityError):
        check_quality(counts, fail=True)
