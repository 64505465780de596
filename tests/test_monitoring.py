import math

import pytest

from cellwatch.plans import fleet, monitoring
from oracle import assert_same, duck, oracle_frame

QUERIES = {
    "actual_vs_predicted": monitoring.actual_vs_predicted,
    "prediction_accuracy": monitoring.prediction_accuracy,
    "error_histogram": monitoring.error_histogram,
    "regression_metrics": monitoring.regression_metrics,
    "prediction_metric_series": monitoring.prediction_metric_series,
    "scoring_activity": monitoring.scoring_activity,
    "prediction_rate": monitoring.prediction_rate,
    "recent_comparison": monitoring.recent_comparison,
    "model_drift_report": monitoring.model_drift_report,
    "guarded_predictions": monitoring.guarded_predictions,
    "degradation_leaderboard": fleet.degradation_leaderboard,
}


# Rounded outputs may differ by one unit in the last place at exact halves,
# depending on how each engine rounds a binary double.
ROUNDING_TOLERANCE = {"actual_vs_predicted": 0.1000001}


@pytest.mark.parametrize("name", ["guarded_predictions", "scoring_activity", "model_drift_report"])
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(QUERIES[name](spark, odd_dir), oracle_frame(odd_dir, name), rel=1e-9, abs_tol=1e-9)


def test_ingest_lag_quantiles_within_rank_error(spark, sf_small):
    got = fleet.ingest_lag_quantiles(spark, sf_small).collect()
    con = duck(sf_small)
    for row in got:
        delays = sorted(d for (d,) in con.execute(
            "SELECT (epoch_us(created_at) - epoch_us(time)) / 1e6 FROM readings "
            f"WHERE CAST(created_at AS DATE) = DATE '{row.day}'").fetchall())
        assert row.readings == len(delays) and row.max_delay == delays[-1]
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            exact = max(1, math.ceil(q * len(delays)))
            ranks = [i + 1 for i, d in enumerate(delays) if d == v]
            assert ranks and min(abs(r - exact) for r in ranks) <= max(1, 0.01 * len(delays))


def test_hourly_active_batteries_close(spark, sf_small):
    got = {r.bucket: r for r in fleet.hourly_active_batteries(spark, sf_small).collect()}
    exact = duck(sf_small).execute(
        "SELECT date_trunc('hour', time) AS b, count(*), count(DISTINCT battery_id) FROM readings GROUP BY 1").fetchall()
    assert len(exact) == len(got)
    for b, n, d in exact:
        row = got[b.replace(tzinfo=None)]
        assert row.readings == n and abs(row.active_batteries - d) <= 0.05 * d


def test_sql_surface_function_agrees(spark, sf_small):
    rows = fleet.sql_surface(spark, sf_small).collect()
    assert rows and all(r.status == r.sql_status for r in rows)
