import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from cellwatch.plans import reliability
from cellwatch.sources import tables
from oracle import assert_same, oracle_frame

QUERIES = {"prediction_intervals": reliability.prediction_intervals, "failure_survival": reliability.failure_survival,
           "training_live_drift": reliability.training_live_drift, "ageing_trend": reliability.ageing_trend}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    assert_same(QUERIES[name](spark, data_dir), oracle_frame(data_dir, name), rel=1e-9, abs_tol=1e-9)


def samples(spark, rows):
    columns = {field.name: F.lit(None).cast(field.dataType) for field in tables.TRAINING_SCHEMA.fields}
    frame = spark.createDataFrame(rows, "battery_id string, Charge_Cycles double, Failure_Probability long")
    return frame.select(*(F.col(name) if name in frame.columns else value.alias(name) for name, value in columns.items()))


def test_survival_of_three_batteries(spark):
    rows = [("a", 0.0, 0), ("a", 10.0, 1), ("b", 0.0, 0), ("b", 20.0, 0), ("c", 15.0, 0), ("c", 30.0, 1), ("c", 30.0, 1),
            ("d", None, 1), ("d", math.nan, 1), ("e", 20_000.0, 1)]
    got = sorted(map(tuple, reliability.failure_survival_frame(samples(spark, rows)).collect()))
    assert got == [(10.0, 2, 1, 0.5, pytest.approx(math.exp(-0.5))), (30.0, 1, 1, 1.5, pytest.approx(math.exp(-1.5)))]


def test_drift_limits(spark):
    same = samples(spark, [("a", float(i), 0) for i in range(100)])
    live = spark.range(100).selectExpr("id AS charge_cycles", *(f"CAST(NULL AS DOUBLE) AS {name}" for name in
                                                               reliability.DRIFT_FEATURES if name != "charge_cycles"))
    for shift, distance in ((0, 0.0), (100, 1.0), (50, 0.5)):
        found = reliability.drift_frame(same, live.withColumn("charge_cycles", F.col("charge_cycles") + shift)).collect()
        assert {r.feature: r.distance for r in found} == {
            name: distance if name == "charge_cycles" else None for name in reliability.DRIFT_FEATURES}


def test_margins_of_a_growing_history(spark):
    start = datetime(2025, 6, 1)
    scores = [(day * 100 + i, "a", start + timedelta(days=day, minutes=i), "m1", 50.0 + (i * 37 + day) % 100)
              for day in range(5) for i in range(4 + day)]
    readings = spark.createDataFrame([(row[0], row[1], row[2], 50.0, 20.0) for row in scores],
                                     "seq long, battery_id string, time timestamp, soh double, temperature double")
    log = spark.createDataFrame(scores + scores[:3], "score_id long, battery_id string, reading_time timestamp, "
                                "model_version string, soh_prediction double").selectExpr(
        "*", "reading_time AS scored_at", "CAST(NULL AS DOUBLE) AS temperature_prediction")
    known = []
    for row in sorted(reliability.prediction_intervals_frame(log, readings).collect(), key=lambda row: row.day):
        today = [score[4] - 50.0 for score in scores if score[2].date() == row.day]
        rank = -(-9 * (len(known) + 1) // 10)
        margin = sorted(known)[rank - 1] if rank <= len(known) else None
        assert tuple(row)[3:] == (len(today), len(known), margin,
                                  None if margin is None else sum(error <= margin for error in today))
        known += today
    assert len(known) == 30


def test_errors_are_never_sent_whole_to_every_task(spark, sf_tiny):
    """However small the errors are on disk, it is the few cells and margins that are copied."""
    plan = reliability.prediction_intervals(spark, sf_tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("rightHint=(strategy=broadcast)") >= 2
