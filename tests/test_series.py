import math
from datetime import datetime, timedelta

import pytest

from cellwatch.operators import series as series_ops
from cellwatch.plans import features, series

QUERIES = {
    "gap_fill": features.gap_fill,
    "scale_normalize": features.scale_normalize,
    "row_features": features.row_features,
    "degradation_rate": features.degradation_rate,
    "overheating_time": features.overheating_time,
    "training_labels": features.training_labels,
    "stress_scores": features.stress_scores,
    "heuristic_rul": features.heuristic_rul,
    "trailing_average": series.trailing_average,
    "charge_cycle_count": series.charge_cycle_count,
    "distance_traveled": series.distance_traveled,
    "thermal_episodes": series.thermal_episodes,
    "charging_sessions": series.charging_sessions,
}


def test_charge_cycle_example(spark):
    df = spark.createDataFrame(
        [(i, "B", datetime(2025, 6, 1) + timedelta(minutes=i), soc)
         for i, soc in enumerate([50.0, 20.0, 60.0, 99.0, 60.0, 99.0])],
        "seq long, battery_id string, time timestamp, soc double")
    out = series.charge_cycle_frame(df).orderBy("seq").collect()
    assert [r.observed_cycles for r in out] == [0, 0, 0, 1, 1, 1]
    assert [r.charging for r in out] == [False, True, True, False, False, False]


def test_charging_session_example(spark):
    t0 = datetime(2025, 6, 1, 8)
    minutes = [0, 1, 2, 3, 4, 30, 31, 32]
    charging = [False, True, True, True, False, True, True, None]
    soc = [40.0, 41.0, 45.0, 50.0, 50.0, 60.0, 62.0, 63.0]
    rows = [(i, "B", t0 + timedelta(minutes=m), s, 7200.0, c)
            for i, (m, c, s) in enumerate(zip(minutes, charging, soc))]
    # Charging on the pre-reset clock stays out of the observed month.
    rows.append((99, "B", datetime(2000, 1, 3), 10.0, 7200.0, True))
    df = spark.createDataFrame(rows, "seq long, battery_id string, time timestamp, soc double, "
                                     "power_consumption double, is_charging boolean")
    out = series.charging_sessions_frame(df).orderBy("start_seq").collect()
    assert [(r.start_seq, r.readings, r.soc_gained) for r in out] == [(1, 3, 9.0), (5, 2, 2.0)]
    # 7.2 kW over two one-minute gaps is 0.24 kWh; one gap is 0.12 kWh.
    assert [round(r.energy_kwh, 9) for r in out] == [0.24, 0.12]
    split = series.charging_sessions_frame(df, max_gap_s=30.0).collect()
    assert sorted(r.readings for r in split) == [1, 1, 1, 1, 1]


def _ema_reference(xs, span):
    a = 2.0 / (span + 1)
    out, y = [], None
    for x in xs:
        y = x if y is None else (1 - a) * y + a * x
        out.append(y)
    return out


def test_ema_example_and_blocks(spark, monkeypatch):
    assert [round(v, 3) for v in _ema_reference([11, 22, 33], 10)] == [11, 13, 16.636]
    rows = [(i, "B" if i < 40 else "C", 0.9 + (i % 7) / 100, 1.0 if i % 5 else float("nan"), 100.0 + i)
            for i in range(80)]
    df = spark.createDataFrame(rows, "sample_id long, battery_id string, SoH double, "
                                     "Component_Health_Score double, Power_Consumption double")
    for block_rows in (1000, 6):
        monkeypatch.setattr(series_ops, "DEFAULT_BLOCK_ROWS", block_rows)
        got = features.health_ema_frame(df).orderBy("sample_id").toPandas()
        for b, lo, hi in (("B", 0, 40), ("C", 40, 80)):
            soh = [0.9 + (i % 7) / 100 for i in range(lo, hi)]
            for span in (10, 30):
                ref = _ema_reference(soh, span)
                assert all(math.isclose(g, r, rel_tol=1e-12)
                           for g, r in zip(got[f"soh_ema{span}"][lo:hi], ref))
            pw = [100.0 + i for i in range(lo, hi)]
            ref = _ema_reference(pw, 10)
            assert all(math.isclose(g, r, rel_tol=1e-12) for g, r in zip(got["power_ema10"][lo:hi], ref))


def test_ema_exact_on_table(spark, sf_small):
    got = features.health_ema(spark, sf_small).toPandas().set_index("sample_id")
    filled = features.gap_fill(spark, sf_small).toPandas().sort_values("sample_id")
    mx = filled["SoH"].max()
    for _, g in filled.groupby("battery_id"):
        soh = (g["SoH"] / 100 if mx > 1 else g["SoH"]).tolist()
        if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in soh):
            continue
        for span in (10, 30):
            ref = _ema_reference(soh, span)
            assert got.loc[g["sample_id"], f"soh_ema{span}"].tolist() == ref
        f = _ema_reference(soh, 10)
        s = _ema_reference(soh, 30)
        assert got.loc[g["sample_id"], "soh_trend"].tolist() == [int(a > b) for a, b in zip(f, s)]


def test_training_label_examples(spark):
    df = spark.createDataFrame(
        [(1, 95.0, 150.0, 32.0, 90.0), (2, 95.0, 150.0, 60.0, 90.0), (3, 95.0, 150.0, 75.0, 90.0),
         (4, 70.0, 900.0, 80.0, 90.0)],
        "sample_id long, SoH double, Charge_Cycles double, Battery_Temperature double, Component_Health_Score double")
    out = {r.sample_id: r for r in features.training_labels_frame(df).collect()}
    assert [round(out[i].rul_label, 6) for i in (1, 2, 3)] == [807.5, 646.0, 484.5]
    assert round(out[1].failure_risk, 6) == 0.065 and out[1].failure_class == 0
    assert round(out[4].failure_risk, 6) == 0.69 and out[4].failure_class == 1


def test_feature_table_reads_its_checkpoints_not_the_file(spark, sf_small):
    """The multi-stage feature table is cut into checkpointed stages, so its
    final plan reads the last stage instead of rescanning the training file
    once per nested series scan."""
    df = features.degradation_feature_table(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Scan parquet" not in plan
    assert plan.count("Exchange") <= 12


def test_running_stress_is_spread_over_blocks(spark, sf_tiny):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        frame = features.stress_frame(features._filled_inputs(features.load(spark, sf_tiny)))
        plan = frame._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scan = plan[plan.index("Window [sum("):]
    layout = scan[scan.index("hashpartitioning("):].split(")")[0]
    assert "battery_id" in layout and "_blk" in layout
