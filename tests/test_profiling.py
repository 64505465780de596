import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellwatch.plans import profiling
from oracle import assert_same, duck, oracle_frame

QUERIES = {
    "dataset_check": profiling.dataset_check,
    "null_report": profiling.null_report,
    "feature_describe": profiling.feature_describe,
    "target_summary": profiling.target_summary,
    "class_balance": profiling.class_balance,
    "range_filter": profiling.range_filter,
    "outlier_report": profiling.outlier_report,
    "iqr_filter": profiling.iqr_filter,
    "drop_incomplete": profiling.drop_incomplete,
    "mean_impute": profiling.mean_impute,
    "dataset_head": profiling.dataset_head,
    "smallest_rul_values": profiling.smallest_rul_values,
    "standard_scaler_fit": profiling.standard_scaler_fit,
    "robust_scaler_fit": profiling.robust_scaler_fit,
    "classification_metrics": profiling.classification_metrics,
    "roc_auc": profiling.roc_auc,
}


@pytest.mark.parametrize("name", ["iqr_filter", "outlier_report", "roc_auc", "mean_impute"])
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(QUERIES[name](spark, odd_dir), oracle_frame(odd_dir, name), rel=1e-9, abs_tol=1e-9)


def test_iqr_example(spark):
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in
                                enumerate([(1, 1), (2, 2), (3, 3), (4, 4), (5, 9), (100, 50)])],
                               "sample_id long, x double, y double")
    kept = profiling.iqr_filter_frame(df, ["x", "y"]).orderBy("sample_id").collect()
    assert [r.sample_id for r in kept] == [0, 1, 2, 3]


def test_scaler_examples(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 10)], "x double")
    std = profiling.standard_scaler_stats(df, ["x"]).first()
    assert std.mean == 4 and math.isclose(std.std, 3.5355339, rel_tol=1e-6)
    rob = profiling.robust_scaler_stats(df, ["x"]).first()
    assert rob.median == 2.5 and rob.iqr == 3


def test_auc_matches_pairwise_count(spark):
    rng = np.random.default_rng(7)
    rows = [(float(s), int(y)) for s, y in zip(rng.integers(0, 6, 300) / 5, rng.integers(0, 2, 300))]
    df = spark.createDataFrame(rows, "score double, y long")
    got = profiling.exact_auc(df, "score", "y", buckets=3).first()
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert math.isclose(got.auc, wins / (len(pos) * len(neg)), rel_tol=1e-12)


def test_quantiles_approx_within_rank_error(spark, sf_small):
    got = profiling.feature_quantiles_approx(spark, sf_small).collect()
    con = duck(sf_small)
    for row in got:
        vals = np.sort(np.array([v for (v,) in con.execute(
            f"SELECT {row.feature} FROM training_samples WHERE {row.feature} IS NOT NULL AND NOT isnan({row.feature})").fetchall()]))
        assert row["count"] == len(vals)
        target = math.ceil(row.q * len(vals))
        ranks = np.nonzero(vals == row.value)[0] + 1
        assert len(ranks) and min(abs(ranks - target)) <= max(1, 0.001 * len(vals))


def test_iqr_approx_close_to_exact(spark, sf_small):
    exact = {r.sample_id for r in profiling.iqr_filter(spark, sf_small).select("sample_id").collect()}
    approx = {r.sample_id for r in profiling.iqr_filter_approx(spark, sf_small).select("sample_id").collect()}
    assert len(exact ^ approx) <= 0.01 * len(exact)


def test_seeded_split_laws(spark, sf_small):
    a = profiling.seeded_split(spark, sf_small)
    b = profiling.seeded_split(spark, sf_small).repartition(7)
    assert a.exceptAll(b).count() == 0
    df = spark.range(0, 200000).withColumnRenamed("id", "sample_id")
    counts = {r.split: r["count"] for r in
              df.select(profiling.split_column(42, 0.15, 0.2).alias("split")).groupBy("split").count().collect()}
    n = 200000
    assert abs(counts["test"] / n - 0.15) < 0.01
    assert abs(counts["validation"] / n - 0.85 * 0.2) < 0.01
    subset = df.where("sample_id % 3 = 0").select("sample_id", profiling.split_column(42, 0.15, 0.2).alias("s"))
    full = df.select("sample_id", profiling.split_column(42, 0.15, 0.2).alias("s"))
    assert subset.join(full, "sample_id").where(subset.s != full.s).count() == 0


def test_mean_impute_scans_the_file_once(spark, sf_small):
    """Column means enter the plan as constants, not one scalar subquery
    (and one more scan of the file) per imputed column."""
    plan = profiling.mean_impute(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan parquet") == 1


def test_dataset_check_reports_absent_columns(spark, sf_tiny, scratch_dir):
    lines = spark.read.parquet(f"{sf_tiny}/training_samples.parquet")
    lines.drop("RUL", "SoC").write.parquet(f"{scratch_dir}/training_samples.parquet")
    rows = {r.column_name: r for r in profiling.dataset_check(spark, scratch_dir).collect()}
    assert not rows["RUL"].present and not rows["SoC"].present and rows["SoH"].present
    assert rows["SoH"].columns == len(lines.columns) - 2
