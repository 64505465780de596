"""End-to-end training jobs: the degradation-feature recipe and the simple
base-feature recipe.

Preparation is one lazy plan persisted once; each recipe then fits the two
boosted models, evaluates them on train and test lines and saves model units
and JSON reports.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.ml import models as M
from cellwatch.plans import features as FE
from cellwatch.plans import profiling as P
from cellwatch.session import materialize
from cellwatch.sources import tables

log = logging.getLogger(__name__)

REGRESSION_METRICS = ["r2", "rmse", "mae"]
CLASSIFICATION_METRICS = ["accuracy", "precision", "recall", "f1", "auc"]


def _long_report(spark: SparkSession, model: str, report: DataFrame, metrics) -> DataFrame:
    rows = []
    for r in report.collect():
        if r.split not in ("train", "test"):
            continue
        rows += [(model, r.split, m, None if r[m] is None else float(r[m])) for m in metrics]
    return spark.createDataFrame(rows, "model string, split string, metric string, value double")


def _fit_and_report(spark: SparkSession, data: DataFrame, features, rul_label: str, class_label: str,
                    scaler: str, preset: str, folder: str | None, tag: str) -> DataFrame:
    train = data.where(F.col("split") == "train")
    if scaler == "robust":
        stats, center = P.robust_scaler_stats(train, features), "median"
    else:
        stats, center = P.standard_scaler_stats(train, features), "mean"
    fit_rows = data.where(F.col("split") != "test")
    rul = M.fit_rul(fit_rows.withColumn("_is_validation", F.col("split") == "validation")
                    if M.RUL_PRESETS[preset].get("patience") else train,
                    features, rul_label, M.RUL_PRESETS[preset], stats, center)
    failure = M.fit_failure(fit_rows.withColumn("_is_validation", F.col("split") == "validation")
                            if M.FAILURE_PRESETS[preset].get("patience") else train,
                            features, class_label, M.FAILURE_PRESETS[preset], stats, center)
    M._save(rul, folder, f"{tag}_rul")
    M._save(failure, folder, f"{tag}_failure")
    rul_rep = M.regression_report(rul.transform(data), rul_label)
    fail_rep = M.classification_report(spark, M.with_class_probability(failure.transform(data)), class_label)
    out = _long_report(spark, "rul", rul_rep, REGRESSION_METRICS).unionByName(
        _long_report(spark, "failure", fail_rep, CLASSIFICATION_METRICS))
    M.write_json_report(spark, out, folder, f"{tag}_metrics.json")
    M.write_json_report(spark, M.importance_frame(spark, rul, features, "rul").unionByName(
        M.importance_frame(spark, failure, features, "failure")), folder, f"{tag}_feature_importance.json")
    return out


def full_training_recipe(spark: SparkSession, data_dir: str, preset: str = "compact",
                         own_labels: bool = False, model_dir: str | None = None) -> DataFrame:
    """Fill gaps, engineer degradation features, drop incomplete lines, apply
    range rules, label, split (test 0.15, validation 0.2 of the rest), scale
    robustly on train lines, fit both boosted models and evaluate them."""
    raw = tables.training_samples(spark, data_dir)
    table = FE.feature_table_frame(raw, keep=("RUL", "Failure_Probability"))
    if own_labels:
        labelled = table.withColumn("rul_target", F.col("RUL")) \
            .withColumn("class_target", F.col("Failure_Probability"))
    else:
        labels = FE.training_labels_frame(table.select("sample_id", *FE.MODEL_FEATURES))
        labelled = table.join(labels.select("sample_id", F.col("rul_label").alias("rul_target"),
                                            F.col("failure_class").cast("long").alias("class_target")),
                              "sample_id")
    complete = P.drop_incomplete_frame(labelled, FE.MODEL_FEATURES)
    complete = complete.where(F.col("rul_target").isNotNull() & F.col("class_target").isNotNull())
    cleaned = P.range_filter_frame(complete)
    data = materialize(M.spread(cleaned.withColumn("split", P.split_column(M.SEED, 0.15, 0.2))))
    summary = data.agg(F.count(F.lit(1)).alias("n"), F.avg("rul_target").alias("mean_rul"),
                       F.avg("class_target").alias("positive_share")).first()
    log.info("training lines %s, mean remaining life %s, positive share %s",
             summary.n, summary.mean_rul, summary.positive_share)
    out = _fit_and_report(spark, data, FE.MODEL_FEATURES, "rul_target", "class_target", "robust",
                          preset, M.model_folder(spark, model_dir), "full")
    data.unpersist()
    return out


def simple_training_recipe(spark: SparkSession, data_dir: str, preset: str = "compact",
                           model_dir: str | None = None) -> DataFrame:
    """Fill gaps, remove interquartile outliers column by column, threshold
    the failure label, split 80/20, standard-scale on train lines and fit both
    boosted models on the base features."""
    raw = tables.training_samples(spark, data_dir)
    # The interquartile filter scans its input a few times per column.
    filled = materialize(FE.gap_filled(FE.clean(raw)).drop("_blk"))
    kept = P.iqr_filter_frame(filled, FE.BASE_FEATURES)
    data = (kept.withColumn("class_target", (F.col("Failure_Probability") > 0.5).cast("long"))
            .where(F.col("RUL").isNotNull() & F.col("Failure_Probability").isNotNull())
            .withColumn("split", P.split_column(M.SEED, 0.2, 0.0)))
    data = materialize(M.spread(data))
    out = _fit_and_report(spark, data, FE.BASE_FEATURES, "RUL", "class_target", "standard",
                          preset, M.model_folder(spark, model_dir), "simple")
    data.unpersist()
    return out
