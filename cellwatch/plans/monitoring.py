"""Prediction monitoring: actual-versus-predicted pairs, accuracy, error
distributions, scoring activity, throughput and model drift.

Pairs come from one join of readings with their chosen score; per-metric
results are aggregated before unpivoting, so rows are never multiplied ahead
of a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellwatch.functions import health as H
from cellwatch.operators.scoring import attach_scores, distinct_scores, reading_for_score
from cellwatch.sources import tables

PAIR_METRICS = ["soh", "temperature", "rul", "failure_probability"]
# Upper bounds of the absolute-error histogram, inclusive, ending with +Infinity.
ERROR_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0,
                float("inf")]


def scored_readings(readings: DataFrame, scores: DataFrame) -> DataFrame:
    """Readings that have a score, with the chosen score's columns."""
    return attach_scores(readings, scores, how="inner")


def pairs_frame(readings: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per scored reading and metric with a non-NULL prediction:
    seq, battery_id, time, metric, actual, predicted."""
    s = scored_readings(readings, scores)
    items = F.array(
        F.struct(F.lit("soh").alias("metric"), F.col("soh").alias("actual"),
                 F.col("soh_prediction").alias("predicted")),
        F.struct(F.lit("temperature").alias("metric"), F.col("temperature").alias("actual"),
                 F.col("temperature_prediction").alias("predicted")),
        F.struct(F.lit("rul").alias("metric"), H.rul_health_adjusted().alias("actual"),
                 F.col("rul_prediction").alias("predicted")),
        F.struct(F.lit("failure_probability").alias("metric"), H.risk_weighted().alias("actual"),
                 F.col("failure_probability").alias("predicted")))
    return (s.select("seq", "battery_id", "time", F.inline(items))
            .where(F.col("predicted").isNotNull()))


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs_frame(tables.readings(spark, data_dir), tables.scores(spark, data_dir))


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored reading's actual and predicted values per metric, with the
    absolute error and the guarded relative accuracy."""
    p = _pairs(spark, data_dir)
    return p.select("seq", "battery_id", "metric", "actual", "predicted",
                    F.round(F.abs(F.col("predicted") - F.col("actual")), 2).alias("error"),
                    F.round(H.accuracy_guarded("predicted", "actual"), 1).alias("accuracy"))


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair scored by the four accuracy formulas of the monitoring components."""
    p = _pairs(spark, data_dir)
    return p.select("seq", "metric",
                    H.accuracy_relative("predicted", "actual").alias("acc_a"),
                    H.accuracy_guarded("predicted", "actual").alias("acc_b"),
                    H.accuracy_symmetric("predicted", "actual").alias("acc_c"),
                    H.accuracy_unit("predicted", "actual").alias("acc_d"))


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative histogram of absolute error per metric, with count and sum."""
    p = _pairs(spark, data_dir).withColumn("_e", F.abs(F.col("predicted") - F.col("actual")))
    aggs = [F.count(F.lit(1)).alias("_n"), F.sum("_e").alias("_s")]
    aggs += [F.count_if(F.col("_e") <= b).alias(f"_b{i}") for i, b in enumerate(ERROR_BOUNDS)]
    per_metric = p.groupBy("metric").agg(*aggs)
    rows = [F.struct(F.lit(b).alias("upper_bound"), F.col(f"_b{i}").cast("bigint").alias("cumulative_count"))
            for i, b in enumerate(ERROR_BOUNDS)]
    return per_metric.select("metric", F.inline(F.array(*rows)),
                             F.col("_n").cast("bigint").alias("error_count"), F.col("_s").alias("error_sum"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """R², RMSE and MAE of logged predictions against actual values per metric."""
    p = _pairs(spark, data_dir).withColumn("_d", F.col("predicted") - F.col("actual"))
    agg = p.groupBy("metric").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum(F.col("_d") * F.col("_d")).alias("_sse"),
        (F.var_pop("actual") * F.count(F.lit(1))).alias("_sst"),
        F.avg(F.col("_d") * F.col("_d")).alias("_mse"), F.avg(F.abs("_d")).alias("mae"))
    return agg.select("metric", F.col("pairs").cast("bigint").alias("pairs"),
                      F.when(F.col("_sst") == 0, F.lit(None)).otherwise(1 - F.col("_sse") / F.col("_sst"))
                      .cast("double").alias("r2"),
                      F.sqrt("_mse").alias("rmse"), "mae")


SERIES = [("actual_soh", "soh"), ("actual_temperature", "temperature"),
          ("predicted_soh", "soh_prediction"), ("predicted_temperature", "temperature_prediction"),
          ("predicted_rul", "rul_prediction"), ("predicted_failure_probability", "failure_probability")]


def prediction_metric_series(spark: SparkSession, data_dir: str, metric: str | None = None,
                             battery_id: str | None = None) -> DataFrame:
    """Actual and predicted values as named, battery-labelled series."""
    r = tables.readings(spark, data_dir)
    if battery_id is not None:
        r = r.where(F.col("battery_id") == battery_id)
    s = scored_readings(r, tables.scores(spark, data_dir))
    items = F.array(*[F.struct(F.lit(name).alias("metric"), F.col(col).cast("double").alias("value"))
                      for name, col in SERIES])
    out = s.select("time", "battery_id", "seq", F.inline(items)).where(F.col("value").isNotNull())
    if metric is not None:
        out = out.where(F.col("metric") == metric)
    return out


def scoring_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model release: predictions, readings covered, replayed rows and orphans."""
    sc = tables.scores(spark, data_dir)
    keys = tables.readings(spark, data_dir).select(
        F.col("battery_id").alias("_rb"), F.col("time").alias("_rt"), F.lit(True).alias("_hit")).distinct()
    j = sc.join(keys, (sc["battery_id"] == keys["_rb"]) & (sc["reading_time"] == keys["_rt"]), "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return (j.groupBy("model_version")
            .agg(F.count_distinct("score_id").alias("predictions"),
                 F.count_distinct(F.when(hit, F.struct("battery_id", "reading_time"))).alias("readings_scored"),
                 (F.count(F.lit(1)) - F.count_distinct("score_id")).alias("replayed_rows"),
                 F.count_distinct(F.when(~hit, F.col("score_id"))).alias("orphan_predictions"))
            .select("model_version", *[F.col(c).cast("bigint").alias(c) for c in
                                       ["predictions", "readings_scored", "replayed_rows", "orphan_predictions"]]))


def prediction_rate(spark: SparkSession, data_dir: str, width: str = "5 minutes",
                    slide: str = "1 minute", seconds: int = 300) -> DataFrame:
    """Distinct predictions per sliding window [end - 5 min, end) on scored_at,
    and predictions per second."""
    preds = tables.scores(spark, data_dir).groupBy("score_id").agg(F.min("scored_at").alias("scored_at"))
    return (preds.groupBy(F.window("scored_at", width, slide).alias("w"))
            .agg(F.count(F.lit(1)).alias("predictions"))
            .select(F.col("w.end").alias("window_end"), F.col("predictions").cast("bigint").alias("predictions"),
                    (F.col("predictions") / float(seconds)).alias("rate")))


def recent_comparison(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Per battery, its ``n`` newest readings (oldest first) with actual and
    predicted SoH, temperature and remaining life; a missing prediction falls
    back to the actual value."""
    r = tables.readings(spark, data_dir)
    w = Window.partitionBy("battery_id").orderBy(F.col("time").desc(), F.col("seq").desc())
    top = r.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
    s = attach_scores(top, tables.scores(spark, data_dir),
                      ["soh_prediction", "temperature_prediction", "rul_prediction"])
    actual_rul = H.rul_health_adjusted()
    return (s.select("seq", "battery_id", F.col("time").alias("timestamp"),
                     F.col("soc").alias("actual_soc"), F.col("soh").alias("actual_soh"),
                     F.coalesce("soh_prediction", "soh").alias("predicted_soh"),
                     F.col("temperature").alias("actual_temp"),
                     F.coalesce("temperature_prediction", "temperature").alias("predicted_temp"),
                     actual_rul.alias("actual_rul"),
                     F.coalesce(F.col("rul_prediction"), actual_rul).alias("predicted_rul"))
            .orderBy("timestamp", "seq"))


def model_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error and bias of SoH and temperature predictions per release and week."""
    s = distinct_scores(tables.scores(spark, data_dir))
    r = tables.readings(spark, data_dir).select(F.col("battery_id").alias("_rb"), F.col("time").alias("_rt"),
                                                 "soh", "temperature")
    j = s.join(r, (s["battery_id"] == r["_rb"]) & (s["reading_time"] == r["_rt"]), "inner")
    items = F.array(
        F.struct(F.lit("soh").alias("metric"), F.col("soh").alias("a"), F.col("soh_prediction").alias("p")),
        F.struct(F.lit("temperature").alias("metric"), F.col("temperature").alias("a"),
                 F.col("temperature_prediction").alias("p")))
    pairs = (j.select("model_version", F.to_date(F.date_trunc("week", "reading_time")).alias("week"),
                      F.inline(items))
             .where(F.col("p").isNotNull())
             .withColumn("_d", F.col("p") - F.col("a")))
    return (pairs.groupBy("model_version", "week", "metric")
            .agg(F.count(F.lit(1)).cast("bigint").alias("pairs"), F.avg(F.abs("_d")).alias("mae"),
                 F.avg("_d").alias("bias"), F.max(F.abs("_d")).alias("max_abs_error")))


def guarded_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model output clamped into valid ranges, missing values replaced by the
    rule-based fallbacks; one row per prediction with a reading."""
    j = reading_for_score(tables.scores(spark, data_dir), tables.readings(spark, data_dir),
                          ["soh", "temperature", "charge_cycles"])
    return j.select("score_id", H.guarded_rul("rul_prediction", "charge_cycles").alias("rul"),
                    H.guarded_risk("failure_probability", "soh", "temperature").alias("failure_probability"),
                    H.guarded_soh("soh_prediction", "soh").alias("soh"))
