"""Attach logged model scores to the readings they describe.

Predictions live in an append-only log (``scores``); readings are never
updated in place. A reading's score is picked on read: among the log rows for
its (battery_id, time), the one with the latest ``scored_at``, then the
largest ``score_id``. Replayed log rows are identical, so they collapse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCORE_VALUES = ["rul_prediction", "failure_probability", "soh_prediction",
                "temperature_prediction", "scored_at", "score_id", "model_version"]


def pick_scores(scores: DataFrame, values=None) -> DataFrame:
    """One row per (battery_id, reading_time): the winning score's values.

    A map-side partial ``max_by`` (sort-based, see :mod:`.latest`), so a hot
    battery is pre-reduced before the shuffle.
    """
    values = list(values or SCORE_VALUES)
    for needed in ("scored_at", "score_id"):
        if needed not in values:
            values.append(needed)
    win = F.max_by(F.struct(*values), F.struct("scored_at", "score_id"))
    return (scores.groupBy("battery_id", "reading_time")
            .agg(win.alias("_s"))
            .select("battery_id", "reading_time",
                    *[F.col(f"_s.{v}").alias(v) for v in values]))


def attach_scores(readings: DataFrame, scores: DataFrame, values=None,
                  how: str = "left") -> DataFrame:
    """Readings with the chosen score's columns (NULL when unscored).

    Readings tied on (battery_id, time) share one score. The join key pair is
    spread by time, so a hot battery does not land in one task.
    """
    picked = pick_scores(scores, values).withColumnRenamed("battery_id", "_sb")
    joined = readings.join(
        picked,
        (readings["battery_id"] == picked["_sb"]) & (readings["time"] == picked["reading_time"]),
        how)
    return joined.drop("_sb", "reading_time")


def scores_for_keys(keys: DataFrame, scores: DataFrame, values=None) -> DataFrame:
    """Attach scores to a small set of readings (for example one per battery).

    The score log is semi-joined to the keys before aggregation, so only log
    rows of the requested readings are shuffled into the aggregate.
    """
    k = keys.select(F.col("battery_id").alias("_kb"), F.col("time").alias("_kt")).distinct()
    relevant = scores.join(
        k, (scores["battery_id"] == k["_kb"]) & (scores["reading_time"] == k["_kt"]),
        "left_semi")
    return attach_scores(keys, relevant, values)


def distinct_scores(scores: DataFrame) -> DataFrame:
    """One row per score_id (replays of a score are identical copies)."""
    cols = [c for c in scores.columns if c != "score_id"]
    return (scores.groupBy("score_id")
            .agg(*[F.first(c).alias(c) for c in cols]))


def reading_for_score(scores: DataFrame, readings: DataFrame, reading_cols) -> DataFrame:
    """Each distinct score with its reading (largest seq when several share the
    time); scores without a reading drop out."""
    per_key = (readings.groupBy("battery_id", "time")
               .agg(F.max_by(F.struct(*reading_cols), F.col("seq")).alias("_r")))
    per_key = per_key.select(F.col("battery_id").alias("_rb"), F.col("time").alias("_rt"),
                             *[F.col(f"_r.{c}").alias(c) for c in reading_cols])
    s = distinct_scores(scores)
    return s.join(per_key, (s["battery_id"] == per_key["_rb"]) & (s["reading_time"] == per_key["_rt"]),
                  "inner").drop("_rb", "_rt")
