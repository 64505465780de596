"""Features of a battery as they were known when a prediction was made.

A reading was known if it had been stored by then, and it describes the time
asked for if it was not taken later. Both clocks count, as readings arrive
late, so no single sort order answers the question. Each battery's
readings are ordered by reading time and summed over blocks of 1, 2, 4, ...
readings, in which prefixes follow the storing time; any window is made of a
few such blocks. A busy battery is split into stretches of bounded length,
each prediction visits those that its day touches, and what it finds is added up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwatch.operators.scoring import distinct_scores
from cellwatch.session import written
from cellwatch.sources import tables

WINDOW_MICROS = 24 * 3600 * 1_000_000
# Readings that one task holds of a battery, give or take an hour's.
STRETCH_READINGS = 500_000
LATEST = ("seq", "soc", "soh", "temperature", "charge_cycles")
FOUND = ("readings", "temperature", "highest", "power")
FOUND_SCHEMA = ("score_id long, latest struct<time:long,seq:long,soc:double,soh:double,temperature:double,charge_cycles:int>, "
                "readings long, temperature double, highest double, power double")


def known_in(blocks: dict[str, np.ndarray], stored: np.ndarray, left: np.ndarray, right: np.ndarray,
             asked: np.ndarray) -> dict[str, np.ndarray]:
    """Summaries of the readings ``left`` to ``right`` (exclusive) that were known.

    ``stored`` ranks the readings by storing time; known are those of a rank
    below ``asked``. ``blocks`` has the values to add up, ``temperature`` and
    ``power``. Returned are also the number of readings, the ``highest``
    temperature and the place of the ``newest`` (-1 if none).
    """
    count, size = len(stored), 1 << max(0, len(stored) - 1).bit_length()
    pad = (0, size - count)
    stored = np.pad(stored, pad, constant_values=count)  # never known
    values = {name: np.pad(value, pad) for name, value in blocks.items()}
    left, right = left.copy(), right.copy()
    found = {"readings": np.zeros(len(asked), np.int64), "temperature": np.zeros(len(asked)), "power": np.zeros(len(asked)),
             "highest": np.full(len(asked), -np.inf), "newest": np.full(len(asked), -1)}
    width = 1
    while (left < right).any():
        ranks = stored.reshape(-1, width)
        order = np.argsort(ranks, axis=1)
        place = order + np.arange(len(ranks))[:, None] * width
        keys = (stored[place] + np.arange(len(ranks))[:, None] * (count + 1)).ravel()
        so_far = {name: np.cumsum(value[place], axis=1).ravel() for name, value in values.items()}
        highest = np.maximum.accumulate(values["temperature"][place], axis=1).ravel()
        newest = np.maximum.accumulate(place, axis=1).ravel()
        open_ = left < right
        for edge, step in ((left, 0), (right, -1)):
            odd = np.flatnonzero(open_ & (edge & 1 == 1))
            block = edge[odd] + step
            known = np.searchsorted(keys, block * (count + 1) + asked[odd]) - block * width
            odd, last, known = odd[known > 0], (block * width + known - 1)[known > 0], known[known > 0]
            found["readings"][odd] += known
            for name in so_far:
                found[name][odd] += so_far[name][last]
            found["highest"][odd] = np.maximum(found["highest"][odd], highest[last])
            found["newest"][odd] = np.maximum(found["newest"][odd], newest[last])
        left, right, width = (left + 1) >> 1, right >> 1, width * 2
    return found


def look_up(readings: pa.Table, scores: pa.Table) -> pa.Table:
    """What the readings of one stretch add to each prediction that visits it."""
    readings = readings.sort_by([("time", "ascending"), ("seq", "ascending")])
    times, created, temperature, power = (
        readings[name].to_numpy() for name in ("time", "created_at", "temperature", "power_consumption"))
    until = scores["reading_time"].to_numpy()
    stored = np.argsort(np.argsort(created, kind="stable"), kind="stable")
    asked = np.searchsorted(np.sort(created), scores["scored_at"].to_numpy(), side="right")
    end = np.searchsorted(times, until, side="right")
    start = np.searchsorted(times, until - WINDOW_MICROS, side="right")
    values = {"temperature": temperature, "power": power}
    newest = known_in(values, stored, np.zeros_like(end), end, asked)["newest"]
    day = known_in(values, stored, start, end, asked)
    latest = readings.select(["time", *LATEST]).take(pa.array(newest, mask=newest < 0)).combine_chunks().to_struct_array()
    known = compute.if_else(pa.array(newest >= 0), latest, None)
    return pa.table([scores["score_id"], known, *(pa.array(day[name]) for name in FOUND)],
                    names=["score_id", "latest", *FOUND])


def stretches(readings: DataFrame, rows: int) -> DataFrame:
    """For each battery with over ``rows`` readings, the times at which a new
    stretch begins after the first."""
    hours = readings.groupBy("battery_id", F.date_trunc("hour", "time").alias("hour")).count()
    in_order = Window.partitionBy("battery_id").orderBy("hour")
    number = F.expr(f"(total - count) div {rows}")
    return (hours.withColumn("total", F.sum("count").over(in_order)).withColumn("stretch", number)
            .where("stretch > 0").groupBy("battery_id", "stretch").agg(F.min(F.unix_micros("hour")).alias("start"))
            .groupBy("battery_id").agg(F.collect_list("start").alias("starts")))


def point_in_time_frame(scores: DataFrame, readings: DataFrame, stretch_readings: int = STRETCH_READINGS) -> DataFrame:
    """One row for each distinct ``score_id``: the newest reading known when the
    prediction was made, and summaries over the 24 hours up to the reading
    that it scored. Readings stored later never change a row."""
    starts = written(stretches(readings, stretch_readings), "stretches")

    def stretch(time: str) -> str:
        return f"coalesce(size(filter(starts, start -> start <= {time})), 0)"

    rows = readings.select("battery_id", F.unix_micros("time").alias("time"), *LATEST, "power_consumption",
                           F.unix_micros("created_at").alias("created_at")).join(starts, "battery_id", "left")
    rows = rows.withColumn("stretch", F.expr(stretch("time"))).drop("starts")
    asked = (distinct_scores(scores.select("score_id", "battery_id", "scored_at", "reading_time"))
             .select("score_id", "battery_id", F.unix_micros("scored_at").alias("scored_at"),
                     F.unix_micros("reading_time").alias("reading_time")).join(starts, "battery_id", "left")
             .withColumn("first", F.expr(stretch(f"(reading_time - {WINDOW_MICROS})")))
             .withColumn("last", F.expr(stretch("reading_time"))).drop("starts"))

    def visit(visits: DataFrame) -> DataFrame:
        return rows.groupBy("battery_id", "stretch").cogroup(visits.groupBy("battery_id", "stretch")).applyInArrow(
            look_up, FOUND_SCHEMA)

    found = written(visit(asked.withColumn("stretch", F.explode(F.sequence("first", "last")))), "found")
    # The newest known reading of a split battery can be older than its stretches of the day.
    without = found.groupBy("score_id").agg(F.count("latest").alias("known")).where("known = 0").select("score_id")
    older = asked.where("first > 0").join(without, "score_id").withColumn(
        "stretch", F.explode(F.sequence(F.lit(0), F.col("first") - 1)))
    if not starts.isEmpty():
        found = found.unionByName(visit(older))
    total = found.groupBy("score_id").agg(
        F.max("latest").alias("latest"), F.sum("readings").alias("readings_24h"), F.sum("temperature").alias("temperature"),
        F.max("highest").alias("highest"), F.sum("power").alias("power"))
    any_known = F.col("readings_24h") > 0
    return asked.join(total, "score_id").select(
        "score_id", "battery_id", F.timestamp_micros("scored_at").alias("scored_at"),
        *(F.col(f"latest.{name}").alias(name) for name in LATEST), "readings_24h",
        F.when(any_known, F.col("temperature") / F.col("readings_24h")).alias("avg_temperature_24h"),
        F.when(any_known, F.col("highest")).alias("max_temperature_24h"),
        F.when(any_known, F.col("power") / F.col("readings_24h")).alias("avg_power_24h"))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every logged prediction, its battery's features as they were known then."""
    return point_in_time_frame(tables.scores(spark, data_dir), tables.readings(spark, data_dir))
