"""Data-quality reports on the readings store.

The store accepts every reading it is sent, so faulty sensors and repeated
inserts reach it unchecked. These reports measure both, per battery, with
aggregations only: each runs as map-side partial aggregates followed by one
small shuffle (or, for repeated inserts, one shuffle keyed by reading time,
which spreads even a battery holding a large share of all rows).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.sources import tables

# Values a faulty temperature probe reports (°C): a stuck-high and a
# stuck-low reading.
FAULT_TEMPERATURES = [137.5, -55.0]

# Columns that make two inserts the same reading.
READING_IDENTITY = ["battery_id", "time", "soc", "soh", "voltage", "current", "temperature",
                    "charge_cycles", "power_consumption", "is_charging"]


def _count(cond: F.Column) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def sensor_fault_frame(readings: DataFrame) -> DataFrame:
    temp_fault = F.col("temperature").isin(*FAULT_TEMPERATURES)
    zero_voltage = F.col("voltage") == 0
    zero_power = F.col("power_consumption") == 0
    soc_over = F.col("soc") > 100
    soh_over = F.col("soh") > 100
    # NULL measures count as no fault; coalesce keeps the "any" test two-valued.
    any_fault = (F.coalesce(temp_fault, F.lit(False)) | F.coalesce(zero_voltage, F.lit(False))
                 | F.coalesce(zero_power, F.lit(False)) | F.coalesce(soc_over, F.lit(False))
                 | F.coalesce(soh_over, F.lit(False)))
    agg = (readings.groupBy("battery_id", F.to_date("time").alias("day"))
           .agg(F.count(F.lit(1)).cast("bigint").alias("readings"),
                _count(temp_fault).alias("temperature_faults"),
                _count(zero_voltage).alias("zero_voltage"),
                _count(zero_power).alias("zero_power"),
                _count(soc_over).alias("soc_over_100"),
                _count(soh_over).alias("soh_over_100"),
                _count(any_fault).alias("faulty_readings")))
    return agg.withColumn("fault_share", F.col("faulty_readings") / F.col("readings"))


def sensor_fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per battery and UTC day of reading time: stored readings, readings with
    a stuck temperature probe (137.5 or -55 °C), zero voltage, zero power,
    SoC or SoH above 100, any of these, and the faulty share."""
    return sensor_fault_frame(tables.readings(spark, data_dir))


def duplicate_insert_frame(readings: DataFrame) -> DataFrame:
    # One row per distinct reading: how often it was inserted, when the first
    # insert (smallest seq) was accepted, and the total and latest acceptance
    # times of all its inserts, from which the copies' delays follow. Times are
    # taken relative to the reading time (part of the key), so sums stay small.
    created = F.unix_micros("created_at") - F.unix_micros("time")
    per_reading = (readings.groupBy(*READING_IDENTITY)
                   .agg(F.count(F.lit(1)).alias("_n"),
                        F.min_by(created, F.col("seq")).alias("_first"),
                        F.sum(created).alias("_sum"),
                        F.max(created).alias("_last")))
    copies = F.col("_n") - 1
    delay_sum = (F.col("_sum") - F.col("_n") * F.col("_first")) / 1e6
    agg = (per_reading.groupBy("battery_id")
           .agg(F.sum("_n").cast("bigint").alias("readings"),
                F.sum(copies).cast("bigint").alias("copies"),
                F.sum(delay_sum).alias("_delay_sum"),
                F.max(F.when(copies > 0, (F.col("_last") - F.col("_first")) / 1e6)).alias("max_copy_delay_s")))
    return agg.select(
        "battery_id", "readings", "copies",
        (F.col("copies") / F.col("readings")).alias("copy_share"),
        F.when(F.col("copies") > 0, F.col("_delay_sum") / F.col("copies")).alias("mean_copy_delay_s"),
        "max_copy_delay_s")


def duplicate_insert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per battery: stored rows, rows that repeat an earlier insert of the same
    reading (same battery, time and measures, larger seq), their share, and the
    mean and largest delay in seconds from the first insert's acceptance to a
    copy's."""
    return duplicate_insert_frame(tables.readings(spark, data_dir))


# Measures whose joint behaviour is watched, and the squared distance that one
# in a thousand normally distributed readings exceeds (chi-squared, 5 degrees).
WATCHED = ("soc", "voltage", "current", "temperature", "power_consumption")
FAR = 20.515
FEWEST_NORMAL = 30


def _inverse_correlations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add the inverse correlation matrix, row by row, to each group's
    statistics; groups where a measure follows from the others drop out."""
    size = len(WATCHED)
    upper = list(combinations(range(size), 2))
    for groups in batches:
        matrices = []
        for correlations in groups["correlations"]:
            matrix = np.eye(size)
            for (i, j), value in zip(upper, correlations):
                matrix[i, j] = matrix[j, i] = value
            regular = np.isfinite(matrix).all() and np.linalg.matrix_rank(matrix, hermitian=True) == size
            matrices.append(np.linalg.inv(matrix).ravel().tolist() if regular else None)
        yield groups.drop(columns="correlations").assign(inverse=matrices).dropna(subset=["inverse"])


def reading_anomalies_frame(readings: DataFrame) -> DataFrame:
    """See ``reading_anomalies``."""
    group = ["battery_id", "is_charging"]
    complete = readings.where(" AND ".join(f"{name} IS NOT NULL AND NOT isnan({name})" for name in WATCHED))
    normal = complete.where("soc BETWEEN 0 AND 100 AND soh BETWEEN 0 AND 100 AND temperature BETWEEN -40 AND 100")
    statistics = normal.groupBy(*group).agg(
        F.array(*map(F.avg, WATCHED)).alias("means"), F.array(*map(F.stddev_samp, WATCHED)).alias("deviations"),
        F.array(*(F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b))
                  for a, b in combinations(WATCHED, 2))).alias("correlations"),
        F.count("*").alias("normal")).where((F.col("normal") >= FEWEST_NORMAL) & (F.array_min("deviations") > 0))
    models = statistics.drop("normal").mapInPandas(
        _inverse_correlations, "battery_id string, is_charging boolean, means array<double>, deviations array<double>, "
        "inverse array<double>")
    same = [complete[name].eqNullSafe(models[name]) for name in group]
    size = range(len(WATCHED))
    # Distances in standard deviations do not depend on units.
    off = F.array(*((F.col(name) - F.col("means")[i]) / F.col("deviations")[i] for i, name in enumerate(WATCHED)))
    pull = F.array(*(sum(F.col("inverse")[len(WATCHED) * i + j] * F.col("off")[j] for j in size) for i in size))
    # Leaving out measure i lowers the squared distance by pull[i]^2 / inverse[i][i].
    share = F.array(*(F.col("pull")[i] * F.col("pull")[i] / F.col("inverse")[len(WATCHED) * i + i] for i in size))
    return (complete.join(models, same).select("seq", complete["battery_id"], "time", "inverse", off.alias("off"))
            .withColumn("pull", pull).withColumn("squared", sum(F.col("off")[i] * F.col("pull")[i] for i in size))
            .where(F.col("squared") > FAR).withColumn("share", share)
            .select("seq", "battery_id", "time", F.sqrt("squared").alias("distance"),
                    F.array(*map(F.lit, WATCHED))[F.array_position("share", F.array_max("share")).cast("int") - 1]
                    .alias("measure")))


def reading_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that do not fit how the battery's measures usually go together
    while it is charging or not: their distance from the usual (Mahalanobis),
    and the measure without which they would fit best."""
    return reading_anomalies_frame(tables.readings(spark, data_dir))
