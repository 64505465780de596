"""How far models and packs can be relied on: error margins of predictions,
survival of batteries, and drift of live readings from the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwatch.operators.running import ranged, running_totals
from cellwatch.operators.scoring import reading_for_score
from cellwatch.plans.fleet import OBSERVED_END
from cellwatch.sources import tables

MAX_CYCLES = 10_000
# Model features in the store's names, and how the training file holds them.
DRIFT_FEATURES = {"soc": "100 * SoC", "soh": "100 * SoH", "voltage": "Battery_Voltage", "current": "Battery_Current",
                  "temperature": "Battery_Temperature", "charge_cycles": "Charge_Cycles",
                  "power_consumption": "1000 * Power_Consumption"}


# ------------------------------------------------------------ error margins

def prediction_intervals_frame(scores: DataFrame, readings: DataFrame) -> DataFrame:
    """Per release, metric and day: the margin that held for 90% of all earlier
    pairs, and how many of the day's pairs lie within it.

    Errors are dealt over ranges of their size. From the counts of each range
    and day follows in which range a day's margin lies and at which rank, so
    only the earlier errors of that range are sorted for it.
    """
    pair = reading_for_score(scores, readings, ["soh", "temperature"])
    error = F.inline(F.array(*(
        F.struct(F.lit(metric).alias("metric"), F.abs(F.col(f"{metric}_prediction") - F.col(metric)).alias("error"))
        for metric in ("soh", "temperature"))))
    group = ["model_version", "metric"]
    errors = ranged(pair.select("model_version", F.to_date("scored_at").alias("day"), error).where("error IS NOT NULL"),
                    *group, "error")

    # One row for each range and day, and one for each day.
    counts = errors.groupBy(*group, "stretch", "day").agg(F.count("*").alias("pairs"))
    days = counts.groupBy(*group, "day").agg(F.sum("pairs").alias("pairs"))
    earlier = Window.partitionBy(*group).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (days.withColumn("calibration_pairs", F.coalesce(F.sum("pairs").over(earlier), F.lit(0)))
            .withColumn("wanted", F.expr("(9 * (calibration_pairs + 1) + 9) div 10")))
    cells = (days.where("wanted <= calibration_pairs").select(*group, "day", "wanted")
             .join(counts.select(*group, "stretch", F.col("day").alias("earlier_day"), "pairs"), group)
             .where("earlier_day < day").groupBy(*group, "day", "wanted", "stretch").agg(F.sum("pairs").alias("pairs")))
    smaller = Window.partitionBy(*group, "day").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    cells = (cells.withColumn("before", F.coalesce(F.sum("pairs").over(smaller), F.lit(0)))
             .where("before < wanted AND wanted <= before + pairs"))
    # Cells and margins have a row per day at most. Without the hint, Spark may send the
    # errors to all tasks instead, as they take little room on disk.
    sizes = errors.groupBy(*group, "stretch", "error", F.col("day").alias("earlier_day")).agg(F.count("*").alias("equal"))
    reached = F.sum("equal").over(Window.partitionBy(*group, "day").orderBy("error"))
    margins = (sizes.join(F.broadcast(cells.drop("pairs")), [*group, "stretch"]).where("earlier_day < day")
               .groupBy(*group, "day", "wanted", "before", "error").agg(F.sum("equal").alias("equal"))
               .withColumn("reached", reached).where("reached >= wanted - before")
               .groupBy(*group, "day").agg(F.min("error").alias("half_width")))

    days = days.join(margins, [*group, "day"], "left")
    covered = (errors.join(F.broadcast(margins), [*group, "day"]).groupBy(*group, "day")
               .agg(F.count_if(F.col("error") <= F.col("half_width")).alias("covered")))
    return days.join(covered, [*group, "day"], "left").select(
        *group, "day", "pairs", "calibration_pairs", "half_width", "covered")


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 90% error margin of each model release's health and temperature
    predictions, day by day, and whether it held."""
    return prediction_intervals_frame(tables.scores(spark, data_dir), tables.readings(spark, data_dir))


# ----------------------------------------------------------------- survival

def failure_survival_frame(samples: DataFrame) -> DataFrame:
    """Share of batteries that outlive each number of cycles at which one failed.

    A battery counts from its first observed cycle to its failure or last
    cycle. The number at risk follows from running totals of entries
    and exits, so no battery is compared with any failure.
    """
    failed = F.when(F.col("Failure_Probability") == 1, F.col("Charge_Cycles"))
    lives = (samples.where(F.col("Charge_Cycles").between(0, MAX_CYCLES)).groupBy("battery_id")
             .agg(F.min("Charge_Cycles").alias("entry"), F.min(failed).alias("failure"),
                  F.max("Charge_Cycles").alias("last")))
    events = lives.selectExpr("""inline(array(
        named_struct('charge_cycles', entry, 'entries', 1, 'exits', 0, 'failures', 0),
        named_struct('charge_cycles', coalesce(failure, last), 'entries', 0, 'exits', 1,
                     'failures', int(failure IS NOT NULL))))""")
    counts = events.groupBy("charge_cycles").agg(*(F.sum(name).alias(name) for name in ("entries", "exits", "failures")))
    at_risk = F.col("entries_so_far") - F.col("exits_so_far") + F.col("exits")
    steps = (running_totals(counts, (), "charge_cycles", ("entries", "exits")).where("failures > 0")
             .select("charge_cycles", at_risk.alias("at_risk"), "failures", (F.col("failures") / at_risk).alias("hazard")))
    return running_totals(steps, (), "charge_cycles", ("hazard",)).select(
        "charge_cycles", "at_risk", "failures", F.col("hazard_so_far").alias("cumulative_hazard"),
        F.exp(-F.col("hazard_so_far")).alias("survival"))


def failure_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival of batteries by charge cycles, with late entry and packs that have not failed yet."""
    return failure_survival_frame(tables.training_samples(spark, data_dir))


# -------------------------------------------------------------------- drift

def drift_frame(samples: DataFrame, readings: DataFrame) -> DataFrame:
    """Largest distance between the cumulative distributions of each feature in
    the training file and in live readings. Values are counted before they
    are ordered, so sorting works on distinct values."""
    sides = []
    for side, table, columns in (("training", samples, DRIFT_FEATURES),
                                 ("live", readings, {name: name for name in DRIFT_FEATURES})):
        values = F.inline(F.array(*(F.struct(F.lit(name).alias("feature"), F.expr(f"CAST({column} AS DOUBLE)").alias("value"))
                                    for name, column in columns.items())))
        sides.append(table.select(values).where("value IS NOT NULL AND NOT isnan(value)")
                     .select("feature", (F.round("value", 2) + 0.0).alias("value"), F.lit(side).alias("side")))
    counts = (sides[0].unionByName(sides[1]).groupBy("feature", "value")
              .agg(*(F.count_if(F.col("side") == side).alias(side) for side in ("training", "live"))))
    placed = running_totals(counts, ("feature",), "value", ("training", "live"))
    totals = placed.groupBy("feature").agg(
        *(F.sum(side).alias(f"{side}_values") for side in ("training", "live")),
        *((F.sum(F.col("value") * F.col(side)) / F.nullif(F.sum(side), F.lit(0))).alias(f"{side}_mean")
          for side in ("training", "live")))
    distance = F.max(F.abs(F.col("training_so_far") / F.nullif("training_values", F.lit(0))
                           - F.col("live_so_far") / F.nullif("live_values", F.lit(0))))
    names = ["feature", "training_values", "live_values", "training_mean", "live_mean"]
    every = samples.sparkSession.createDataFrame([(name,) for name in DRIFT_FEATURES], "feature string")
    found = placed.join(totals, "feature").groupBy(*names).agg(distance.alias("distance"))
    return every.join(found, "feature", "left").fillna(0, ["training_values", "live_values"])


def training_live_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far live readings have moved from the data that the models learned from."""
    return drift_frame(tables.training_samples(spark, data_dir), tables.readings(spark, data_dir))


# ------------------------------------------------------------ ageing

def ageing_frame(samples: DataFrame, times: DataFrame, as_of: str = OBSERVED_END) -> DataFrame:
    """See ``ageing_trend``."""
    end = F.lit(as_of).cast("timestamp")
    used = (samples.where("SoH BETWEEN 0 AND 1").select("sample_id", "battery_id", "SoH")
            .join(times.where((F.col("recorded_at") >= end - F.expr("INTERVAL 360 DAYS")) & (F.col("recorded_at") < end)),
                  "sample_id")
            .withColumn("months", (F.unix_micros("recorded_at") - F.unix_micros(end)) / (30 * 86400e6)))
    recent = F.col("recorded_at") >= end - F.expr("INTERVAL 90 DAYS")

    def rate(months: F.Column) -> F.Column:
        return F.when(F.min(months) < F.max(months), F.regr_slope(100 * F.col("SoH"), months))

    rates = used.groupBy("battery_id").agg(
        F.count("*").alias("lines"), rate(F.col("months")).alias("soh_per_30_days"),
        F.count_if(recent).alias("recent_lines"), rate(F.when(recent, F.col("months"))).alias("recent_soh_per_30_days"))
    return rates.withColumn("speeding_up", F.expr(
        "CASE WHEN soh_per_30_days IS NULL OR recent_soh_per_30_days IS NULL THEN NULL "
        "ELSE recent_lines < lines AND recent_soh_per_30_days < soh_per_30_days END"))


def ageing_trend(spark: SparkSession, data_dir: str, as_of: str = OBSERVED_END) -> DataFrame:
    """How fast each battery's state of health changes, in percentage points per
    30 days, over the 360 days before ``as_of`` and over the last 90 of them,
    and whether its ageing speeds up."""
    return ageing_frame(tables.training_samples(spark, data_dir), tables.read_table(spark, data_dir, "training_times"), as_of)
