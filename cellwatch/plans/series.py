"""Order-dependent queries along each battery's stored readings.

Series run per battery in (time, seq) order through size-bounded blocks
(:mod:`cellwatch.operators.series`), so a battery with a huge history is
spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellwatch.operators import series as S
from cellwatch.sources import tables

HOUR_MICROS = 3_600_000_000


def trailing_average_frame(readings: DataFrame, span_micros: int = HOUR_MICROS) -> DataFrame:
    """Mean temperature and count over (t - span, t] of the same battery.

    Rows are bucketed by span; each row is also copied into the next bucket
    as context, so every frame lies inside one (battery, bucket) partition and
    no partition spans more than two buckets of one battery.
    """
    micros = F.unix_micros("time")
    base = readings.select("battery_id", "seq", "temperature", micros.alias("_t"),
                           F.floor(micros / span_micros).alias("_b"))
    target = base.withColumn("_target", F.lit(True))
    context = base.withColumn("_b", F.col("_b") + 1).withColumn("_target", F.lit(False))
    both = target.unionByName(context)
    w = Window.partitionBy("battery_id", "_b").orderBy("_t").rangeBetween(-(span_micros - 1), 0)
    out = (both.withColumn("avg_temperature_1h", F.avg("temperature").over(w))
           .withColumn("readings_1h", F.count(F.lit(1)).over(w)))
    return out.where("_target").select("seq", "avg_temperature_1h", "readings_1h")


def trailing_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing one-hour mean temperature of each battery at every reading."""
    return trailing_average_frame(tables.readings(spark, data_dir))


def charge_cycle_frame(readings: DataFrame, low: float = 20.0, high: float = 99.0,
                       block_rows: int | None = None) -> DataFrame:
    """Charging state machine on observed SoC and completed-cycle counts.

    State switches on at soc <= low and off at soc >= high, else holds; a
    series starts not charging. A cycle completes where the state turns off.
    """
    df = S.time_blocks(readings.select("battery_id", "time", "seq", "soc"), "battery_id",
                       target_rows=block_rows)
    decisive = F.when(F.col("soc") <= low, F.lit(True)).when(F.col("soc") >= high, F.lit(False))
    order = ["time", "seq"]
    df = df.withColumn("_d", decisive)
    df = S.series_scan(df, "battery_id", order, ffill_before={"_before": F.col("_d")})
    before = F.coalesce(F.col("_before"), F.lit(False))
    df = (df.withColumn("charging", F.coalesce(F.col("_d"), before))
          .withColumn("_done", (before & ~F.col("charging")).cast("long")))
    df = S.series_scan(df, "battery_id", order, sums={"observed_cycles": F.col("_done")})
    return df.select("seq", "charging", F.col("observed_cycles").cast("bigint").alias("observed_cycles"))


def charge_cycle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed charge cycles of each battery counted from observed SoC."""
    return charge_cycle_frame(tables.readings(spark, data_dir))


def distance_frame(drive: DataFrame, block_rows: int | None = None) -> DataFrame:
    """Running distance per battery: speed (km/h) times seconds since the
    previous sample / 3600; the first sample and NULL speeds add 0."""
    samples = drive.dropDuplicates(["signal_id"]).select("signal_id", "battery_id", "time", "driving_speed")
    df = S.time_blocks(samples, "battery_id", target_rows=block_rows)
    order = ["time", "signal_id"]
    df = S.series_scan(df, "battery_id", order, previous={"_prev_t": F.col("time")})
    seconds = (F.unix_micros("time") - F.unix_micros("_prev_t")) / 1e6
    step = F.coalesce(F.col("driving_speed") * seconds / 3600, F.lit(0.0))
    df = S.series_scan(df.withColumn("_step", step), "battery_id", order,
                       sums={"distance_km": F.col("_step")})
    return df.select("signal_id", "battery_id", "time", "distance_km")


def distance_traveled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running distance each vehicle has travelled, integrated from speed."""
    return distance_frame(tables.drive_signals(spark, data_dir))


def thermal_episodes_frame(readings: DataFrame, threshold: float = 45.0,
                           block_rows: int | None = None) -> DataFrame:
    """Maximal runs of consecutive readings above ``threshold`` per battery.

    Each reading is labelled with the number of cool readings before it; hot
    readings sharing a label form one episode, summarised by a partial
    aggregate (a long episode never sits in one task before the shuffle).
    """
    df = S.time_blocks(readings.select("battery_id", "time", "seq", "temperature"), "battery_id",
                       target_rows=block_rows)
    hot = F.coalesce(F.col("temperature") > threshold, F.lit(False))
    df = df.withColumn("_hot", hot)
    df = S.series_scan(df, "battery_id", ["time", "seq"], sums={"_cool": (~F.col("_hot")).cast("long")})
    episodes = (df.where("_hot")
                .groupBy("battery_id", F.coalesce(F.col("_cool"), F.lit(0)).alias("_episode"))
                .agg(F.min_by(F.struct("time", "seq"), F.struct("time", "seq")).alias("_start"),
                     F.max("time").alias("end_time"),
                     F.count(F.lit(1)).alias("readings"),
                     F.max("temperature").alias("peak_temperature")))
    return episodes.select("battery_id", F.col("_start.seq").alias("start_seq"),
                           F.col("_start.time").alias("start_time"), "end_time", "readings",
                           "peak_temperature")


def thermal_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each battery's overheating episodes above 45 °C."""
    return thermal_episodes_frame(tables.readings(spark, data_dir))


def charging_sessions_frame(readings: DataFrame, start="2025-06-01 00:00:00", as_of="2025-07-01 00:00:00",
                            max_gap_s: float = 900.0, block_rows: int | None = None) -> DataFrame:
    """Charging sessions per battery from the ``is_charging`` flag.

    A session is a run of consecutive charging readings (in (time, seq)
    order, reading times in [start, as_of)); a gap of more than ``max_gap_s``
    seconds between two charging readings starts a new one. Energy is the
    power of each non-first reading times the time since the previous one,
    in kWh. Sessions are summarised by a partial aggregate, so a long session
    never sits whole in one task before the shuffle.
    """
    window = (F.col("time") >= F.lit(start).cast("timestamp")) & (F.col("time") < F.lit(as_of).cast("timestamp"))
    cols = ["battery_id", "time", "seq", "soc", "power_consumption", "is_charging"]
    df = S.time_blocks(readings.where(window).select(*cols), "battery_id", target_rows=block_rows)
    order = ["time", "seq"]
    df = df.withColumn("_c", F.coalesce(F.col("is_charging"), F.lit(False)))
    df = S.series_scan(df, "battery_id", order, previous={"_prev_t": F.col("time"), "_prev_c": F.col("_c")})
    gap_micros = F.unix_micros("time") - F.unix_micros("_prev_t")
    starts = F.col("_c") & (~F.coalesce(F.col("_prev_c"), F.lit(False)) | (gap_micros > max_gap_s * 1e6))
    df = df.withColumn("_st", starts)
    df = S.series_scan(df, "battery_id", order, sums={"_session": F.col("_st").cast("long")})
    step = F.when(F.col("_st"), F.lit(0.0)).otherwise(
        F.coalesce(F.col("power_consumption") * gap_micros / 3.6e12, F.lit(0.0)))
    pos = F.struct("time", "seq")
    sessions = (df.where("_c").groupBy("battery_id", "_session")
                .agg(F.min(pos).alias("_first"), F.max("time").alias("end_time"),
                     F.count(F.lit(1)).cast("bigint").alias("readings"),
                     F.min_by("soc", pos).alias("start_soc"), F.max_by("soc", pos).alias("end_soc"),
                     F.sum(step).alias("energy_kwh")))
    return sessions.select("battery_id", F.col("_first.seq").alias("start_seq"),
                           F.col("_first.time").alias("start_time"), "end_time", "readings",
                           "start_soc", "end_soc", (F.col("end_soc") - F.col("start_soc")).alias("soc_gained"),
                           "energy_kwh")


def charging_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each battery's charging sessions: start, end, readings, SoC gained and
    energy taken in (kWh, integrated from power)."""
    return charging_sessions_frame(tables.readings(spark, data_dir))
