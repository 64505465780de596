"""Fleet status, history, statistics and rollup queries over the readings store.

Each query has a DataFrame-level function (``*_frame``) and a job function
taking ``(spark, data_dir)`` that reads the tables from ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellwatch.functions import health as H
from cellwatch.operators.latest import latest_per_key, latest_row
from cellwatch.operators.scoring import attach_scores, scores_for_keys
from cellwatch.session import scratch_path
from cellwatch.sources import tables
from cellwatch.sources.dated import DatedTable

# End of the observed telemetry span; the default "now" of time-window queries
# so that results do not depend on the wall clock.
OBSERVED_END = "2025-07-01 00:00:00"
OBSERVED_START = "2025-06-01 00:00:00"

PRED_VALUES = ["rul_prediction", "failure_probability", "scored_at"]
MEASURE_COLS = ["soc", "soh", "voltage", "current", "temperature"]


def _ts(value) -> F.Column:
    return F.lit(value).cast("timestamp") if isinstance(value, str) else F.lit(value)


# ---------------------------------------------------------------- latest rows

def latest_readings(readings: DataFrame, battery_id: str | None = None) -> DataFrame:
    """Newest reading per battery: largest time, then largest seq."""
    if battery_id is not None:
        readings = readings.where(F.col("battery_id") == battery_id)
    return latest_per_key(readings, "battery_id", ["time", "seq"])


def latest_status_frame(readings: DataFrame, scores: DataFrame,
                        battery_id: str | None = None) -> DataFrame:
    latest = latest_readings(readings, battery_id)
    scored = scores_for_keys(latest, scores, PRED_VALUES)
    return scored.select(
        "battery_id", "time", "soc", "soh", "voltage", "current", "temperature",
        "charge_cycles", "power_consumption", "is_charging", "seq",
        H.health_status(risk="failure_probability").alias("status"),
        "rul_prediction", "failure_probability",
        F.col("scored_at").alias("prediction_timestamp"))


def latest_status(spark: SparkSession, data_dir: str, battery_id: str | None = None) -> DataFrame:
    """Each battery's newest reading with its predictions and status."""
    return latest_status_frame(tables.readings(spark, data_dir), tables.scores(spark, data_dir),
                               battery_id)


def alerts_frame(readings: DataFrame, scores: DataFrame, soc_below=20.0, temperature_above=60.0,
                 risk_above=0.7, rul_below=100.0) -> DataFrame:
    latest = latest_status_frame(readings, scores)
    trips = (F.col("status").isin("WARNING", "CRITICAL")
             | (F.col("soc") < soc_below) | (F.col("temperature") > temperature_above)
             | (F.col("failure_probability") > risk_above) | (F.col("rul_prediction") < rul_below))
    return latest.where(trips).select(
        "battery_id", "soc", "soh", "temperature", "failure_probability",
        "rul_prediction", "status", "time")


def battery_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batteries needing attention now: latest reading in WARNING or CRITICAL
    state, or tripping a charge, heat, risk or remaining-life threshold."""
    return alerts_frame(tables.readings(spark, data_dir), tables.scores(spark, data_dir))


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each battery's latest predictions with the reading they describe;
    NULL predictions when the latest reading is unscored."""
    latest = latest_status_frame(tables.readings(spark, data_dir), tables.scores(spark, data_dir))
    return latest.select("battery_id", "rul_prediction", "failure_probability",
                         "prediction_timestamp", "soc", "soh", "temperature", "charge_cycles")


def status_snapshot_frame(readings: DataFrame, scores: DataFrame) -> DataFrame:
    latest = latest_readings(readings)
    s = scores_for_keys(latest, scores, PRED_VALUES)
    risk = H.guarded_risk("failure_probability", "soh", "temperature")
    return s.select(
        "battery_id",
        *[F.round(c, 1).alias(c) for c in ["soc", "soh", "temperature", "voltage", "current"]],
        F.round(risk, 3).alias("failure_probability"),
        H.guarded_rul("rul_prediction", "charge_cycles").alias("rul"),
        "charge_cycles", "is_charging",
        H.condition_grade(F.col("soh"), risk).alias("condition"))


def status_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat current state per battery: rounded measures, guarded predictions
    and the vehicle-app condition grade."""
    return status_snapshot_frame(tables.readings(spark, data_dir), tables.scores(spark, data_dir))


def detailed_snapshot_frame(readings: DataFrame, scores: DataFrame, drive: DataFrame) -> DataFrame:
    latest = latest_readings(readings)
    s = scores_for_keys(latest, scores, ["rul_prediction", "failure_probability",
                                         "soh_prediction", "temperature_prediction"])
    motor = latest_per_key(drive, "battery_id", ["time", "signal_id"],
                           ["motor_temperature", "motor_rpm", "driving_speed"])
    joined = s.join(motor, "battery_id", "left")
    risk = H.guarded_risk("failure_probability", "soh", "temperature")
    preds = F.map_filter(
        F.create_map(F.lit("RUL"), F.col("rul_prediction"),
                     F.lit("failure"), F.col("failure_probability"),
                     F.lit("SoH"), F.col("soh_prediction"),
                     F.lit("Temperature"), F.col("temperature_prediction")),
        lambda k, v: v.isNotNull())
    return joined.select(
        "battery_id",
        F.struct(*[F.round(c, 2).alias(c) for c in ["soc", "soh", "temperature", "voltage", "current"]],
                 F.round(risk, 4).alias("failure_probability"),
                 H.guarded_rul("rul_prediction", "charge_cycles").alias("rul")).alias("battery"),
        F.struct(F.col("motor_temperature").alias("temperature"),
                 F.col("motor_rpm").alias("rpm")).alias("motor"),
        F.struct(F.col("driving_speed").alias("speed"), F.col("is_charging")).alias("vehicle"),
        preds.alias("predictions"))


def detailed_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested current state per battery: battery measures, motor and vehicle
    signals, and the map of model predictions."""
    return detailed_snapshot_frame(tables.readings(spark, data_dir), tables.scores(spark, data_dir),
                                   tables.drive_signals(spark, data_dir))


def newest_reading_frame(readings: DataFrame, scores: DataFrame) -> DataFrame:
    newest = latest_row(readings, ["time", "seq"])
    s = scores_for_keys(newest, scores, ["rul_prediction", "failure_probability"])
    return s.select("battery_id", "time", *MEASURE_COLS,
                    H.health_status(risk="failure_probability").alias("status"),
                    "rul_prediction", (F.col("failure_probability") * 100).alias("failure_pct"))


def newest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single newest reading of the fleet with status and predictions."""
    return newest_reading_frame(tables.readings(spark, data_dir), tables.scores(spark, data_dir))


# ------------------------------------------------------------ status per row

def derive_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-time status of every stored reading (no prediction yet)."""
    r = tables.readings(spark, data_dir)
    return r.select("seq", H.health_status().alias("status"))


def writeback_frame(readings: DataFrame, scores: DataFrame) -> DataFrame:
    s = attach_scores(readings, scores, PRED_VALUES)
    return s.select(*tables.STORED_COLUMNS,
                    H.health_status(risk="failure_probability").alias("status"),
                    "rul_prediction", "failure_probability",
                    F.col("scored_at").alias("prediction_timestamp"))


def prediction_writeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings table as the scorer would have updated it: logged
    predictions joined on read, status recomputed with the risk."""
    return writeback_frame(tables.readings(spark, data_dir), tables.scores(spark, data_dir))


# --------------------------------------------------------- windowed summaries

def battery_stats_frame(readings: DataFrame, scores: DataFrame, as_of=OBSERVED_END,
                        hours: float = 24) -> DataFrame:
    cutoff = _ts(as_of) - F.make_dt_interval(secs=F.lit(float(hours) * 3600))
    window_rows = attach_scores(readings.where(F.col("time") > cutoff), scores,
                                ["rul_prediction", "failure_probability"])
    stats = window_rows.groupBy("battery_id").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.avg("soc").alias("avg_soc"), F.min("soc").alias("min_soc"), F.max("soc").alias("max_soc"),
        F.avg("soh").alias("avg_soh"),
        F.avg("temperature").alias("avg_temperature"), F.max("temperature").alias("max_temperature"),
        F.avg("voltage").alias("avg_voltage"), F.avg("current").alias("avg_current"),
        F.max("charge_cycles").alias("total_cycles"),
        F.avg("rul_prediction").alias("avg_rul"),
        F.avg("failure_probability").alias("avg_failure_risk"))
    fleet = readings.select("battery_id").distinct()
    out = fleet.join(stats, "battery_id", "left")
    return out.select("battery_id", F.coalesce("total_records", F.lit(0)).cast("bigint").alias("total_records"),
                      *[c for c in stats.columns if c not in ("battery_id", "total_records")])


def battery_stats(spark: SparkSession, data_dir: str, as_of=OBSERVED_END, hours: float = 24) -> DataFrame:
    """Per-battery statistics over the trailing ``hours`` before ``as_of``;
    batteries without readings in the window report a zero count."""
    return battery_stats_frame(tables.readings(spark, data_dir), tables.scores(spark, data_dir),
                               as_of, hours)


def hourly_rollup_frame(readings: DataFrame, scores: DataFrame) -> DataFrame:
    s = attach_scores(readings, scores, ["rul_prediction", "failure_probability"])
    return (s.groupBy(F.date_trunc("hour", "time").alias("bucket"), "battery_id")
            .agg(F.avg("soc").alias("avg_soc"), F.avg("soh").alias("avg_soh"),
                 F.avg("temperature").alias("avg_temperature"),
                 F.avg("voltage").alias("avg_voltage"), F.avg("current").alias("avg_current"),
                 F.max("charge_cycles").alias("max_cycles"),
                 F.avg("rul_prediction").alias("avg_rul"),
                 F.avg("failure_probability").alias("avg_failure_prob")))


def hourly_rollup(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Hourly per-battery rollup (the materialised hourly view), added to the
    table at ``output_path``, or a new one, in the place of the days it covers."""
    rollup = hourly_rollup_frame(tables.readings(spark, data_dir), tables.scores(spark, data_dir))
    table = DatedTable(spark, output_path or scratch_path(spark, "hourly"), rollup.schema, "bucket")
    parts = table.write(rollup, ("battery_id", "bucket"))
    table.replace(table.latest(), {part.day for part in parts}, parts)
    return table.read()


def battery_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct battery ids (exact strings) in code-point order, with their count."""
    ids = tables.readings(spark, data_dir).select("battery_id").distinct()
    count = ids.select(F.count(F.lit(1)))
    return ids.select("battery_id", count.scalar().cast("bigint").alias("battery_count")) \
        .orderBy("battery_id")


def status_distribution_frame(readings: DataFrame, scores: DataFrame, start=OBSERVED_START,
                              end=OBSERVED_END) -> DataFrame:
    r = readings.where((F.col("time") >= _ts(start)) & (F.col("time") <= _ts(end)))
    s = attach_scores(r, scores, ["failure_probability"])
    return (s.groupBy(H.health_status(risk="failure_probability").alias("status"))
            .agg(F.count(F.lit(1)).alias("readings")))


def status_distribution(spark: SparkSession, data_dir: str, start=OBSERVED_START,
                        end=OBSERVED_END) -> DataFrame:
    """Readings per health status within an inclusive time range."""
    return status_distribution_frame(tables.readings(spark, data_dir), tables.scores(spark, data_dir),
                                     start, end)


def daily_fleet_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: batteries reporting, readings, status counts, mean SoH,
    peak temperature and readings with a score."""
    r = tables.readings(spark, data_dir)
    s = attach_scores(r, tables.scores(spark, data_dir), ["failure_probability", "score_id"])
    status = H.health_status(risk="failure_probability")
    return (s.withColumn("status", status)
            .groupBy(F.to_date("time").alias("day"))
            .agg(F.count_distinct("battery_id").alias("batteries"),
                 F.count(F.lit(1)).alias("readings"),
                 F.count_if(F.col("status") == "NORMAL").alias("normal"),
                 F.count_if(F.col("status") == "WARNING").alias("warning"),
                 F.count_if(F.col("status") == "CRITICAL").alias("critical"),
                 F.avg("soh").alias("avg_soh"),
                 F.max("temperature").alias("max_temperature"),
                 F.count_if(F.col("score_id").isNotNull()).alias("scored")))


# -------------------------------------------------------------- history views

def battery_history_frame(readings: DataFrame, scores: DataFrame, as_of=OBSERVED_END,
                          hours: float = 24, limit: int = 1000,
                          battery_id: str | None = None) -> DataFrame:
    cutoff = _ts(as_of) - F.make_dt_interval(secs=F.lit(float(hours) * 3600))
    r = readings.where(F.col("time") > cutoff)
    if battery_id is not None:
        r = r.where(F.col("battery_id") == battery_id)
    # rank-limit filter: Spark plans a per-partition group limit before the
    # shuffle, so a hot battery sends at most ``limit`` rows per task.
    w = Window.partitionBy("battery_id").orderBy(F.col("time").desc(), F.col("seq").desc())
    top = r.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= limit).drop("_rn")
    s = attach_scores(top, scores, PRED_VALUES)
    return (s.select(*tables.STORED_COLUMNS, "rul_prediction", "failure_probability",
                     F.col("scored_at").alias("prediction_timestamp"))
            .orderBy(F.col("time").desc(), F.col("seq").desc()))


def battery_history(spark: SparkSession, data_dir: str, as_of=OBSERVED_END, hours: float = 24,
                    limit: int = 1000, battery_id: str | None = None) -> DataFrame:
    """Each battery's newest readings within the trailing window, at most
    ``limit`` per battery, newest first, with their predictions."""
    return battery_history_frame(tables.readings(spark, data_dir), tables.scores(spark, data_dir),
                                 as_of, hours, limit, battery_id)


def fleet_time_series(spark: SparkSession, data_dir: str, start="2025-06-30 00:00:00",
                      end=OBSERVED_END) -> DataFrame:
    """Measures of every reading in an inclusive time range, oldest first."""
    r = tables.readings(spark, data_dir)
    return (r.where((F.col("time") >= _ts(start)) & (F.col("time") <= _ts(end)))
            .select("seq", "time", "battery_id", *MEASURE_COLS)
            .orderBy("time", "seq"))


SUMMARY_METRICS = ["soc", "soh", "temperature", "voltage", "current",
                   "rul_prediction", "failure_probability"]


def series_summary_frame(readings: DataFrame, scores: DataFrame, start=OBSERVED_START,
                         end=OBSERVED_END) -> DataFrame:
    r = readings.where((F.col("time") >= _ts(start)) & (F.col("time") <= _ts(end)))
    s = attach_scores(r, scores, ["rul_prediction", "failure_probability"])
    order = F.struct("time", "seq")
    aggs = []
    for m in SUMMARY_METRICS:
        aggs += [F.max_by(F.col(m), order).alias(f"{m}__last"),
                 F.max_by(F.col(m), F.when(F.col(m).isNotNull(), order)).alias(f"{m}__lastnn"),
                 F.avg(m).alias(f"{m}__mean"), F.max(m).alias(f"{m}__max")]
    per_battery = s.groupBy("battery_id").agg(*aggs)
    # One aggregate per battery, then unpivot the small result.
    rows = F.array(*[F.struct(F.lit(m).alias("metric"),
                              F.col(f"{m}__last").cast("double").alias("last_value"),
                              F.col(f"{m}__lastnn").cast("double").alias("last_non_null"),
                              F.col(f"{m}__mean").cast("double").alias("mean_value"),
                              F.col(f"{m}__max").cast("double").alias("max_value"))
                     for m in SUMMARY_METRICS])
    return per_battery.select("battery_id", F.inline(rows))


def series_summary(spark: SparkSession, data_dir: str, start=OBSERVED_START,
                   end=OBSERVED_END) -> DataFrame:
    """Per battery and metric over a range: last value, last non-null value,
    mean and maximum."""
    return series_summary_frame(tables.readings(spark, data_dir), tables.scores(spark, data_dir),
                                start, end)


# ------------------------------------------------------------ fleet insights

def degradation_leaderboard_frame(readings: DataFrame, top: int = 20) -> DataFrame:
    valid = readings.where(F.col("soc").between(0, 100) & F.col("soh").between(0, 100)
                           & F.col("temperature").between(-40, 100))
    per = (valid.groupBy("battery_id")
           .agg(F.count(F.lit(1)).alias("readings"),
                F.count_distinct("charge_cycles").alias("_levels"),
                F.regr_slope(F.col("soh"), F.col("charge_cycles").cast("double")).alias("_slope"))
           .where(F.col("_levels") >= 2))
    best = per.orderBy(F.col("_slope").asc(), F.col("battery_id").asc()).limit(top)
    # ``best`` holds at most ``top`` rows, so the final ranking is bounded.
    w = Window.orderBy(F.col("_slope").asc(), F.col("battery_id").asc())
    return best.select(F.row_number().over(w).alias("rank"), "battery_id",
                       F.col("readings").cast("bigint").alias("readings"),
                       (F.col("_slope") * 100).alias("soh_per_100_cycles"))


def degradation_leaderboard(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The batteries whose SoH falls fastest per hundred charge cycles
    (least-squares slope over valid readings)."""
    return degradation_leaderboard_frame(tables.readings(spark, data_dir), top)


# SoH (%) at which a pack is considered worn out.
END_OF_LIFE_SOH = 80.0


# Days from the observed month that a date can still hold (to the year 9999).
LAST_DATE_DAYS = 2_900_000


def capacity_forecast_frame(readings: DataFrame, start=OBSERVED_START, as_of=OBSERVED_END,
                            end_of_life: float = END_OF_LIFE_SOH) -> DataFrame:
    """Per battery, from valid readings timed in [start, as_of): the
    least-squares SoH change per charge cycle, the cycles accumulated per day
    (least-squares slope of the cycle counter over time), the newest SoH, and
    when SoH reaches ``end_of_life`` at those rates.

    Every statistic is an algebraic aggregate (regression sums and a max_by),
    so a battery with a huge share of the readings is reduced map-side.
    """
    valid = readings.where(F.col("soc").between(0, 100) & F.col("soh").between(0, 100)
                           & F.col("temperature").between(-40, 100)
                           & (F.col("time") >= _ts(start)) & (F.col("time") < _ts(as_of)))
    days = (F.unix_micros("time") - F.unix_micros(_ts(start))) / 86_400e6
    per = (valid.groupBy("battery_id")
           .agg(F.count(F.lit(1)).cast("bigint").alias("readings"),
                F.max_by("soh", F.struct("time", "seq")).alias("current_soh"),
                F.regr_slope(F.col("soh"), F.col("charge_cycles").cast("double")).alias("soh_per_cycle"),
                F.regr_slope(F.col("charge_cycles").cast("double"), days).alias("cycles_per_day")))
    left = F.col("current_soh") - F.lit(end_of_life)
    cycles_left = (F.when(left <= 0, F.lit(0.0))
                   .when(F.col("soh_per_cycle") < 0, left / -F.col("soh_per_cycle")))
    days_left = F.when(cycles_left == 0, F.lit(0.0)).when(F.col("cycles_per_day") > 0,
                                                         cycles_left / F.col("cycles_per_day"))
    out = (per.withColumn("cycles_to_end_of_life", cycles_left)
           .withColumn("days_to_end_of_life", days_left))
    end_date = F.to_date(F.timestamp_add("second", F.floor(F.col("days_to_end_of_life") * 86400).cast("bigint"),
                                         _ts(as_of)))
    return out.select("battery_id", "readings", "current_soh", "soh_per_cycle", "cycles_per_day",
                      "cycles_to_end_of_life", "days_to_end_of_life",
                      F.when(F.col("days_to_end_of_life") < LAST_DATE_DAYS, end_date).alias("end_of_life_date"))


def fleet_capacity_forecast(spark: SparkSession, data_dir: str, start=OBSERVED_START,
                            as_of=OBSERVED_END) -> DataFrame:
    """When each battery is projected to reach 80% SoH, from its SoH loss per
    charge cycle and its recent cycling rate."""
    return capacity_forecast_frame(tables.readings(spark, data_dir), start, as_of)


def ingest_lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per UTC day of storage: readings, approximate p50/p95/p99 and exact
    maximum of the delay from reading time to storage, in seconds."""
    r = tables.readings(spark, data_dir)
    delay = (F.unix_micros("created_at") - F.unix_micros("time")) / 1e6
    qs = F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99))
    agg = (r.withColumn("_d", delay).groupBy(F.to_date("created_at").alias("day"))
           .agg(F.count(F.lit(1)).alias("readings"), F.percentile_approx("_d", qs, accuracy).alias("_q"),
                F.max("_d").alias("max_delay")))
    return agg.select("day", F.col("readings").cast("bigint").alias("readings"),
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"),
                      "max_delay")


def hourly_active_batteries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and distinct batteries reporting per hour.

    Computed exactly in two aggregation steps, (hour, battery) then hour, both
    with map-side partial aggregation. At hourly granularity the pair set is
    small next to the readings, and unlike a small-register sketch it keeps
    every bucket within the allowed 5% (sketch collisions on buckets of a
    handful of batteries exceed it).
    """
    r = tables.readings(spark, data_dir)
    pairs = (r.groupBy(F.date_trunc("hour", "time").alias("bucket"), "battery_id")
             .agg(F.count(F.lit(1)).alias("_n")))
    return (pairs.groupBy("bucket")
            .agg(F.sum("_n").cast("bigint").alias("readings"),
                 F.count(F.lit(1)).cast("bigint").alias("active_batteries")))


STATUS_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION get_battery_health(
    soc DOUBLE, soh DOUBLE, temperature DOUBLE, failure_prob DOUBLE)
RETURNS STRING
RETURN CASE
  WHEN soc < 15 OR soh < 75 OR temperature > 60 OR coalesce(failure_prob, 0) > 0.7 THEN 'CRITICAL'
  WHEN soc < 30 OR soh < 85 OR temperature > 45 OR coalesce(failure_prob, 0) > 0.3 THEN 'WARNING'
  ELSE 'NORMAL' END
"""


def register_sql_surface(spark: SparkSession, data_dir: str) -> None:
    """Register ``ev_telemetry`` (readings with joined predictions and status),
    ``latest_battery_status``, ``ev_telemetry_hourly`` and the status function
    ``get_battery_health`` for ad hoc SQL."""
    r, s = tables.readings(spark, data_dir), tables.scores(spark, data_dir)
    writeback_frame(r, s).createOrReplaceTempView("ev_telemetry")
    latest_status_frame(r, s).createOrReplaceTempView("latest_battery_status")
    hourly_rollup_frame(r, s).createOrReplaceTempView("ev_telemetry_hourly")
    spark.sql(STATUS_FUNCTION_SQL)


def sql_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL surface and run a typical ad hoc query on it: the
    latest status of each battery re-derived through the SQL function."""
    register_sql_surface(spark, data_dir)
    return spark.sql("""
        SELECT battery_id, time, status,
               get_battery_health(soc, soh, temperature, failure_probability) AS sql_status,
               (SELECT count(*) FROM ev_telemetry_hourly h
                 WHERE h.battery_id = l.battery_id) AS hourly_rows
        FROM latest_battery_status l""")
