"""Per-reading rule queries: heuristic estimates, grades, bands, validation,
display text and outbound message encoding.

All of these are narrow projections (no shuffle) except where a query needs
the reading's logged score, which is attached with one join on
(battery_id, time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.functions import codec
from cellwatch.functions import health as H
from cellwatch.operators.scoring import attach_scores
from cellwatch.plans.fleet import latest_readings
from cellwatch.sources import tables


def rule_rul_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based remaining life of every reading: linear, health-adjusted,
    SoH-based and the non-linear predicted/actual pair."""
    r = tables.readings(spark, data_dir)
    return r.select(
        "seq",
        H.rul_linear("charge_cycles", 1000.0).alias("rul_a"),
        H.rul_linear("charge_cycles", 850.0).alias("rul_b"),
        H.rul_health_adjusted().alias("rul_c"),
        H.rul_from_soh().alias("rul_d"),
        H.rul_nonlinear_predicted().alias("rul_nl_pred"),
        H.rul_nonlinear_actual().alias("rul_nl_actual"))


def rule_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based failure risk of every reading by three formulas."""
    r = tables.readings(spark, data_dir)
    return r.select("seq", H.risk_simple().alias("risk_a"), H.risk_weighted().alias("risk_b"),
                    H.risk_excess().alias("risk_c"))


def expected_soh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and age-expected SoH of every reading, and the gap to the curve."""
    r = tables.readings(spark, data_dir)
    curve = H.soh_expected_curve()
    return r.select("seq", H.soh_forecast().alias("soh_forecast"),
                    H.soh_expected_linear(rate=0.01).alias("soh_expected_fast"),
                    H.soh_expected_linear(rate=0.008).alias("soh_expected_slow"),
                    curve.alias("soh_expected_curve"),
                    (F.col("soh") - curve).alias("soh_gap"))


def electrical_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power from voltage and current in W and kW beside the stored power."""
    r = tables.readings(spark, data_dir)
    vi = F.col("voltage") * F.col("current")
    return r.select("seq", F.abs(vi).alias("power_w"), (F.abs(vi) / 1000).alias("power_kw"),
                    (vi / 1000).alias("signed_kw"),
                    F.col("power_consumption").alias("stored_w"),
                    (F.col("power_consumption") - F.abs(vi)).alias("deviation"))


def health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-100 health score of every reading, using its logged risk."""
    s = attach_scores(tables.readings(spark, data_dir), tables.scores(spark, data_dir),
                      ["failure_probability"])
    return s.select("seq", H.health_score(risk="failure_probability").alias("health_score"))


def condition_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good / Warning / Critical grade of every reading from SoH and guarded risk."""
    s = attach_scores(tables.readings(spark, data_dir), tables.scores(spark, data_dir),
                      ["failure_probability"])
    risk = H.guarded_risk("failure_probability", "soh", "temperature")
    return s.select("seq", H.condition_grade(F.col("soh"), risk).alias("condition"))


def threshold_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display bands of every reading's measures and logged predictions."""
    s = attach_scores(tables.readings(spark, data_dir), tables.scores(spark, data_dir),
                      ["failure_probability", "rul_prediction"])
    p = H.BAND_PRESETS
    return s.select(
        "seq",
        H.bands("soc", *p["soc"]).alias("soc_band"),
        H.bands("soh", *p["soh"]).alias("soh_band"),
        H.bands("temperature", *p["temperature"]).alias("temperature_band"),
        H.bands("failure_probability", *p["risk"]).alias("risk_band"),
        H.step_bands("rul_prediction", *H.RUL_STEPS).alias("rul_band"))


def validate_frame(readings: DataFrame) -> DataFrame:
    return readings.select("seq", codec.valid_reading().alias("valid"))


def validate_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every stored reading as valid or not by the telemetry validation rule."""
    return validate_frame(tables.readings(spark, data_dir))


def telemetry_display_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One human-readable text line per reading."""
    r = tables.readings(spark, data_dir)
    return r.select("seq", codec.display_line().alias("line"))


def telemetry_json_encode(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Every stored reading as the 10-field JSON telemetry message; written as
    keyless text records when ``output_path`` is given."""
    encoded = tables.readings(spark, data_dir).select("seq", codec.encode_payload().alias("payload"))
    if output_path:
        codec.write_payloads(encoded, output_path)
    return encoded


# Scorer's input order and the defaults for absent values (power in W).
SCORING_FEATURES = ["soc", "soh", "voltage", "current", "temperature", "charge_cycles",
                    "power_consumption"]
SCORING_DEFAULTS = [85.0, 95.0, 380.0, 100.0, 32.0, 150.0, 45000.0]


def scoring_features_frame(readings: DataFrame) -> DataFrame:
    latest = latest_readings(readings)
    elems = [F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")), F.lit(d))
             for c, d in zip(SCORING_FEATURES, SCORING_DEFAULTS)]
    return latest.select("battery_id", "time", "seq", F.array(*elems).alias("features"))


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input vector of each battery's latest reading with defaults."""
    return scoring_features_frame(tables.readings(spark, data_dir))
