"""Degradation features of the training export.

A battery's lines form a series ordered by ``sample_id``. Order-dependent
features run through the blocked scans of :mod:`cellwatch.operators.series`,
so a battery with an outsized history is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.functions.health import clip
from cellwatch.operators import series as S
from cellwatch.session import materialize
from cellwatch.sources import tables

KEY, ORDER = "battery_id", "sample_id"
RAW_COLUMNS = ["SoC", "SoH", "Battery_Voltage", "Battery_Current", "Battery_Temperature",
               "Charge_Cycles", "Power_Consumption", "Component_Health_Score",
               "Ambient_Temperature", "RUL", "Failure_Probability"]
# Model features of the degradation recipe ("set B"), in model order.
MODEL_FEATURES = ["SoH", "Battery_Temperature", "Charge_Cycles", "Battery_Voltage",
                  "Battery_Current", "Power_Consumption", "Component_Health_Score"]
# Base features of the simple recipes ("set A"), in model order.
BASE_FEATURES = ["SoC", "SoH", "Battery_Voltage", "Battery_Current", "Battery_Temperature",
                 "Charge_Cycles", "Power_Consumption"]
EMA_SPANS = (10, 30)


def clean(raw: DataFrame) -> DataFrame:
    """NaN gaps become NULL in every double column."""
    return raw.select(*[tables.nan_to_null(c).alias(c) if t == "double" else F.col(c)
                        for c, t in raw.dtypes])


def with_blocks(df: DataFrame, target_rows: int | None = None) -> DataFrame:
    return S.ordinal_blocks(df, ORDER, target_rows)


def normalized(df: DataFrame) -> DataFrame:
    """soh_n and chs_n: divided by 100 only when the column's file-wide maximum
    exceeds 1 (the unit is detected from the data)."""
    # The two maxima are fetched once and inlined as constants: as scalar
    # subqueries they were copied into every expression using soh_n or chs_n.
    m_soh, m_chs = df.agg(F.max("SoH"), F.max("Component_Health_Score")).first()
    soh = F.col("SoH") / 100 if m_soh is not None and m_soh > 1 else F.col("SoH")
    chs = (F.col("Component_Health_Score") / 100 if m_chs is not None and m_chs > 1
           else F.col("Component_Health_Score"))
    return df.withColumns({"soh_n": soh, "chs_n": chs})


def gap_filled(df: DataFrame, cols=None) -> DataFrame:
    """Forward fill then leading back fill of ``cols`` within each battery."""
    if "_blk" not in df.columns:
        df = with_blocks(df)
    return S.gap_fill_columns(df, KEY, [ORDER], list(cols or RAW_COLUMNS))


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(tables.training_samples(spark, data_dir))


# ---------------------------------------------------------------- per line

def gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each battery's training series with gaps forward filled, leading gaps
    back filled; NaN never appears."""
    out = gap_filled(load(spark, data_dir))
    return out.select(ORDER, KEY, *RAW_COLUMNS)


def scale_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """SoH and component health on a 0-1 scale (unit detected from the maximum)."""
    return normalized(load(spark, data_dir)).select(ORDER, "soh_n", "chs_n")


def _div(a, b):
    return F.try_divide(a, b)


def row_features_frame(df: DataFrame) -> DataFrame:
    c = F.col("Charge_Cycles")
    overall = F.col("soh_n") * F.col("chs_n")
    return df.select(
        ORDER,
        (F.col("Battery_Temperature") - F.col("Ambient_Temperature")).alias("temp_delta"),
        (c * c).alias("cycles_squared"),
        _div(F.col("Power_Consumption"), c).alias("power_per_cycle"),
        _div(F.abs(F.col("Battery_Current")), F.col("Battery_Voltage")).alias("discharge_depth"),
        overall.alias("overall_health"),
        _div(overall, c).alias("health_per_cycle"))


def row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-line features: heat over ambient, cycle square, power per cycle,
    discharge depth, overall health and health per cycle."""
    return row_features_frame(normalized(load(spark, data_dir)))


def degradation_rate_frame(df: DataFrame) -> DataFrame:
    df = normalized(df)
    if "_blk" not in df.columns:
        df = with_blocks(df)
    scanned = S.series_scan(df, KEY, [ORDER], previous={
        "_p_soh": F.col("soh_n"), "_p_chs": F.col("chs_n"), "_p_c": F.col("Charge_Cycles")})
    dc = F.col("Charge_Cycles") - F.col("_p_c")
    soh_change = F.col("soh_n") - F.col("_p_soh")
    chs_change = F.col("chs_n") - F.col("_p_chs")
    return scanned.select(ORDER, soh_change.alias("soh_change"), _div(soh_change, dc).alias("soh_rate"),
                          chs_change.alias("chs_change"), _div(chs_change, dc).alias("chs_rate"))


def degradation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of normalised SoH and component health from the previous line,
    and that change per charge cycle."""
    return degradation_rate_frame(load(spark, data_dir))


def overheating_frame(df: DataFrame, threshold: float = 45.0, window: int = 50) -> DataFrame:
    """Hot lines among each line and the ``window - 1`` before it: a running
    count difference, with the earlier running count fetched by an equi-join
    on (battery, line number) rather than a per-battery frame."""
    if "_blk" not in df.columns:
        df = with_blocks(df)
    hot = F.coalesce((F.col("Battery_Temperature") > threshold).cast("long"), F.lit(0))
    scanned = S.series_scan(df, KEY, [ORDER], sums={"_rn": F.lit(1).cast("long"), "_hot": hot})
    base = scanned.select(KEY, ORDER, "_rn", "_hot")
    earlier = base.select(F.col(KEY).alias("_k2"), (F.col("_rn") + window).alias("_rn2"),
                          F.col("_hot").alias("_hot_before"))
    j = base.join(earlier, (base[KEY] == earlier["_k2"]) & (base["_rn"] == earlier["_rn2"]), "left")
    count = F.when(F.col("_rn") < window, F.lit(None).cast("long")).otherwise(
        F.col("_hot") - F.coalesce(F.col("_hot_before"), F.lit(0)))
    return j.select(ORDER, count.alias("overheating_time"))


def overheating_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines above 45 °C among each line and the 49 before it (NULL until 50 lines)."""
    return overheating_frame(load(spark, data_dir))


def _filled_inputs(df: DataFrame) -> DataFrame:
    """Normalised, gap-filled inputs shared by the series features."""
    df = with_blocks(normalized(df))
    wanted = ["soh_n", "chs_n", "Power_Consumption", "Battery_Temperature",
              "Battery_Voltage", "Battery_Current", "Charge_Cycles"]
    # Every later series scan reads its input twice (rows and block carries);
    # checkpointing the filled table keeps them from recomputing the fill.
    return materialize(gap_filled(df, [c for c in wanted if c in df.columns]))


def health_ema_frame(df: DataFrame) -> DataFrame:
    filled = _filled_inputs(df).withColumn("overall", F.col("soh_n") * F.col("chs_n"))
    specs = {}
    for src, name in [("soh_n", "soh"), ("overall", "overall"), ("Power_Consumption", "power")]:
        for span in EMA_SPANS:
            specs[f"{name}_ema{span}"] = (src, 2.0 / (span + 1))
    out = S.ema_columns(filled, KEY, ORDER, specs)
    trends = [F.coalesce((F.col(f"{n}_ema10") > F.col(f"{n}_ema30")).cast("int"), F.lit(0)).alias(f"{n}_trend")
              for n in ["soh", "overall", "power"]]
    return out.select(ORDER, *specs.keys(), *trends)


def health_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fast (span 10) and slow (span 30) exponential means of normalised SoH,
    overall health and power, with fast-above-slow trend flags."""
    return health_ema_frame(load(spark, data_dir))


STRESS_INPUTS = ["Battery_Temperature", "Battery_Voltage", "Battery_Current"]


def stress_frame(filled: DataFrame) -> DataFrame:
    """stress_score and cumulative_stress on gap-filled inputs (needs ``_blk``)."""
    j = S.with_statistics(
        filled, KEY, *[F.avg(c).alias(f"_m_{c}") for c in STRESS_INPUTS],
        *[F.stddev_samp(c).alias(f"_s_{c}") for c in STRESS_INPUTS],
        F.avg("Battery_Temperature").alias("_mean_t"),
        F.max("Charge_Cycles").alias("_cmax"))
    zs = [F.abs(_div(F.col(c) - F.col(f"_m_{c}"), F.col(f"_s_{c}"))) for c in STRESS_INPUTS]
    stress = (zs[0] + zs[1] + zs[2]) / 3
    j = j.withColumn("stress_score", stress)
    j = S.series_scan(j, KEY, [ORDER], sums={"_cum": F.col("stress_score")})
    return j.withColumn("cumulative_stress",
                        F.when(F.col("stress_score").isNull(), F.lit(None)).otherwise(F.col("_cum"))).drop("_cum")


def stress_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute z-score of temperature, voltage and current against the
    battery's own history, and its running total."""
    return stress_frame(_filled_inputs(load(spark, data_dir))).select(ORDER, "stress_score", "cumulative_stress")


def heuristic_frame(filled_stress: DataFrame) -> DataFrame:
    """Heuristic remaining-life features on the output of :func:`stress_frame`."""
    df = filled_stress.withColumn("overall", F.col("soh_n") * F.col("chs_n"))
    df = S.with_statistics(df, KEY, F.min_by("overall", F.col(ORDER)).alias("_first_overall"),
                           F.max("cumulative_stress").alias("_max_cum"))
    c, t = F.col("Charge_Cycles"), F.col("Battery_Temperature")
    left = F.col("_cmax") - c
    return df.select(
        "*",
        _div(c * t, F.col("_mean_t")).alias("cycle_temperature_impact"),
        (_div(F.col("overall"), F.col("_first_overall")) * left).alias("health_based_rul"),
        ((1 - _div(F.col("cumulative_stress"), F.col("_max_cum"))) * left).alias("stress_based_rul"),
        ((45 - t) / 45 * left).alias("temp_based_rul"))


def heuristic_rul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remaining-life heuristics from health, accumulated stress and
    temperature, plus the cycle-temperature impact feature."""
    out = heuristic_frame(stress_frame(_filled_inputs(load(spark, data_dir))))
    return out.select(ORDER, "cycle_temperature_impact", "health_based_rul",
                      "stress_based_rul", "temp_based_rul")


DERIVED_FEATURES = ["soh_n", "chs_n", "soh_rate", "chs_rate", "overall_health", "health_per_cycle",
                    "cycle_temperature_impact", "power_per_cycle", "stress_score",
                    "cumulative_stress", "health_based_rul", "stress_based_rul", "temp_based_rul"]


def feature_table_frame(raw: DataFrame, keep=("RUL", "Failure_Probability")) -> DataFrame:
    """Thirteen derived series features plus the seven model features,
    gap-filled per battery; ``keep`` columns ride along unfilled.

    Each series scan reads its input twice (rows and block carries), so the
    nested scans would multiply the reads of the training file; the table is
    checkpointed to the shared folder after normalising, after filling and
    before the last fill, so each stage reads the one before it once.
    """
    df = materialize(with_blocks(normalized(clean(raw))))
    rates = degradation_rate_frame(df).select(ORDER, "soh_rate", "chs_rate")
    filled = materialize(gap_filled(df, ["soh_n", "chs_n", "SoC", *MODEL_FEATURES, "Ambient_Temperature"]))
    heur = heuristic_frame(stress_frame(filled))
    feats = (heur.join(rates, ORDER, "left")
             .withColumn("overall_health", F.col("soh_n") * F.col("chs_n"))
             .withColumn("health_per_cycle", _div(F.col("overall_health"), F.col("Charge_Cycles")))
             .withColumn("power_per_cycle", _div(F.col("Power_Consumption"), F.col("Charge_Cycles"))))
    feats = materialize(feats.select(ORDER, KEY, "_blk", *DERIVED_FEATURES,
                                     *[c for c in MODEL_FEATURES], *[F.col(k) for k in keep]))
    # Derived features can still hold NULLs (first-line rates, zero divisors):
    # the table is filled once more along each battery's series.
    out = S.gap_fill_columns(feats, KEY, [ORDER], DERIVED_FEATURES)
    return out.drop("_blk")


def degradation_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full degradation feature table for training."""
    return feature_table_frame(tables.training_samples(spark, data_dir))


def derived_labels(cycles: F.Column, temperature: F.Column, health: F.Column) -> tuple[F.Column, F.Column, F.Column]:
    """Remaining life, failure risk and failure class from charge cycles, °C and
    state of health in [0, 1]; NULL where one of these is."""
    heat = F.greatest(F.lit(0.0), (temperature - 45) / 15)
    rul = (1000 - cycles) * health * (1 - 0.2 * heat)
    risk = 0.4 * (1 - health) + 0.3 * F.greatest(F.lit(0.0), (temperature - 35) / 45) + 0.3 * cycles / 1000
    known = cycles.isNotNull() & temperature.isNotNull() & health.isNotNull()
    risk = F.when(known, clip(risk, 0.0, 1.0))
    return F.when(known, clip(rul, 0.0, 1000.0)), risk, (risk > 0.5).cast("int")


def training_labels_frame(df: DataFrame) -> DataFrame:
    rul, risk, failure = derived_labels(F.col("Charge_Cycles"), F.col("Battery_Temperature"), F.col("soh_n"))
    return normalized(df).select(ORDER, rul.alias("rul_label"), risk.alias("failure_risk"), failure.alias("failure_class"))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remaining-life and failure-risk labels and the failure class derived
    from health, cycles and temperature."""
    return training_labels_frame(load(spark, data_dir))
