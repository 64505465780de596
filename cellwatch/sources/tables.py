"""Explicit schemas and readers for the fleet tables.

Every table is read with a declared schema (never inferred), so a scan only
materialises the columns a plan selects and filters reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("battery_id", T.StringType()),
    T.StructField("soc", T.DoubleType()),
    T.StructField("soh", T.DoubleType()),
    T.StructField("voltage", T.DoubleType()),
    T.StructField("current", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("charge_cycles", T.IntegerType()),
    T.StructField("power_consumption", T.DoubleType()),
    T.StructField("is_charging", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
])

SCORES_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("battery_id", T.StringType()),
    T.StructField("reading_time", T.TimestampType()),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("rul_prediction", T.DoubleType()),
    T.StructField("failure_probability", T.DoubleType()),
    T.StructField("soh_prediction", T.DoubleType()),
    T.StructField("temperature_prediction", T.DoubleType()),
])

MESSAGES_SCHEMA = T.StructType([
    T.StructField("position", T.LongType()),
    T.StructField("shard", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

TRAINING_SCHEMA = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("battery_id", T.StringType()),
    T.StructField("SoC", T.DoubleType()),
    T.StructField("SoH", T.DoubleType()),
    T.StructField("Battery_Voltage", T.DoubleType()),
    T.StructField("Battery_Current", T.DoubleType()),
    T.StructField("Battery_Temperature", T.DoubleType()),
    T.StructField("Charge_Cycles", T.DoubleType()),
    T.StructField("Power_Consumption", T.DoubleType()),
    T.StructField("Component_Health_Score", T.DoubleType()),
    T.StructField("Ambient_Temperature", T.DoubleType()),
    T.StructField("RUL", T.DoubleType()),
    T.StructField("Failure_Probability", T.LongType()),
])

TRAINING_TIMES_SCHEMA = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("recorded_at", T.TimestampType()),
])

DRIVE_SCHEMA = T.StructType([
    T.StructField("signal_id", T.LongType()),
    T.StructField("battery_id", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("driving_speed", T.DoubleType()),
    T.StructField("motor_rpm", T.DoubleType()),
    T.StructField("motor_temperature", T.DoubleType()),
])

SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "scores": SCORES_SCHEMA,
    "telemetry_messages": MESSAGES_SCHEMA,
    "training_samples": TRAINING_SCHEMA,
    "training_times": TRAINING_TIMES_SCHEMA,
    "drive_signals": DRIVE_SCHEMA,
}

READING_COLUMNS = [f.name for f in READINGS_SCHEMA.fields]
# Column order of the store as queries present it.
STORED_COLUMNS = ["seq", "battery_id", "time", "soc", "soh", "voltage", "current", "temperature",
                  "charge_cycles", "power_consumption", "is_charging", "created_at"]
MEASURES = ["soc", "soh", "voltage", "current", "temperature"]


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (a folder or a .parquet file)."""
    path = os.path.join(data_dir, f"{name}.parquet")
    return path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scores")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "telemetry_messages")


def training_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_samples")


def drive_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drive_signals")


def nan_to_null(col):
    """NULL for NaN, the value otherwise (training files use both for gaps)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))
