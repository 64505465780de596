import json
import math
import re
from datetime import datetime

import pytest

from cellwatch.plans import maintenance, rules
from oracle import assert_same, oracle_frame

QUERIES = {
    "rule_rul_estimates": rules.rule_rul_estimates,
    "rule_failure_risk": rules.rule_failure_risk,
    "expected_soh": rules.expected_soh,
    "electrical_power": rules.electrical_power,
    "health_score": rules.health_score,
    "condition_grade": rules.condition_grade,
    "threshold_bands": rules.threshold_bands,
    "validate_telemetry": rules.validate_telemetry,
    "scoring_features": rules.scoring_features,
    "telemetry_retention": maintenance.telemetry_retention,
    "cold_compaction": maintenance.cold_compaction,
    "rollup_refresh": maintenance.rollup_refresh,
    "store_maintenance": maintenance.store_maintenance,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_sql(spark, sf_small, name):
    assert_same(QUERIES[name](spark, sf_small), oracle_frame(sf_small, name))


FIELDS = ["timestamp", "battery_id", "soc", "soh", "voltage", "current", "temperature",
          "charge_cycles", "power_consumption", "is_charging"]
MEASURES = ["soc", "soh", "voltage", "current", "temperature", "power_consumption"]
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$")


def python_reason(payload):
    """Straightforward per-message classification used as the reference."""
    try:
        obj = json.loads(payload)
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"
    for f in FIELDS:
        v = obj.get(f)
        if v is None or (isinstance(v, float) and math.isnan(v)):
            return "missing"
    if any(isinstance(obj[m], bool) or not isinstance(obj[m], (int, float)) for m in MEASURES):
        return "bad_type"
    if isinstance(obj["charge_cycles"], bool) or not isinstance(obj["charge_cycles"], int):
        return "bad_type"
    if not isinstance(obj["is_charging"], bool) or not isinstance(obj["battery_id"], str):
        return "bad_type"
    ts = obj["timestamp"]
    if not isinstance(ts, str) or not ISO.match(ts):
        return "bad_timestamp"
    try:
        datetime.fromisoformat(ts)
    except ValueError:
        return "bad_timestamp"
    if len(obj["battery_id"]) > 50:
        return "bad_id"
    if not (0 <= obj["soc"] <= 100 and 0 <= obj["soh"] <= 100 and -40 <= obj["temperature"] <= 100):
        return "out_of_range"
    return None


def test_json_encode_round_trip(spark, sf_small):
    enc = rules.telemetry_json_encode(spark, sf_small)
    readings = spark.read.parquet(f"{sf_small}/readings.parquet")
    got = {r.seq: json.loads(r.payload) for r in enc.collect()}
    for r in readings.limit(200).collect():
        obj = got[r.seq]
        assert list(obj) == FIELDS
        assert obj["battery_id"] == r.battery_id
        assert obj["charge_cycles"] == r.charge_cycles and obj["is_charging"] == r.is_charging
        assert abs(obj["soc"] - r.soc) < 0.0051
        assert datetime.fromisoformat(obj["timestamp"]) == r.time.replace(tzinfo=None)


def test_display_line_format(spark):
    df = spark.createDataFrame(
        [(1, "BAT 7 ", 84.96, 95.0, -0.04, 380.25, -12.35, 150)],
        "seq long, battery_id string, soc double, soh double, temperature double, voltage double, current double, charge_cycles int")
    line = df.select(rules.codec.display_line().alias("l")).first().l
    assert line == ("Battery: BAT 7  | SoC: 85.0% | SoH: 95.0% | Temp: 0.0°C | Voltage: 380.3V | "
                    "Current: -12.4A | Cycles: 150")
