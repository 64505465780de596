import pytest

from cellwatch.plans import fleet
from oracle import assert_same, oracle_frame

QUERIES = {
    "latest_status": fleet.latest_status,
    "battery_alerts": fleet.battery_alerts,
    "derive_status": fleet.derive_status,
    "prediction_writeback": fleet.prediction_writeback,
    "latest_predictions": fleet.latest_predictions,
    "status_snapshot": fleet.status_snapshot,
    "newest_reading": fleet.newest_reading,
    "battery_stats": fleet.battery_stats,
    "hourly_rollup": fleet.hourly_rollup,
    "battery_list": fleet.battery_list,
    "status_distribution": fleet.status_distribution,
    "daily_fleet_health": fleet.daily_fleet_health,
    "battery_history": fleet.battery_history,
    "fleet_time_series": fleet.fleet_time_series,
    "series_summary": fleet.series_summary,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_sql(spark, sf_small, name):
    assert_same(QUERIES[name](spark, sf_small), oracle_frame(sf_small, name))


@pytest.mark.parametrize("name", ["latest_status", "battery_alerts", "series_summary", "battery_stats"])
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(QUERIES[name](spark, odd_dir), oracle_frame(odd_dir, name))
