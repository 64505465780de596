"""Store data-quality reports and the capacity forecast, against their SQL
statements and on small hand-built readings."""

import datetime as dt

import pytest

from cellwatch.plans import fleet, quality
from cellwatch.sources import tables
from oracle import assert_same, oracle_frame

QUERIES = {
    "sensor_fault_report": quality.sensor_fault_report,
    "duplicate_insert_report": quality.duplicate_insert_report,
    "fleet_capacity_forecast": fleet.fleet_capacity_forecast,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_sql(spark, sf_small, name):
    assert_same(QUERIES[name](spark, sf_small), oracle_frame(sf_small, name), rel=1e-7, abs_tol=1e-9)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(QUERIES[name](spark, odd_dir), oracle_frame(odd_dir, name), rel=1e-7, abs_tol=1e-9)


def _readings(spark, rows):
    schema = tables.SCHEMAS["readings"]
    names = [f.name for f in schema.fields]
    full = [{**dict.fromkeys(names), **r} for r in rows]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in full], schema)


def _row(seq, battery, t, created, soh=95.0, cycles=10, temperature=25.0, voltage=380.0, power=1000.0, soc=50.0):
    return dict(seq=seq, time=t, battery_id=battery, soc=soc, soh=soh, voltage=voltage, current=-2.0,
                temperature=temperature, charge_cycles=cycles, power_consumption=power, is_charging=False,
                created_at=created)


T0 = dt.datetime(2025, 6, 10, 12, 0, 0)


def test_duplicate_inserts_by_hand(spark):
    s = dt.timedelta(seconds=1)
    rows = [
        _row(1, "A", T0, T0 + s),
        _row(7, "A", T0, T0 + 61 * s),              # copy of seq 1, accepted 60 s later
        _row(9, "A", T0, T0 + 121 * s),             # second copy, 120 s later
        _row(2, "A", T0, T0 + 2 * s, soh=94.0),     # same time, other measures: not a copy
        _row(3, "B", T0, T0 + s),
        _row(4, "B", T0 + s, T0 + 5 * s),
    ]
    got = {r.battery_id: r for r in quality.duplicate_insert_frame(_readings(spark, rows)).collect()}
    assert (got["A"].readings, got["A"].copies) == (4, 2)
    assert got["A"].copy_share == pytest.approx(0.5)
    assert got["A"].mean_copy_delay_s == pytest.approx(90.0)
    assert got["A"].max_copy_delay_s == pytest.approx(120.0)
    assert (got["B"].readings, got["B"].copies) == (2, 0)
    assert got["B"].mean_copy_delay_s is None and got["B"].max_copy_delay_s is None


def test_sensor_faults_by_hand(spark):
    rows = [
        _row(1, "A", T0, T0, temperature=137.5),
        _row(2, "A", T0, T0, temperature=-55.0, voltage=0.0),   # two faults, one faulty reading
        _row(3, "A", T0, T0, soc=101.0),
        _row(4, "A", T0, T0),
        _row(5, "A", T0 + dt.timedelta(days=1), T0, power=0.0),
    ]
    got = {(r.battery_id, r.day): r for r in quality.sensor_fault_frame(_readings(spark, rows)).collect()}
    first = got[("A", dt.date(2025, 6, 10))]
    assert (first.readings, first.temperature_faults, first.zero_voltage, first.soc_over_100) == (4, 2, 1, 1)
    assert first.faulty_readings == 3 and first.fault_share == pytest.approx(0.75)
    second = got[("A", dt.date(2025, 6, 11))]
    assert (second.readings, second.zero_power, second.faulty_readings) == (1, 1, 1)


def test_capacity_forecast_by_hand(spark):
    # SoH falls 0.1 per cycle and the pack cycles twice a day: from 90.5% it
    # has 105 cycles, so 52.5 days, left before 80% (noon on 22 August).
    day = dt.timedelta(days=1)
    start = dt.datetime(2025, 6, 1)
    rows = [_row(i, "A", start + i * day, start + i * day, soh=92.5 - 0.2 * i, cycles=2 * i) for i in range(11)]
    rows.append(_row(99, "A", dt.datetime(2000, 1, 3), dt.datetime(2025, 6, 2), soh=50.0))  # clock reset: ignored
    rows += [_row(100 + i, "B", start + i * day, start + i * day, soh=79.0, cycles=i) for i in range(3)]
    got = {r.battery_id: r for r in fleet.capacity_forecast_frame(_readings(spark, rows)).collect()}
    a = got["A"]
    assert a.readings == 11 and a.current_soh == pytest.approx(90.5)
    assert a.soh_per_cycle == pytest.approx(-0.1) and a.cycles_per_day == pytest.approx(2.0)
    assert a.cycles_to_end_of_life == pytest.approx(105.0) and a.days_to_end_of_life == pytest.approx(52.5)
    assert a.end_of_life_date == dt.date(2025, 8, 22)
    b = got["B"]
    assert b.cycles_to_end_of_life == 0.0 and b.end_of_life_date == dt.date(2025, 7, 1)
