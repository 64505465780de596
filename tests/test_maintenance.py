"""Maintenance of a small made-up store: what each run removes, rewrites and leaves."""

from datetime import datetime, timedelta

import pytest

from cellwatch.plans import maintenance as M
from cellwatch.sources import tables
from cellwatch.sources.dated import DatedTable

AS_OF = "2025-07-01 06:00:00"


def made_up_rows(first_seq=0, delays=(1, 60 * 24 * 5)):
    """Readings around every limit: the horizon on 1 June at 6:00, the cold days up to 24 June, a reset clock."""
    days = [datetime(2000, 1, 1, 3), datetime(2025, 5, 30, 1), datetime(2025, 6, 1, 5, 59), datetime(2025, 6, 1, 6),
            datetime(2025, 6, 10), datetime(2025, 6, 23, 23), datetime(2025, 6, 24, 1), datetime(2025, 6, 30, 20)]
    rows = [(time, f"B{pack}", minutes) for time in days for pack in range(3) for minutes in delays]
    return [(first_seq + i, time, pack, 50.0, 90.0 + i % 7, 380.0, 1.0, 25.0, i, 380.0, False,
             time + timedelta(minutes=minutes)) for i, (time, pack, minutes) in enumerate(rows)]


@pytest.fixture()
def store(spark, scratch_dir):
    store = DatedTable(spark, f"{scratch_dir}/readings", tables.READINGS_SCHEMA, "time")
    store.append(spark.createDataFrame(made_up_rows(), tables.READINGS_SCHEMA), M.READINGS_ORDER)
    return store


def content(frame):
    return sorted(map(str, frame.collect()))


def test_run_removes_old_rows_once(spark, store, scratch_dir):
    rollup = M.rollup_store(spark, f"{scratch_dir}/rollup")
    old_version = store.latest()
    reader = store.read(old_version)
    expected = content(reader.where("time >= '2025-06-01 06:00:00'"))
    hours = content(M.rollup_frame(reader, AS_OF))
    report = {str(row.day): tuple(row)[1:] for row in M.maintain(store, rollup, AS_OF).collect()}
    assert report == {"2000-01-01": ("expired", 6, 6, 0), "2025-05-30": ("expired", 6, 6, 0),
                      "2025-06-01": ("compacted", 12, 6, 6), "2025-06-10": ("compacted", 6, 0, 6),
                      "2025-06-23": ("compacted", 6, 0, 6), "2025-06-24": ("kept", 6, 0, 6),
                      "2025-06-30": ("kept", 6, 0, 6)}
    assert content(store.read()) == expected
    assert reader.count() == 48  # a reader that began before the run still sees the old version whole
    assert content(rollup.read()) == hours and any("2025, 5, 30" in hour for hour in hours)

    before = store.latest()
    assert sum(row.rows_removed for row in M.maintain(store, rollup, AS_OF).collect()) == 0
    assert store.latest() == before  # nothing was rewritten
    assert content(rollup.read()) == hours


def folders(table):
    """Each day's folders; the order within a day has no meaning."""
    parts = table.latest().parts
    return {day: {part.folder for part in parts if part.day == day} for day in {part.day for part in parts}}


def test_late_rows_rewrite_only_their_days(spark, store, scratch_dir):
    rollup = M.rollup_store(spark, f"{scratch_dir}/rollup")
    M.maintain(store, rollup, AS_OF)
    first = folders(store)
    old_hours = folders(rollup)
    late = [row for row in made_up_rows(1000) if row[1].day == 30 and row[1].month == 6 or row[1].day == 10]
    store.append(spark.createDataFrame(late, tables.READINGS_SCHEMA), M.READINGS_ORDER)
    everything = content(store.read())
    M.maintain(store, rollup, AS_OF)
    second = folders(store)
    assert content(store.read()) == everything
    assert {day for day in second if second[day] == first.get(day)} == {"2025-06-01", "2025-06-23", "2025-06-24"}
    hours = folders(rollup)
    assert {day for day in hours if hours[day] != old_hours.get(day)} == {"2025-06-30"}
    assert {"2025-05-30", "2000-01-01"} <= set(hours)


def test_second_writer_of_a_version_fails(spark, store):
    base = store.latest()
    store.publish(base, base.parts[1:])
    with pytest.raises(Exception, match="(?i)exist"):
        store.publish(base, base.parts)
    assert len(store.latest().parts) == len(base.parts) - 1


def test_empty_store(spark, scratch_dir):
    store = DatedTable(spark, f"{scratch_dir}/none", tables.READINGS_SCHEMA, "time")
    store.append(spark.createDataFrame([], tables.READINGS_SCHEMA), M.READINGS_ORDER)
    assert M.maintain(store, M.rollup_store(spark, f"{scratch_dir}/rollup"), AS_OF).count() == 0
