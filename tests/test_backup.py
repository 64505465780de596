import pytest
from pyspark.sql import functions as F

from cellwatch.plans import backup
from cellwatch.sources import tables

RUNS = ("2025-06-10 00:00:00", "2025-06-20 00:00:00", "2025-07-15 00:00:00")


def held(table, stored_at, run_at):
    return table.where(F.col(stored_at) < F.lit(run_at).cast("timestamp"))


@pytest.mark.parametrize("which", ["sf_tiny", "odd_dir"])
def test_each_backup_restores_what_was_stored(spark, request, scratch_dir, which):
    data_dir = request.getfixturevalue(which)
    first = backup.store_backup(spark, data_dir, RUNS[:2], scratch_dir)
    report = first.union(backup.store_backup(spark, data_dir, RUNS[2:], scratch_dir)).collect()
    for name, (_, day, stored_at, _) in backup.BACKED_UP.items():
        source, before = tables.read_table(spark, data_dir, name), {}
        for run_at in RUNS:
            expected = held(source, stored_at, run_at)
            found = backup.restored(backup.backup_of(spark, scratch_dir, name), run_at)
            assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
            days = {row[0]: row[1] for row in expected.groupBy(F.to_date(day)).count().collect()}
            assert {row.day: (row.rows, row.new_rows) for row in report
                    if row.table_name == name and str(row.run_at) == run_at} == {
                at: (rows, rows - before.get(at, 0)) for at, rows in days.items()}
            before = days


def test_a_repeated_run_writes_nothing(spark, sf_tiny, scratch_dir):
    for _ in range(2):
        backup.store_backup(spark, sf_tiny, RUNS[:1], scratch_dir)
    kept = backup.backup_of(spark, scratch_dir, "readings")
    assert kept.latest().number == 1
    with pytest.raises(ValueError):
        backup.back_up(kept, tables.readings(spark, sf_tiny), "readings", "2025-06-01 00:00:00")
