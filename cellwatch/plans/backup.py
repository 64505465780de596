"""Backups of the readings and the prediction log that hold only what is new.

A backup is a version of a table kept by day (see ``sources/dated.py``): it
lists the files of the backup before it and adds those with the rows stored
since. Files never change, so every backup can be restored as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.session import scratch_path
from cellwatch.sources import tables
from cellwatch.sources.dated import DatedTable, Version

WEEKLY_RUNS = ("2025-06-24 00:00:00", "2025-07-01 00:00:00", "2025-07-08 00:00:00", "2025-07-15 00:00:00")
# Per table: its schema, the time that gives its day, when a row was stored, and the order of its files.
BACKED_UP = {
    "readings": (tables.READINGS_SCHEMA, "time", "created_at", ("battery_id", "time", "seq")),
    "scores": (tables.SCORES_SCHEMA, "reading_time", "scored_at", ("battery_id", "reading_time", "score_id")),
}


def backup_of(spark: SparkSession, root: str, name: str) -> DatedTable:
    """The backups of table ``name`` under ``root``."""
    schema, time_column, _, _ = BACKED_UP[name]
    return DatedTable(spark, f"{root}/{name}", schema, time_column)


def back_up(backup: DatedTable, source: DataFrame, name: str, run_at: str) -> Version:
    """Add the rows stored since the last run and before ``run_at``. A run that
    was made already is not repeated; runs must follow one another in time."""
    _, _, stored_at, order = BACKED_UP[name]
    last = backup.latest()
    before = last.notes.get("run_at")
    if before == run_at:
        return last
    if before and before > run_at:
        raise ValueError(f"the backup of {before} is later than {run_at}")
    new = source.where(F.col(stored_at) < F.lit(run_at).cast("timestamp"))
    if before:
        new = new.where(F.col(stored_at) >= F.lit(before).cast("timestamp"))
    return backup.append(new, order, run_at=run_at)


def restored(backup: DatedTable, run_at: str) -> DataFrame:
    """The table as the backup of ``run_at`` holds it."""
    for number in range(backup.latest().number, 0, -1):
        version = backup.version(number)
        if version.notes["run_at"] == run_at:
            return backup.read(version)
    raise ValueError(f"there is no backup of {run_at}")


def fingerprint(table: DataFrame) -> tuple:
    """Number of rows and sum of their hashes: equal for equal rows in any order."""
    gaps = [F.col(name).isNull() for name in table.columns]
    return tuple(table.select(F.xxhash64(*table.columns, *gaps).cast("decimal(38,0)").alias("hash"))
                 .agg(F.count("*"), F.sum("hash")).first())


def store_backup(spark: SparkSession, data_dir: str, runs: Sequence[str] = WEEKLY_RUNS,
                 backup_path: str | None = None) -> DataFrame:
    """Back up readings and scores at each of ``runs``, and check that the last
    backup restores what the store held then.

    One row per run, table and day: the rows that the backup covers and those
    among them that it added. ``backup_path`` keeps the backups, by default a
    new folder; later calls continue them. Rows without a storing time belong
    to no backup.
    """
    root = backup_path or scratch_path(spark, "backup")
    report = []
    for name, (_, _, stored_at, _) in BACKED_UP.items():
        source, backup = tables.read_table(spark, data_dir, name), backup_of(spark, root, name)
        for run_at in runs:
            version = back_up(backup, source, name, run_at)
            covered, known = version.rows(), backup.version(version.number - 1).rows()
            report += [(run_at, name, day, rows, rows - known.get(day, 0)) for day, rows in covered.items()]
        if runs and fingerprint(restored(backup, runs[-1])) != fingerprint(
                source.where(F.col(stored_at) < F.lit(runs[-1]).cast("timestamp"))):
            raise RuntimeError(f"the backup of {name} at {runs[-1]} differs from the store")
    return spark.createDataFrame(report, "run_at string, table_name string, day string, rows long, new_rows long").select(
        F.col("run_at").cast("timestamp"), "table_name", F.col("day").cast("date"), "rows", "new_rows")
