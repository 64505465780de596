"""Upkeep of the readings store: retention, compaction and the hourly rollup.

Each step publishes one new version of a table (see ``sources/dated.py``) and
touches only the days it has to: expired days leave the list without being
read, and only days that are cold and not yet clustered are rewritten.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.plans.fleet import OBSERVED_END
from cellwatch.session import scratch_path
from cellwatch.sources import tables
from cellwatch.sources.dated import DatedTable, end_of

READINGS_ORDER = ("battery_id", "time", "seq")
ROLLUP_ORDER = ("battery_id", "bucket")
ROLLUP_SCHEMA = ("bucket timestamp, battery_id string, readings bigint, avg_soc double, avg_soh double, "
                 "avg_temperature double, avg_voltage double, avg_current double, max_cycles int")
KEEP_DAYS, HOT_DAYS, HORIZON_DAYS, LAG_HOURS = 30, 7, 3, 1


def readings_store(spark: SparkSession, data_dir: str, path: str | None = None) -> DatedTable:
    """The readings store at ``path``. A new one, by default in the shared
    checkpoint folder, is filled with the readings of ``data_dir``."""
    store = DatedTable(spark, path or scratch_path(spark, "readings"), tables.READINGS_SCHEMA, "time")
    if not store.latest().number:
        store.append(tables.readings(spark, data_dir), READINGS_ORDER)
    return store


def rollup_store(spark: SparkSession, path: str | None = None) -> DatedTable:
    """The hourly rollup kept at ``path``, by default a new one."""
    return DatedTable(spark, path or scratch_path(spark, "rollup"), spark.createDataFrame([], ROLLUP_SCHEMA).schema,
                      "bucket")


def days_before(as_of: str | datetime, days: int) -> str:
    """The time ``days`` before ``as_of``, in the same form as days, so that both compare as text."""
    moment = datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return (moment - timedelta(days=days)).isoformat(sep=" ")


def expire(store: DatedTable, as_of=OBSERVED_END, keep_days: int = KEEP_DAYS) -> None:
    """Remove readings with a time before ``as_of - keep_days``: whole days leave
    the table, and the day that the horizon cuts is trimmed."""
    version, horizon = store.latest(), days_before(as_of, keep_days)
    gone = {part.day for part in version.parts if part.day and end_of(part.day) <= horizon}
    cut = {part.day for part in version.parts if part.day and part.day < horizon < end_of(part.day)}
    late = F.col("time") < F.lit(horizon).cast("timestamp")
    trimmed = []
    if cut and not (rows := store.read(version, cut)).where(late).isEmpty():
        trimmed = store.write(rows.where(~late), READINGS_ORDER)
        gone |= cut
    if gone:
        store.replace(version, gone, trimmed)


def compact(store: DatedTable, as_of=OBSERVED_END, hot_days: int = HOT_DAYS) -> set[str]:
    """Rewrite the days that ended by ``as_of - hot_days`` as files sorted by
    battery and time, unless they are such files already. Returns all days
    of the table that are compact."""
    version, limit = store.latest(), days_before(as_of, hot_days)
    cold = {part.day for part in version.parts if part.day and end_of(part.day) <= limit}
    loose = {part.day for part in version.parts if part.day in cold and not part.clustered}
    if loose:
        store.replace(version, loose, store.write(store.read(version, loose), READINGS_ORDER, clustered=True))
    return cold


def rollup_frame(readings: DataFrame, as_of=OBSERVED_END) -> DataFrame:
    """Hourly rollup as half-hourly refreshes leave it at ``as_of``.

    A refresh at R recomputes the hours wholly inside [R - 3 days, R - 1 hour)
    from readings stored by R. The last one to touch an hour ran 3 days
    after it began, or at ``as_of``, so later arrivals no longer count.
    """
    now = F.lit(as_of).cast("timestamp")
    bucket = F.date_trunc("hour", "time")
    return (readings.withColumn("bucket", bucket)
            .where((bucket + F.make_interval(hours=F.lit(LAG_HOURS + 1)) <= now)
                   & (F.col("created_at") <= F.least(now, bucket + F.make_interval(days=F.lit(HORIZON_DAYS)))))
            .groupBy("bucket", "battery_id")
            .agg(F.count("*").alias("readings"), F.avg("soc").alias("avg_soc"), F.avg("soh").alias("avg_soh"),
                 F.avg("temperature").alias("avg_temperature"), F.avg("voltage").alias("avg_voltage"),
                 F.avg("current").alias("avg_current"), F.max("charge_cycles").alias("max_cycles")))


def refresh_rollup(store: DatedTable, rollup: DatedTable, as_of=OBSERVED_END) -> None:
    """Bring the rollup from its last refresh to ``as_of``. Only days with hours
    that were still open then are recomputed and rewritten; the first
    refresh takes all days of the store."""
    version, source = rollup.latest(), store.latest()
    last = version.notes.get("refreshed")
    open_since = days_before(last, HORIZON_DAYS)[:10] if last else ""
    days = {part.day for part in source.parts if part.day and open_since <= part.day <= str(as_of)}
    rollup.replace(version, days, rollup.write(rollup_frame(store.read(source, days), as_of), ROLLUP_ORDER),
                   refreshed=str(as_of))


def maintain(store: DatedTable, rollup: DatedTable, as_of=OBSERVED_END) -> DataFrame:
    """One nightly run. The rollup is refreshed first, so it keeps the hours of
    readings that then expire. One row for each day that the store held:
    what was done to it (``compacted`` also if an earlier run did it) and its
    numbers of rows."""
    refresh_rollup(store, rollup, as_of)
    before = store.latest().rows()
    expire(store, as_of)
    cold = compact(store, as_of)
    after = store.latest().rows()
    report = [(day, "expired" if day not in after else "compacted" if day in cold else "kept", rows,
               rows - after.get(day, 0), after.get(day, 0)) for day, rows in before.items()]
    return store.spark.createDataFrame(report, "day string, action string, rows_before bigint, rows_removed bigint, "
                                               "rows_after bigint").withColumn("day", F.col("day").cast("date"))


def store_maintenance(spark: SparkSession, data_dir: str, as_of=OBSERVED_END, store_path: str | None = None,
                      rollup_path: str | None = None) -> DataFrame:
    """Nightly maintenance of the readings store, with what it did to every day."""
    return maintain(readings_store(spark, data_dir, store_path), rollup_store(spark, rollup_path), as_of)


def telemetry_retention(spark: SparkSession, data_dir: str, as_of=OBSERVED_END, days: int = KEEP_DAYS,
                        store_path: str | None = None) -> DataFrame:
    """The readings store after the 30-day retention policy (clock-reset rows expire)."""
    store = readings_store(spark, data_dir, store_path)
    expire(store, as_of, days)
    return store.read().select(*tables.STORED_COLUMNS)


def cold_compaction(spark: SparkSession, data_dir: str, as_of=OBSERVED_END, days: int = HOT_DAYS,
                    store_path: str | None = None) -> DataFrame:
    """The readings store after its cold days were rewritten, row for row the same."""
    store = readings_store(spark, data_dir, store_path)
    compact(store, as_of, days)
    return store.read().select(*tables.STORED_COLUMNS)


def rollup_refresh(spark: SparkSession, data_dir: str, as_of=OBSERVED_END, store_path: str | None = None,
                   rollup_path: str | None = None) -> DataFrame:
    """The hourly rollup as the half-hourly refresh policy leaves it at ``as_of``."""
    rollup = rollup_store(spark, rollup_path)
    refresh_rollup(readings_store(spark, data_dir, store_path), rollup, as_of)
    return rollup.read()
