"""Tables kept as one folder per day, changed by publishing a new list of folders.

Data files are written once and never changed. ``versions/`` holds numbered
lists of the folders that make up the table; the newest counts. A writer puts
new files beside the old ones and then publishes a list that names them, so
readers see a change whole or not at all, and one that began before it reads on
from the old files. Files that no list in use names are left to the
storage's own retention rules.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwatch.sources.files import names_in, read_text, write_new_text


@dataclass(frozen=True)
class Part:
    """The rows of one day that were written together."""

    day: str | None
    folder: str
    rows: int
    clustered: bool = False


@dataclass(frozen=True)
class Version:
    """One state of the table; ``notes`` keeps what jobs need to know at their next run."""

    number: int = 0
    parts: tuple[Part, ...] = ()
    notes: dict[str, str] = field(default_factory=dict)

    def rows(self) -> dict[str | None, int]:
        """Rows of each day."""
        counts: dict[str | None, int] = {}
        for part in self.parts:
            counts[part.day] = counts.get(part.day, 0) + part.rows
        return counts


class DatedTable:
    """A table under ``root``, dealt over days by the UTC date of ``time_column``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, time_column: str):
        self.spark, self.root, self.schema, self.time_column = spark, root, schema, time_column

    def latest(self) -> Version:
        """The newest version; without parts if the table does not exist yet."""
        names = [name for name in names_in(self.spark, f"{self.root}/versions") if name.endswith(".json")]
        return self.version(int(names[-1][:-5]) if names else 0)

    def version(self, number: int) -> Version:
        """An earlier version; 0 is the table before its first one, without parts."""
        if not number:
            return Version()
        content = json.loads(read_text(self.spark, f"{self.root}/versions/{number:09d}.json"))
        return Version(number, tuple(Part(**part) for part in content["parts"]), content["notes"])

    def read(self, version: Version | None = None, days: Iterable[str | None] | None = None) -> DataFrame:
        """The rows of a version, of all days or of the given ones only."""
        wanted = None if days is None else set(days)
        folders = [f"{self.root}/{part.folder}" for part in (version or self.latest()).parts
                   if wanted is None or part.day in wanted]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def write(self, rows: DataFrame, order: tuple[str, ...], clustered: bool = False) -> list[Part]:
        """Write rows as new files, which belong to the table once a version names
        them. Rows are dealt out by ranges of ``order`` within each day, so a
        busy day is shared by many tasks; ``clustered`` files are sorted too."""
        dated = rows.select(*self.schema.names, F.to_date(self.time_column).alias("day")).repartitionByRange("day", *order)
        folder = f"data/{uuid.uuid4().hex}"
        (dated.sortWithinPartitions("day", *order) if clustered else dated).write.partitionBy("day").option(
            "compression", "zstd").parquet(f"{self.root}/{folder}")
        if not any(name.startswith("day=") for name in names_in(self.spark, f"{self.root}/{folder}")):
            return []  # no rows
        written = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("day", T.DateType())])).parquet(
            f"{self.root}/{folder}").groupBy("day").count().collect()  # one row for each day
        return [Part(None if row.day is None else str(row.day), f"{folder}/day={row.day or '__HIVE_DEFAULT_PARTITION__'}",
                     row["count"], clustered) for row in written]

    def publish(self, base: Version, parts: Iterable[Part], **notes: str) -> Version:
        """Make ``parts`` the table. Fails if another writer has published since ``base``."""
        version = Version(base.number + 1, tuple(sorted(parts, key=lambda part: (part.day or "", part.folder))),
                          {**base.notes, **notes})
        content = {"parts": [asdict(part) for part in version.parts], "notes": version.notes}
        write_new_text(self.spark, f"{self.root}/versions/{version.number:09d}.json", json.dumps(content, indent=1))
        return version

    def append(self, rows: DataFrame, order: tuple[str, ...], **notes: str) -> Version:
        """Add rows to the table."""
        base = self.latest()
        return self.publish(base, [*base.parts, *self.write(rows, order)], **notes)

    def replace(self, base: Version, days: Iterable[str | None], parts: Iterable[Part], **notes: str) -> Version:
        """Put ``parts`` in the place of everything that the table holds for ``days``."""
        days = set(days)
        return self.publish(base, [*(part for part in base.parts if part.day not in days), *parts], **notes)


def end_of(day: str) -> str:
    """The day after, in ISO form, as which times of ``day`` sort lower."""
    return str(date.fromordinal(date.fromisoformat(day).toordinal() + 1))
