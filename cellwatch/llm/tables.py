"""Reading corpus tables and walking Arrow batches in bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cellwatch.session import scratch_path

BATCH_ROWS = 1000
# Readers hold a row group of a stored table whole, so that of rows of several MB is kept small.
GROUP_BYTES = 16 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of ``data_dir``. Rows reach Python tasks in batches of at most
    ``BATCH_ROWS``, so that a batch of long texts stays small."""
    current = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    if current <= 0 or current > BATCH_ROWS:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def slices(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The column as strings, null as empty."""
    return [text or "" for text in batch.column(column).to_pylist()]


def carrying(documents: DataFrame, function: Callable, schema: str, extra: tuple[str, ...]) -> DataFrame:
    """Apply an Arrow function that returns ``schema`` and the columns ``extra``
    to ``doc_id``, ``text`` and these columns."""
    carried = "".join(f", `{name}` {documents.schema[name].dataType.simpleString()}" for name in extra)
    return documents.select(*dict.fromkeys(("doc_id", "text", *extra))).mapInArrow(function, schema + carried)


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """The table written to the shared checkpoint folder and read back, so that
    later steps neither repeat its work nor depend on any executor."""
    path = scratch_path(table.sparkSession, purpose)
    # The writer looks at a row group's size after each row; by default it first takes a hundred.
    table.write.option("parquet.block.size", GROUP_BYTES).option("parquet.page.size.row.check.min", 1).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
