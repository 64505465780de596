"""Newest row per key without a per-key sort.

``max_by`` over a struct ordering is a partial aggregate: each map task keeps
only its newest row per key, so even a key holding a third of the table costs
one small row per task in the shuffle. A ``row_number`` window would instead
sort every row of that key in one task.

The struct buffer makes Spark plan a sort-based aggregate (each task sorts
its own split by key, spilling as needed). Packing the ordering into one
decimal key instead gives a hash aggregate, but measured slower: the per-row
38-digit decimal arithmetic costs more than the task-local sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key, order, columns=None) -> DataFrame:
    """The row with the largest ``order`` tuple per ``key``."""
    keys = [key] if isinstance(key, str) else list(key)
    order = [order] if isinstance(order, str) else list(order)
    columns = [c for c in (columns or df.columns) if c not in keys]
    packed = F.max_by(F.struct(*columns), F.struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in columns])


def latest_row(df: DataFrame, order) -> DataFrame:
    """The single row with the largest ``order`` tuple over the whole frame."""
    order = [order] if isinstance(order, str) else list(order)
    packed = F.max_by(F.struct(*df.columns), F.struct(*order)).alias("_row")
    return df.agg(packed).where(F.col("_row").isNotNull()).select("_row.*")
