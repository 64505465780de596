"""Ordered per-key series scans that stay balanced when one key is huge.

A window partitioned only by battery puts a battery's whole history in one
task; a test-bench pack or a long-lived vehicle can hold a large share of the
table. Here each key's series is cut into size-bounded *blocks* that are
contiguous in series order. Windows run per (key, block); a small per-block
summary (totals, last values) is folded per key and joined back as the carry
into each block. The result equals a single pass over the whole series.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

BLOCK = "_blk"
DAY_MICROS = 86_400_000_000
DEFAULT_BLOCK_ROWS = 200_000


def time_blocks(df: DataFrame, key: str, time_col: str = "time",
                target_rows: int | None = None) -> DataFrame:
    """Add ``_blk``: a time bucket whose width is chosen so that the busiest
    (key, day) holds about ``target_rows`` rows per block.

    The width comes from one small aggregate over the table, fetched once and
    inlined as a constant (as a scalar subquery it would be copied into every
    window, grouping and join keyed by the block), so no join is needed to
    assign blocks; rows tied on time always share a block.
    """
    target_rows = target_rows or DEFAULT_BLOCK_ROWS
    micros = F.unix_micros(F.col(time_col))
    per_day = (df.groupBy(key, F.floor(micros / DAY_MICROS).alias("_day"))
               .agg(F.count(F.lit(1)).alias("_n")))
    busiest = per_day.agg(F.max("_n")).first()[0] or 1
    width = max(1000, math.floor(DAY_MICROS * target_rows / busiest))
    return df.withColumn(BLOCK, F.floor(micros / F.lit(width)))


def ordinal_blocks(df: DataFrame, order_col: str, target_rows: int | None = None) -> DataFrame:
    """Add ``_blk`` for a series ordered by a unique integer column: at most
    ``target_rows`` rows of a key fall in one block."""
    target_rows = target_rows or DEFAULT_BLOCK_ROWS
    return df.withColumn(BLOCK, F.floor(F.col(order_col) / F.lit(target_rows)))


def with_statistics(df: DataFrame, key: str, *statistics) -> DataFrame:
    """Rows with aggregates over their whole series. They are attached by series
    and block, which keeps a long series spread over many tasks for the
    scans that follow."""
    per_series = df.groupBy(key).agg(*statistics)
    per_block = df.select(key, "_blk").distinct().join(per_series, key)
    return df.join(per_block, [key, "_blk"], "left")


def series_scan(df: DataFrame, key: str, order_cols: list[str], *,
                sums: dict[str, Column] | None = None,
                ffill: dict[str, Column] | None = None,
                previous: dict[str, Column] | None = None,
                first_non_null: dict[str, Column] | None = None,
                ffill_before: dict[str, Column] | None = None) -> DataFrame:
    """Add running sums, forward fills and previous-row values along each key's
    series ordered by ``order_cols`` (which must break all ties). ``df`` must
    carry ``_blk`` from :func:`time_blocks` or :func:`ordinal_blocks`.

    - ``sums[out] = expr``: sum of expr over the series up to and including the row.
    - ``ffill[out] = expr``: last non-null expr at or before the row.
    - ``previous[out] = expr``: expr on the previous row of the series (NULL first).
    - ``first_non_null[out] = expr``: first non-null expr of the whole series.
    - ``ffill_before[out] = expr``: last non-null expr strictly before the row.
    """
    sums, ffill = sums or {}, ffill or {}
    ffill_before = ffill_before or {}
    previous, first_non_null = previous or {}, first_non_null or {}
    bw = Window.partitionBy(key, BLOCK).orderBy(*order_cols)
    run = bw.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    order = F.struct(*order_cols)

    # New columns are added one projection per phase (not one withColumn
    # each), so a wide scan costs one analysis of the plan, not dozens.
    prior = bw.rowsBetween(Window.unboundedPreceding, -1)
    block_cols = {}
    for out, e in sums.items():
        block_cols[f"_ls_{out}"] = F.sum(e).over(run)
    for out, e in ffill.items():
        block_cols[f"_lf_{out}"] = F.last(e, ignorenulls=True).over(run)
    for out, e in ffill_before.items():
        block_cols[f"_lb_{out}"] = F.last(e, ignorenulls=True).over(prior)
    if previous:
        block_cols["_first_in_blk"] = F.row_number().over(bw) == 1
        for out, e in previous.items():
            block_cols[f"_lp_{out}"] = F.lag(e).over(bw)
    local = df.withColumns(block_cols) if block_cols else df

    aggs = []
    for out, e in sums.items():
        aggs.append(F.sum(e).alias(f"_t_{out}"))
    for out, e in ffill.items():
        aggs.append(F.max_by(e, F.when(e.isNotNull(), order)).alias(f"_t_{out}"))
    for out, e in ffill_before.items():
        aggs.append(F.max_by(e, F.when(e.isNotNull(), order)).alias(f"_tb_{out}"))
    for out, e in previous.items():
        aggs.append(F.max_by(e, order).alias(f"_p_{out}"))
    for out, e in first_non_null.items():
        aggs.append(F.min_by(e, F.when(e.isNotNull(), order)).alias(f"_fn_{out}"))
    summary = df.groupBy(key, BLOCK).agg(*aggs)

    kw = Window.partitionBy(key).orderBy(BLOCK)
    before = kw.rowsBetween(Window.unboundedPreceding, -1)
    whole = kw.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carries = [F.col(key), F.col(BLOCK)]
    for out in sums:
        carries.append(F.sum(f"_t_{out}").over(before).alias(f"_c_{out}"))
    for out in ffill:
        carries.append(F.last(f"_t_{out}", ignorenulls=True).over(before).alias(f"_c_{out}"))
    for out in ffill_before:
        carries.append(F.last(f"_tb_{out}", ignorenulls=True).over(before).alias(f"_c_{out}"))
    for out in previous:
        carries.append(F.lag(f"_p_{out}").over(kw).alias(f"_c_{out}"))
    for out in first_non_null:
        carries.append(F.first(f"_fn_{out}", ignorenulls=True).over(whole).alias(f"_c_{out}"))
    carry = summary.select(*carries)

    joined = local.join(carry, [key, BLOCK], "left")
    results = {}
    for out in sums:
        ls, c = F.col(f"_ls_{out}"), F.col(f"_c_{out}")
        results[out] = F.when(ls.isNull(), c).otherwise(ls + F.coalesce(c, F.lit(0)))
    for out in ffill:
        results[out] = F.coalesce(F.col(f"_lf_{out}"), F.col(f"_c_{out}"))
    for out in ffill_before:
        results[out] = F.coalesce(F.col(f"_lb_{out}"), F.col(f"_c_{out}"))
    for out in previous:
        results[out] = F.when(F.col("_first_in_blk"), F.col(f"_c_{out}")).otherwise(F.col(f"_lp_{out}"))
    for out in first_non_null:
        results[out] = F.col(f"_c_{out}")
    joined = joined.withColumns(results)
    outs = set(sums) | set(ffill) | set(previous) | set(first_non_null) | set(ffill_before)
    prefixes = ("_ls_", "_lf_", "_lp_", "_lb_", "_c_")
    helpers = [f"{p}{o}" for o in outs for p in prefixes]
    return joined.drop(*[h for h in helpers if h in joined.columns], "_first_in_blk")


def gap_fill_columns(df: DataFrame, key: str, order_cols: list[str], cols: list[str]) -> DataFrame:
    """Forward fill each column along the series, then fill leading gaps with
    the series' first non-null value; a column empty throughout stays NULL."""
    scanned = series_scan(df, key, order_cols,
                          ffill={f"_ff_{c}": F.col(c) for c in cols},
                          first_non_null={f"_fnn_{c}": F.col(c) for c in cols})
    scanned = scanned.withColumns({c: F.coalesce(F.col(f"_ff_{c}"), F.col(f"_fnn_{c}")) for c in cols})
    return scanned.drop(*[f"_ff_{c}" for c in cols], *[f"_fnn_{c}" for c in cols])


# ------------------------------------------------------------------ recurrences

def _ema_pass(values: np.ndarray, alpha: float, start):
    """Sequential y = (1 - a) y_prev + a x; y0 = x0 when ``start`` is None."""
    out = np.empty(len(values))
    y = start
    keep = 1.0 - alpha
    for i, x in enumerate(values):
        if y is None or (isinstance(y, float) and math.isnan(y)):
            y = x
        else:
            y = keep * y + alpha * x
        out[i] = y
    return out


def ema_columns(df: DataFrame, key: str, order_col: str, specs: dict[str, tuple[str, float]]) -> DataFrame:
    """Exponential moving averages along each key's series.

    ``specs[out] = (input column, alpha)``. Inputs must be gap-free within a
    series (or NULL throughout, which gives NULL). The recurrence runs
    sequentially per (key, block) in pandas; blocks are stitched with the
    exact carried value of the previous block, computed by folding each
    block's (decay, offset) pair per key.
    """
    names = list(specs)
    blocks = df.select(key, BLOCK, order_col, *{c for c, _ in specs.values()})

    summary_schema = T.StructType([T.StructField(key, T.StringType()), T.StructField(BLOCK, T.LongType())]
                                  + [T.StructField(f"_d_{n}", T.DoubleType()) for n in names]
                                  + [T.StructField(f"_o_{n}", T.DoubleType()) for n in names]
                                  + [T.StructField(f"_f_{n}", T.DoubleType()) for n in names])

    def block_summary(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order_col)
        row = {key: pdf[key].iloc[0], BLOCK: int(pdf[BLOCK].iloc[0])}
        for n in names:
            col, alpha = specs[n]
            x = pdf[col].to_numpy(dtype=float)
            if np.isnan(x).all():
                row[f"_d_{n}"], row[f"_o_{n}"], row[f"_f_{n}"] = np.nan, np.nan, np.nan
                continue
            # Offset of this block from a zero start, and its exact value if
            # the block opens the series (first value taken as is).
            row[f"_d_{n}"] = (1.0 - alpha) ** len(x)
            row[f"_o_{n}"] = _ema_pass(x, alpha, 0.0)[-1]
            row[f"_f_{n}"] = _ema_pass(x, alpha, None)[-1]
        return pd.DataFrame([row])

    summary = blocks.groupBy(key, BLOCK).applyInPandas(block_summary, summary_schema)

    carry_schema = T.StructType([T.StructField(key, T.StringType()), T.StructField(BLOCK, T.LongType())]
                                + [T.StructField(f"_in_{n}", T.DoubleType()) for n in names])

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        # One row per block of one key: bounded by the number of blocks.
        pdf = pdf.sort_values(BLOCK)
        out = {key: pdf[key].to_numpy(), BLOCK: pdf[BLOCK].to_numpy()}
        for n in names:
            carried, y = [], None
            for d, o, f in zip(pdf[f"_d_{n}"], pdf[f"_o_{n}"], pdf[f"_f_{n}"]):
                carried.append(np.nan if y is None else y)
                if not (isinstance(o, float) and math.isnan(o)):
                    y = f if y is None else d * y + o
            out[f"_in_{n}"] = carried
        return pd.DataFrame(out)

    carries = summary.groupBy(key).applyInPandas(fold, carry_schema)
    with_carry = blocks.join(carries, [key, BLOCK], "left")

    out_schema = T.StructType([T.StructField(key, T.StringType()), T.StructField(order_col, T.LongType())]
                              + [T.StructField(n, T.DoubleType()) for n in names])

    def run_block(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order_col)
        out = {key: pdf[key].to_numpy(), order_col: pdf[order_col].to_numpy()}
        for n in names:
            col, alpha = specs[n]
            start = pdf[f"_in_{n}"].iloc[0]
            start = None if start is None or (isinstance(start, float) and math.isnan(start)) else float(start)
            x = pdf[col].to_numpy(dtype=float)
            out[n] = np.full(len(x), np.nan) if np.isnan(x).all() else _ema_pass(x, alpha, start)
        return pd.DataFrame(out)

    ema = with_carry.groupBy(key, BLOCK).applyInPandas(run_block, out_schema)
    return df.join(ema, [key, order_col], "left")
