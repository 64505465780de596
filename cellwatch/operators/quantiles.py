"""Exact quantiles without holding a whole column in one task.

Spark's exact ``percentile`` keeps every distinct value with its count in one
aggregation buffer. Here each wanted rank is bracketed by two values, which
approximate quantiles of the values between them move closer together, until
few values are left in between; these are fetched with their counts. A round
takes two scans for any number of columns and quantiles, and leaves about one
value in 2,500 between the bounds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Values between the bounds of a rank that are brought to the driver, at most.
MAX_BRACKET_VALUES = 50_000
ACCURACY = 10_000


def exact_quantiles(df: DataFrame, columns: dict[str, Column], probs: list[float],
                    max_bracket_values: int = MAX_BRACKET_VALUES) -> dict[str, list[float | None]]:
    """Exact quantiles ``probs`` of each named column expression over its
    non-NULL values, interpolated at position ``p * (n - 1)`` as ``percentile``
    does (NULL results for an empty column)."""
    ranks = [(name, p) for name in columns for p in probs]
    bounds = {rank: (-math.inf, math.inf) for rank in ranks}
    position: dict[tuple[str, float], float] = {}

    def held(rank: tuple[str, float]) -> Column:
        """The value where it lies within the bounds."""
        low, high = bounds[rank]
        return F.when(columns[rank[0]].between(low, high), columns[rank[0]])

    while True:
        # For each rank: values below its bounds, within them, and strictly between them.
        counts = df.agg(F.array(*(
            F.array(F.count_if(columns[name] < bounds[name, p][0]), F.count(held((name, p))),
                    F.count_if((columns[name] > bounds[name, p][0]) & (columns[name] < bounds[name, p][1])))
            for name, p in ranks))).first()[0]
        found = dict(zip(ranks, counts))
        if not position:  # nothing is out of bounds yet
            position = {rank: rank[1] * (found[rank][1] - 1) for rank in ranks}
        wide = [rank for rank in ranks if found[rank][2] > max_bracket_values]
        if not wide:
            break
        edges = []
        for rank in wide:
            below, within, _ = found[rank]
            share, slack = (position[rank] - below) / within, 2 / ACCURACY + 2 / within
            edges.append(F.percentile_approx(held(rank), F.array(
                F.lit(max(0.0, share - slack)), F.lit(min(1.0, share + slack))), ACCURACY))
        bounds |= dict(zip(wide, map(tuple, df.agg(F.array(*edges)).first()[0])))

    values: dict[tuple[str, float], list[tuple[float, int]]] = {rank: [] for rank in ranks}
    inside = F.inline(F.array(*(F.struct(F.lit(i).alias("rank"), held(rank).cast("double").alias("value"))
                                for i, rank in enumerate(ranks))))
    for row in df.select(inside).where("value IS NOT NULL").groupBy("rank", "value").count().collect():
        values[ranks[row.rank]].append((row.value, row["count"]))
    return {name: [_interpolated(position[name, p], found[name, p][0], sorted(values[name, p])) for p in probs]
            for name in columns}


def _interpolated(position: float, below: int, values: list[tuple[float, int]]) -> float | None:
    """Value at the fractional ``position`` of a column of which ``below`` values
    come before the given ones (value, count)."""
    if not values:
        return None
    lower, higher = math.floor(position), math.ceil(position)
    found = {}
    for value, count in values:
        for rank in (lower, higher):
            if below <= rank < below + count:
                found[rank] = value
        below += count
    if lower == higher:
        return found[lower]
    return (higher - position) * found[lower] + (position - lower) * found[higher]
