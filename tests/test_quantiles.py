"""Exact quantiles by bracketing, against NumPy's linear interpolation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellwatch.operators import quantiles as Q

PROBS = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]


def _expected(values, probs):
    vals = np.array([v for v in values if v is not None], dtype=float)
    return [float(np.quantile(vals, p)) for p in probs] if len(vals) else [None] * len(probs)


@pytest.mark.parametrize("bracket", [Q.MAX_BRACKET_VALUES, 200, 5])
def test_matches_numpy_with_ties_and_nulls(spark, bracket):
    rng = np.random.default_rng(7)
    x = [float(v) for v in rng.normal(size=3000).round(2)]           # many ties
    y = [None if i % 9 == 0 else float(i % 17) for i in range(3000)]  # heavy ties and NULLs
    z = [None] * 3000                                                  # empty column
    df = spark.createDataFrame(list(zip(x, y, z)), "x double, y double, z double").repartition(5)
    got = Q.exact_quantiles(df, {"x": F.col("x"), "y": F.col("y"), "z": F.col("z")}, PROBS,
                            max_bracket_values=bracket)
    for name, values in (("x", x), ("y", y)):
        assert got[name] == pytest.approx(_expected(values, PROBS), rel=1e-12, abs=1e-12), name
    assert got["z"] == [None] * len(PROBS)


def test_single_value_and_two_values(spark):
    one = spark.createDataFrame([(3.5,)], "v double")
    assert Q.exact_quantiles(one, {"v": F.col("v")}, [0.25, 0.5])["v"] == [3.5, 3.5]
    two = spark.createDataFrame([(1.0,), (2.0,)], "v double")
    assert Q.exact_quantiles(two, {"v": F.col("v")}, [0.25, 0.75], max_bracket_values=1)["v"] == [1.25, 1.75]
