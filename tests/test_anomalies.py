import numpy as np
import pytest
from pyspark.sql import functions as F

from cellwatch.plans import quality
from cellwatch.sources import tables


def expected_anomalies(readings):
    """The same by plain linear algebra, one group at a time."""
    names, found = list(quality.WATCHED), {}
    readings = readings.dropna(subset=names)
    for _, group in readings.groupby(["battery_id", "is_charging"], dropna=False):
        usual = group[group.soc.between(0, 100) & group.soh.between(0, 100) & group.temperature.between(-40, 100)][names]
        if len(usual) < 30 or np.linalg.matrix_rank(np.corrcoef(usual.T)) < 5:
            continue
        off, spread = (group[names] - usual.mean()).to_numpy(), np.cov(usual.T)
        def squared(kept):
            return np.einsum("ri,ij,rj->r", off[:, kept], np.linalg.inv(spread[np.ix_(kept, kept)]), off[:, kept])
        whole = squared(list(range(5)))
        without = np.array([squared([i for i in range(5) if i != left]) for left in range(5)])
        found.update({seq: (distance ** 0.5, names[left]) for seq, distance, left in
                      zip(group.seq, whole, without.argmin(axis=0)) if distance > quality.FAR})
    return found


@pytest.mark.parametrize("unit", [1.0, 1000.0])
def test_anomalies_equal_linear_algebra(spark, sf_tiny, unit):
    readings = tables.readings(spark, sf_tiny)
    expected = expected_anomalies(readings.toPandas())
    found = quality.reading_anomalies_frame(readings.withColumn("voltage", F.col("voltage") * unit)).collect()
    assert expected and {row.seq: (pytest.approx(row.distance), row.measure) for row in found} == expected


def test_groups_without_a_usual_behaviour(spark, odd_dir):
    quality.reading_anomalies(spark, odd_dir).collect()
    flat = tables.readings(spark, odd_dir).withColumn("voltage", F.lit(400.0))
    assert quality.reading_anomalies_frame(flat).isEmpty()
    assert quality.reading_anomalies_frame(flat.limit(0)).isEmpty()
