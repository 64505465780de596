import pytest
from pyspark.sql import functions as F

from cellwatch.plans import point_in_time as P
from cellwatch.sources import tables
from oracle import assert_same, oracle_frame


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(P.point_in_time_features(spark, data_dir), oracle_frame(data_dir, "point_in_time_features"))


def test_split_batteries_give_the_same(spark, sf_tiny):
    scores, readings = tables.scores(spark, sf_tiny), tables.readings(spark, sf_tiny)
    # Late inserts and long silences: most readings arrive days later, and one day in three is missing.
    readings = (readings.where("day(time) % 3 > 0").withColumn("created_at", F.expr(
        "created_at + make_interval(0, 0, 0, CASE WHEN seq % 3 > 0 THEN int(seq % 11) ELSE 0 END)")))
    whole = P.point_in_time_frame(scores, readings).toPandas()
    assert whole["seq"].isna().any() and (whole["readings_24h"] == 0).any()
    assert_same(P.point_in_time_frame(scores, readings, stretch_readings=5), whole)
    later = readings.withColumn("created_at", F.expr("timestamp'2030-01-01'")).withColumn("seq", F.col("seq") + 10**9)
    assert_same(P.point_in_time_frame(scores, readings.unionByName(later)), whole)
