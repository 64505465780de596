import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwatch.sources import exports, tables

SCHEMA = (T.StructType().add("id", T.LongType()).add("name", T.StringType()).add("value", T.DoubleType())
          .add("flag", T.IntegerType()))
# Made-up values that are easily lost on the way through CSV.
NAMES = ["", " ", "a,b", 'say "hi"', '"', "two\nlines", "cr\r\nlf", "\r", " 007 ", "007", "\\", 'a\\"b', "ünï", "NaN", "null", "#x"]


def test_values_come_back_exactly(spark, scratch_dir):
    values = [0.1, -1e-300, 1.7976931348623157e308, 12345678901234.567, None, float("nan"), 5.0, 1 / 3]
    rows = [(2**62 + i, name, values[i % 8], i if i % 3 else None) for i, name in enumerate(NAMES)]
    table = spark.createDataFrame(rows, SCHEMA)
    exports.write_csv(table.repartition(2), f"{scratch_dir}/a")
    exports.write_csv(table.select("flag", F.lit("x").alias("more"), "value", "name", "id").coalesce(1), f"{scratch_dir}/b",
                      lines_per_file=5)
    expected = [(i, name, None if value is None or math.isnan(value) else value, flag) for i, name, value, flag in rows]
    for folder in "ab":
        lines, rejects = exports.read_csv(spark, f"{scratch_dir}/{folder}", SCHEMA)
        assert sorted(map(tuple, lines.collect())) == expected
        assert rejects.isEmpty()


def test_lines_that_do_not_fit_are_reported(spark, scratch_dir):
    text = ("flag,id,name,value\r\n1,1,a,1.5\r\nx,2,b,NaN\r\n1,3,c,1.5,9\r\n2.0,4,,\r\n1.5,5,e,oops\r\n7,6\r\n")
    with open(f"{scratch_dir}/export.csv", "w", newline="") as file:
        file.write(text)
    lines, rejects = exports.read_csv(spark, scratch_dir, SCHEMA)
    assert sorted(map(tuple, lines.collect())) == [(1, "a", 1.5, 1), (4, None, None, 2)]
    assert sorted((row.reason, row.line.strip()) for row in rejects.collect()) == [
        ("fields", "1,3,c,1.5,9"), ("fields", "7,6"), ("flag", "x,2,b,NaN"), ("value,flag", "1.5,5,e,oops")]


def test_training_file_round_trip(spark, sf_tiny):
    source = tables.training_samples(spark, sf_tiny)
    gaps = [tables.nan_to_null(name).alias(name) if kind == "double" else name for name, kind in source.dtypes]
    loaded = exports.training_csv_import(spark, sf_tiny)
    assert loaded.schema == source.schema
    assert loaded.exceptAll(source.select(*gaps)).isEmpty() and loaded.count() == source.count()
