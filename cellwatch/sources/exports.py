"""The training file as CSV, the form in which it is exported and handed on.

Columns are found by the header of each file, values are read as text and then
turned into the declared types, so a line that does not fit is reported with
the reason instead of becoming a row of NULLs. Quoted values may hold line
breaks, which is why a file is read by one task: export large tables as many files.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwatch.session import scratch_path, written
from cellwatch.sources import tables
from cellwatch.sources.files import first_line, names_in

FORMAT = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8", "ignoreLeadingWhiteSpace": False,
          "ignoreTrailingWhiteSpace": False}
BROKEN = "_broken_line"
QUOTED_EMPTY = "\x01"  # stands for "" while lines are read, since an empty field is NULL
LINES_PER_FILE = 1_000_000


def write_csv(table: DataFrame, folder: str, lines_per_file: int = LINES_PER_FILE) -> None:
    """Write a table as CSV files with a header: NULL as an empty field, an empty string in quotes."""
    table.write.options(**FORMAT, maxRecordsPerFile=lines_per_file).csv(folder)


def typed(name: str, kind: T.DataType) -> tuple[Column, Column]:
    """The value of a text column in its type, and whether the text fits it.
    NaN is a gap; whole numbers may be written with a fraction of zeros."""
    text = F.col(f"`{name}`")
    text = F.when(text == QUOTED_EMPTY, "").otherwise(text)
    if isinstance(kind, T.StringType):
        return text, F.lit(True)
    if isinstance(kind, T.TimestampType):
        value = F.trim(text).try_cast(kind)
        return value, text.isNull() | (F.trim(text) == "") | value.isNotNull()
    number = F.trim(text).try_cast("double")
    value = number
    if isinstance(kind, T.IntegralType):
        value = F.coalesce(F.trim(text).try_cast(kind), F.when(number == F.floor(number), number.try_cast(kind)))
    missing = text.isNull() | (F.trim(text) == "") | F.coalesce(F.isnan(number), F.lit(False))
    return F.when(~missing, value), missing | value.isNotNull()


def read_csv(spark: SparkSession, folder: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """The lines of all CSV files in ``folder`` in the declared schema, and those that do not fit it.

    Columns may stand in any order, which may differ between files; columns
    that the schema lacks are ignored, and a file that lacks one of the
    schema's is an error. Rejected lines come with ``file``, ``reason`` (the
    columns at fault, or ``fields`` where their number is wrong) and ``line``.
    """
    by_header: dict[tuple[str, ...], list[str]] = {}
    for name in names_in(spark, folder):
        if not name.startswith(("_", ".")) and (head := first_line(spark, f"{folder}/{name}").lstrip("﻿")):
            by_header.setdefault(tuple(next(csv.reader([head]))), []).append(f"{folder}/{name}")
    parts = []
    for header, files in by_header.items():
        if missing := set(schema.names) - set(header):
            raise ValueError(f"{files[0]} has no column {', '.join(sorted(missing))}")
        texts = T.StructType([*(T.StructField(name, T.StringType()) for name in header), T.StructField(BROKEN, T.StringType())])
        lines = (spark.read.schema(texts).options(
            **FORMAT, multiLine=True, emptyValue=QUOTED_EMPTY, columnNameOfCorruptRecord=BROKEN).csv(files)
                 .withColumn("_file", F.input_file_name()))
        columns = [(field.name, *typed(field.name, field.dataType)) for field in schema.fields]
        reason = F.when(F.col(BROKEN).isNotNull(), "fields").otherwise(
            F.nullif(F.concat_ws(",", *(F.when(~fits, name) for name, _, fits in columns)), F.lit("")))
        line = F.coalesce(F.col(BROKEN), F.to_csv(F.struct(*(F.col(f"`{name}`") for name in header))))
        line = F.replace(line, F.lit(QUOTED_EMPTY), F.lit('""'))
        parts.append(lines.select(*(value.alias(name) for name, value, _ in columns), F.col("_file"),
                                  reason.alias("_reason"), line.alias("_line")))
    if not parts:
        return spark.createDataFrame([], schema), spark.createDataFrame([], "file string, reason string, line string")
    lines = reduce(DataFrame.unionByName, parts)
    return (lines.where("_reason IS NULL").select(*schema.names),
            lines.where("_reason IS NOT NULL").selectExpr("_file AS file", "_reason AS reason", "_line AS line"))


def training_csv_import(spark: SparkSession, data_dir: str, csv_dir: str | None = None,
                        rejects_path: str | None = None) -> DataFrame:
    """The training file loaded from its CSV export in ``csv_dir``; without one,
    the table in ``data_dir`` is exported first. Lines that do not fit are
    kept in ``rejects_path`` or a new folder."""
    if csv_dir is None:
        csv_dir = scratch_path(spark, "export")
        write_csv(tables.training_samples(spark, data_dir), csv_dir)
    lines, rejects = read_csv(spark, csv_dir, tables.TRAINING_SCHEMA)
    written(rejects, "import-rejects", rejects_path)
    return lines
