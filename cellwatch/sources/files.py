"""Small files and folder listings on any storage that Spark can reach."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    """Hadoop's file system and path object for ``path``."""
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark._jsc.hadoopConfiguration()), located


def exists(spark: SparkSession, path: str) -> bool:
    system, located = _located(spark, path)
    return system.exists(located)


def is_file(spark: SparkSession, path: str) -> bool:
    system, located = _located(spark, path)
    return system.exists(located) and system.getFileStatus(located).isFile()


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``, in order; none if it is absent."""
    system, located = _located(spark, folder)
    return sorted(entry.getPath().getName() for entry in system.listStatus(located)) if system.exists(located) else []


def read_text(spark: SparkSession, path: str) -> str:
    system, located = _located(spark, path)
    stream = system.open(located)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a UTF-8 text file, without its end."""
    jvm = spark._jvm
    system, located = _located(spark, path)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(system.open(located), "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a file that appears whole or not at all. An existing file stays, and
    the call fails: of two writers of the same name one wins."""
    jvm = spark._jvm
    system, unfinished = _located(spark, f"{path}.{uuid.uuid4().hex}.unfinished")
    stream = system.create(unfinished, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(unfinished.toUri(), spark._jsc.hadoopConfiguration())
    context.rename(unfinished, jvm.org.apache.hadoop.fs.Path(path), options)
