"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before has kept and returns those
it keeps with the columns of ``documents``; the last returns packed pieces.
Every stage's result is written to the shared checkpoint folder and read
back, so a lost executor costs no more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.llm.duplicates import group_duplicates
from cellwatch.llm.languages import UNKNOWN, identify_languages, learn_languages
from cellwatch.llm.packing import pack_documents
from cellwatch.llm.personal import find_personal_data, learn_personal_data
from cellwatch.llm.quality import fit_quality_model, rate_documents
from cellwatch.llm.tables import read_table, stored
from cellwatch.llm.tokens import default_vocabulary

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules or the quality model reject."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return rate_documents(docs, model, COLUMNS[1:]).where("kept").select(*COLUMNS)


def name_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language of the text; drop texts that have none."""
    found = identify_languages(docs, learn_languages(docs), COLUMNS[1:])
    return found.where(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class, the one with the smallest id.

    Documents without id belong to no class and stay. Rows that repeat an id
    are one document; the first text in order stays.
    """
    firsts = group_duplicates(docs).where("doc_id = class_id").select("doc_id")
    rest = [F.col(name) for name in COLUMNS[1:]]
    kept = docs.join(firsts, "doc_id").groupBy("doc_id").agg(F.min(F.struct(*rest)).alias("row"))
    return kept.select("doc_id", "row.*").unionByName(docs.where("doc_id IS NULL").select(*COLUMNS))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; no document goes."""
    found = find_personal_data(docs, learn_personal_data(docs), COLUMNS[2:4])
    return (found.withColumn("text", F.col("redacted")).withColumn("n_chars", F.length("text").cast("long"))
            .select(*COLUMNS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts into training sequences."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("quality rules", keep_good),
    ("language", name_languages),
    ("near duplicates", keep_one_of_each),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents").select(*COLUMNS)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
