"""Document quality by logistic regression over hashed word n-grams.

A text is its words, runs of punctuation and pairs of neighbours, each hashed
to one of ``BUCKETS`` weights; all pairs of equal neighbours are one n-gram.
Every n-gram counts by the root of its share in the text. The weights are learned one text
at a time with follow-the-regularised-leader updates, which keep a weight at
zero until its n-gram has told good from bad often enough; only the others
are stored. A score is one sparse dot product.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.llm.tables import read_table, slices, texts_of

BUCKETS = 1 << 20
TOKEN = re.compile(r"\w+|[^\w\s]+")
# Labelled documents that the weights are learned from, chosen by a hash of their id.
TRAINING_ROWS = 10_000
PASSES = 5
# Step size, its delay, and the penalties on the sum and on the squares of the weights.
RATE, DELAY, SPARSITY, SHRINKAGE = 5.0, 1.0, 0.05, 0.01
# Documents with at least this chance of being good count as good; low, since a
# good text lost costs more than a bad one kept.
MIN_SCORE = 0.3
SCORE_SCHEMA = "doc_id long, held_out boolean, score double, predicted int"


def hashed_ngrams(text: str, known: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's tokens and neighbouring pairs, and their values. The
    ends of the text count as tokens, so that an empty text has a pair as
    well. ``known`` keeps the hashes of tokens seen before."""
    tokens = TOKEN.findall(text)
    if len(known) > 1 << 18:
        known.clear()
    for token in set(tokens).difference(known):
        known[token] = zlib.crc32(token.encode())
    codes = np.zeros(len(tokens) + 2, dtype=np.uint64)
    codes[1:-1] = np.fromiter(map(known.__getitem__, tokens), np.uint64, len(tokens))
    pairs = (codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:]) * np.uint64(0xC2B2AE3D27D4EB4F)
    pairs[codes[:-1] == codes[1:]] = 0
    buckets, counts = np.unique(np.concatenate([codes[1:-1] % np.uint64(BUCKETS), pairs >> np.uint64(44)]),
                                return_counts=True)
    return buckets.astype(np.int32), np.sqrt(counts / counts.sum()).astype(np.float32)


@dataclass(frozen=True)
class NgramModel:
    """The buckets that have a weight, in order, their weights, and the constant."""

    buckets: np.ndarray
    weights: np.ndarray
    constant: float

    def table(self) -> np.ndarray:
        """The weights of all buckets."""
        table = np.zeros(BUCKETS, dtype=np.float32)
        table[self.buckets] = self.weights
        return table


def chance(total: float) -> float:
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def fit_ngrams(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, passes: int = PASSES) -> NgramModel:
    """Learn from hashed texts and their labels (0 or 1), in the given order.

    Texts of the rarer label weigh more, so that both labels weigh the same.
    Without texts every score is 0.5.
    """
    share = len(labels) / (2 * np.maximum(1, np.bincount(labels, minlength=2)))
    lead, squares = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)  # the last is the constant, present in every text

    def weights(at: np.ndarray) -> np.ndarray:
        pull = lead[at]
        return np.where(np.abs(pull) <= SPARSITY, 0.0, (np.sign(pull) * SPARSITY - pull)
                        / ((DELAY + np.sqrt(squares[at])) / RATE + SHRINKAGE))

    for _ in range(passes):
        for (buckets, values), label in zip(texts, labels):
            at, values = np.append(buckets, BUCKETS), np.append(values, 1.0)
            current = weights(at)
            slope = share[label] * (chance(current @ values) - label) * values
            grown = squares[at] + slope * slope
            lead[at] += slope - (np.sqrt(grown) - np.sqrt(squares[at])) / RATE * current
            squares[at] = grown
    final = weights(np.arange(BUCKETS + 1))
    used = np.flatnonzero(final[:-1])
    return NgramModel(used.astype(np.int32), final[used].astype(np.float32), float(final[-1]))


def learn_ngrams(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> NgramModel:
    """Learn from at most ``training_rows`` documents with a label in
    ``labels.quality``; only their hashed n-grams come to the driver. Of
    several labels of a document the higher one counts."""
    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id")
              .agg(F.max("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in batches:
            buckets, values = zip(*(hashed_ngrams(text, known) for text in texts_of(batch)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.tobytes() for part in buckets]), pa.array([part.tobytes() for part in values]),
                 batch.column("quality")], names=["buckets", "shares", "quality"])

    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
            .mapInArrow(measure, "buckets binary, shares binary, quality int").toArrow())
    # In the order of a checksum: the same model whatever the order of the rows.
    examples = sorted(zip(*(rows[name].to_pylist() for name in ("buckets", "shares", "quality"))),
                      key=lambda example: (zlib.crc32(example[0]), *example))
    return fit_ngrams([(np.frombuffer(buckets, np.int32), np.frombuffer(shares, np.float32))
                       for buckets, shares, _ in examples], np.array([label for *_, label in examples], dtype=np.int64))


def score_documents(documents: DataFrame, model: NgramModel, min_score: float = MIN_SCORE) -> DataFrame:
    """``score``, the chance that the text is good, and ``predicted``, 1 where it
    is at least ``min_score``, for every row. Null texts count as empty. Of
    other columns ``held_out`` is passed on."""
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, known = model.table(), {}
        for batch in slices(batches, 512):
            scores = []
            for text in texts_of(batch):
                buckets, shares = hashed_ngrams(text, known)
                scores.append(chance(table[buckets] @ shares + model.constant))
            scores = np.array(scores, dtype=np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), batch.column("held_out"), pa.array(scores),
                 pa.array((scores >= min_score).astype(np.int32))], names=["doc_id", "held_out", "score", "predicted"])

    return documents.select("doc_id", "text", "held_out").mapInArrow(rate, SCORE_SCHEMA)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents scored by a model that has seen the labels of four in five;
    the fifth, by a checksum of the id, is held out to measure the model."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)).alias("held_out"))
    model = learn_ngrams(documents.where("NOT held_out"), read_table(spark, data_dir, "labels"))
    return score_documents(documents, model)
