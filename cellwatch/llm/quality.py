"""Document quality: counting rules and a boosted-tree model on text statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.llm.boosting import BoostedTrees, fit_boosted_trees
from cellwatch.llm.tables import carrying, read_table, slices, texts_of

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Labelled documents that the model is fitted on, chosen by a hash of their id.
TRAINING_ROWS = 20_000
# A document is rejected when the model gives it less than this chance of
# being good; low, since a good text lost costs more than a bad one kept.
MIN_QUALITY = 0.1

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Statistics that the model sees, and whether quality may only fall with them.
MODEL_FEATURES = {"symbol share": -1, "repeated line share": -1, "repeated word share": -1, "capital share": -1,
                  "mark share": -1, "digit share": -1, "mean word length": 0, "distinct word share": 0}
RULE_SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
               "n_repeat_words long, base_failed boolean, kept boolean, quality double")


def repeated_words(codes: np.ndarray) -> int:
    """Words that lie in a three-word window found at least twice."""
    if len(codes) < 4:
        return 0
    size = int(codes.max()) + 1
    pairs = codes[:-2] * size + codes[1:-1]
    if size > 2_000_000:  # renumbered, so that the next product fits 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs * size + codes[2:]
    ordered = np.sort(windows)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return 0
    again = np.isin(windows, repeated)
    covered = np.zeros(len(codes), dtype=bool)
    for shift in range(3):
        covered[shift:len(codes) - 2 + shift] |= again
    return int(covered.sum())


def text_statistics(text: str) -> tuple[list[int], list[float]]:
    """The counts of ``COUNTS`` and the values of ``MODEL_FEATURES``."""
    words = text.encode().split()  # on ASCII white space only
    known: dict[bytes, int] = {}
    codes = np.fromiter((known.setdefault(word, len(known)) for word in words), np.int64, len(words))
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    n_words = len(words)
    word_chars = len(text) - sum(map(text.count, WHITE_SPACE))
    n_symbols = sum(map(text.count, SYMBOLS))
    repeated_lines = len(lines) - len(set(lines))
    n_repeated = repeated_words(codes)
    seen = np.bincount(np.frombuffer(text.encode("latin-1", "replace"), np.uint8), minlength=256)
    chars, words_or_one = max(1, word_chars), max(1, n_words)
    marks = seen[0x21:0x30].sum() + seen[0x3A:0x41].sum() + seen[0x5B:0x61].sum() + seen[0x7B:0x7F].sum()
    return ([n_words, word_chars, n_symbols, repeated_lines, n_repeated],
            [n_symbols / chars, repeated_lines / max(1, len(lines)), n_repeated / words_or_one,
             seen[0x41:0x5B].sum() / chars, marks / chars, seen[0x30:0x3A].sum() / chars, word_chars / words_or_one,
             len(known) / words_or_one])


@dataclass(frozen=True)
class QualityModel:
    """Boosted trees, or None where no labels tell good from bad."""

    trees: BoostedTrees | None

    def quality(self, features: np.ndarray) -> np.ndarray:
        return self.trees.scores(features) if self.trees else np.ones(len(features))


def fit_quality_model(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on at most ``training_rows`` labelled documents.

    Only the statistics of those documents come to the driver. Without both
    good and bad examples every document counts as good.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id")
              .agg(F.max("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [text_statistics(text)[1] for text in texts_of(batch)]
            yield pa.RecordBatch.from_arrays([pa.array(features, pa.list_(pa.float64())), batch.column("label")],
                                             names=["features", "label"])

    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
            .mapInArrow(measure, "features array<double>, label double").toArrow())
    if len(set(rows["label"].to_pylist())) < 2:
        return QualityModel(None)
    features, label = np.array(rows["features"].to_pylist()), rows["label"].to_numpy()
    order = np.lexsort([*features.T, label])  # the same model whatever the order of the rows
    return QualityModel(fit_boosted_trees(features[order], label[order], np.array(list(MODEL_FEATURES.values()))))


def rate_documents(documents: DataFrame, model: QualityModel, extra: tuple[str, ...] = ()) -> DataFrame:
    """Counts, the verdict of the rules and that of the model for every row.

    A null or empty text has no words and fails the rules. ``kept`` is false
    for texts that fail them and otherwise the model's verdict. ``extra``
    names columns of ``documents`` to carry along.
    """

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 512):
            counts, features = zip(*map(text_statistics, texts_of(batch)))
            counts = np.array(counts, dtype=np.int64)
            quality = model.quality(np.array(features))
            failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED_PERCENT * counts[:, 0])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *map(pa.array, counts.T.copy()), pa.array(failed),
                 pa.array(~failed & (quality >= MIN_QUALITY)), pa.array(quality), *map(batch.column, extra)],
                names=[*(part.split()[0] for part in RULE_SCHEMA.split(", ")), *extra])

    return carrying(documents, rate, RULE_SCHEMA, extra)


def rated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents rated by a model fitted on the table ``labels``."""
    documents = read_table(spark, data_dir, "documents")
    return rate_documents(documents, fit_quality_model(documents, read_table(spark, data_dir, "labels")))
