"""The n-gram quality model: held-out accuracy, and odd rows, on made-up texts."""

import random
import zlib

import numpy as np
import pytest

from cellwatch.llm import ngrams

WORDS = "river stone walks green light seven moved below cloud été über ñandú and the of to".split()


def text_of(seed, good):
    pick = random.Random(seed)
    words = [pick.choice(WORDS) for _ in range(pick.randrange(5, 200))]
    if good:
        return " ".join(words)
    return " ".join(word + "$$$" for word in words) if seed % 3 else " ".join(word for word in words for _ in range(9))


@pytest.fixture(scope="module")
def tables(spark):
    rows = [(i, text_of(i, i % 4 > 0), "x") for i in range(400)]
    rows += [(400, None, "x"), (401, "", "x"), (402, " \n", "x"), (403, "word " * 300_000, "x"), (None, text_of(1, True), None),
             (5, text_of(5, True), "x")]
    labels = [(i, int(i % 4 > 0)) for i in range(400)] + [(5, 1), (401, 0), (402, None), (None, 1), (9999, 1)]
    return (spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3),
            spark.createDataFrame(labels, "doc_id long, quality int").repartition(2))


def test_held_out_documents_are_told_apart(spark, tables, scratch_dir):
    documents, labels = tables
    documents.write.parquet(f"{scratch_dir}/documents.parquet")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    rows = ngrams.scored_documents(spark, scratch_dir).collect()
    assert len(rows) == documents.count()
    assert all(row.held_out == (row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows)
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows)
    held = [row for row in rows if row.held_out and row.doc_id < 400]
    assert len(held) > 50 and all(row.predicted == (row.doc_id % 4 > 0) for row in held)
    assert len({row.score for row in rows if row.doc_id in (400, 401, 402)}) == 1  # none of them has a word


def test_no_labels_and_no_documents(spark, tables):
    documents, labels = tables
    held = documents.selectExpr("doc_id", "text", "true AS held_out")
    model = ngrams.learn_ngrams(documents, labels.limit(0))
    assert {row.score for row in ngrams.score_documents(held, model).collect()} == {0.5}
    assert ngrams.score_documents(held.limit(0), ngrams.learn_ngrams(documents.limit(0), labels)).collect() == []


def test_updates_equal_a_plain_version():
    texts = [ngrams.hashed_ngrams(text_of(i, i % 2), {}) for i in range(30)]
    labels = np.arange(30) % 2
    lead, squares = {}, {}

    def weight(key):
        pull = lead.get(key, 0.0)
        if abs(pull) <= ngrams.SPARSITY:
            return 0.0
        step = (ngrams.DELAY + squares.get(key, 0.0) ** 0.5) / ngrams.RATE + ngrams.SHRINKAGE
        return -(pull - np.sign(pull) * ngrams.SPARSITY) / step

    for _ in range(2):
        for (buckets, values), label in zip(texts, labels):
            items = [*zip(buckets.tolist(), values.tolist()), (-1, 1.0)]
            score = 1 / (1 + np.exp(-sum(weight(key) * value for key, value in items)))
            for key, value in items:
                slope, before, old = (score - label) * value, squares.get(key, 0.0), weight(key)
                squares[key] = before + slope ** 2
                lead[key] = lead.get(key, 0.0) + slope - (squares[key] ** 0.5 - before ** 0.5) / ngrams.RATE * old
    model = ngrams.fit_ngrams(texts, labels, passes=2)
    expected = {key: weight(key) for key in lead if key >= 0 and weight(key)}
    assert model.constant == pytest.approx(weight(-1))
    assert dict(zip(model.buckets.tolist(), model.weights.tolist())) == pytest.approx(expected, rel=1e-4)
