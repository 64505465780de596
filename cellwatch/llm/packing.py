"""Packing tokenized documents into training sequences of balanced cost."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cellwatch.llm.tables import read_table, slices, texts_of
from cellwatch.llm.tokens import default_vocabulary, text_encoder

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
# Tokens packed together: bounds a task's memory and the padding, which is
# less than one sequence per group.
GROUP_TOKENS = 1 << 21

PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "sequence_id long, offset long")


def attention_cost(length, sequence_tokens: int = SEQUENCE_TOKENS):
    """Cost of attending within one piece: a part linear in its length and one
    that grows with its square, equal for a piece that fills a sequence."""
    return length + length * length / sequence_tokens


def assign(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int]]:
    """Pack pieces into the fewest sequences that can hold them.

    Returns (piece, start in the piece, length, sequence). Pieces go in
    descending length, each to the cheapest sequence with room for all of it.
    Where none has room, the piece is cut: the roomiest sequence takes
    what fits and the rest is placed next.
    """
    count = -(-int(lengths.sum()) // capacity)
    room = np.full(count, capacity, dtype=np.int64)
    cost = np.zeros(count)
    placed = []
    for piece in np.argsort(-lengths, kind="stable"):
        start, left = 0, int(lengths[piece])
        while left:
            fits = room >= left
            at = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(room.argmax())
            taken = min(left, int(room[at]))
            placed.append((int(piece), start, taken, at))
            room[at] -= taken
            cost[at] += attention_cost(taken, capacity)
            start, left = start + taken, left - taken
    return placed


def _pack_group(doc_ids: list, documents: list[np.ndarray], capacity: int, first: int) -> tuple[pa.RecordBatch, int]:
    """Rows for one group of documents and the number of sequences used."""
    owner, begins, lengths = [], [], []
    for index, ids in enumerate(documents):
        for begin in range(0, len(ids), capacity):
            owner.append(index)
            begins.append(begin)
            lengths.append(min(capacity, len(ids) - begin))
    filled: dict[int, int] = {}
    rows = []
    for piece, inner, length, sequence in assign(np.array(lengths, dtype=np.int64), capacity):
        ids, start = documents[owner[piece]], begins[piece] + inner
        offset = filled.get(sequence, 0)
        filled[sequence] = offset + length
        rows.append((doc_ids[owner[piece]], start, length, zlib.crc32(ids[start:start + length].tobytes()),
                     len(ids), first + sequence, offset))
    names = [part.split()[0] for part in PIECE_SCHEMA.split(", ")]
    columns = [pa.array(column, type=pa.int64()) for column in zip(*rows)]
    return pa.RecordBatch.from_arrays(columns, names=names), len(filled)


def pack_documents(documents: DataFrame, vocabulary: str, sequence_tokens: int = SEQUENCE_TOKENS,
                   end_id: int = END_OF_DOCUMENT, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    A document's ids are those of its text, then ``end_id``; a null or empty
    text gives ``end_id`` alone. Each task packs the documents it reads, in
    groups of ``group_tokens`` ids, so nothing is shuffled and no key can be
    hot. The sequences of a group lack fewer ids than one of them holds. Repeated
    rows are packed once each; a null id stays null. Sequence ids are unique, not
    consecutive. Only ``doc_id`` and ``text`` are read, whatever other
    columns there are.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary)
        following = TaskContext.get().partitionId() << 33
        doc_ids, held, tokens = [], [], 0
        for batch in slices(batches, 256):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch)):
                ids = np.append(encoder.encode(text), end_id).astype("<u4")
                doc_ids.append(doc_id)
                held.append(ids)
                tokens += len(ids)
                if tokens >= group_tokens:
                    rows, used = _pack_group(doc_ids, held, sequence_tokens, following)
                    yield rows
                    doc_ids, held, tokens, following = [], [], 0, following + used
        if held:
            yield _pack_group(doc_ids, held, sequence_tokens, following)[0]

    return documents.select("doc_id", "text").mapInArrow(pack, PIECE_SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_vocabulary())
