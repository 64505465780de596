"""Which tokens of two vocabularies stand for the same stretches of text.

Every text is encoded with both, and cut wherever tokens of both end. Most
stretches hold one token of each with the same bytes. Which id that is in the
other vocabulary is known beforehand, so such pairs are counted in arrays as
long as the vocabulary; only pairs of other stretches are shuffled. Texts go
through in chunks, and a chunk asks for the count of a pair once, however
many of its texts hold the pair.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.llm.chunks import TOKEN_START
from cellwatch.llm.tables import read_table, stored, texts_of
from cellwatch.llm.tokens import default_vocabulary, text_encoder

SPACE_MARK = "▁"
# Bytes of text that are compared at once, and of a text's parts.
CHUNK_BYTES = 1 << 20
TEXT_COST = 64  # bytes that an empty text counts for
PART_BYTES = 1 << 20
# A pair of ids as one number: the first vocabulary's id times this, plus the second's.
PAIR = 1 << 20

TEXT_COLUMNS = ("doc_id", "n_a", "n_b", "n_groups", "n_links")
CHUNK_SCHEMA = ("chunk string, " + "".join(f"{name} array<long>, " for name in TEXT_COLUMNS) + "groups_sha256 array<string>, "
                "pairs array<long>, pair_texts array<long>, links binary, same binary, same_texts array<long>")
RESULT_SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                 "groups_sha256 string")


def default_pieces() -> str:
    """Path of the piece vocabulary in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class VocabularyPair:
    """Both encoders, the length of each token in bytes, and for each id of the
    first vocabulary that of the second with the same bytes (-1 if none)."""

    def __init__(self, first: str, second: str):
        self.first = text_encoder(first)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=second)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        if any(SPACE_MARK in name.lstrip(SPACE_MARK) for name in names):
            raise ValueError(f"{second} has pieces that span words; texts cannot be encoded in parts")
        self.bytes_b = [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace(SPACE_MARK, " ").encode()
                        for i, name in enumerate(names)]
        bytes_a = [self.first.token_bytes(i) for i in range(self.first.size)]
        same = {piece: i for i, piece in reversed(list(enumerate(self.bytes_b))) if self.pieces.is_byte(i)}
        same |= {piece: i for i, piece in reversed(list(enumerate(self.bytes_b))) if not self.pieces.is_byte(i)}
        self.same = np.array([same.get(token, -1) for token in bytes_a])
        self.length_a, self.length_b = (np.array([*map(len, table)]) for table in (bytes_a, self.bytes_b))
        # Each id in decimal with the mark that follows it inside a group and at its end.
        self.written = [f"{i}{mark}".encode() for size, marks in ((len(bytes_a), ",|"), (len(names), ",;"))
                        for mark in marks for i in range(size)]

    def encode(self, parts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray] | None]:
        """Ids of each part, which begins with a space, in both vocabularies; None
        where the ids do not spell the part."""
        out = []
        texts = [part.decode() for part in parts]
        for part, text, b in zip(parts, texts, self.pieces.encode([text[1:] for text in texts], num_threads=1)):
            a = self.first.encode_plain(text)
            whole = self.length_a[a].sum() == len(part) and b"".join(map(self.bytes_b.__getitem__, b)) == part
            out.append((a.astype(np.int64), np.array(b, dtype=np.int64)) if whole else None)
        return out


@lru_cache(maxsize=2)
def vocabulary_pair(first: str, second: str) -> VocabularyPair:
    """The pair of two files, loaded once in each Python process."""
    return VocabularyPair(first, second)


def parts_of(text: str) -> list[bytes]:
    """The text after a space, in parts of about ``PART_BYTES`` that begin with a
    space where tokens of both vocabularies must begin."""
    data, parts = b" " + text.encode(), []
    while len(data) > PART_BYTES and (cut := TOKEN_START.search(data, PART_BYTES)):
        parts.append(data[:cut.start()])
        data = data[cut.start():]
    return [*parts, data]


def expanded(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes, the group of each member and its place there."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def summed(keys: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the amounts of each."""
    if not len(keys):
        return keys, amounts
    order = np.argsort(keys, kind="stable")
    keys, amounts = keys[order], amounts[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(amounts, starts)


def packed(owner: np.ndarray, key: np.ndarray, amount: np.ndarray) -> bytes:
    """The three as bytes, column by column, which compresses well; the amounts in two halves."""
    return np.stack([owner, key, amount >> 31, amount & 0x7FFFFFFF]).astype("<i4").tobytes()


def unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``packed`` was given."""
    owner, key, high, low = np.frombuffer(data, "<i4").reshape(4, -1).astype(np.int64)
    return owner, key, (high << 31) + low


class ChunkAligner:
    """Compares the two encodings of many texts at once."""

    def __init__(self, pair: VocabularyPair):
        self.pair = pair
        self.same_texts = np.zeros(pair.first.size, dtype=np.int64)

    def align(self, doc_ids: list[int | None], texts: list[str]) -> dict[str, list]:
        """One row for the chunk: counts per text, the pairs of unlike tokens that
        occur in it with the number of texts that hold them, and per text which
        pairs (``links``) and which like tokens (``same``) it holds how often."""
        pair, count = self.pair, len(texts)
        parts, owners = [], []
        for number, text in enumerate(texts):
            for part in parts_of(text) if text else ():
                parts.append(part)
                owners.append(number)
        encoded = pair.encode(parts)
        failed = {owner for owner, ids in zip(owners, encoded) if ids is None}
        kept = [(owner, ids) for owner, ids in zip(owners, encoded) if owner not in failed]
        a, b = (np.concatenate([np.empty(0, np.int64), *(ids[side] for _, ids in kept)]) for side in (0, 1))
        text_a, text_b = (np.repeat([owner for owner, _ in kept] or [0], [len(ids[side]) for _, ids in kept] or [0])
                          for side in (0, 1))

        end_a, end_b = np.cumsum(pair.length_a[a]), np.cumsum(pair.length_b[b])
        ends = np.zeros((2, int(end_a[-1]) + 1 if len(a) else 1), dtype=bool)
        ends[0, end_a], ends[1, end_b] = True, True
        last_a, last_b = ends[1, end_a], ends[0, end_b]  # the last token of its group
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        size_a, size_b = np.bincount(group_a), np.bincount(group_b)
        text_of_group = text_a[last_a]
        groups = len(text_of_group)

        first_a = np.cumsum(size_a) - size_a if groups else size_a
        plain = (size_a == 1) & (size_b == 1)
        if groups:
            plain &= pair.same[a[first_a]] == b[np.cumsum(size_b) - size_b]
        links, same = self._unlike(a, b, group_a, group_b, plain, text_of_group)
        like = a[first_a[plain]] if groups else a
        same_keys, same_amounts = summed(
            np.concatenate([text_of_group[plain] * PAIR + like, same[0]]),
            np.concatenate([np.ones(len(like), dtype=np.int64), same[1]]))
        self.same_texts += np.bincount(same_keys % PAIR, minlength=len(self.same_texts))

        link_text, link_pair = links[0] // (PAIR * PAIR), links[0] % (PAIR * PAIR)
        pairs, position, pair_texts = np.unique(link_pair, return_inverse=True, return_counts=True)
        return {
            "doc_id": doc_ids, "n_a": np.bincount(text_a, minlength=count), "n_b": np.bincount(text_b, minlength=count),
            "n_groups": np.bincount(text_of_group, minlength=count),
            "n_links": summed(np.append(text_of_group, np.arange(count)), np.append(size_a * size_b, [0] * count))[1],
            "groups_sha256": self._digests(a, b, group_a, group_b, last_a, last_b, size_a, size_b, text_a, text_b, count),
            "pairs": pairs, "pair_texts": pair_texts,
            "links": packed(link_text, position, links[1]), "same": packed(same_keys // PAIR, same_keys % PAIR, same_amounts)}

    def _unlike(self, a, b, group_a, group_b, plain, text_of_group):
        """Links in groups that are not ``plain``, as sums by text and pair, and
        those among them that join like tokens, as sums by text and token.
        Ids that a group repeats are counted first, so a long group without
        a common end costs no more than its distinct ids."""
        sides = []
        for ids, group in ((a, group_a), (b, group_b)):
            unlike = ~plain[group] if len(plain) else np.empty(0, dtype=bool)
            keys, amounts = summed(group[unlike] * PAIR + ids[unlike], np.ones(int(unlike.sum()), dtype=np.int64))
            sides.append((keys // PAIR, keys % PAIR, amounts, np.bincount(keys // PAIR, minlength=len(plain))))
        (owner, ids_a, amount_a, _), (_, ids_b, amount_b, distinct_b) = sides
        row, place = expanded(distinct_b[owner])
        other = (np.cumsum(distinct_b) - distinct_b)[owner[row]] + place
        text, left, right = text_of_group[owner[row]], ids_a[row], ids_b[other]
        amounts = amount_a[row] * amount_b[other]
        like = self.pair.same[left] == right
        return (summed((text * PAIR + left)[~like] * PAIR + right[~like], amounts[~like]),
                ((text * PAIR + left)[like], amounts[like]))

    def _digests(self, a, b, group_a, group_b, last_a, last_b, size_a, size_b, text_a, text_b, count):
        """Digest of each text's groups, written ``a1,a2|b1;a3|b2,b3``."""
        tokens_a, tokens_b = self.pair.first.size, len(self.pair.bytes_b)
        written = np.empty(len(a) + len(b), dtype=np.int64)
        written[np.arange(len(a)) + (np.cumsum(size_b) - size_b)[group_a]] = a + last_a * tokens_a
        written[np.arange(len(b)) + np.cumsum(size_a)[group_b]] = b + last_b * tokens_b + 2 * tokens_a
        stops = np.cumsum(np.bincount(text_a, minlength=count) + np.bincount(text_b, minlength=count)).tolist()
        return [hashlib.sha256(b"".join(map(self.pair.written.__getitem__, written[start:stop].tolist()))[:-1]).hexdigest()
                if stop > start else "" for start, stop in zip([0, *stops], stops)]


def chunks_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[str]]]:
    """Ids and texts in chunks that end once they hold ``CHUNK_BYTES``."""
    doc_ids, texts, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch)):
            doc_ids.append(doc_id)
            texts.append(text)
            held += len(text) + TEXT_COST
            if held >= CHUNK_BYTES:
                yield doc_ids, texts
                doc_ids, texts, held = [], [], 0
    if texts:
        yield doc_ids, texts


def compare_vocabularies(documents: DataFrame, first: str, second: str) -> DataFrame:
    """Per document: tokens in both vocabularies, groups of tokens between common
    ends, links (pairs of tokens in one group), and how common the links are.

    A link's count is the number of documents that hold its pair of ids.
    ``count_sum`` adds the counts of all links, ``n_best`` counts those whose
    count is the highest of their first id. Null and empty texts, and texts
    that a vocabulary does not spell byte by byte, have no tokens. Every
    row is a document, repeated ids too.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = ChunkAligner(vocabulary_pair(first, second))
        schema = pa.schema([(name, kinds[kind]) for name, kind in (part.split() for part in CHUNK_SCHEMA.split(", "))])
        for doc_ids, texts in chunks_of(batches):
            row = {"chunk": uuid.uuid4().hex, "same_texts": None, **aligner.align(doc_ids, texts)}
            yield pa.RecordBatch.from_arrays([pa.array([row[name]], schema.field(name).type) for name in schema.names],
                                             schema=schema)
        row = {"same_texts": aligner.same_texts}  # those of all chunks, once
        yield pa.RecordBatch.from_arrays([pa.array([row.get(name)], schema.field(name).type) for name in schema.names],
                                         schema=schema)

    kinds = {"string": pa.string(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
             "array<string>": pa.list_(pa.string())}
    chunks = stored(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, CHUNK_SCHEMA), "aligned")
    counts = stored(chunks.select(F.inline(F.arrays_zip("pairs", "pair_texts")))
                    .groupBy(F.col("pairs").alias("pair")).agg(F.sum("pair_texts").alias("texts")), "pairs")

    # Two numbers for each id of the first vocabulary: bounded by its size.
    size = text_encoder(first).size
    same, best = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
    for row in chunks.select(F.posexplode("same_texts")).groupBy("pos").agg(F.sum("col").alias("texts")).collect():
        same[row.pos] = row.texts
    for row in counts.groupBy(F.expr(f"pair div {PAIR}").alias("id")).agg(F.max("texts").alias("texts")).collect():
        best[row.id] = row.texts
    best = np.maximum(best, same)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                value = {name: batch.column(name)[row] for name in batch.schema.names}
                n_best, count_sum = np.zeros((2, len(value["doc_id"])), dtype=np.int64)
                found = value["found"].values.flatten() if value["found"].is_valid else [np.empty(0, np.int64)] * 2
                texts = np.zeros(len(value["pairs"]), dtype=np.int64)
                texts[np.asarray(found[0])] = np.asarray(found[1])
                text, position, amount = unpacked(value["links"].as_py())
                ids = np.asarray(value["pairs"].values)[position] // PAIR
                like_text, like, like_amount = unpacked(value["same"].as_py())
                for owner, count, a, times in ((text, texts[position], ids, amount),
                                               (like_text, same[like], like, like_amount)):
                    np.add.at(count_sum, owner, count * times)
                    np.add.at(n_best, owner, (count == best[a]) * times)
                yield pa.RecordBatch.from_arrays(
                    [*(value[name].values for name in TEXT_COLUMNS), pa.array(n_best), pa.array(count_sum),
                     value["groups_sha256"].values], names=[*TEXT_COLUMNS, "n_best", "count_sum", "groups_sha256"])

    found = (chunks.select("chunk", F.posexplode("pairs").alias("position", "pair")).join(counts, "pair")
             .groupBy("chunk").agg(F.collect_list(F.struct("position", "texts")).alias("found")))  # a chunk's own pairs
    return (chunks.where("chunk IS NOT NULL").drop("pair_texts", "same_texts").join(found, "chunk", "left")
            .mapInArrow(finish, RESULT_SCHEMA))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in the byte-level and the piece vocabulary."""
    return compare_vocabularies(read_table(spark, data_dir, "documents"), default_vocabulary(), default_pieces())
