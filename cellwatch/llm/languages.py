"""Language identification by cross-parsing.

Each language is learned as a suffix automaton of labelled text. A text is
parsed against it into the longest phrases that occur in the learned text;
the language that needs the fewest phrases, each weighed by the bits that
name a place in its learned text, wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.llm.tables import carrying, read_table, slices, texts_of

UNKNOWN = "und"
# Learned text per language, in bytes, and the most documents it comes from.
TRAINING_BYTES = 30_000
TRAINING_DOCUMENTS = 64
# Texts are parsed in stretches of this many bytes, side by side.
STRETCH = 256

LETTER = re.compile(r"[^\W\d_]")
LANGUAGE_SCHEMA = "doc_id long, lang_pred string, score double"


def letters_of(text: str) -> np.ndarray:
    """The text's UTF-8 bytes in lower case, other ASCII characters as single spaces."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    letter = (data >= 0x80) | ((data >= 0x61) & (data <= 0x7A))
    data = np.where(letter, data, np.uint8(0x20))
    return data[letter | np.append(True, letter[:-1])[:len(data)]]


def suffix_automaton(data: bytes) -> list[dict[int, int]]:
    """Transitions by state; paths from state 0 spell the substrings of ``data``."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for byte in data:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and byte not in moves[state]:
            moves[state][byte] = new
            state = link[state]
        if state >= 0:
            target = moves[state][byte]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while state >= 0 and moves[state].get(byte) == target:
                    moves[state][byte] = copy
                    state = link[state]
        last = new
    return moves


@dataclass(frozen=True)
class LanguageModel:
    """Learned text by language, in the order that settles ties."""

    samples: tuple[tuple[str, bytes], ...]

    @property
    def languages(self) -> list[str]:
        return [language for language, _ in self.samples]


class _Parser:
    """Counts phrases of many stretches at once by walking one table per language.

    An entry holds twice the place of the next state's row, plus 1 where the
    phrase ends before this byte. Column 0 is padding, which ends nothing.
    """

    def __init__(self, model: LanguageModel):
        known = sorted({byte for _, data in model.samples for byte in data})
        self.symbols = np.full(256, len(known) + 1, dtype=np.int32)  # the last column: in no learned text
        self.symbols[known] = np.arange(1, len(known) + 1)
        self.tables, self.bits = [], []
        width = len(known) + 2
        for _, data in model.samples:
            moves = suffix_automaton(data)
            restart = np.ones(width, dtype=np.int32)
            for byte, state in moves[0].items():
                restart[self.symbols[byte]] = 2 * state * width + 1
            restart[0] = 0
            table = np.tile(restart, (len(moves), 1))
            for state, targets in enumerate(moves):
                for byte, target in targets.items():
                    table[state, self.symbols[byte]] = 2 * target * width
            self.tables.append(table.ravel())
            self.bits.append(np.log2(len(data) + 1))

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits that each language needs for each text, as (texts, languages)."""
        parts, owners = [], []
        for index, text in enumerate(texts):
            symbols = self.symbols[letters_of(text)]
            count = max(1, -(-len(symbols) // STRETCH))
            parts += [symbols, np.zeros(count * STRETCH - len(symbols), dtype=np.int32)]
            owners += [index] * count
        columns = np.ascontiguousarray(np.concatenate(parts).reshape(-1, STRETCH).T)
        bits = np.empty((len(texts), len(self.tables)))
        for language, table in enumerate(self.tables):
            at = np.zeros(len(owners), dtype=np.int32)
            phrases = np.ones(len(owners), dtype=np.int32)
            for column in columns:
                at = table.take((at >> 1) + column)
                phrases += at & 1
            bits[:, language] = np.bincount(owners, phrases, len(texts)) * self.bits[language]
        return bits


@lru_cache(maxsize=2)
def _parser(model: LanguageModel) -> _Parser:
    return _Parser(model)


def learn_languages(documents: DataFrame, training_bytes: int = TRAINING_BYTES,
                    training_documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn every value of ``lang`` from labelled documents.

    Takes ``training_bytes`` of text per language, in pieces from up to
    ``training_documents`` documents that a hash of their id chooses. Rows
    without id, language or text are not learned from.
    """
    place = F.xxhash64("doc_id")
    labelled = documents.where("doc_id IS NOT NULL AND lang IS NOT NULL AND length(text) > 0")
    chosen = (labelled.groupBy("lang", F.pmod(place, F.lit(training_documents)).alias("slot"))
              .agg(F.min(F.struct(place.alias("place"), "doc_id")).alias("first"))
              .select("lang", "first.place", "first.doc_id"))
    size = 4 * training_bytes // training_documents
    piece = F.expr(f"substring(text, 1 + CAST(pmod(place, greatest(length(text) - {size}, 0) + 1) AS INT), {size})")
    rows = (labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])
            .select("lang", "place", piece.alias("piece")).collect())  # bounded by the two limits per language
    samples: dict[str, bytes] = {}
    for lang, _, text in sorted(rows):
        if LETTER.search(text):
            samples[lang] = (samples.get(lang, b"") + letters_of(text).tobytes())[:training_bytes]
    return LanguageModel(tuple(sorted(samples.items())))


def identify_languages(documents: DataFrame, model: LanguageModel, extra: tuple[str, ...] = ()) -> DataFrame:
    """The language of each row's whole text, and how sure it is.

    ``lang_pred`` is a learned language, or ``und`` with score 0 for a text
    that is null or has no letter, or if no language was learned. The score is
    the winner's share when each language weighs 2 to the power of minus its
    bits. Equal languages go to the first by name. ``extra`` names columns of
    ``documents`` to carry along; no others are read.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in slices(batches, 256):
            texts = texts_of(batch)
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            spoken = [i for i, text in enumerate(texts) if LETTER.search(text)] if model.samples else []
            if spoken:
                bits = _parser(model).code_lengths([texts[i] for i in spoken])
                best[spoken] = bits.argmin(axis=1)
                score[spoken] = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(names[best], pa.string()), pa.array(score),
                 *map(batch.column, extra)], names=["doc_id", "lang_pred", "score", *extra])

    return carrying(documents, identify, LANGUAGE_SCHEMA, extra)


def held_out() -> Column:
    """True for the third of the documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents, learned from those that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    model = learn_languages(documents.where(~held_out()))
    return identify_languages(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
