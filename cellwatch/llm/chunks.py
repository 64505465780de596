"""BPE encoding that reuses the ids of text shared between documents.

A text is cut where a rolling hash of its last bytes says so, so documents
that share a passage share its chunks wherever it stands. Each distinct chunk
is encoded once per task. Ids at a cut may differ from those of the whole
text, so the stretch around each cut is encoded anew, from the last place
before it to the first place after it where encoding the whole text must
also start a new token.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cellwatch.llm.tables import read_table, slices, texts_of
from cellwatch.llm.tokens import TextEncoder, default_vocabulary, text_encoder

WINDOW = 32
MEAN_CHUNK = 512
CACHE_BYTES = 96 << 20
# A single space between two visible ASCII characters always begins a token:
# the split pattern takes a space only together with what follows it.
TOKEN_START = re.compile(rb"(?<=[!-~]) (?=[!-~])")

ENCODED_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def _byte_weights() -> np.ndarray:
    """A fixed random number for each byte value."""
    return np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint32)


def cut_points(data: bytes, weights: np.ndarray, mean_chunk: int = MEAN_CHUNK) -> np.ndarray:
    """Places to cut, each decided by the ``WINDOW`` bytes before it alone.

    The hash sums the weights of the window's bytes, each shifted by its
    distance; doubling the window five times takes five passes.
    """
    if len(data) <= WINDOW:
        return np.empty(0, dtype=np.int64)
    values = np.frombuffer(data, np.uint8)
    rolled = weights[values]
    width = 1
    while width < WINDOW:
        longer = rolled.copy()
        longer[width:] += rolled[:-width] * np.uint32(2 * width + 1)
        rolled, width = longer, 2 * width
    ends = np.flatnonzero(rolled[WINDOW - 1:-1] < (1 << 32) // mean_chunk) + WINDOW
    return ends[(values[ends] & 0xC0) != 0x80]  # never inside a character


class ChunkEncoder:
    """Encodes whole texts from chunks, holding the ids of recent chunks."""

    def __init__(self, encoder: TextEncoder, cache_bytes: int = CACHE_BYTES, mean_chunk: int = MEAN_CHUNK):
        self.encoder, self.cache_bytes, self.mean_chunk = encoder, cache_bytes, mean_chunk
        self.weights = _byte_weights()
        self.known: dict[bytes, tuple[int, int, bytes]] = {}
        self.held = self.reused = 0

    def encode(self, text: str) -> np.ndarray:
        """The ids of the whole text."""
        data = text.encode()
        cuts = cut_points(data, self.weights, self.mean_chunk)
        parts, pending, begin = [], b"", 0
        for end in [*cuts.tolist(), len(data)]:
            chunk, begin = data[begin:end], end
            first, last, ids = self._inner(chunk)
            if first < 0:  # nowhere to join: the stretch to encode anew grows over the chunk
                pending += chunk
                continue
            parts += [self._ids(pending + chunk[:first]), ids]
            pending = chunk[last:]
        parts.append(self._ids(pending))
        return np.frombuffer(b"".join(parts), "<u4")

    def _ids(self, data: bytes) -> bytes:
        return self.encoder.encode(data.decode()).astype("<u4").tobytes() if data else b""

    def _inner(self, chunk: bytes) -> tuple[int, int, bytes]:
        """First and last token start that the chunk shares with any text around
        it, and the ids between them; -1 if it has none."""
        if found := self.known.get(chunk):
            self.reused += 1
            return found
        if match := TOKEN_START.search(chunk):
            first = last = match.start()
            at = chunk.rfind(b" ")
            while at > first:
                if TOKEN_START.match(chunk, at):
                    last = at
                    break
                at = chunk.rfind(b" ", 0, at)
            found = first, last, self._ids(chunk[first:last])
        else:
            found = -1, -1, b""
        self.held += len(chunk) + len(found[2]) + 300
        if self.held > self.cache_bytes:
            self.known, self.held = {}, len(chunk) + len(found[2]) + 300
        self.known[chunk] = found
        return found


def encode_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: number of ids, digest of the ids, digest of the text
    decoded from them.

    The ids are those of encoding the whole text at once. Null and empty texts
    have none. Every row gives a row, repeated ones too; only ``doc_id`` and
    ``text`` are read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary)
        chunks = ChunkEncoder(encoder)
        for batch in slices(batches, 256):
            counts, ids_sha, text_sha = [], [], []
            for text in texts_of(batch):
                ids = chunks.encode(text)
                counts.append(len(ids))
                ids_sha.append(hashlib.sha256(ids.tobytes()).hexdigest())
                text_sha.append(hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()),
                 pa.array(text_sha, pa.string())], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", "text").mapInArrow(encode, ENCODED_SCHEMA)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents encoded and decoded."""
    return encode_documents(read_table(spark, data_dir, "documents"), default_vocabulary())
