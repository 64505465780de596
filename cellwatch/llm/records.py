"""Token ids as length-delimited binary record files with an offset index.

A data file holds one record per document, in ascending document order:

    length    8 bytes, of the payload
    check     4 bytes, masked CRC-32 of the length bytes
    payload   document id (8 bytes), then 2 bytes per token id
              (4 where the vocabulary has over 65,536 ids)
    check     4 bytes, masked CRC-32 of the payload

All numbers are little-endian. The index file beside it holds the 8-byte
offset of each record, so a reader can fetch records in any order.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cellwatch.llm.tables import read_table, slices, texts_of
from cellwatch.llm.tokens import default_vocabulary, text_encoder
from cellwatch.session import scratch_path

END_OF_TEXT = 2
NULL_ID = -(1 << 63)
WRITTEN_SCHEMA = "part int, name string, records long, tokens long"
READ_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


@dataclass(frozen=True)
class RecordFile:
    """A finished data file: its records, and the ids in all files before it."""

    path: str
    records: int
    tokens: int
    start: int


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and shifted: data that contains its own checksums would
    otherwise have checksums that hide errors."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def unframe(data: bytes, at: int = 0) -> bytes:
    """The payload of the record that begins at ``at``; ValueError if damaged."""
    length = data[at:at + 8]
    end = at + 12 + int.from_bytes(length, "little")
    if data[at + 8:at + 12] != struct.pack("<I", masked_crc(length)) or len(data) < end + 4:
        raise ValueError(f"damaged record length at byte {at}")
    payload = data[at + 12:end]
    if data[end:end + 4] != struct.pack("<I", masked_crc(payload)):
        raise ValueError(f"damaged record at byte {at}")
    return payload


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a URI or an absolute path."""
    return fs.FileSystem.from_uri(uri)


def write_records(documents: DataFrame, folder: str, vocabulary: str, end_id: int = END_OF_TEXT) -> list[RecordFile]:
    """Encode all documents and write them in ascending ``doc_id`` order.

    Documents are dealt over tasks by ranges of ``doc_id``; each task encodes
    its range and writes one data file and one index. A task that runs again
    writes files of a new name, and only those of the attempt that counted are
    returned, in document order. Null or empty texts give ``end_id`` alone;
    null ids come first; repeated ids are all written, ordered by text.
    """
    encoder = text_encoder(vocabulary)
    kind = "<u2" if max(encoder.size, end_id + 1) <= 1 << 16 else "<u4"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(vocabulary), TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        target, root = open_folder(folder)
        target.create_dir(root, recursive=True)
        offsets, at, tokens = [], 0, 0
        with target.open_output_stream(f"{root}/{name}.rec") as out:
            for batch in slices(batches, 256):
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch)):
                    ids = np.append(encoder.encode(text), end_id).astype(kind)
                    record = frame(struct.pack("<q", NULL_ID if doc_id is None else doc_id) + ids.tobytes())
                    out.write(record)
                    offsets.append(at)
                    at += len(record)
                    tokens += len(ids)
        with target.open_output_stream(f"{root}/{name}.idx") as out:
            out.write(np.array(offsets, dtype="<u8").tobytes())
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "name": [name],
                                          "records": [len(offsets)], "tokens": [tokens]})

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files, start = [], 0
    for row in sorted(ordered.mapInArrow(write, WRITTEN_SCHEMA).collect()):  # one row for each file
        files.append(RecordFile(f"{folder}/{row.name}", row.records, row.tokens, start))
        start += row.tokens
    return files


def read_record(path: str, number: int, kind: str = "<u2") -> tuple[int, np.ndarray]:
    """Document id and token ids of one record, found through the index."""
    source, base = open_folder(path)
    with source.open_input_file(f"{base}.idx") as index:
        at = int.from_bytes(index.read_at(8, 8 * number), "little")
    with source.open_input_file(f"{base}.rec") as data:
        length = int.from_bytes(data.read_at(8, at), "little")
        payload = unframe(data.read_at(length + 16, at))
    return int.from_bytes(payload[:8], "little", signed=True), np.frombuffer(payload, kind, offset=8)


def read_files(spark: SparkSession, files: list[RecordFile], kind: str = "<u2") -> DataFrame:
    """One row per record of the files: where its ids start in the whole
    output, how many they are, and their CRC-32 as 4-byte numbers. Damaged
    records fail the job."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(batch.column(name).to_pylist() for name in ("path", "start"))):
                source, base = open_folder(path)
                with source.open_input_file(f"{base}.idx") as index:
                    count = index.size() // 8
                rows = []
                with source.open_input_stream(f"{base}.rec") as data:
                    for _ in range(count):
                        head = data.read(12)
                        payload = unframe(head + data.read(int.from_bytes(head[:8], "little") + 4))
                        doc_id = int.from_bytes(payload[:8], "little", signed=True)
                        ids = np.frombuffer(payload, kind, offset=8)
                        rows.append((None if doc_id == NULL_ID else doc_id, start, len(ids),
                                     zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)],
                                                     names=["doc_id", "start", "n_tokens", "ids_crc32"])

    listed = spark.createDataFrame([(file.path, file.start) for file in files], "path string, start long")
    return listed.mapInArrow(read, READ_SCHEMA)


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as record files under the shared checkpoint folder
    and read them back."""
    vocabulary = default_vocabulary()
    kind = "<u2" if text_encoder(vocabulary).size <= 1 << 16 else "<u4"
    files = write_records(read_table(spark, data_dir, "documents"), scratch_path(spark, "token-records"), vocabulary)
    return read_files(spark, files, kind)
