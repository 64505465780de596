"""The comparison of two vocabularies against a plain version, on made-up texts."""

import glob
import hashlib
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cellwatch.llm import alignment, tables
from cellwatch.llm.tokens import default_vocabulary

WORDS = "river stone étés walking über greenish light seventeen moved thandble cloud ñandú 1234567 x==y ththsh$$$".split()


def prose(seed, words=60):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "s", ",", ".\n", "  "]) for _ in range(words))


TEXTS = [None, "", " ", "a", "a▁b", "  lead", "<s>x</s><|endoftext|><0x41>", "日本語の文章です", "x" * 3000, "\x01\x00\t", "end \n ",
         "ab " * 2000, *(prose(i) for i in range(20)), prose(0), "ﬁ é é 🙂🙂"]


def spell(token):
    """Bytes of a token in the visible spelling of byte-level vocabularies."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    table = {chr(byte): byte for byte in visible}
    table |= {chr(256 + i): byte for i, byte in enumerate(b for b in range(256) if b not in visible)}
    return bytes(table[char] for char in token)


def plain(texts):
    library, pieces = Tokenizer.from_file(default_vocabulary()), sentencepiece.SentencePieceProcessor(
        model_file=alignment.default_pieces())
    library.encode_special_tokens = True
    rows, counts = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = library.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        bytes_a = [spell(library.id_to_token(i)) for i in a]
        bytes_b = [bytes([i - 3]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        groups = []
        if b"".join(bytes_a) == whole == b"".join(bytes_b):
            at_a = at_b = 0
            group = ([], [])
            a, b, bytes_a, bytes_b = (list(reversed(side)) for side in (a, b, bytes_a, bytes_b))
            while a or b:
                if at_a <= at_b:
                    group[0].append(a.pop())
                    at_a += len(bytes_a.pop())
                else:
                    group[1].append(b.pop())
                    at_b += len(bytes_b.pop())
                if at_a == at_b:
                    groups.append(group)
                    group = ([], [])
        links = [(x, y) for left, right in groups for x in left for y in right]
        counts.update(set(links))
        rows.append((groups, links))
    best = {}
    for (x, _), count in counts.items():
        best[x] = max(best.get(x, 0), count)
    written = [";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
               for groups, _ in rows]
    return [(i, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
             sum(counts[link] == best[link[0]] for link in links), sum(counts[link] for link in links),
             hashlib.sha256(text.encode()).hexdigest() if text else "")
            for i, ((groups, links), text) in enumerate(zip(rows, written))]


@pytest.mark.parametrize("chunk_bytes", [500, 1 << 20])
def test_equals_plain_version(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(alignment, "CHUNK_BYTES", chunk_bytes)
    rows = [(i, text, "n", "x") for i, text in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id int, text string, chunk string, pairs string").repartition(2)
    result = alignment.compare_vocabularies(documents, default_vocabulary(), alignment.default_pieces())
    assert sorted(map(tuple, result.collect())) == plain(TEXTS)


def test_parts_do_not_change_the_result(monkeypatch):
    pair = alignment.vocabulary_pair(default_vocabulary(), alignment.default_pieces())
    texts = [text or "" for text in TEXTS] + [prose(7, 3000)]
    whole = alignment.ChunkAligner(pair).align([], texts)
    monkeypatch.setattr(alignment, "PART_BYTES", 50)
    parts = alignment.ChunkAligner(pair).align([], texts)
    assert all((whole[name] == parts[name]) if isinstance(whole[name], (list, bytes)) else (whole[name] == parts[name]).all()
               for name in whole)


def test_no_documents_and_only_empty_ones(spark):
    schema = "doc_id long, text string"
    for rows in ([], [(1, None), (None, "")]):
        result = alignment.compare_vocabularies(spark.createDataFrame(rows, schema), default_vocabulary(),
                                                alignment.default_pieces())
        assert sorted(map(tuple, result.collect()), key=str) == sorted([(i, 0, 0, 0, 0, 0, 0, "") for i, _ in rows], key=str)


def test_stored_tables_of_large_rows_are_read_in_small_groups(spark):
    wide = spark.range(0, 90, 1, 1).selectExpr(
        "id", "array_join(transform(sequence(1, 32768), i -> md5(string(id * 32768 + i))), '') AS text")
    table = tables.stored(wide, "wide")
    (folder,) = {path.rsplit("/", 1)[0].removeprefix("file://") for path in table.inputFiles()}
    files = [pq.ParquetFile(path).metadata for path in glob.glob(f"{folder}/*.parquet")]
    sizes = [file.row_group(i).total_byte_size for file in files for i in range(file.num_row_groups)]
    assert sum(sizes) > 90 << 20 and max(sizes) <= 3 * tables.GROUP_BYTES
    assert table.exceptAll(wide).isEmpty() and table.count() == 90
