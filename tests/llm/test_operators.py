"""The training-text operators against plain versions, on small made-up rows.

All names, numbers and addresses in the texts are made up for the tests.
"""

import hashlib
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cellwatch.llm import (boosting, chat, chunks, duplicates, languages, licenses, packing, personal, quality, records,
                           shingles, tagger, vectors)
from cellwatch.llm.tokens import default_vocabulary, text_encoder

WORDS = ["river", "stone", "été", "walks", "über", "green", "light", "seven", "moved", "below", "cloud", "ñandú"]


def prose(seed, words=120):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "s", ",", ".\n"]) for _ in range(words))


ODD_TEXTS = [None, "", " ", "\n\n  x", "a  <|endoftext|> b", "<turn>\\<says></turn>", "!!!", "日本語", "x" * 5000,
             "one two", " " * 3000 + "end"]


@pytest.fixture(scope="module")
def documents(spark):
    texts = [*ODD_TEXTS, *(prose(i) for i in range(12)), prose(0), prose(1, 40000)]
    rows = [(i, text, "en" if i % 2 else "fr", "made-up", 7) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, prose(5), None, None, None)],
                                 "doc_id long, text string, lang string, source string, size long").repartition(3)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_vocabulary())


def library_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_library(library):
    encoder = text_encoder(default_vocabulary())
    for text in [*ODD_TEXTS[1:], prose(3, 2000), " \n" * 700_000 + "x"]:
        assert encoder.encode(text).tolist() == library_ids(library, text)
        assert encoder.decode(encoder.encode_plain(text)) == text


@pytest.mark.parametrize("mean_chunk", [8, 64, 512])
def test_chunked_encoding_equals_whole(library, mean_chunk):
    encoder = chunks.ChunkEncoder(text_encoder(default_vocabulary()), mean_chunk=mean_chunk)
    shared = prose(8, 900)
    for text in [*ODD_TEXTS[1:], shared, "new start " + shared, shared + shared]:
        assert encoder.encode(text).tolist() == library_ids(library, text)
    assert encoder.reused > 0


def test_encoded_documents_round_trip(documents):
    rows = chunks.encode_documents(documents, default_vocabulary()).collect()
    texts = documents.select("doc_id", "text").collect()
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    assert sorted((r.doc_id or -1, r.decoded_sha256) for r in rows) == sorted((r.doc_id or -1, digest(r.text)) for r in texts)


def test_packing_places_every_id_once(documents, library):
    rows = packing.pack_documents(documents, default_vocabulary(), sequence_tokens=256).toPandas()
    texts = {r.doc_id: r.text for r in documents.collect()}
    for doc_id, pieces in rows[rows.doc_id != 3].dropna().groupby("doc_id"):
        ids, at = np.array([*library_ids(library, texts[doc_id]), 1], dtype="<u4"), 0
        for piece in pieces.sort_values("start").itertuples():
            assert piece.start == at and piece.ids_crc32 == zlib.crc32(ids[at:at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids) == pieces.doc_tokens.iloc[0]
    for _, pieces in rows.groupby("sequence_id"):
        pieces = pieces.sort_values("offset")
        assert pieces.offset.tolist() == [0, *pieces.length.cumsum()[:-1]] and pieces.length.sum() <= 256
    assert 256 * rows.sequence_id.nunique() - rows.length.sum() < 3 * 256  # less than one sequence for each task


def test_records_round_trip(spark, documents, library, scratch_dir):
    files = records.write_records(documents, f"file://{scratch_dir}/records", default_vocabulary())
    rows = records.read_files(spark, files).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in documents.collect()), key=lambda i: (i is not None, i))
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    doc_id, ids = records.read_record(files[-1].path, files[-1].records - 1)
    text = {r.doc_id: r.text for r in documents.collect()}[doc_id]
    assert ids.tolist() == [*library_ids(library, text), 2]
    damaged = bytearray(records.frame(b"payload"))
    damaged[14] ^= 1
    with pytest.raises(ValueError):
        records.unframe(bytes(damaged))


def test_chat_reads_back(spark):
    said = [(1, 0, "user", r"\<turn> </turn> \\"), (1, 1, "assistant", "a<says>b<|endoftext|>"), (1, 2, None, None),
            (2, 5, "assistant", "second"), (2, 4, "assistant", "first\\"), (None, 0, "user", "x")]
    turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    rows = {r.conv_id: r for r in chat.formatted_conversations(turns, default_vocabulary()).collect()}
    for conv_id, row in rows.items():
        own = sorted((t, r or "", x or "") for c, t, r, x in said if c == conv_id)
        trained = "".join(x for _, r, x in own if r == "assistant")
        assert row.n_turns == len(own) and row.loss_chars == len(trained)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()


def test_text_counts():
    for text in [*ODD_TEXTS[1:], "a b c a b c a\nx\nx\n \n", prose(1), "a a a a"]:
        words = [w for w in re.split("[ \t-\r]+", text) if w]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(quality.WHITE_SPACE)]
        assert quality.text_statistics(text)[0] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated)]


def test_boosted_trees_learn_and_stay_monotone():
    random_ = np.random.default_rng(1)
    values = random_.random((3000, 3))
    labels = (values[:, 0] + 0.3 * np.sin(9 * values[:, 1]) > 0.6).astype(float)
    trees = boosting.fit_boosted_trees(values[:2000], labels[:2000], np.array([1, 0, -1]))
    assert ((trees.scores(values[2000:]) > 0.5) == labels[2000:]).mean() > 0.95
    line = np.tile(values[:50], (40, 1, 1))
    line[:, :, 0] = np.linspace(0, 1, 40)[:, None]
    assert (np.diff(trees.scores(line.reshape(-1, 3)).reshape(40, 50), axis=0) >= -1e-12).all()


def test_quality_without_labels_keeps_what_rules_keep(spark, documents):
    model = quality.fit_quality_model(documents, spark.createDataFrame([], "doc_id long, quality long"))
    rows = {r.doc_id: r for r in quality.rate_documents(documents, model).collect()}
    assert rows[0].n_words == 0 and rows[0].base_failed and not rows[0].kept and rows[12].kept != rows[12].base_failed


def test_languages_of_held_out_text(spark, sf_small):
    documents = spark.read.parquet(f"{sf_small}/documents.parquet")
    found = languages.document_languages(spark, sf_small).join(documents.select("doc_id", "lang"), "doc_id")
    assert found.where("held_out").agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] > 0.97


def test_languages_of_odd_rows(documents):
    model = languages.learn_languages(documents)
    rows = {r.doc_id: r for r in languages.identify_languages(documents, model).collect()}
    assert {rows[i].lang_pred for i in (0, 1, 2, 6)} == {"und"} and rows[7].lang_pred in ("en", "fr")
    assert languages.identify_languages(documents, languages.LanguageModel(())).where("lang_pred != 'und'").isEmpty()


def test_exact_personal_data_equals_patterns():
    text = ("x a.b@c.example.com_y@d.example.org, 10.0.0.1 999.1.1.1 1.2.3.4.5 +1 (555) 010-0199 @@ a@b "
            "4111 1111 1111 1111 or 4111111111111112")
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
                "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    found = personal.find_exact(text)
    for kind, pattern in patterns.items():
        spans = [m.span() for m in re.finditer(pattern, text)]
        assert set(found[kind]) <= set(spans) and (kind != "email" or found[kind] == spans)
    assert [text[a:b] for a, b in found["card"]] == ["4111 1111 1111 1111"]
    assert "999.1.1.1" not in [text[a:b] for a, b in found["ip"]] and len(found["ip"]) == 2
    assert personal.redact("to a@b.cc now", personal.find_exact("to a@b.cc now")) == "to [email] now"


def test_best_tags_equals_plain_search():
    random_ = np.random.default_rng(2)
    scores, transitions = random_.normal(0, 3, (60, 3)), random_.normal(size=(3, 3))
    scores[::7, 0] += 30
    begins = np.zeros(60, dtype=bool)
    begins[[0, 25]] = True
    expected = []
    for part in (scores[:25], scores[25:]):
        total, back = part[0] + transitions[0], []
        for row in part[1:]:
            back.append((total[:, None] + transitions).argmax(axis=0))
            total = (total[:, None] + transitions).max(axis=0) + row
        path = [int((total + transitions[:, 0]).argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        expected += path[::-1]
    assert tagger.best_tags(scores, begins, transitions).tolist() == expected


def test_licences_in_other_spellings(spark):
    text = "The MIT License (MIT)\n\nCopyright (c) 2020 A. Person\n\n" + licenses.KNOWN_TEXTS[0][1].upper()
    rows = [(1, text), (2, None), (3, ""), (4, "word\nReleased under the MIT Licence.\r\n"), (5, "MIT")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license, r.whole_text) for r in found) == [(1, "MIT", True), (4, "MIT", False)]


def test_full_licence_texts(spark):
    files = {path.stem: path.read_text() for path in Path(licenses.__file__).with_name("license_texts").iterdir()}
    moved = files["GPL-2.0"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
                                     "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA")
    own = "You may read this text aloud on Sundays."  # made up for this test
    texts = [*files.items(), ("GPL-2.0", moved), ("Apache-2.0", files["Apache-2.0"].split("   APPENDIX")[0]),
             ("Sunday", own.upper())]
    further = spark.createDataFrame([("Sunday", own), ("None", "--"), ("None", None)], "license string, text string")
    found = licenses.scan_licenses(spark.createDataFrame(
        [*enumerate(text for _, text in texts), (99, "\n")], "doc_id long, text string"), further)
    assert {"Apache-2.0", "MPL-2.0", "GPL-3.0", "LGPL-3.0", "CC0-1.0"} <= files.keys() and moved != files["GPL-2.0"]
    assert sorted((r.doc_id, r.license) for r in found.where("whole_text").collect()) == [
        (i, name) for i, (name, _) in enumerate(texts)]


def test_licences_beside_copyright_statements(spark):
    mit, bsd = (dict(reversed(licenses.KNOWN_TEXTS[:10]))[name] for name in ("MIT", "BSD-3-Clause"))
    gpl = Path(licenses.__file__).with_name("license_texts").joinpath("GPL-2.0.txt").read_text()
    # Names and years are made up for this test.
    texts = [("MIT", "Copyright (c) 2021 Acme. Licensed under the MIT License."),
             ("MIT", "Copyright 2021 J. Doe Jr. and Acme, Inc. Released under the MIT License."),
             ("MIT", " ".join(f"MIT License Copyright (c) 2020 Jane {mit}".split())),
             ("BSD-3-Clause", f"Copyright (c) 2020, Jane\nAll rights reserved.\n\n{bsd}"),
             ("BSD-3-Clause", f"Copyright Acme Inc.\r\n\r\n{bsd}"),
             ("GPL-2.0", " ".join(gpl.split())),
             (None, "Copyright (c) 2021 Acme. Ask before use. Licensed under the MIT License.")]
    found = licenses.scan_licenses(spark.createDataFrame(
        [*enumerate(text for _, text in texts)], "doc_id long, text string")).where("whole_text").collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (name, _) in enumerate(texts) if name]


def test_signatures_estimate_weighted_similarity():
    elements = shingles.mix(np.arange(60, dtype=np.uint64))
    one, other = np.linspace(0.2, 4, 60), np.linspace(4, 0.2, 60)
    first, second = shingles.dart_signatures([elements, elements], [one, other], 8192)
    assert abs((first == second).mean() - np.minimum(one, other).sum() / np.maximum(one, other).sum()) < 0.03


@pytest.mark.parametrize("task_shingles", [300, 2_000, 12_000])
def test_duplicate_classes_equal_brute_force(spark, monkeypatch, task_shingles):
    monkeypatch.setattr(duplicates, "TASK_SHINGLES", task_shingles)
    pick, texts = random.Random(4), [None, "", "two words", "Two  words!"]
    for family in range(4):
        base = prose(100 + family, 150).split()
        for _ in range(8):
            copy = list(base)
            for _ in range(pick.randrange(5)):
                copy[pick.randrange(150)] = "changed"
            texts.append(" ".join(copy))
    sets = [set(shingles.shingles(text or "").tolist()) for text in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and len(a & b) >= 0.8 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    frame = spark.createDataFrame([*enumerate(texts), (None, "x")], "doc_id long, text string")
    assert dict(duplicates.group_duplicates(frame).collect()) == dict(enumerate(group))


def test_only_pairs_with_a_common_band_are_linked():
    sets, apart = [np.arange(10, dtype=np.uint64)] * 2, np.array([[1, 2], [3, 4]])
    assert duplicates.link_similar(sets, np.array([5, 6]), apart).tolist() == [5, 6]
    assert duplicates.link_similar(sets, np.array([5, 6]), apart % 2).tolist() == [5, 5]


def test_near_copies_in_other_scripts_and_quotes(spark):
    pick = random.Random(6)
    chinese = "".join(pick.choice("天地人你我他山水火木金土日月星云雨风花鸟") for _ in range(220))
    english = prose(9, 150)
    texts = [chinese, chinese[:100] + "新" + chinese[101:], english.replace(" walks ", ' "walks" '),
             english.replace(" walks ", " \u201cwalks\u201d\u00a0"), prose(10, 150), chinese[::-1]]
    frame = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert dict(duplicates.group_duplicates(frame).collect()) == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 5}
    accented = "e\u0301te\u0301 Größe naïve"
    assert len(shingles.word_hashes(accented)) == 3


def test_training_windows_come_from_the_whole_text():
    places = [place for seed in range(300) for place in personal.drawn(iter(range(40)), 4, seed)]
    assert len(places) == 1200 and all(10 <= places.count(place) <= 55 for place in range(40))
    assert personal.drawn(iter("ab"), 4, 1) == ["a", "b"]


def test_vector_links_equal_brute_force(spark):
    random_ = np.random.default_rng(3)
    centres = random_.normal(size=(5, 16))
    values = [(centres[i % 5] + random_.normal(0, 0.08, 16)).tolist() for i in range(60)]
    rows = [(i, v, i % 2) for i, v in enumerate(values)] + [(60, values[0], 0), (61, None, 0), (62, [0.0] * 16, 0),
                                                           (63, [float("nan")] * 16, 0), (64, values[0], None)]
    found = {r.vec_id: r for r in vectors.link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    usable = [r for r in rows if r[0] <= 60]
    units = np.array([r[1] for r in usable]) / np.linalg.norm([r[1] for r in usable], axis=1)[:, None]
    close = (units @ units.T >= 0.98) & np.equal.outer([r[2] for r in usable], [r[2] for r in usable])
    assert [found[r[0]].n_links for r in usable] == (close.sum(axis=1) - 1).tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in (61, 62, 63, 64))


def test_vector_links_at_the_threshold_in_a_large_table(spark, monkeypatch):
    plan = vectors.plan_bands(30_000_000, vectors.COSINE)
    monkeypatch.setattr(vectors, "plan_bands", lambda rows, cosine: plan)
    random_, pairs = np.random.default_rng(5), 3000
    first, other = random_.normal(size=(2, pairs, 64))
    first /= np.linalg.norm(first, axis=1)[:, None]
    other -= (first * other).sum(axis=1)[:, None] * first
    other /= np.linalg.norm(other, axis=1)[:, None]
    cosine = random_.uniform(0.98001, 0.981, pairs)[:, None]
    values = np.concatenate([first, cosine * first + np.sqrt(1 - cosine ** 2) * other])
    found = vectors.link_vectors(spark.createDataFrame(
        [(i, v, 0) for i, v in enumerate(values.tolist())], "vec_id long, embedding array<double>, label int"))
    assert found.where("n_links = 0").count() / 2 <= 0.002 * pairs


def test_pipeline_stages(spark, sf_small):
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "quality rules", "language", "near duplicates", "personal data", "packing"]
    packed = corpus_pipeline.run(spark, sf_small)
    kept = packed.select("doc_id").distinct().count()
    assert 600 < kept < 1000


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    assert duplicates.group_duplicates(empty).isEmpty()
    assert packing.pack_documents(empty, default_vocabulary()).isEmpty()
    assert personal.find_personal_data(empty, personal.learn_personal_data(empty)).isEmpty()
    assert licenses.scan_licenses(empty).isEmpty()
