"""The learned part of the personal-data search, on documents made up here."""

import random

import pytest

from cellwatch.llm import personal

WORDS = ["river", "stone", "walks", "über", "green", "light", "seven", "moved", "below", "cloud", "ñandú"]


def card(pick):
    digits = "4" + "".join(pick.choice("0123456789") for _ in range(14))
    return next(digits + last for last in "0123456789" if personal.passes_luhn(digits + last))


def item(pick, kind, loose):
    """A made-up address or number, as the patterns know it or written loosely."""
    if kind == "email":
        return f"{pick.choice(WORDS[:3])}.{pick.randrange(99)}{' @ ' if loose else '@'}mail{pick.randrange(9)}.example.com"
    if kind == "ip":
        return ("[.]" if loose else ".").join(str(pick.randrange(256)) for _ in range(4))
    if kind == "card":
        digits = card(pick)
        return ".".join(digits[i:i + 4] for i in range(0, 16, 4)) if loose else digits
    area, last = pick.randrange(200, 999), pick.randrange(1000, 9999)
    return f"({area}) 555-{last}" if loose else f"+1 ({area}) 555-{last}"


def document(seed, loose):
    """Text with one item of each kind, and where they stand."""
    pick, text, spans = random.Random(seed), "", set()
    for kind in pick.sample(personal.KINDS, 4):
        text += " ".join(pick.choices(WORDS, k=pick.randint(8, 20))) + f" {pick.randrange(3000)} tons on "
        written = item(pick, kind, loose)
        spans.add((kind, len(text), len(text) + len(written)))
        text += written + " and "
    return text, spans


@pytest.fixture(scope="module")
def fitted(spark):
    rows = [(i, document(i, False)[0]) for i in range(300)] + [(None, "7 @"), (300, None), (301, "")]
    return personal.learn_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))


def listed(row):
    return {(kind, int(a), int(b)) for kind, a, b in (s.split(":") for s in row.spans.split(",") if s)}


def test_loose_writings_in_unseen_documents(spark, fitted):
    unseen = {i: document(i, True) for i in range(1000, 1200)}
    rows = [(i, text, 1) for i, (text, _) in unseen.items()]
    frame = spark.createDataFrame(rows, "doc_id long, text string, spans int")  # a clashing name
    found = {row.doc_id: listed(row) for row in personal.find_personal_data(frame, fitted).collect()}
    right = sum(len(found[i] & spans) for i, (_, spans) in unseen.items())
    assert right >= 0.9 * sum(len(spans) for _, spans in unseen.values())
    assert right >= 0.9 * sum(map(len, found.values()))


def test_long_texts_are_tagged_like_short_ones(fitted, monkeypatch):
    text = " ".join(document(i, True)[0] for i in range(40))
    whole = personal.tag_texts(fitted, [text, "", text[:500]])
    monkeypatch.setattr(personal, "PIECE", 300)
    pieces = personal.tag_texts(fitted, [text, "", text[:500]])
    assert len(whole[0]) > 100 and not whole[1]
    assert len(set(whole[0]) ^ set(pieces[0])) <= 0.02 * len(whole[0])


def test_added_spans_hold_whole_numbers_and_names():
    text = "x +1 (826) 555-4081 y jane.doe @ example.com 17"
    tagged = [("phone", 1, 17), ("email", 24, 44)]
    added = personal._added(text, {kind: [] for kind in personal.KINDS}, tagged)
    assert [text[a:b] for kind in ("phone", "email") for a, b in added[kind]] == [
        "+1 (826) 555-4081", "jane.doe @ example.com"]
    assert personal._added(text, {"email": [], "ip": [], "card": [], "phone": [(5, 9)]}, tagged)["phone"] == []


def test_training_windows_hold_spans_of_the_whole_text():
    text = "word " * 3000 + "4111 1111 1111 1111" + " word" * 20
    windows = list(personal.training_windows(text, 4, 3))
    assert len(windows) == 4 * personal.WRITINGS and all(tags.max() == 3 for _, tags in windows)
    assert not list(personal.training_windows("no marks", 4, 3))
