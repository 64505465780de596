"""Personal data in text: exact patterns, and a learned tagger for looser writings.

The patterns find e-mail addresses, IPv4 addresses, card numbers and
international phone numbers. The tagger learns from what they find, written
in the ways that people use as well (phone numbers without country code,
card numbers with dots, addresses with spaces round the @), and adds the
spans that the patterns miss.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.llm.tables import carrying, read_table, slices, texts_of
from cellwatch.llm.tagger import Tagger, best_tags, character_codes, fit_tagger

KINDS = ("email", "ip", "card", "phone")
# Every span holds one of these, so a window without any needs no tagging.
TRIGGER = re.compile(r"[0-9@]")
WINDOW, STRIDE = 64, 32
# Labelled documents that the tagger is fitted on, chosen by a hash of their id:
# with the windows below about as many as the fit takes in.
TRAINING_DOCUMENTS = 1500
# Places in each of them, drawn from its whole text, and how often each is written anew.
TRAINING_WINDOWS, WRITINGS = 4, 6
# Long texts are tagged in pieces of this many characters that see this far beyond their ends.
PIECE, MARGIN = 1 << 16, 4 * WINDOW
# Digits that a span of the tagger may hold.
DIGITS = {"email": (0, 99), "ip": (4, 12), "card": (16, 19), "phone": (9, 15)}

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int]
SPAN_SCHEMA = ("doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, "
               "redacted string")


def _emails(text: str) -> list[Span]:
    """From each @ the name is read backwards, which stays linear in long runs."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (match := DOMAIN.match(text, at)):
            free = match.end()
            found.append((start, free))
        at = text.find("@", max(free, at + 1))
    return found


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find_exact(text: str) -> dict[str, list[Span]]:
    """Spans that the patterns and their checks accept, by kind."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    if "@" in text:
        found["email"] = _emails(text)
    if TRIGGER.search(text):
        found["ip"] = [m.span() for m in ADDRESS.finditer(text)
                       if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split("."))]
        found["card"] = [m.span() for m in CARD.finditer(text)
                         if 16 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits)]
        found["phone"] = [m.span() for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _loosen(kind: str, written: str, random: np.random.Generator) -> str:
    """The same thing written in a way that the patterns do not know."""
    digits = _digits(written)
    mark = str(random.choice([".", "-", " "]))
    if kind == "email":
        return written.replace("@", str(random.choice([" @ ", "(@)", " @", "@ "])))
    if kind == "phone" and len(digits) >= 10:
        area, first, last = digits[-10:-7], digits[-7:-4], digits[-4:]
        return str(random.choice([f"({area}) {first}-{last}", mark.join((area, first, last)), f"0{area} {first}{last}"]))
    if kind == "card":
        return random.choice([".", "/", "  "]).join(digits[i:i + 4] for i in range(0, len(digits), 4))
    if kind == "ip":
        return written.replace(".", str(random.choice(["[.]", " . "])))
    return written


def _plain_number(random: np.random.Generator) -> str:
    """A date, a time, an amount, a version or a count: numbers that are nobody's data."""
    a, b, c = (int(n) for n in random.integers(1, (29, 13, 1000)))
    return str(random.choice([f"20{a:02}-{b:02}-{a:02}", f"{a}.{b}.20{a:02}", f"{b}:{a + 30}", f"{a},{c:03}.{b:02}",
                              f"{b}.{a}.{c}", f"{c * 7919}", f"{c}", f"{a},{c:03},{c:03}"]))


def _rewritten(text: str, spans: list[tuple[int, int, str]], random: np.random.Generator) -> tuple[str, list[int]]:
    """The text with other digits in its spans, half of these loosened and some
    next to plain numbers; and the tag of each of its characters."""
    pieces: list[tuple[str, int]] = []
    at = 0
    for start, end, kind in spans:
        written = text[start:end]
        if kind == "ip":
            written = ".".join(str(part) for part in random.integers(0, 256, 4))
        else:
            written = re.sub("[0-9]", lambda _: str(random.integers(10)), written)
        if random.random() < 0.5:
            written = _loosen(kind, written, random)
        pieces.append((text[at:start], 0))
        if random.random() < 0.2 and text[at:start][-1:].isspace():
            pieces.append((_plain_number(random) + " ", 0))
        pieces.append((written, KINDS.index(kind) + 1))
        if random.random() < 0.2 and text[end:end + 1].isspace():
            pieces.append((" " + _plain_number(random), 0))
        at = end
    pieces.append((text[at:], 0))
    return "".join(piece for piece, _ in pieces), [tag for piece, tag in pieces for _ in piece]


def training_windows(text: str, places: int, seed: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Codes and tags of windows round ``places`` of the text's digits and @,
    drawn from all of it, each in ``WRITINGS`` writings."""
    spans, free = [], 0
    for start, end, kind in sorted((a, b, kind) for kind, found in find_exact(text).items() for a, b in found):
        if start >= free:
            spans.append((start, end, kind))
            free = end
    starts = [start for start, _, _ in spans]
    random = np.random.default_rng(seed)
    for place in drawn((match.start() for match in TRIGGER.finditer(text)), places, seed):
        begin, end = max(0, place - WINDOW), place + WINDOW
        near = spans[max(0, bisect_left(starts, begin) - 1):bisect_left(starts, end)]
        near = [span for span in near if span[1] > begin]
        if near:
            begin, end = min(begin, near[0][0]), max(end, near[-1][1])
        for _ in range(WRITINGS):
            written, tags = _rewritten(text[begin:end], [(a - begin, b - begin, kind) for a, b, kind in near], random)
            marks = [match.start() for match in TRIGGER.finditer(written)]
            first = max(0, int(random.choice(marks)) - int(random.integers(4, WINDOW - 4)))
            parts = character_codes(written)[first:first + WINDOW], np.array(tags[first:first + WINDOW])
            yield tuple(np.pad(part, (0, WINDOW - len(part))) for part in parts)


def drawn(items: Iterator, count: int, seed: int) -> list:
    """``count`` of the items, each with the same chance, holding no more than these at a time."""
    random, kept = np.random.default_rng(seed), []
    for number, item in enumerate(items):
        place = number if number < count else int(random.integers(number + 1))
        if place < count:
            kept[place:place + 1] = [item]
    return kept


def learn_personal_data(documents: DataFrame, training_documents: int = TRAINING_DOCUMENTS,
                        training_windows_each: int = TRAINING_WINDOWS) -> Tagger | None:
    """Fit the tagger on at most ``training_documents`` documents that hold a
    digit or an @, round at most ``training_windows_each`` places of each, drawn
    from its whole text; None if there are none."""
    marked = documents.where("doc_id IS NOT NULL").where(F.col("text").rlike("[0-9@]"))
    place = F.xxhash64("doc_id")
    chosen = marked.select("doc_id").distinct().orderBy(place, "doc_id").limit(training_documents)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 256):
            rows = [window for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch))
                    for window in training_windows(text, training_windows_each, doc_id & 0x7FFFFFFF)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.astype(np.uint8).tobytes() for part in parts], pa.binary())
                 for parts in (zip(*rows) if rows else ([], []))], names=["codes", "tags"])

    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .mapInArrow(label, "codes binary, tags binary").distinct().toArrow())
    if not rows.num_rows:
        return None
    windows = sorted(zip(rows["codes"].to_pylist(), rows["tags"].to_pylist()))  # the same fit for any order of rows
    codes, tags = (np.frombuffer(b"".join(column), np.uint8).reshape(-1, WINDOW).astype(np.int64)
                   for column in zip(*windows))
    return fit_tagger(codes, tags, len(KINDS) + 1)


def tag_texts(tagger: Tagger, texts: list[str]) -> list[list[tuple[str, int, int]]]:
    """Tagged spans of each text, in memory that does not grow with their length.

    Long texts are cut into pieces that see ``MARGIN`` characters beyond their
    ends; a span belongs to the piece it starts in.
    """
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    pieces = [(index, begin) for index, text in enumerate(texts) for begin in range(0, len(text), PIECE)
              if TRIGGER.search(text, begin, begin + PIECE + MARGIN)]
    while pieces:
        count, size = 0, 0
        while count < len(pieces) and size < 4 * PIECE:
            size += min(PIECE, len(texts[pieces[count][0]]) - pieces[count][1])
            count += 1
        group, pieces = pieces[:count], pieces[count:]
        tagged = _tag_pieces(tagger, [texts[i][max(0, begin - MARGIN):begin + PIECE + MARGIN] for i, begin in group])
        for (index, begin), spans in zip(group, tagged):
            shift = max(0, begin - MARGIN)
            for kind, start, end in spans:
                start, end = start + shift, end + shift
                if begin <= start < begin + PIECE and (not found[index] or start >= found[index][-1][2]):
                    found[index].append((kind, start, end))
    return found


def _tag_pieces(tagger: Tagger, texts: list[str]) -> list[list[tuple[str, int, int]]]:
    """Tagged spans of each text.

    Windows overlap by half. Where two meet, their scores are blended, more of
    the one that sees more on both sides; one path per text then decides.
    """
    owners, begins = [], []
    for index, text in enumerate(texts):
        hits = np.flatnonzero(np.isin(character_codes(text), [*range(16, 26), 32]))
        last = hits // STRIDE
        for begin in np.unique(np.concatenate([last, last - 1])):
            owners.append(index)
            begins.append(int(begin) * STRIDE)
    if not owners:
        return [[] for _ in texts]
    padded = [np.pad(character_codes(text), (STRIDE, WINDOW)) for text in texts]
    codes = np.stack([padded[i][b + STRIDE:b + STRIDE + WINDOW] for i, b in zip(owners, begins)])
    scores = np.concatenate([tagger.emissions(codes[i:i + 2048].T).transpose(1, 0, 2)
                             for i in range(0, len(codes), 2048)])
    weight = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(np.float32)
    halves: dict[tuple[int, int], list] = {}
    for row, (index, begin) in enumerate(zip(owners, begins)):
        for half in (0, 1):
            part = slice(half * STRIDE, (half + 1) * STRIDE)
            halves.setdefault((index, begin + half * STRIDE), []).append((scores[row, part], weight[part, None]))
    places = sorted(place for place in halves if 0 <= place[1] < len(texts[place[0]]))
    blended = np.concatenate([sum(s * w for s, w in halves[p]) / sum(w for _, w in halves[p]) for p in places])
    first = np.zeros(len(blended), dtype=bool)
    first[::STRIDE] = [i == 0 or places[i - 1] != (p[0], p[1] - STRIDE) for i, p in enumerate(places)]
    tags = best_tags(blended, first, tagger.transitions)
    starts = np.flatnonzero((tags > 0) & (first | (tags != np.append(0, tags[:-1]))))
    ends = np.flatnonzero((tags > 0) & np.append(first[1:] | (tags[1:] != tags[:-1]), True)) + 1
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    for start, end in zip(starts.tolist(), ends.tolist()):
        index, begin = places[start // STRIDE]
        begin += start % STRIDE
        found[index].append((KINDS[tags[start] - 1], begin, min(begin + end - start, len(texts[index]))))
    return found


def _plausible(kind: str, written: str) -> bool:
    """Whether a tagged span passes the checks of its kind."""
    digits, (least, most) = _digits(written), DIGITS[kind]
    if not least <= len(digits) <= most:
        return False
    if kind == "email":
        return 0 < written.find("@") < len(written) - 3
    if kind == "ip":
        parts = re.findall("[0-9]+", written)
        return len(parts) == 4 and all(int(part) <= 255 for part in parts)
    return kind != "card" or passes_luhn(digits)


def _whole(kind: str, text: str, start: int, end: int, free: int) -> Span:
    """The span from its first to its last character that can be part of it,
    with the rest of the name, word or number at either end, but from ``free`` on."""
    inner = str.isalnum if kind == "email" else lambda c: c in "0123456789"
    opening = "" if kind == "email" else "(+"
    start = max(start, free)
    while start < end and not (inner(text[start]) or text[start] in opening):
        start += 1
    while end > start and not inner(text[end - 1]):
        end -= 1
    if start < end:
        while start > free and (text[start - 1] in LOCAL if kind == "email" else inner(text[start - 1]) and inner(text[start])):
            start -= 1
        while end < len(text) and inner(text[end]):
            end += 1
    return start, end


def _added(text: str, exact: dict[str, list[Span]], tagged: list[tuple[str, int, int]]) -> dict[str, list[Span]]:
    """Plausible tagged spans, made whole, that touch no exact or earlier one."""
    taken = sorted(span for spans in exact.values() for span in spans)
    added: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    free = near = 0
    for kind, start, end in tagged:
        if end <= free:
            continue
        start, end = _whole(kind, text, start, end, free)
        free = max(free, end)
        while near < len(taken) and taken[near][1] <= start:
            near += 1
        place, touched = near, False
        while place < len(taken) and taken[place][0] < end and not touched:
            touched = taken[place][1] > start
            place += 1
        if not touched and _plausible(kind, text[start:end]):
            added[kind].append((start, end))
    return added


def _listed(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in KINDS for start, end in sorted(spans[kind]))


def redact(text: str, spans: dict[str, list[Span]]) -> str:
    """The text with each span replaced by its kind in brackets; where spans
    overlap, the one that starts first, or else is longest, names the place."""
    parts, at = [], 0
    for start, end, kind in sorted(((a, b, k) for k, found in spans.items() for a, b in found),
                                   key=lambda s: (s[0], -s[1])):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def find_personal_data(documents: DataFrame, tagger: Tagger | None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Spans in each row's whole text, and the text without them.

    Counts and ``base_sha256`` are of the exact patterns; ``spans`` lists these
    and the tagger's, as kind:start:end in characters. A null text has no
    spans and stays null in ``redacted``. Every row gives a row. ``extra``
    names columns of ``documents`` to carry along.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 256):
            texts = texts_of(batch)
            exact = [find_exact(text) for text in texts]
            tagged = tag_texts(tagger, texts) if tagger else [[] for _ in texts]
            everything = []
            for text, base, more in zip(texts, exact, tagged):
                added = _added(text, base, more)
                everything.append({kind: base[kind] + added[kind] for kind in KINDS})
            redacted = [text if text is None else redact(text, spans)
                        for text, spans in zip(batch.column("text").to_pylist(), everything)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()),
                 *(pa.array([len(base[kind]) for base in exact], pa.int64()) for kind in KINDS),
                 pa.array([hashlib.sha256(_listed(base).encode()).hexdigest() for base in exact]),
                 pa.array(map(_listed, everything), pa.string()), pa.array(redacted, pa.string()),
                 *map(batch.column, extra)],
                names=[*(part.split()[0] for part in SPAN_SCHEMA.split(", ")), *extra])

    return carrying(documents, find, SPAN_SCHEMA, extra)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    documents = read_table(spark, data_dir, "documents")
    return find_personal_data(documents, learn_personal_data(documents)).drop("redacted")
