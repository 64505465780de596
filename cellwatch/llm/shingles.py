"""Hashed word shingles and weighted minwise signatures."""

from __future__ import annotations

import re

import numpy as np
import regex

SHINGLE_WORDS = 5
# Latin letters need no closer look, which is many times faster to tell.
UNUSUAL = re.compile(r"[^\x00-\x7FÀ-ÖØ-öø-ɏ]")
# Outside ASCII: characters of scripts written without spaces, each a word of
# its own, and characters that belong to no word.
APART = regex.compile(r"(?V1)[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]|[^\p{L}\p{M}\p{N}\x00-\x7F]")
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that each input bit changes half of the output."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash per word: runs of letters and digits in lower case. In
    scripts written without spaces every character is a word."""
    text = text.lower()
    if UNUSUAL.search(text):
        text = APART.sub(lambda found: f" {found[0]} " if found[0].isalpha() else " ", text)
    data = np.frombuffer(text.encode(), np.uint8)
    inside = (data >= 0x80) | ((data >= 0x61) & (data <= 0x7A)) | ((data >= 0x30) & (data <= 0x39))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    starts, ends = edges[::2], edges[1::2]
    powers = np.cumprod(np.full(len(data), _ODD))
    sums = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * powers))
    shift = np.append(np.uint64(1), np.cumprod(np.full(len(data), _INVERSE)))
    return mix((sums[ends] - sums[starts]) * shift[starts])


def shingles(text: str, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The set of hashed runs of ``words`` words, sorted. A text with fewer words
    is one shingle; one without words is the shingle of its characters; an
    empty text has none."""
    hashes = word_hashes(text)
    if not len(hashes):
        return mix(np.bitwise_xor.reduce(mix(np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
                   + np.arange(len(text), dtype=np.uint64) * _ODD), keepdims=True)) if text else hashes
    words = min(words, len(hashes))
    count = len(hashes) - words + 1
    joined = np.zeros(count, dtype=np.uint64)
    for place in range(words):
        joined = joined * _ODD + hashes[place:place + count]
    return np.unique(mix(joined))


def dart_signatures(elements: list[np.ndarray], weights: list[np.ndarray] | None, coordinates: int) -> np.ndarray:
    """Weighted minwise signatures, one row of ``coordinates`` numbers per set.

    Two sets agree in a coordinate with a chance equal to their weighted
    Jaccard similarity. Each element throws darts of its own, decided by its
    hash alone, at a region as wide as its weight: they arrive in order of
    their rank, at random coordinates, and each coordinate keeps the earliest.
    Ranks are followed just far enough for all coordinates to be hit, so
    the work is the number of elements plus ``coordinates`` times its logarithm.
    Empty sets have signatures of zeros.
    """
    sizes = np.array([len(e) for e in elements])
    weights = weights or [np.ones(n) for n in sizes]
    signatures = np.zeros((len(elements), coordinates), dtype=np.uint64)
    earliest = np.full(signatures.shape, np.inf)
    totals = np.array([w.sum() for w in weights])
    owner = np.repeat(np.arange(len(elements)), sizes)
    element, weight = np.concatenate([*elements, np.empty(0, np.uint64)]), np.concatenate([*weights, np.empty(0)])
    # A weight is covered by strips of width 1; the last may reach beyond it.
    strips = np.ceil(weight).astype(np.int64)
    strip = np.arange(strips.sum()) - np.repeat(np.cumsum(strips) - strips, strips)
    owner, weight = np.repeat(owner, strips), np.repeat(weight, strips)
    seed = mix(np.repeat(element, strips) + strip.astype(np.uint64) * _ODD)
    rank = np.zeros(len(seed))
    limit = coordinates * (np.log(coordinates) + 2) / np.maximum(totals, 1e-300)
    while len(seed):
        active, dart = np.arange(len(seed)), seed.copy()
        hits = []
        while len(active):
            # The next dart of each strip still within its set's limit.
            dart[active] = thrown = mix(dart[active] + _ODD)
            unit = ((thrown >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)
            later = rank[active] - np.log(unit)
            within = later <= limit[owner[active]]
            active, thrown, later = active[within], thrown[within], later[within]
            rank[active] = later
            aim = mix(thrown)
            inside = strip[active] + (aim >> np.uint64(32)) / float(1 << 32) < weight[active]
            hits.append((owner[active][inside] * coordinates
                         + ((aim[inside] & np.uint64(0xFFFFFFFF)) % np.uint64(coordinates)).astype(np.int64),
                         later[inside], thrown[inside]))
        cells, ranks, names = map(np.concatenate, zip(*hits))
        order = np.argsort(-ranks, kind="stable")
        signatures.ravel()[cells[order]] = names[order]  # the earliest is written last
        earliest.ravel()[cells[order]] = ranks[order]
        missed = np.isinf(earliest).any(axis=1) & (totals > 0)
        again = missed[owner]
        owner, weight, strip, seed = owner[again], weight[again], strip[again], seed[again]
        rank = np.zeros(len(seed))
        limit = limit * 2
    return signatures
