"""Byte-level BPE encoding from a tokenizers-library JSON file.

``TextEncoder`` gives the ids that the tokenizers library gives for the same
file. It loads the file's vocabulary into tiktoken, which merges the same
pairs several times faster, and hands the rare text that tiktoken refuses
(white-space runs of a million characters) to the tokenizers library itself.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The split pattern of byte-level BPE files with ``use_regex``.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_vocabulary() -> str:
    """Path of the byte-level vocabulary in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies spell each byte as one visible character: visible
    Latin-1 bytes as themselves, the others as characters from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = (byte for byte in range(256) if byte not in visible)
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _cut_inside(text: str, token: str) -> list[str]:
    """The text in parts, none of which holds the token."""
    first, *others = text.split(token)
    parts = [first]
    for other in others:
        parts[-1] += token[0]
        parts.append(token[1:] + other)
    return parts


class TextEncoder:
    """Encodes and decodes text with one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.path = path
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        byte_of = _byte_of_character()
        ranks = {bytes(byte_of[c] for c in token): i
                 for token, i in content["model"]["vocab"].items() if token not in self.special}
        self._fast = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN,
                                       mergeable_ranks=ranks, special_tokens=self.special)
        self._exact: Tokenizer | None = None
        self.size = max([*ranks.values(), *self.special.values()]) + 1

    def encode(self, text: str) -> np.ndarray:
        """Ids of the whole text; special tokens written in it count as such."""
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self._library().encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    def encode_plain(self, text: str) -> np.ndarray:
        """Ids of the text with special tokens in it spelled out as ordinary text."""
        try:
            return self._fast.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            parts = [text]
            for token in self.special:
                parts = [part for whole in parts for part in _cut_inside(whole, token)]
            return np.concatenate([self.encode(part) for part in parts])

    def decode(self, ids: np.ndarray) -> str:
        return self._fast.decode_bytes(ids.tolist()).decode("utf-8", errors="replace")

    def token_bytes(self, token_id: int) -> bytes:
        """The bytes that an id stands for; none for ids that the file leaves out."""
        try:
            return self._fast.decode_single_token_bytes(token_id)
        except KeyError:
            return b""

    def _library(self) -> Tokenizer:
        if self._exact is None:
            self._exact = Tokenizer.from_file(self.path)
        return self._exact


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a file, loaded once in each Python process."""
    return TextEncoder(path)
