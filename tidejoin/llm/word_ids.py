"""Token ids of whole texts from a word-level BPE vocabulary, with repeated words looked up.

Such a tokenizer never joins two words, so equal words always have equal ids. Each word is
encoded once and then found in a table, which is several times faster on ordinary text.
The tables belong to one Python worker and have a size limit; past it, they start anew.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

MAX_WORDS = 1 << 20
MAX_LENGTH = 40  # longer words are rare, and are encoded each time


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: printable bytes for
    themselves, the others, in order, the characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


# What the tokenizer never joins across: contractions, runs of letters, single digits, runs of the rest.
_WORD = regex.compile(r"'(?:[sStTmMdD]|[rRvV][eE]|[lL][lL])|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
# Control codes that only Python takes for white space, a capital that becomes two characters in
# lower case, and the spelling of special tokens.
_ODD = re.compile("[\x1c-\x1fİ]|<\\|")
# From Latin-1 text, where each byte is a character, to the letters of the vocabulary.
_LETTERS = {byte: letter for letter, byte in byte_letters().items()}


class Learned(dict):
    """A dictionary that works out what it lacks, and keeps it if the key is short."""

    def __init__(self, find: Callable[[str], object]):
        super().__init__()
        self.find = find

    def __missing__(self, key: str) -> object:
        value = self.find(key)
        if len(key) <= MAX_LENGTH:
            self[key] = value
        return value


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, one ``bytes`` for each text."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.normalizer, self.model = self.tokenizer.normalizer, self.tokenizer.model
        self.words = Learned(self._word)
        self.chunks = Learned(lambda chunk: b"".join(map(self.words.__getitem__, _WORD.findall(chunk))))

    def encode(self, texts: list[str]) -> list[bytes]:
        for known in (self.chunks, self.words):
            if len(known) > MAX_WORDS:
                known.clear()
        return [b"".join(map(self.chunks.__getitem__, (t.lower() if t.isascii() else t).split()))
                if splits_at_words(t) else self._whole(t) for t in texts]

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        plain = word if word.isascii() and word.islower() else self.normalizer.normalize_str(word)
        if not (plain.isascii() and plain.isprintable()):
            plain = plain.encode().decode("latin-1").translate(_LETTERS)
        return b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(plain)])


def splits_at_words(text: str) -> bool:
    """Whether the text's ids are those of its words, one after another."""
    return not _ODD.search(text) and (text.isascii() or unicodedata.is_normalized("NFC", text))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this worker; later tasks find its words again."""
    return WordEncoder(path)
