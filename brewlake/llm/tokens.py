"""Token ids of whole texts by a lower-casing word BPE with word-end marks.

A tokenizer file of this kind splits a text into words, then merges the bytes
of each word.  The words of a corpus repeat, so each Python worker keeps the
ids of the words it has seen and only merges new ones.  The ids equal those of
``tokenizers.Tokenizer.encode(text, add_special_tokens=False)``.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

#: A byte that UTF-8 never uses; it stands for the end of a word while merging.
WORD_END = b"\xff"
#: Words kept per worker, to bound its memory.
KEPT_WORDS = 400_000


def tokenizer_path(name: str) -> str:
    """Path of a tokenizer file; a bare name lies in the folder TOKENIZER_DIR of this process."""
    return name if os.path.isabs(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies, as letter -> byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordIds(dict):
    """Text between spaces -> its token ids as little-endian unsigned 32-bit integers, merged on first use."""

    def __init__(self, words: regex.Pattern, merge):
        super().__init__()
        self.words, self.merge = words, merge

    def __missing__(self, text: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        ids = [i for word in self.words.findall(text) for i in self.merge(word.encode() + WORD_END)]
        self[text] = out = np.array(ids, dtype="<u4").tobytes()
        return out


class WordTokenizer:
    """Encodes texts to binary id sequences (little-endian unsigned 32-bit)."""

    def __init__(self, path: str):
        self.exact = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = _byte_letters()
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {}
        for piece, i in spec["model"]["vocab"].items():
            if piece not in special:
                whole = piece.endswith("</w>")
                ranks[bytes(letters[c] for c in piece.removesuffix("</w>")) + WORD_END * whole] = i
        merge = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})._core_bpe
        self.special = special
        words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.ids = WordIds(words, merge.encode_single_piece)

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        # Letters are lower-cased one by one, so a final capital sigma has no form of its own.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return b"".join(map(self.ids.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def word_tokenizer(name: str) -> WordTokenizer:
    """The tokenizer of this process, loaded once."""
    return WordTokenizer(tokenizer_path(name))
