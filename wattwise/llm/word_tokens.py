"""Fast encoding with tokenizers that drop white space and lower-case words.

Such a tokenizer encodes every word by itself, so the ids of a word seen
before are reused, and words of plain Latin letters, digits and ASCII marks
go straight to its merge model.  Everything else goes through the whole
tokenizer; the ids are the same either way.
"""

from __future__ import annotations

import re

import numpy as np
from tokenizers import Tokenizer

_LETTERS = "a-zß-öø-ÿ"
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]*\Z")
_UNITS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|[^{_LETTERS}0-9]+")
_OWN = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in the model
_SHOWN = dict(zip([b for b in range(256) if b not in set(_OWN)], range(256, 512), strict=False)) | {b: b for b in _OWN}


class _Units(dict):
    def __init__(self, tokenizer: Tokenizer):
        self.model = tokenizer.model

    def __missing__(self, unit: str) -> bytes:
        shown = unit.encode().decode("latin-1").translate(_SHOWN)
        ids = self[unit] = np.array([t.id for t in self.model.tokenize(shown)], "<u4").tobytes()
        return ids


class WordEncoder(dict):
    """Ids of words, as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: str, most_words: int = 800_000):
        """``vocabulary``: the tokenizer's JSON.  At most ``most_words`` words are remembered at a time."""
        self.tokenizer, self.most = Tokenizer.from_str(vocabulary), most_words
        self.units = _Units(self.tokenizer)

    def __missing__(self, word: str) -> bytes:
        lower = word.lower()
        if lower in self.units:
            ids = self.units[lower]
        elif word[-1:] in (".", ",") and lower[-2:-1].isalpha() and lower[:-1] in self.units:
            ids = self.units[lower[:-1]] + self.units[word[-1]]
        elif _PLAIN.match(word) and "<|" not in word:
            ids = b"".join([self.units[u] for u in _UNITS.findall(lower)])
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        if len(self) > self.most:
            self.clear()
        if len(self.units) > self.most:
            self.units.clear()
        return b"".join([self[w] for w in (text or "").replace("\n", " ").split(" ")])


_encoders: dict[str, WordEncoder] = {}


def encoder(vocabulary: str) -> WordEncoder:
    """The encoder of this worker process for ``vocabulary``."""
    if vocabulary not in _encoders:
        _encoders.clear()
        _encoders[vocabulary] = WordEncoder(vocabulary)
    return _encoders[vocabulary]
