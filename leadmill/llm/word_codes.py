"""Token ids of whole texts, found word by word and remembered.

Byte-level tokenizers split a text so that a single space between two words
always begins a new part. Everything from one such space to the next can
therefore be encoded by itself, and repeated words need encoding only once.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable

import numpy as np

_DOUBLE_SPACE = re.compile(r"\s\s")
_WORD_START = re.compile(r"(?<=\S)(?= \S)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_words(text: str) -> list[str]:
    """Cut a text before each single space between words; joined, the parts give the text."""
    if _DOUBLE_SPACE.search(text):
        return _WORD_START.split(text)
    first, *rest = text.split(" ")
    return [first, *(" " + w for w in rest)]


class WordCodes:
    """Encodes texts with ``encode_words``, which maps words to lists of ids."""

    def __init__(self, encode_words: Callable[[list[str]], list[list[int]]], remembered: int = 400_000):
        self.encode_words = encode_words
        self.remembered = remembered
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Ids of each whole text; none for a null or empty text.

        New words of all the texts are encoded together.
        """
        parts = [split_words(text or "") for text in texts]
        new = list(set().union(*parts).difference(self.known))
        if len(self.known) + len(new) > self.remembered:
            self.known = {"": b""}
            new = list(set().union(*parts) - {""})
        for word, ids in zip(new, self.encode_words(new)):
            self.known[word] = array("i", ids).tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in parts]
