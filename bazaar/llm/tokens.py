"""Token ids of whole texts, with each distinct word encoded once per Python worker.

Byte-pair merges never cross the white space between words, so a text's ids are
its words' ids in a row. Rare and invented words make plain encoding slow; two
dictionaries, of words and of their runs of letters, replace most of that work
and change no id.
"""

from __future__ import annotations

import os
import string
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

#: Words and runs of letters kept per worker; later ones are encoded each time they come.
WORDS_KEPT = 700_000

# Byte-level vocabularies write printable Latin-1 bytes as themselves and the rest as code points from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_SIGNS = {b: b if b in _PRINTABLE else 256 + sum(x not in _PRINTABLE for x in range(b)) for b in range(256)}
_SPACE = chr(_SIGNS[32])


class _Ids(dict):
    """Ids by word or run; the first ``WORDS_KEPT`` are kept, others are made each time."""

    def __init__(self, make):
        self.make = make

    def __missing__(self, key):
        ids = self.make(key)
        if len(self) < WORDS_KEPT:
            self[key] = ids
        return ids


class WordEncoder:
    """Texts (UTF-8 bytes) to ids (bytes, little-endian unsigned 32-bit)."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.normalize = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        self.plain = next((f for f in (str, str.lower) if f(string.ascii_letters) == self.normalize(string.ascii_letters)), self.normalize)
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.added = [t.content.encode() for t in added if not t.normalized]
        self.added_normal = [self.normalize(t.content) for t in added if t.normalized]
        # a tokenizer that drops white space gives a word the same ids with and without a space before it
        self.spaced = self.encode_whole(" a") != self.encode_whole("a")
        self.newline = self.encode_whole("\n")
        self.runs = _Ids(self._run)
        self.first = _Ids(lambda word: self._word(word, ""))
        self.later = _Ids(lambda word: self._word(word, " "))

    def encode_whole(self, text: str) -> bytes:
        [found] = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return array("I", found.ids).tobytes()

    def _run(self, run: str) -> bytes:
        """Ids of a run of letters (perhaps behind a space) or of a run of signs."""
        if run.isascii():
            text = self.plain(run).replace(" ", _SPACE)
        else:
            text = self.normalize(run)
            if not text.strip(" ").isalpha():  # a letter became a letter and a mark
                return self.encode_whole(run)
            text = text.encode().decode("latin-1").translate(_SIGNS)
        return array("I", [t.id for t in self.model.tokenize(text)]).tobytes()

    def _word(self, word: bytes, lead: str) -> bytes | None:
        """A word's ids, or None if it ends in white space: its ids then depend on what follows."""
        text = word.decode()
        letters = text.rstrip(string.punctuation)
        if letters.isalpha():
            ids = self.runs[lead + letters]
            return ids + self.runs[text[len(letters):]] if len(letters) < len(text) else ids
        if self.spaced:
            if not text or text[-1].isspace():
                return None
            head, line_end, tail = text.partition("\n")
            if line_end and not head[-1:].isspace() and head and not tail[0].isspace():
                return self._word(head.encode(), lead) + self.newline + self.first[tail.encode()]
        return self.encode_whole(lead + text)

    def _holds_added(self, text: bytes) -> bool:
        """Whether a token added to the vocabulary, such as an end mark, is spelled out in the text."""
        if any(t in text for t in self.added):
            return True
        return bool(self.added_normal) and any(t in normal for normal in [self.normalize(text.decode())] for t in self.added_normal)

    def encode(self, text: bytes) -> bytes:
        if self._holds_added(text):
            return self.encode_whole(text.decode())
        if not self.spaced:
            return b"".join(map(self.first.__getitem__, text.split()))
        first, *rest = text.split(b" ")
        try:
            return b"".join([self.first[first], *map(self.later.__getitem__, rest)])
        except TypeError:  # a word without ids
            return self.encode_whole(text.decode())


@lru_cache(maxsize=2)
def encoder(definition: str) -> WordEncoder:
    """This worker's encoder for a tokenizer definition (the text of its JSON file), kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(definition)
