"""Encoding of whole texts with a public tokenizer, one stored piece at a time.

Corpora repeat their words, and both tokenizers used here treat the text
between two spaces independently of its surroundings. Each task therefore
encodes a piece once and looks it up afterwards, which gives the ids of
``Tokenizer.encode`` at several times its speed.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache

import pyarrow as pa

# Known pieces of a task; beyond that it starts afresh, which bounds memory.
MOST_PIECES = 1_000_000
# Known marks and words that follow a line break; they repeat much more than others.
MOST_PARTS = 50_000
# A space begins a piece unless such a character follows: white space would join it.
JOINED_SPACE = re.compile(" (?![!-~¡-ᙿ])")
# A Latin word with the marks after it, perhaps before a line break and another such
# word: the vocabulary's model takes each part as it is.
PART = r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)"
PLAIN_WORDS = re.compile(rf"{PART}(?:(\n){PART})?")
# Documents encoded at a time; bounds the ids in memory.
SLICE = 500


def byte_letters() -> dict[int, str]:
    """The letters by which byte-level vocabularies write bytes: visible
    Latin-1 characters stand for themselves, the others follow from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class PieceEncoder(dict):
    """Encodes texts with the ``tokenizers`` file at ``path``, with the ids that
    ``Tokenizer.encode`` gives without special tokens added. A text that itself
    holds the string of an added token is encoded as a whole.

    ``spaced`` says whether a word's ids include the space before it (byte-level
    vocabularies) or white space is dropped (word-end vocabularies).
    """

    def __init__(self, path: str, spaced: bool):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks side by side
        self.tokenizer = Tokenizer.from_file(path)
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or r"(?!)", re.IGNORECASE)  # a vocabulary may lower-case first
        self.model = self.tokenizer.model
        self.before = " " if spaced else ""
        self.letters = byte_letters()
        self.space = self.letters[ord(" ")]
        self.part_ids = lru_cache(MOST_PARTS)(self._model_ids)

    def _plain(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _model_ids(self, part: str) -> bytes:
        if not part.isascii() or part == "\n":
            space = self.space if part[0] == self.space else ""
            part = space + part.removeprefix(self.space).encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(part)]).tobytes()

    def __missing__(self, piece: str) -> bytes:
        plain = PLAIN_WORDS.fullmatch(piece)
        if not plain:
            ids = self._plain(self.before + piece)
        elif (word := plain[1]) == piece:
            ids = self._model_ids(self.space + word if self.before else word.lower())
        else:
            repeated = word in self
            ids = self[word] + b"".join(map(self.part_ids, filter(None, plain.groups()[1:])))
            if not repeated:  # most such words never come again, so the word alone is kept
                return ids
        self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as unsigned 32-bit integers."""
        if self.added.search(text) or self.before and JOINED_SPACE.search(text):
            return self._plain(text)
        if not self.before:
            text = text.replace("\n", " ")
        if len(self) > MOST_PIECES:
            self.clear()
        first, *pieces = text.split(" ")
        return self._plain(first) + b"".join(map(self.__getitem__, pieces))


def sliced(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of few documents."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            yield batch.slice(start, SLICE)


@cache
def encoder(path: str, spaced: bool) -> PieceEncoder:
    """The encoder of a worker process, kept between its tasks."""
    return PieceEncoder(path, spaced)
