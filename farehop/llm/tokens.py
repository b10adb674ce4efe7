"""Encoding whole texts with a public tokenizer, remembering repeated pieces.

Both supported splits keep a boundary at white space, so a text's ids are
those of its white-space-delimited pieces, one after the other. Pieces repeat
far more often than texts, and each Python worker encodes a piece once.
"""

import json
import os
import re
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

# A run of Latin letters followed by marks: the tokenizers split between them.
# Not so after İ, as lower-casing it leaves a dot that joins the marks.
_MARKED = re.compile(r"(\s*[A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([.,;:!?*#$%&|]+)")
# ASCII white space with the run of other characters after it.
_SPACED = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
# Characters that count as white space for Python or the tokenizers only, or
# that join a run of white space in another way than ASCII ones.
_OTHER_SPACE = re.compile("[\x1c-\x1f\x85\xa0  -     　]")


# Byte-level models name each byte by a printable character: itself where it
# is one, else the next free one from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_NAMES = dict(zip([b for b in range(256) if b not in _PRINTABLE], range(0x100, 0x200)))


class _Places(dict):
    """Numbers pieces as they are first looked up, and lists the new ones."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self[piece] = n = len(self)
        self.new.append(piece)
        return n


def _gather(values: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``values[begin : begin + size]``, one after the other."""
    ends = np.cumsum(sizes)
    return values[np.repeat(begins - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class PieceEncoder:
    """Ids of texts under one tokenizer, given as the text of its JSON file.

    Special tokens are recognised inside texts as the library does by default;
    none is added, and nothing is truncated or padded.
    """

    def __init__(self, definition: str, limit: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        rules = json.loads(definition)
        steps = (rules.get("normalizer") or {}).get("normalizers", [])
        # White space is dropped, so pieces need not carry it.
        self.drops_space = (rules.get("pre_tokenizer") or {}).get("type") == "Sequence"
        self.lowers = any(step["type"] == "Lowercase" for step in steps)
        self.model = self.tokenizer.model
        self.letters = re.compile("[a-zß-öø-ÿ]+" if self.drops_space else " ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
        self.limit = limit
        self._forget()

    def _forget(self):
        self.places = _Places()
        self.ids = np.empty(0, np.uint32)
        self.begins = np.empty(0, np.int64)
        self.sizes = np.empty(0, np.int64)
        self.used = 0

    def _store(self, numbers: list[int], ids: np.ndarray, sizes: np.ndarray) -> None:
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.empty(self.used + len(ids), np.uint32)])
        self.ids[self.used : self.used + len(ids)] = ids
        self.begins[numbers] = self.used + np.cumsum(sizes) - sizes
        self.sizes[numbers] = sizes
        self.used += len(ids)

    def _learn(self) -> None:
        """Encodes the new pieces. A word followed by marks is put together
        from the word and the marks."""
        plain, plain_at, marked_at, parts = [], [], [], []
        for n, piece in enumerate(self.places.new, len(self.places) - len(self.places.new)):
            if m := _MARKED.fullmatch(piece):
                marked_at.append(n)
                parts += (self.places[m[1]], self.places[m[2]])
            else:
                plain_at.append(n)
                plain.append(piece)
        self.places.new.clear()
        if (missing := len(self.places) - len(self.begins)) > 0:
            room = np.zeros(missing + len(self.places), np.int64)
            self.begins, self.sizes = np.concatenate([self.begins, room]), np.concatenate([self.sizes, room])
        found = [None] * len(plain)
        for n, piece in enumerate(plain):
            if self.letters.fullmatch(piece):  # nothing to normalise or split
                found[n] = [token.id for token in self.model.tokenize(piece.encode().decode("latin-1").translate(_BYTE_NAMES))]
        others = [n for n, ids in enumerate(found) if ids is None]
        for n, x in zip(others, self.tokenizer.encode_batch_fast([plain[n] for n in others], add_special_tokens=False)):
            found[n] = x.ids
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self._store(plain_at, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes)
        if parts:
            begins, sizes = self.begins[parts], self.sizes[parts]
            self._store(marked_at, _gather(self.ids, begins, sizes), sizes.reshape(-1, 2).sum(axis=1))

    def _pieces(self, text: str) -> list[str]:
        if self.drops_space:
            if any(c in text for c in "\x1c\x1d\x1e\x1f"):
                return [text]
            if self.lowers and "<|" not in text:  # special tokens count in their own case only
                try:
                    text.encode("latin-1")
                except UnicodeEncodeError:
                    return text.split()
                return text.lower().split()
            return text.split()
        if not text.isascii() and _OTHER_SPACE.search(text) or text.isascii() and any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return [text]
        return _SPACED.findall(text)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the number of ids of each."""
        if len(self.places) > self.limit:
            self._forget()
        pieces, counts = [], []
        for text in texts:
            found = self._pieces(text) if text else []
            pieces += found
            counts.append(len(found))
        at = np.fromiter(map(self.places.__getitem__, pieces), np.int64, len(pieces))
        if self.places.new:
            self._learn()
        sizes = self.sizes[at]
        ids = _gather(self.ids, self.begins[at], sizes)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return ids, np.diff(ends[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])])


_ENCODERS: dict[int, PieceEncoder] = {}


def encoder(definition: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer; it keeps what it has learnt
    between tasks."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = PieceEncoder(definition)
    return _ENCODERS[key]


def text_slices(batch_column, characters: int = 4_000_000):
    """Lists of a column's texts, null as empty, of bounded total length."""
    part, size = [], 0
    for start in range(0, len(batch_column), 200):
        for text in batch_column.slice(start, 200).to_pylist():
            part.append(text or "")
            size += len(part[-1])
            if size >= characters:
                yield part
                part, size = [], 0
    if part:
        yield part
