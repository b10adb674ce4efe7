"""Token ids of texts under a merging SentencePiece vocabulary, and texts of
token ids.

Merging joins the best-scored neighbours of a text over and over. Its outcome
can be found without doing so, for two facts hold. Every prefix of an encoded
text ends in one certain token, whatever follows it. And tokens may stand in a
row exactly if each two neighbours, merged on their own, stay those two.
"""

import codecs
import re
import string
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece.sentencepiece_model_pb2 as model_format
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehop.llm.tokens import text_slices

SPACE = "▁"
_CONTROL, _BYTE = 3, 6
_LETTER = re.compile("[A-Za-zÀ-ÖØ-öø-ɏ]")
_MARKS = set(string.punctuation + "\n\t")

codecs.register_error("one-mark-a-byte", lambda e: ("�", e.start + 1))


def _stretches(joined: set[tuple[str, str]]) -> re.Pattern:
    """Cuts a text where no piece joins two characters: before spaces, and
    between a letter and marks, as far as the vocabulary allows."""
    if any(b == SPACE != a for a, b in joined):
        return re.compile(".+", re.S)
    marks = _MARKS - {b for a, b in joined if b in _MARKS and _LETTER.fullmatch(a)}
    marks, space = re.escape("".join(sorted(marks))), f"[ {SPACE}]"
    other = f"[^ {SPACE}{marks}]"
    if not marks:
        return re.compile(f"{space}*{other}+|{space}+")
    return re.compile(f"{space}*[{marks}]*{other}+(?:(?<!{_LETTER.pattern})[{marks}]+{other}*)*|{space}*[{marks}]+|{space}+")


class MergeTable(dict):
    """Ids, as little-endian bytes, of the stretches of text met so far. A new
    one is encoded in time linear in its length."""

    def __init__(self, model: bytes, limit: int = 200_000):
        proto = model_format.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if proto.trainer_spec.model_type != proto.trainer_spec.BPE or not proto.trainer_spec.byte_fallback:
            raise ValueError("the vocabulary must be of the merging type with a fall-back to bytes")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("vocabularies that rewrite texts are not supported")
        kinds = {piece.type for piece in proto.pieces}
        if not kinds <= {1, 2, _CONTROL, _BYTE}:
            raise ValueError("user-defined and unused pieces are not supported")
        self.older: dict[str, bytes] = {}
        self.limit, self.prefix = limit, " " if rules.add_dummy_prefix else ""
        self.begin, self.end = (n.to_bytes(4, "little") for n in (proto.trainer_spec.bos_id, proto.trainer_spec.eos_id))
        self.pieces = [piece.piece for piece in proto.pieces]
        self.scores = {piece.piece: piece.score for piece in proto.pieces if piece.type == 1}
        self.ids = {piece: n for n, piece in enumerate(self.pieces) if piece in self.scores}
        self.bytes = {int(p.piece[3:5], 16): n for n, p in enumerate(proto.pieces) if p.type == _BYTE}
        self.controls = {n for n, p in enumerate(proto.pieces) if p.type == _CONTROL}
        self.surfaces = [
            b"" if p.type == _CONTROL else bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE
            else " ⁇ ".encode() if p.type == 2 else p.piece.replace(SPACE, " ").encode()
            for p in proto.pieces
        ]
        self.automaton = ahocorasick.Automaton()
        for piece in self.scores:
            self.automaton.add_word(piece, (len(piece), piece))
        self.automaton.make_automaton()
        self.stretches = _stretches({pair for piece in self.scores for pair in zip(piece, piece[1:])})
        self.pairs: dict[tuple[str, str], bool] = {}
        self.edges: dict[str, tuple | None] = {}

    def _edges(self, token: str):
        """What a token's first and last character belonged to while the token
        was merged on its own, each with the score of the merge that ended it.
        None if the token doesn't come out whole."""
        if token in self.edges:
            return self.edges[token]
        parts, first, last = list(token), [], []
        while len(parts) > 1:
            joined = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(joined)
            if best == -np.inf:
                break
            at = joined.index(best)
            if at == 0:
                first.append((parts[0], best))
            if at == len(parts) - 2:
                last.append((parts[-1], best))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        whole = (token, -np.inf)
        self.edges[token] = None if len(parts) > 1 else ([*first, whole], [*last, whole])
        return self.edges[token]

    def _fits(self, left: str, right: str) -> bool:
        """Whether two tokens stay as they are side by side: no merge across
        their border may come before those that end the parts beside it. Of
        equal scores the leftmost goes first."""
        before, after = self._edges(left) if left else None, self._edges(right)
        fits = after is not None
        if fits and left:
            before, after, i, j = before[1], after[0], 0, 0
            while True:
                (a, a_ends), (b, b_ends) = before[i], after[j]
                across = self.scores.get(a + b)
                if across is not None and a_ends < across >= b_ends:
                    fits = False
                    break
                if a_ends == b_ends == -np.inf:
                    break
                if a_ends >= b_ends:
                    i += 1
                else:
                    j += 1
        if len(self.pairs) > 2 * self.limit:
            self.pairs.clear()
        self.pairs[left, right] = fits
        return fits

    def tokens(self, text: str) -> list[str]:
        """Tokens of a text; a character without a piece is its own."""
        last, done = ["", *text], -1  # the last token of each prefix
        for at, (size, piece) in self.automaton.iter(text):
            if at != done:
                before = last[at + 1 - size]
                fits = self.pairs.get((before, piece))
                if fits or fits is None and self._fits(before, piece):
                    last[at + 1], done = piece, at
        found, at = [], len(text)
        while at:
            found.append(last[at])
            at -= len(last[at])
        return found[::-1]

    def __missing__(self, stretch: str) -> bytes:
        found = self.older.get(stretch)
        if found is None:
            ids = []
            for token in self.tokens(stretch.replace(" ", SPACE)):
                known = self.ids.get(token)
                ids += [known] if known is not None else [self.bytes[b] for b in token.encode()]
            found = np.array(ids, "<u4").tobytes()
        if len(stretch) <= 64:
            if len(self) >= self.limit:  # those in use come back from the older half
                self.older = dict(self)
                self.clear()
            self[stretch] = found
        return found

    def encode(self, text: str) -> bytes:
        """All ids of a text, with the begin and end ids, as little-endian
        unsigned 32-bit integers."""
        stretches = self.stretches.findall(self.prefix + text) if text else []
        return b"".join([self.begin, *map(self.__getitem__, stretches), self.end])

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for. Bytes that form no character each
        become a replacement mark."""
        runs = [ids]
        if not self.controls.isdisjoint(ids[1:-1]):  # bytes on both sides of one form no character
            runs = [list(run) for _, run in groupby(ids, self.controls.__contains__)]
        text = "".join(b"".join(map(self.surfaces.__getitem__, run)).decode("utf-8", "one-mark-a-byte") for run in runs)
        first = next((self.pieces[n] for n in ids if self.surfaces[n]), "")
        return text[1:] if self.prefix and first.startswith(SPACE) else text


_TABLES: dict[int, MergeTable] = {}


def _table(model: bytes) -> MergeTable:
    """The worker's table for a model; it is kept between tasks."""
    key = hash(model)
    if key not in _TABLES:
        _TABLES.clear()
        _TABLES[key] = MergeTable(model)
    return _TABLES[key]


def _share(docs: DataFrame, model_file: str):
    with open(model_file, "rb") as file:  # one vocabulary file
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` for every row of ``docs(doc_id, text)``.

    ``ids`` holds little-endian unsigned 32-bit integers, the begin and end
    ids included. Null and empty texts have these two only. Repeated rows stay
    repeated and a null doc_id stays null. Further columns are ignored; an
    empty table gives no rows. Texts of any length take time in proportion.
    """
    shared = _share(docs, model_file)

    def run(batches):
        table = _table(shared.value)
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column(1)):
                ids = [table.encode(text) for text in texts]
                yield pa.record_batch(
                    [batch.column(0).slice(done, len(ids)), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "n_tokens", "ids"],
                )
                done += len(ids)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """Adds ``text``, what the ``ids`` of each row stand for, to the columns
    of ``encode_documents``. Null ids give an empty text."""
    shared = _share(encoded, model_file)

    def run(batches):
        table = _table(shared.value)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                texts = [table.decode(np.frombuffer(ids or b"", "<u4").tolist()) for ids in part.column(2).to_pylist()]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], ["doc_id", "n_tokens", "ids", "text"])

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(run, "doc_id long, n_tokens long, ids binary, text string")
