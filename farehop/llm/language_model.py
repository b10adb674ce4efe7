"""Scoring documents by a word model that spells rare words from pieces."""

from collections import Counter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehop.llm.lattice import WORD_START, Lattice
from farehop.llm.words import words_of
from farehop.session import run_id
from farehop.sources.storage import stage

END = b""  # the token after a text's last word


def load_pieces(vocabulary_file: str) -> tuple[list[str], np.ndarray]:
    """Pieces of a SentencePiece vocabulary that can spell lower-cased words,
    with log-probabilities from the file's scores.

    Where the scores are ranks of merges, a piece's probability is taken as
    inverse to its rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary_file)
    numbers = [
        n for n in range(model.get_piece_size())
        if not (model.is_control(n) or model.is_unknown(n) or model.is_byte(n) or model.is_unused(n))
        and WORD_START not in (piece := model.id_to_piece(n))[1:] and not any("A" <= c <= "Z" for c in piece)
    ]
    scores = np.array([model.get_score(n) for n in numbers])
    if np.all(scores == np.round(scores)):
        scores = -np.log(10 - np.maximum(scores, -len(scores) * 10.0))
    return [model.id_to_piece(n) for n in numbers], scores - np.log(np.exp(scores).sum())


def _spelled(words: list[bytes]) -> list[str]:
    return [WORD_START + word.decode("utf-8", "replace") for word in words]


def _count_words(docs: DataFrame, flush: int = 500_000) -> DataFrame:
    def run(batches):
        counts = Counter()

        def rows():
            return pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(words_of(text))
                counts[END] += 1
                if len(counts) > flush:
                    yield rows()
                    counts.clear()
        if counts:
            yield rows()

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class _Words(dict):
    """What a Python worker knows of the words it has met: each word's number,
    and by number its frequent count (or 0) and its spelled log-probability.
    It is kept between the tasks of one run and emptied at ``limit`` words."""

    limit = 1_000_000
    latest: tuple[str, "_Words"] | None = None

    def __init__(self, pieces: list[str], scores: np.ndarray, frequent: dict[bytes, int]):
        self.lattice, self.frequent = Lattice(pieces, scores), frequent
        self.empty()

    def empty(self) -> None:
        self.clear()
        self.listed: list[bytes] = []
        self.counts, self.spelled = np.empty(0, np.int64), np.empty(0)

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self.listed)
        self.listed.append(word)
        return n

    def learn(self) -> None:
        new = self.listed[len(self.counts) :]
        self.counts = np.append(self.counts, np.array([self.frequent.get(word, 0) for word in new], np.int64))
        self.spelled = np.append(self.spelled, self.lattice.log_probabilities(_spelled(new)))

    @classmethod
    def of(cls, run: str, model) -> "_Words":
        if not cls.latest or cls.latest[0] != run:
            cls.latest = run, cls(*model.value)
        return cls.latest[1]


def score_documents(docs: DataFrame, vocabulary_file: str, rounds: int = 2, frequent: int = 1_000_000) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score`` for every row of ``docs(doc_id, text, held_out)``.

    Tokens are a text's lower-cased words and one end. ``base_score`` adds up
    ``log10((c + 0.1) / (N + 0.1 * (V + 1)))`` with a token's count c, all N
    and V distinct tokens of the rows that aren't held out. It gives every
    unseen word the same amount, however many there could be, so it isn't a
    probability of the text; ``score`` is one, and is lower where words are new.

    ``score`` is the log10 probability of the text under a model learnt from
    the same rows. A token is either drawn whole, by its count, or spelled from
    the pieces of an existing subword vocabulary, summed over all
    segmentations. It is spelled as often as training tokens are seen for the
    first and only time. The file's scores weigh the pieces at first;
    ``rounds`` of expectation-maximisation over all words seen once fit them to
    new words.

    Words that make up one in ``frequent`` tokens or more, of which there
    are at most ``frequent`` by that very share, are sent to all tasks.
    The counts of the others are joined to the documents that have them. None of
    those is common enough to overload a task.

    Null and empty texts have the end as their only token. Repeated rows are
    scored alike. A null ``held_out`` counts as held out. Further columns are
    ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.coalesce("held_out", F.lit(True)).alias("held_out"))
    counts = stage(spark, _count_words(rows.filter("not held_out")), "word-counts")
    total, distinct, once = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1)).first()
    head = {bytes(row.word): row.n for row in counts.filter(F.col("n") * frequent >= total).collect()}

    pieces, scores = load_pieces(vocabulary_file)
    stop = np.log(0.2)  # of drawing no further piece
    for _ in range(rounds if once else 0):
        now = spark.sparkContext.broadcast((pieces, scores))  # one vocabulary

        def expect(batches):
            lattice, used = Lattice(*now.value), np.zeros(len(now.value[0]))
            for batch in batches:
                used += lattice.expected_counts(_spelled(batch.column(0).to_pylist()), np.ones(batch.num_rows))
            at = np.flatnonzero(used)
            yield pa.record_batch([pa.array(at), pa.array(used[at])], ["piece", "used"])

        used = np.full(len(pieces), 0.01)
        for row in counts.filter("n = 1").select("word").mapInArrow(expect, "piece long, used double").groupBy("piece").agg(F.sum("used").alias("used")).collect():
            used[row.piece] += row.used
        scores = np.log(used / (used.sum() + once))
        stop = np.log(once / (used.sum() + once))

    new_share = (once + 1) / (total + 2)
    spell = (np.log(new_share) + stop) / np.log(10)
    whole = (1 - new_share) / max(total, 1)
    model = spark.sparkContext.broadcast((pieces, scores, head))
    run_name = run_id()

    def run(batches):
        words = _Words.of(run_name, model)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start in range(0, len(texts), 256):
                if len(words.listed) > words.limit:
                    words.empty()
                ids, ends = [], [0]
                for text in texts[start : start + 256]:
                    ids += map(words.__getitem__, words_of(text))
                    ids.append(words[END])
                    ends.append(len(ids))
                words.learn()
                ids, ends = np.array(ids), np.array(ends)
                counted = words.counts[ids]
                rare = counted == 0
                base = np.where(rare, 0, np.log10(counted + 0.1))
                score = np.where(rare, 0, np.log10(np.maximum(counted, 1) * whole + 10 ** (spell + words.spelled[ids] / np.log(10))))
                owner = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
                keys, tf = np.unique(owner[rare] * len(words.listed) + ids[rare], return_counts=True)
                owners, numbers = np.divmod(keys, len(words.listed))
                listed = pa.StructArray.from_arrays(
                    [pa.array([words.listed[n] for n in numbers], pa.binary()), pa.array(tf), pa.array(spell + words.spelled[numbers] / np.log(10))],
                    ["word", "tf", "spelled"],
                )
                part = batch.slice(start, 256)
                yield pa.record_batch(
                    [
                        pa.array(row + np.arange(len(ends) - 1)), part.column(0), part.column(2), pa.array(np.diff(ends)),
                        pa.array(np.add.reduceat(~rare, ends[:-1], dtype=np.int64)), pa.array(np.add.reduceat(base, ends[:-1])),
                        pa.array(np.add.reduceat(score, ends[:-1])),
                        pa.ListArray.from_arrays(pa.array(np.searchsorted(owners, np.arange(len(ends))), pa.int32()), listed),
                    ],
                    ["row_id", "doc_id", "held_out", "n_tokens", "n_frequent", "base", "score", "rare"],
                )
                row += len(ends) - 1

    scored = stage(
        spark,
        rows.mapInArrow(
            run,
            "row_id long, doc_id long, held_out boolean, n_tokens long, n_frequent long, base double, score double, "
            "rare array<struct<word:binary,tf:long,spelled:double>>",
        ),
        "scored",
    )
    n = F.coalesce("n", F.lit(0))
    # Far below 1e-300 a spelling's probability leaves the range of doubles.
    chance = F.when(n == 0, F.col("spelled")).otherwise(F.log10(n * whole + F.pow(F.lit(10.0), F.greatest("spelled", F.lit(-300.0)))))
    looked_up = (
        scored.select("row_id", F.inline("rare")).join(counts.filter(F.col("n") * frequent < total), "word", "left").groupBy("row_id")
        .agg(F.sum(F.col("tf") * F.log10(n + 0.1)).alias("rare_base"), F.sum(F.col("tf") * chance).alias("rare_score"), F.sum(F.when(n > 0, F.col("tf"))).alias("n_rare"))
    )
    zero = F.lit(0.0)
    return scored.drop("rare").join(looked_up, "row_id", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", zero) - F.col("n_tokens") * F.lit(float(np.log10(total + 0.1 * (distinct + 1))))).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", zero)).alias("score"),
    )
