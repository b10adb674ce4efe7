"""Phrases whose words keep company, ranked per language.

Phrases of one to four words are counted where all their pairs of words are
frequent. The counts are then read twice as sorted streams, once by first word
and once by last word. In such a stream all parts that begin (or end) a phrase
come right before it, so one pass with a short stack finds the counts of its
parts and of its extensions.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehop.sources.storage import stage

LONGEST = 4
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BREAKS = b",;:!?\n\x0b\x0c\r"
_FOLD = bytes.maketrans(_BREAKS + bytes(range(65, 91)), b"." * len(_BREAKS) + bytes(range(97, 123)))


def _words(texts: list[str]) -> list[bytes]:
    """The words of texts, with a dot where a phrase can't go on."""
    return b".".join(text.encode("utf-8", "replace") for text in texts).translate(_FOLD).replace(b".", b" . ").split()


def _pair_marks(hashes: np.ndarray, language: str) -> np.ndarray:
    """A number for each word and the next, from their hashes."""
    mixed = np.full(max(len(hashes) - 1, 0), xxhash.xxh3_64_intdigest(language), np.uint64)
    for k in range(2):
        mixed = (mixed ^ hashes[k : k + len(mixed)]) * _STEP
        mixed ^= mixed >> np.uint64(29)
    return mixed * _STEP


def _count_pairs(texts: list[str], language: str) -> pa.RecordBatch:
    """Counts of word pairs in texts of one language, by their marks."""
    found = _words(texts)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    inside = hashes != xxhash.xxh3_64_intdigest(b".")
    marks, counts = np.unique(_pair_marks(hashes, language)[inside[:-1] & inside[1:]].view(np.int64), return_counts=True)
    return pa.record_batch([pa.array(marks), pa.array(counts)], ["mark", "a"])


def _count_phrases(texts: list[str], language: str, frequent: np.ndarray):
    """Counts of phrases in texts of one language, length by length. Phrases
    with a pair of words that is not in ``frequent`` are left out. The empty
    phrase has the number of all words."""

    def batch(phrases, counts):
        return pa.record_batch(
            [pa.array([language] * len(phrases), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())],
            ["lang", "phrase", "a"],
        )

    found = _words(texts)
    places = {word: n for n, word in enumerate(dict.fromkeys([b".", *found]))}
    words, ids = list(places), np.fromiter(map(places.__getitem__, found), np.int64, len(found))
    del found, places
    counts = np.bincount(ids, minlength=len(words))
    yield batch([*words[1:], b""], np.append(counts[1:], counts[1:].sum()))

    marks = _pair_marks(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))[ids], language)
    marks >>= np.uint64(64 - (len(frequent) * 8).bit_length() + 1)
    known = (frequent[marks >> np.uint64(3)] >> (marks & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    known &= (ids[:-1] > 0) & (ids[1:] > 0)
    at = np.flatnonzero(known)
    for size in range(2, LONGEST + 1):
        if size > 2:  # those that go on with one more known pair
            at = at[at + size - 2 < len(known)]
            at = at[known[at + size - 2]]
        keys, span = ids[at], len(words)  # each phrase as one number, word by word
        for k in range(1, size):
            if span * len(words) >= 1 << 62:
                keys = np.unique(keys, return_inverse=True)[1]
                span = len(keys)
            keys, span = keys * len(words) + ids[at + k], span * len(words)
        _, first, counts = np.unique(keys, return_index=True, return_counts=True)
        parts = [map(words.__getitem__, ids[at[first] + k].tolist()) for k in range(size)]
        yield batch(list(map(b" ".join, zip(*parts))), counts)


def _by_language(texts: DataFrame, count, schema: str, characters: int = 2_000_000) -> DataFrame:
    """The batches that ``count(texts, language)`` yields for parts of ``texts(lang, text)``."""

    def run(batches):
        held, length = {}, 0
        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                held.setdefault(language, []).append(text)
                length += len(text)
                if length >= characters:
                    for language, texts in held.items():
                        yield from count(texts, language)
                    held, length = {}, 0
        for language, texts in held.items():
            yield from count(texts, language)

    return texts.mapInArrow(run, schema)


def _bitmap(marks: DataFrame, bits: int) -> bytes:
    """A bitmap of the first ``bits`` bits of the marks in a table; its size is fixed."""
    rows = (
        marks.select(F.shiftrightunsigned("mark", 64 - bits).alias("mark")).groupBy(F.shiftright("mark", 15).alias("block"))
        .agg(F.expr("bitmap_construct_agg(mark & 32767)").alias("bits")).collect()
    )
    whole = np.zeros((1 << bits) // 8, np.uint8)
    for row in rows:
        whole[row.block * 4096 : (row.block + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    return whole.tobytes()


def count_phrases(docs: DataFrame, least: int = 30, bits: int = 26) -> DataFrame:
    """``lang, phrase, a`` for all phrases of up to four words that occur at
    least ``least`` times in a language, and for the empty phrase, which
    counts all words.

    A phrase is at most as frequent as each pair of words in it. So pairs are
    counted first, as plain numbers, and only phrases whose pairs may all be
    frequent according to a bitmap of ``2^bits`` places are then counted as
    texts. The bitmap never misses a pair; where it errs the other way the
    exact count decides.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    texts = texts.filter("text is not null and text <> ''")
    pairs = _by_language(texts, lambda *part: [_count_pairs(*part)], "mark long, a long").groupBy("mark").agg(F.sum("a").alias("a"))
    frequent = spark.sparkContext.broadcast(_bitmap(pairs.filter(F.col("a") >= least), bits))
    phrases = _by_language(texts, lambda *part: _count_phrases(*part, np.frombuffer(frequent.value, np.uint8)), "lang string, phrase string, a long")
    counts = phrases.groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
    return counts.filter((F.col("a") >= least) | (F.col("phrase") == ""))


def _read_in_order(counts: DataFrame, ends_first: bool, spread: int = 16) -> DataFrame:
    """``lang, phrase, a, parts, extended`` for phrases of two words or more,
    from one pass in the order of their words, or of their words from the last
    to the first.

    ``parts`` are the counts of the parts that the order puts before the
    phrase, shortest first; ``extended`` is the count of its most frequent
    extension by one word, or 0. Phrases of one first word are spread over
    ``spread`` ranges by their second, each with the count of the first.
    """
    words = F.split("phrase", " ")
    rows = counts.select("lang", "phrase", "a", (F.reverse(words) if ends_first else words).alias("path"))
    every = F.sequence(F.lit(0), F.lit(spread - 1))
    second = F.pmod(F.xxhash64(F.get("path", F.lit(1))), F.lit(spread)).cast("int")
    rows = rows.withColumn("part", F.explode(F.when(F.size("path") == 1, every).otherwise(F.array(second))))
    order = ["lang", F.col("path")[0], "part"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order, "path").select("lang", "phrase", "a", "path")

    def run(batches):
        above = []  # the phrase read last and its parts: language, path, row

        def close(language, path):
            while above and not (above[-1][0] == language and len(above[-1][1]) < len(path) and above[-1][1] == path[: len(above[-1][1])]):
                _, done, row = above.pop()
                if len(done) > 1:
                    yield row

        for batch in batches:
            out = []
            for language, phrase, a, path in zip(*(column.to_pylist() for column in batch.columns)):
                out += close(language, path)
                parts = []
                if above:
                    before = above[-1][2]
                    before["extended"] = max(before["extended"], a)
                    parts = [*before["parts"], before["a"]]
                above.append((language, path, {"lang": language, "phrase": phrase, "a": a, "parts": parts, "extended": 0}))
            yield pa.RecordBatch.from_pylist(out, schema)
        yield pa.RecordBatch.from_pylist(list(close(None, [])), schema)

    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("a", pa.int64()), ("parts", pa.list_(pa.int64())), ("extended", pa.int64())])
    return rows.mapInArrow(run, "lang string, phrase string, a long, parts array<long>, extended long")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80, scale: int = 2_000_000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each
    language in ``docs(lang, text)``.

    A phrase has two to four words and occurs ``a >= least`` times. Cut in two,
    its parts occur ``l`` and ``r`` times, and it scores ``scale * a / (l + r)``,
    rounded down; the cut with the lowest score counts, the first of equals.
    A phrase is left out if one word more before or after it keeps at least
    ``covered`` percent of its occurrences. ``n`` counts all words.

    Words are runs of characters other than spaces and tabs, with A-Z
    lower-cased. Phrases don't span line ends or the marks ``.,;:!?``. A null
    language is ``und``; null and empty texts have no words. Repeated rows
    count repeatedly, further columns are ignored, and an empty table gives no
    rows. Equal scores are ranked by ``a``, then by the phrase's bytes.
    """
    counts = stage(docs.sparkSession, count_phrases(docs, least), "phrase-counts")
    phrases = counts.filter("phrase <> ''")
    begins = _read_in_order(phrases, False).withColumnsRenamed({"parts": "lefts", "extended": "after"})
    ends = _read_in_order(phrases, True).select("lang", "phrase", F.col("parts").alias("rights"), F.col("extended").alias("before"))
    both = begins.join(ends.hint("merge"), ["lang", "phrase"])

    exact = lambda column: column.cast("decimal(19,0)")
    uncovered = exact(F.greatest("before", "after")) * 100 < exact(F.col("a")) * covered

    def cut(k):
        l, r = F.get("lefts", k - 1), F.get("rights", F.size("rights") - k)
        score = F.floor(exact(F.col("a")) * scale / (exact(l) + exact(r))).cast("long")
        return F.struct(score.alias("score"), k.alias("k"), l.alias("l"), r.alias("r"))

    cuts = F.transform(F.sequence(F.lit(1), F.size("lefts")), cut)
    scored = both.filter(uncovered).select("lang", "phrase", "a", F.array_min(cuts).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= top)
    totals = counts.filter("phrase = ''").select("lang", F.col("a").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
