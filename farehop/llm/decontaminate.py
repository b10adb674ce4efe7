"""Documents that hold benchmark passages, verbatim or reworded."""

from collections import Counter
from itertools import repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehop.llm.words import words_of
from farehop.sources.storage import stage

STEP = 24  # words that a copy may be longer than its item
FEW = 8  # an item with fewer telling words is looked for by all its words


def common_subsequence(left: list, right: list) -> int:
    """Length of the longest common subsequence, one bit per entry of ``left``."""
    places: dict = {}
    for n, word in enumerate(left):
        places[word] = places.get(word, 0) | 1 << n
    full = row = (1 << len(left)) - 1
    for word in right:
        if at := places.get(word):
            found = row & at
            row = (row + found | row - found) & full
    return len(left) - row.bit_count()


class Benchmark:
    """The items to look for, as numbers of their telling words.

    Words in over ``common`` of many items say nothing about one of them and
    are left out, except for items with hardly any others.
    """

    def __init__(self, items: list[tuple[int, str]], common: float = 0.1):
        self.names = [name for name, _ in items]
        texts = [words_of(text) for _, text in items]
        found = Counter(word for words in texts for word in set(words))
        plain = {word for word, n in found.items() if n > max(5, common * len(texts))}
        telling = [[word for word in words if word not in plain] for words in texts]
        kept = {word for few, words in zip(telling, texts) for word in (few if len(few) >= FEW else words)}
        self.vocabulary = {word: n for n, word in enumerate(sorted(kept))}
        self.sequences = [[self.vocabulary[word] for word in words if word in kept] for words in texts]
        self.lengths = [len(words) for words in texts]
        # The answer is an item's last sentence.
        ends = [max([n + 1 for n, word in enumerate(words[:-1]) if word[-1:] in b".?!"], default=0) for words in texts]
        self.answers = [{self.vocabulary[word] for word in words[end:] if word in kept} for words, end in zip(texts, ends)]
        self.spans = np.array(self.lengths) + STEP

    def index(self, seen: np.ndarray, in_order: float, searched: float = 0.6) -> None:
        """Lists the items to think of at each word, given how often documents
        have the words.

        An item is listed under its rarest words, which fill ``searched`` of its
        places. A copy may lack some places, but even if it has all others, it
        has ``least`` of these. So no copy is missed.
        """
        pairs, self.least = [], np.ones(len(self.sequences), np.int64)
        for item, words in enumerate(self.sequences):
            needed, held = ceil(in_order * len(words) - 1e-9), 0
            for word, n in sorted(Counter(words).items(), key=lambda x: (seen[x[0]], x[0])):
                if held >= searched * len(words) and held > len(words) - needed:
                    break
                pairs.append((word, item))
                held += n
            self.least[item] = max(1, needed - len(words) + held)
        word, self.listed = np.array(sorted(pairs)).T
        self.begins = np.searchsorted(word, np.arange(len(self.vocabulary) + 1))

    def candidates(self, text: np.ndarray, places: np.ndarray, words: np.ndarray):
        """Distinct (text, item, step) where a copy of the item may begin, for
        found words by text and place."""
        sizes = self.begins[words + 1] - self.begins[words]
        listed = np.repeat(self.begins[words] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        width = int(places.max(initial=0) + self.spans.max()) + 1  # keeps texts and items apart
        keys = np.repeat(text * len(self.names) * width + places, sizes) + self.listed[listed] * width
        keys.sort()
        item = keys // width % len(self.names)
        last = np.arange(len(keys)) + self.least[item] - 1
        inside = last < len(keys)
        near = keys[np.where(inside, last, 0)] - keys < self.spans[item]
        group, place = np.divmod(keys[inside & near], width)
        group, step = np.divmod(np.unique(group * width + place // STEP), width)
        return zip(*(x.tolist() for x in (*np.divmod(group, len(self.names)), step)))


def _number_words(texts: DataFrame, items: Benchmark) -> DataFrame:
    """Each text's benchmark words and their places."""
    shared = texts.sparkSession.sparkContext.broadcast(items.vocabulary)

    def run(batches):
        number = shared.value.get
        for batch in batches:
            places, found = [], []
            for text in batch.column(1).to_pylist():
                words = words_of(text)
                ids = np.fromiter(map(number, words, repeat(-1)), np.int32, len(words))
                places.append(np.flatnonzero(ids >= 0).astype(np.int32))
                found.append(ids[places[-1]])
            kind = pa.list_(pa.int32())
            yield pa.record_batch([batch.column(0), pa.array(places, kind), pa.array(found, kind)], ["doc_id", "places", "words"])

    return texts.mapInArrow(run, "doc_id long, places array<int>, words array<int>").filter("size(words) > 0")


def _slices(batches, most: int = 20_000):
    """Parts of the batches with ``most`` found words or a single text, to bound
    what is held at once."""
    for batch in batches:
        ends, start = np.cumsum(_found(batch)[0]), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def _found(batch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    places, words = batch.column("places"), batch.column("words")
    return np.diff(places.offsets.to_numpy()), places.flatten().to_numpy().astype(np.int64), words.flatten().to_numpy().astype(np.int64)


def _count_words(numbered: DataFrame, size: int) -> np.ndarray:
    """How often the documents have each of the benchmark's words."""

    def count(batches):
        found = np.zeros(size, np.int64)
        for batch in batches:
            found += np.bincount(_found(batch)[2], minlength=size)
        yield pa.record_batch([pa.array(np.arange(size)), pa.array(found)], ["word", "n"])

    seen = np.zeros(size, np.int64)
    for row in numbered.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        seen[row.word] = row.n
    return seen


def _search(numbered: DataFrame, items: Benchmark, in_order: float, answered: float, verbatim: float) -> DataFrame:
    shared = numbered.sparkSession.sparkContext.broadcast(items)

    def run(batches):
        items = shared.value
        for batch in _slices(batches):
            sizes, places, words = _found(batch)
            ends = np.cumsum(sizes)
            begins = ends - sizes
            best: dict[tuple[int, int], tuple[float, float]] = {}
            for doc, n, step in items.candidates(np.repeat(np.arange(len(sizes)), sizes), places, words):
                own = places[begins[doc] : ends[doc]]
                low, high = begins[doc] + np.searchsorted(own, [step * STEP - items.spans[n], (step + 1) * STEP + items.spans[n]])
                region = words[low:high].tolist()
                present = set(region)  # no more words can follow in order than are there
                if sum(map(present.__contains__, items.sequences[n])) < in_order * len(items.sequences[n]):
                    continue
                share = common_subsequence(items.sequences[n], region) / len(items.sequences[n])
                answer = len(items.answers[n].intersection(region)) / len(items.answers[n]) if items.answers[n] else 1.0
                if share >= verbatim or share >= in_order and answer >= answered:
                    best[doc, n] = max(best.get((doc, n), (0.0, 0.0)), (share, answer))
            docs = batch.column("doc_id").to_pylist()
            rows = [(docs[d], items.names[n], *x) for (d, n), x in best.items()]
            columns = list(zip(*rows)) or [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["doc_id", "item_id", "share_in_order", "answer_share"])

    return numbered.mapInArrow(run, RESULT)


RESULT = "doc_id long, item_id long, share_in_order double, answer_share double"


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, in_order: float = 0.6, answered: float = 0.5, verbatim: float = 0.85, block: int = 5_000
) -> DataFrame:
    """``doc_id, item_id, share_in_order, answer_share`` for each item of
    ``benchmark(item_id, text)`` that a row of ``docs(doc_id, text)`` holds.

    An item is held where ``in_order`` of its telling words follow in order
    (their longest common subsequence) together with ``answered`` of the words
    of its answer, which is its last sentence. With ``verbatim`` of them in
    order, the answer need not be there; an answer without telling words counts
    as there. Every copy that is at most ``STEP``
    words longer than its item is found; longer ones may be.

    Benchmarks are taken in blocks of ``block`` items, so that what is sent to
    the tasks is bounded; each block reads the documents anew.

    Items and documents that are null or without words match nothing. Repeated
    rows are reported alike, repeated items each by their id. Further
    columns are ignored; empty tables give no rows.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    wanted = stage(spark, benchmark.select("item_id", F.col("text").cast("string").alias("text")).filter(r"text rlike '[^ \\t-\\r]'"), "items")
    blocks = max(1, -(-wanted.count() // block))
    result = spark.createDataFrame([], RESULT)
    for k in range(blocks):
        part = [(row.item_id, row.text) for row in wanted.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()]
        if part:
            items = Benchmark(part)
            numbered = stage(spark, _number_words(texts, items), "benchmark-words")
            items.index(_count_words(numbered, len(items.vocabulary)), in_order)
            result = result.unionByName(_search(numbered, items, in_order, answered, verbatim))
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` whose document holds no benchmark item."""
    found = stage(docs.sparkSession, find_benchmark_passages(docs, benchmark, **settings).select(F.col("doc_id").alias("_found")).distinct(), "contaminated")
    return docs.join(found, docs["doc_id"] == F.col("_found"), "left_anti")
