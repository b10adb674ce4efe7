"""Token ids as word-aligned binary blocks, and reading them back.

A block packs the ids of consecutive documents into 64-bit little-endian
words. The top four bits of a word select how many ids share the other 60 and
how wide each is; selector 15 announces an id too wide for that, stored whole
in the next word. Blocks are rows of a Parquet table, which any shared store
can hold, with the offsets that let each be decoded on its own.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehop.llm.tokens import encoder, text_slices

# Ids per word; the width is 60 bits shared evenly. Selector k has COUNTS[k].
COUNTS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
ESCAPE = 15
LANE = 512
_STEPS = np.array((*COUNTS, 0, 1))
# The last selector whose word needs no more ids than are left.
_ROOM = np.array([max([k for k, count in enumerate(COUNTS) if count <= left], default=0) for left in range(COUNTS[-1] + 1)], np.uint8)
BLOCKS_SCHEMA = (
    "part long, block long, part_offset long, n_ids long, n_words long, words binary, doc_ids array<long>, doc_lengths array<long>"
)


def pack(values: np.ndarray) -> np.ndarray:
    """Non-negative ids as 64-bit words, each holding as many as fit. Every
    ``LANE`` ids a new word begins, so that all lanes are packed at once."""
    values = np.ascontiguousarray(values, np.uint64)
    n = len(values)
    if not n:
        return np.empty(0, np.uint64)
    padded, widest = np.concatenate([values, np.zeros(COUNTS[-1], np.uint64)]), int(values.max())
    choice = np.zeros(n, np.uint8)
    for selector, count in enumerate(COUNTS[1:], 1):
        fits = np.ones(n, bool)
        if widest >> (60 // count):
            narrow = padded < np.uint64(1 << (60 // count))
            for k in range(count):
                fits &= narrow[k : n + k]
        if not fits.any():
            break
        choice[fits] = selector
    escapes = widest >> 60 != 0
    if escapes:
        choice[values >> np.uint64(60) != 0] = ESCAPE

    at = np.arange(0, n, LANE)
    ends, chosen = np.minimum(at + LANE, n), np.full(n, 255, np.uint8)
    while len(at):
        selectors = np.minimum(choice[at], _ROOM[np.minimum(ends - at, COUNTS[-1])])
        if escapes:
            selectors[choice[at] == ESCAPE] = ESCAPE
        chosen[at] = selectors
        at = at + _STEPS[selectors]
        at, ends = at[at < ends], ends[at < ends]

    heads = np.flatnonzero(chosen != 255)
    selectors = chosen[heads]
    escaped = selectors == ESCAPE
    place = np.arange(len(heads)) + np.cumsum(escaped) - escaped
    words = np.zeros(len(heads) + int(escaped.sum()), np.uint64)
    words[place[escaped] + 1] = values[heads[escaped]]
    for selector in np.flatnonzero(np.bincount(selectors)):
        mine = np.flatnonzero(selectors == selector)
        word = np.full(len(mine), int(selector) << 60, np.uint64)
        if selector != ESCAPE:
            count = COUNTS[selector]
            for k in range(count):
                word |= values[heads[mine] + k] << np.uint64(k * (60 // count))
        words[place[mine]] = word
    return words


def unpack(words: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` ids of packed words."""
    selectors = (words >> np.uint64(60)).astype(np.uint8)
    if (selectors == ESCAPE).any():  # the word after an escape is no selector
        raw = np.zeros(len(words), bool)
        for k in np.flatnonzero(selectors == ESCAPE):
            if not raw[k]:
                raw[k + 1] = True
        places, selectors = np.flatnonzero(~raw), selectors[~raw]
    else:
        places = np.arange(len(words))
    counts = _STEPS[selectors]
    ends = np.cumsum(counts)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for selector in np.unique(selectors):
        mine = selectors == selector
        starts = ends[mine] - counts[mine]
        if selector == ESCAPE:
            out[starts] = words[places[mine] + 1]
            continue
        count = COUNTS[selector]
        width = 60 // count
        for k in range(count):
            out[starts + k] = words[places[mine]] >> np.uint64(k * width) & np.uint64((1 << width) - 1)
    return out[:n]


def write_ids(docs: DataFrame, tokenizer_file: str, path: str, end_id: int, block_ids: int = 1 << 18) -> None:
    """Encodes every text of ``docs(doc_id, text)``, ends each document with
    ``end_id`` and writes the ids as blocks, in ascending doc_id order.

    Documents are range-partitioned by doc_id, so each file holds one range;
    ``part`` numbers the ranges in order. A document stays in one block, so a
    block can exceed ``block_ids`` by its last document. Null and empty texts
    hold the end id only. A null doc_id comes first; repeated ids lie side by
    side, ordered by their text's hash. An empty table writes no block.
    """
    shared = docs.sparkSession.sparkContext.broadcast(open(tokenizer_file).read())  # one tokenizer file

    def run(batches):
        encode, part = encoder(shared.value).encode, TaskContext.get().partitionId()
        held_ids, held_docs, held_lengths, block, offset = [], [], [], 0, 0

        def flush():
            ids = np.concatenate(held_ids)
            words = pack(ids)
            return pa.RecordBatch.from_pylist(
                [{
                    "part": part, "block": block, "part_offset": offset, "n_ids": len(ids), "n_words": len(words),
                    "words": words.astype("<u8").tobytes(),
                    "doc_ids": held_docs, "doc_lengths": held_lengths,
                }],
                schema=pa.schema([
                    ("part", pa.int64()), ("block", pa.int64()), ("part_offset", pa.int64()), ("n_ids", pa.int64()), ("n_words", pa.int64()),
                    ("words", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())),
                ]),
            ), len(ids)

        for batch in batches:
            names, done = batch.column(0).to_pylist(), 0
            for texts in text_slices(batch.column(1), 500_000):
                ids, lengths = encode(texts)
                ends = np.cumsum(lengths)
                held_ids.append(np.insert(ids, ends, end_id))
                held_docs += names[done : done + len(texts)]
                held_lengths += (lengths + 1).tolist()
                done += len(texts)
                if sum(map(len, held_ids)) >= block_ids:
                    row, n = flush()
                    yield row
                    held_ids, held_docs, held_lengths, block, offset = [], [], [], block + 1, offset + n
        if held_ids:
            yield flush()[0]

    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(run, BLOCKS_SCHEMA).write.parquet(path)
    )


def read_ids(blocks: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` per document of written blocks.

    ``start`` counts the ids of all documents before it. Only one total per
    written range meets in one place; within a range the blocks carry their
    own offsets. ``ids_crc32`` is taken over the ids as little-endian unsigned
    32-bit integers.
    """
    totals = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(np.frombuffer(row["words"], "<u8"), row["n_ids"]).astype("<u4")
                lengths = np.array(row["doc_lengths"], np.int64)
                ends = np.cumsum(lengths)
                data = memoryview(ids).cast("B")
                sums = [zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.record_batch(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["begin"] + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    placed = blocks.join(before, "part").select((F.col("part_start") + F.col("part_offset")).alias("begin"), "n_ids", "words", "doc_ids", "doc_lengths")
    return placed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
