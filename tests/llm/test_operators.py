"""Each operator against a plain version of its rule, on small made-up texts
with nulls, empty and long texts, ties, repeated rows and further columns."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farehop.llm import (
    collocations, decontaminate, hash_tree, language_model, line_dedup, mixing, near_dups, packed_ids, piece_merges, prefix_trie, quality,
    token_counts, url_rules,
)
from farehop.llm.tokens import PieceEncoder

random = np.random.default_rng(3)
VOCABULARY = ["".join(random.choice(list("abdeiklmnorstu"), 6)) for _ in range(400)]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(words: int, vocabulary: list[str] = VOCABULARY) -> str:
    return " ".join(random.choice(vocabulary, words))


BASE = prose(120)
SHARED = "This very line is found in many documents"
TEXTS = [
    None, "", " \n\t ", "one", BASE, BASE, BASE.replace(" ", "\n", 3), BASE + " " + prose(8), prose(3000),
    f"{SHARED}\n{prose(60)}", f"{prose(60)}\n  {SHARED.upper()} ", f"{SHARED}\n{SHARED}\nx\n", "Été, it's <|endoftext|> 'twas so!!",
    " ".join([BASE.split()[0]] * 90), *(prose(70) for _ in range(12)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text, "en", f"src{n % 7}", "clash") for n, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard string").repartition(3)


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_match_the_library_and_are_kept(spark, docs, scratch):
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    for _ in range(2):
        got = by_id(token_counts.count_tokens(docs, vocabulary("byte_bpe_50k.json"), f"{scratch}/counts"))
        for n, text in enumerate(TEXTS):
            expected = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
            assert (got[n].n_tokens, got[n].n_bytes, got[n].over_limit) == (expected, len((text or "").encode()), expected > 1024)
    stored = spark.read.parquet(f"{scratch}/counts")
    assert stored.count() == len({text or "" for text in TEXTS})


def test_packed_words_round_trip():
    for n in (0, 1, 59, 61, 2000):
        for high in (1, 2, 300, 50_000, 2**59, 2**63):
            values = random.integers(0, high, n, dtype=np.uint64)
            assert (packed_ids.unpack(packed_ids.pack(values), n) == values).all()


def test_special_tokens_count_in_their_own_case_only():
    definition = open(vocabulary("word_bpe_49k.json")).read()
    texts = ["One <|ENDOFTEXT|> Two", "One <|endoftext|> Two", "<|EndOfText|>"]
    ids, sizes = PieceEncoder(definition).encode(texts)
    wanted = [Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == wanted


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_of_unusual_letters_and_marks_match_the_library(name):
    definition = open(vocabulary(name)).read()
    parts = ["ALİ", "İ", "ı", "ǅ", "ß", "ŉ", "é", "e\u0301", "the", "It's", " ", "  ", "\n", ",", "...", "!?", "#", "9", "日本", "\xa0", "😀", "<|endoftext|>"]
    texts = ["".join(random.choice(parts, random.integers(1, 12))) for _ in range(20_000)]
    ids, sizes = PieceEncoder(definition).encode(texts)
    wanted = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    got = np.split(ids, np.cumsum(sizes)[:-1])
    assert [text for text, a, b in zip(texts, got, wanted) if a.tolist() != b.ids] == []


def test_written_ids_are_read_back(spark, docs, scratch):
    path = f"{scratch}/ids"
    packed_ids.write_ids(docs, vocabulary("word_bpe_49k.json"), path, end_id=1, block_ids=500)
    got, start = by_id(packed_ids.read_ids(spark.read.parquet(path))), 0
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    for n, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (got[n].start, got[n].n_tokens, got[n].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_quality_measures_and_verdicts(docs):
    got = by_id(quality.judge_quality(docs))
    for n, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        threes = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, three in enumerate(threes) if Counter(threes)[three] > 1 for k in range(3)} if len(words) < 200 else None
        assert (got[n].n_words, got[n].word_chars) == (len(words), sum(map(len, words)))
        if repeated is not None:
            assert got[n].n_repeat_words == len(repeated)
            assert got[n].base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert got[4].kept and got[14].kept and not got[13].kept


def test_learning_trusts_rules_that_agree():
    start, weights = quality.learn([((1, 1, 1), 900), ((-1, -1, 1), 60), ((1, 1, -1), 40), ((0, 0, 0), 20)])
    assert start < 0 and (weights[:, 1] > 0).all() and (weights[:, 0] < 0).all()
    assert weights[0, 1] > weights[2, 1] + 2 and weights[1, 1] > weights[2, 1] + 2


def test_near_duplicates_match_all_pairs(docs):
    sets = []
    for text in TEXTS:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    least = list(range(len(TEXTS)))
    for _ in TEXTS:
        for a, left in enumerate(sets):
            for b, right in enumerate(sets):
                if left and right and 100 * len(left & right) >= 75 * len(left | right):
                    least[a] = least[b] = min(least[a], least[b])
    got = by_id(near_dups.near_duplicates(docs, block=2))
    assert [(got[n].n_shingles, got[n].component_id, got[n].kept) for n in range(len(TEXTS))] == [(len(s), c, c == n) for n, (s, c) in enumerate(zip(sets, least))]


@pytest.mark.parametrize("hot_rows", [100_000, 1])
def test_repeated_lines_go_except_in_the_last_document(docs, hot_rows):
    space = " \t\n\x0b\f\r"
    holders: dict = {}
    for n, text in enumerate(TEXTS):
        for line in (text or "").split("\n"):
            holders.setdefault(line.strip(space).lower(), set()).add(n)
    got = by_id(line_dedup.drop_repeated_lines(docs, hot_rows=hot_rows))
    for n, text in enumerate(TEXTS):
        lines = (text or "").split("\n")
        keys = [line.strip(space).lower() for line in lines]
        kept = [line for line, key in zip(lines, keys) if len(key) < 20 or len(holders[key]) < 3 or max(holders[key]) == n]
        assert (got[n].n_lines, got[n].n_dropped, got[n].kept_text) == (len(lines), len(lines) - len(kept), "\n".join(kept))


def test_growing_the_tree_moves_rows_only_into_the_new_shard(docs):
    rows = hash_tree.shard_documents(docs, hash_tree.even_tree()).collect()
    assert len(rows) == len(TEXTS) and all(row.grown_shard in (row.shard, 16) for row in rows)
    for shard in {row.shard for row in rows}:
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))


def test_weights_change_only_their_subtrees(spark):
    tree = hash_tree.even_tree()
    changed = {r: {k: dict(s) for k, s in racks.items()} for r, racks in tree.items()}
    changed["region0"]["rack0"][0] = 3.0
    rows = hash_tree.place(hash_tree.place(spark.range(20_000).withColumnRenamed("id", "doc_id"), tree), changed, column="later").collect()
    moved = [row for row in rows if row.shard != row.later]
    assert moved and all(row.later < 8 for row in moved)
    assert 0.13 < sum(row.later == 0 for row in rows) / len(rows) < 0.2


def test_budget_shortages_go_to_siblings_first():
    tree = mixing.Node(1, {"a": mixing.Node(1, {"x": mixing.Node(1), "y": mixing.Node(1)}), "b": mixing.Node(1)})
    assert mixing.budgets(tree, 100, {"/a/x": 10, "/a/y": 90, "/b": 500}) == {"/a/x": 10, "/a/y": 40, "/b": 50}
    assert mixing.budgets(tree, 100, {"/a/x": 10, "/a/y": 20, "/b": 500}) == {"/a/x": 10, "/a/y": 20, "/b": 70}


def test_mix_keeps_to_its_budgets(docs):
    tree = mixing.Node(1, {"src0": mixing.Node(3), mixing.REST: mixing.Node(1)})
    rows = mixing.draw_mix(docs, tree, [F.col("source")], max_epochs=2).collect()
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows) and {row.epoch for row in rows} <= {0, 1}
    total = sum(len(WORD.findall(text or "")) for text in TEXTS)
    assert sum(row.tokens for row in rows) <= total


def test_scarce_sources_are_repeated_up_to_their_weight(spark):
    docs = spark.createDataFrame([(n, prose(10), "few" if n < 10 else "many") for n in range(100)], "doc_id long, text string, source string")
    tree = mixing.Node(1, {"few": mixing.Node(3), "many": mixing.Node(7)})
    mix = mixing.keep_mix(docs, tree, [F.col("source")], share=0.8)
    assert mix.columns == docs.columns
    assert Counter(row.source for row in mix.collect()) == {"few": 24, "many": 56}
    assert mixing.weights_reached(tree, {"/few": 240, "/many": 560}) == {"few": (0.3, 0.3), "many": (0.7, 0.7)}


def test_rows_without_an_id_or_with_a_repeated_one_stay(spark):
    rows = [(None, prose(60)), (None, prose(60)), (1, BASE), (1, BASE), (2, None), (3, prose(60)), (4, BASE)]
    docs = spark.createDataFrame([(*row, "s") for row in rows], "doc_id long, text string, source string")
    mix = mixing.keep_mix(docs, mixing.Node(1, {mixing.REST: mixing.Node(1)}), [F.col("source")], share=1.0)
    assert Counter(map(tuple, mix.collect())) == Counter(map(tuple, docs.collect()))
    kept = near_dups.keep_one_per_group(docs)
    assert Counter(row.doc_id for row in kept.collect()) == {None: 2, 1: 2, 2: 1, 3: 1}


def test_url_rules(spark):
    urls = [None, "", "no scheme", "http://A.Example.ORG/es/1", "https://example.org/en/12?x", "http://org", "http://x.com/fr/#a", "http://notexample.org/es/", "ftp://x.net/a"]
    rules = spark.createDataFrame([("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow")], "host string, path string, verdict string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in url_rules.judge_urls(pages, rules).collect()}
    assert [got[n] for n in range(len(urls))] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("a.example.org", "/es/1", "example.org/es/", "block"),
        ("example.org", "/en/12", "example.org/en/1", "block"), ("org", "", None, "allow"), ("x.com", "/fr/", "com/fr/", "allow"),
        ("notexample.org", "/es/", "org/", "allow"), ("x.net", "/a", None, "allow"),
    ]


def test_benchmark_items_are_found_verbatim_and_reworded(spark):
    items = [prose(40) + ". " + prose(8) for _ in range(5)]
    words = items[1].split()
    texts = [f"{prose(100)} {items[0]} {prose(50)}", f"{prose(30)} {' '.join(w for n, w in enumerate(words) if n % 6)}", prose(200), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, " ")], "item_id long, text string")
    got = decontaminate.find_benchmark_passages(docs, benchmark).collect()
    assert {(row.doc_id, row.item_id) for row in got} == {(0, 0), (1, 1)}


def test_short_benchmark_items_are_found_in_texts_on_other_subjects(spark):
    subjects = VOCABULARY[:200], VOCABULARY[200:]
    items = [prose(16, subjects[n % 2]) for n in range(5000)]
    copies = [item if n % 3 else " ".join(w for k, w in enumerate(item.split()) if k % 5 != 2) for n, item in enumerate(items[:60])]
    texts = [f"{prose(90, subjects[1 - n % 2])} {copy} {prose(90, subjects[1 - n % 2])}" for n, copy in enumerate(copies)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = decontaminate.find_benchmark_passages(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    held = {  # by comparing every item with every document
        (d, n) for d, words in enumerate(map(str.split, texts)) for n, item in enumerate(map(str.split, items))
        if decontaminate.common_subsequence(item, words[80:120]) >= 0.6 * len(item)
    }
    assert {(row.doc_id, row.item_id) for row in got} == held >= {(n, n) for n in range(60)}


def test_benchmark_items_with_a_common_answer_are_found_reworded(spark):
    items = [f"{prose(30)}. Yes." for _ in range(8)]
    reworded = [" ".join(w for n, w in enumerate(item.split()) if n % 4) for item in items]
    docs = spark.createDataFrame([(n, f"{prose(40)} {text} {prose(40)}") for n, text in enumerate(reworded)], "doc_id long, text string")
    got = decontaminate.find_benchmark_passages(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(row.doc_id, row.item_id) for row in got} == {(n, n) for n in range(8)}


def test_long_pieces_take_part_in_spelling():
    pieces, scores = language_model.load_pieces(vocabulary("piece_bpe_32k.model"))
    word = language_model.WORD_START + "international"
    assert language_model.Lattice(pieces, scores).log_probabilities([word])[0] >= scores[pieces.index(word)]


def test_likelihood_counts_and_base_score(docs):
    split = docs.withColumn("held_out", F.col("doc_id") % 4 == 0)
    got = by_id(language_model.score_documents(split, vocabulary("piece_bpe_32k.model"), rounds=1, frequent=50))
    tokens = [WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [""] for text in TEXTS]
    counts = Counter(token for n, row in enumerate(tokens) if n % 4 for token in row)
    scale = counts.total() + 0.1 * (len(counts) + 1)
    for n, row in enumerate(tokens):
        assert (got[n].n_tokens, got[n].n_known, got[n].train_tokens) == (len(row), sum(counts[t] > 0 for t in row), counts.total())
        assert got[n].base_score == pytest.approx(sum(np.log10((counts[t] + 0.1) / scale) for t in row))
        assert got[n].score < 0


def test_empty_tables_give_no_rows(spark, docs, scratch):
    empty = docs.filter("false")
    assert token_counts.count_tokens(empty, vocabulary("byte_bpe_50k.json"), f"{scratch}/none").count() == 0
    assert near_dups.near_duplicates(empty).count() == line_dedup.drop_repeated_lines(empty).count() == 0
    assert quality.judge_quality(empty).count() == hash_tree.shard_documents(empty, hash_tree.even_tree()).count() == 0
    assert mixing.draw_mix(empty, mixing.Node(1, {mixing.REST: mixing.Node(1)}), [F.col("source")]).count() == 0


def test_merged_pieces_match_the_library():
    model = vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    table = piece_merges.MergeTable(open(model, "rb").read(), limit=500)
    pieces = [piece.replace(piece_merges.SPACE, " ") for piece in table.pieces[259:]]
    odd = ["  ", "▁", "\n", "\r", "\0", "\t", "İ", "😀", "e\u0301", "日本", "<s>", "<0x0A>", "---", "aaaa"]
    texts = [*(text or "" for text in TEXTS), *("".join(random.choice(pieces if n % 2 else odd, 9)) for n in range(4000)), "ab" * 40_000, " " * 50_000]
    for text in texts:
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(table.encode(text), "<u4").tolist() == ids
        assert table.decode(ids) == library.decode(ids)
    for _ in range(2000):  # bytes that form no character
        ids = random.integers(0, 300, 8).tolist()
        assert table.decode(ids) == library.decode(ids)


def test_documents_are_encoded_and_decoded(docs):
    model = vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    got = by_id(piece_merges.decode_documents(piece_merges.encode_documents(docs, model), model))
    for n, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert (got[n].n_tokens, np.frombuffer(got[n].ids, "<u4").tolist(), got[n].text) == (len(ids), ids, library.decode(ids))


def test_collocations_match_counts_of_all_phrases(spark):
    few = VOCABULARY[:12]
    texts = [None, "", " .;\n", *(re.sub(" ", lambda _: str(random.choice([" ", " ", " ", "\t", ", ", "\n"])), prose(150, few)) for _ in range(30)), "One Two THREE four five " * 40, "la " * 90]
    rows = [(text, [None, "und", "en"][n % 3]) for n, text in enumerate(texts)]
    counts, words = defaultdict(Counter), Counter()
    for text, language in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").lower()):
            run = re.findall(r"[^ \t]+", piece)
            words[language or "und"] += len(run)
            counts[language or "und"].update(tuple(run[i : i + k]) for k in range(1, 5) for i in range(len(run) - k + 1))
    wanted = []
    for language, f in counts.items():
        frequent = {p for p, a in f.items() if a >= 5 and len(p) > 1}
        covered = {q[i : i + k] for q in frequent for k in range(2, len(q)) for i in range(len(q) - k + 1) if 100 * f[q] >= 80 * f[q[i : i + k]]}
        best = []
        for p in frequent - covered:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -f[p], " ".join(p), f[p[:k]], f[p[k:]]))
        wanted += [(language, n, p, -a, l, r, words[language], -score) for n, (score, a, p, l, r) in enumerate(sorted(best)[:40], 1)]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "text string, lang string, phrase string").repartition(5)
    assert sorted(map(tuple, collocations.collocations(docs, least=5, top=40).collect())) == sorted(wanted)
    assert collocations.collocations(docs.filter("false")).count() == 0


def test_only_phrases_of_frequent_pairs_are_counted_as_texts():
    marks = collocations._count_pairs(["a b. b c d"], "en").column("mark").to_numpy().view(np.uint64) >> np.uint64(38)
    bits = np.zeros(1 << 26, np.uint8)
    bits[marks] = 1
    frequent = np.packbits(bits, bitorder="little")
    found = collocations._count_phrases(["a b c d e", "A b x c d"], "en", frequent)
    counts = {row["phrase"]: row["a"] for batch in found for row in batch.to_pylist() if not row["phrase"] or " " in row["phrase"]}
    assert counts == {"": 10, "a b": 2, "b c": 1, "c d": 2, "a b c": 1, "b c d": 1, "a b c d": 1}


@pytest.mark.parametrize("together", [1000, 2])
def test_prefix_trie_matches_all_beginnings(spark, together):
    # Made-up turns: shared beginnings, equal conversations, one very deep.
    deep = [("user", f"turn {n % 3}") for n in range(60)]
    turns = {n: [("user", "hi"), ("bot", f"say {n % 2}"), (None, None)][: n % 4] for n in range(40)} | {50: deep, 51: deep[:55], 52: deep[:54] + [("bot", "x")]}
    rows = [(c, t if t else None, *turn, "clash") for c, all_turns in turns.items() for t, turn in enumerate(all_turns)]
    stored = prefix_trie.gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(4))
    turnless = spark.createDataFrame([(n, None) for n in range(0, 40, 4)] + [(None, None)], "conv_id long, turns array<struct<role:string,text:string>>")
    members = defaultdict(list)
    ordered = {c: tuple((a or "", b or "") for a, b in all_turns) for c, all_turns in sorted(turns.items())}
    for c, all_turns in ordered.items():
        for depth in range(len(all_turns) + 1):
            members[all_turns[:depth]].append(c)
    children, leaves, saved, wanted = Counter(), Counter(), Counter(), []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        saved[node] += (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in members[node] if len(ordered[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        wanted.append((members[node][0], len(node), parent, len(members[node]), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    got = prefix_trie.prefix_trie(stored.unionByName(turnless), together).collect()
    assert sorted(map(tuple, got), key=str) == sorted(wanted, key=str)
    assert prefix_trie.prefix_trie(stored.filter("false")).count() == 0
