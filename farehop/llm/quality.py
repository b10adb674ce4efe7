"""Document quality from rules that vote, weighed by how far each is right."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from farehop.sources.storage import stage

FEATURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_capitals", "n_letters", "n_marked_words", "n_bare_marks", "n_doubled_words",
)
SYMBOLS = b"#*$%&|<>"
_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_CAPITAL = np.isin(np.arange(256), list(range(0x41, 0x5B)))
# ASCII letters, and the first byte of every character beyond ASCII.
_LETTER = _CAPITAL | np.isin(np.arange(256), list(range(0x61, 0x7B)) + list(range(0xC0, 0x100)))
_MARK = np.isin(np.arange(256), list(range(0x21, 0x30)) + list(range(0x3A, 0x41)) + list(range(0x5B, 0x61)) + list(range(0x7B, 0x7F)))


def measure(text: str | None) -> tuple[int, ...]:
    """The ``FEATURES`` of a whole text, all 0 for a null or empty one.

    Words are runs of characters other than ASCII white space. A dup line is
    one with a word that equals an earlier line of the text; a repeat word lies
    in a window of three words that the text has twice or more. Capitals are A-Z
    and À-Þ; characters beyond ASCII count as letters.
    """
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return (0,) * len(FEATURES)
    raw = np.frombuffer(data, np.uint8)
    n = len(words)
    numbers: dict[bytes, int] = {}
    ids = np.fromiter([numbers.setdefault(word, len(numbers)) for word in words], np.int64, n)
    repeated = 0
    if n >= 4:
        pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
        _, at, counts = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
        inside = np.zeros(n + 3, np.int64)
        starts = np.flatnonzero(counts[at] > 1)
        inside[starts] += 1
        inside[starts + 3] -= 1
        repeated = int(np.count_nonzero(np.cumsum(inside)[:n]))
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    marks = _MARK[raw]
    ends = np.flatnonzero(~_SPACE[raw] & np.append(_SPACE[raw][1:], True))
    doubled = marks[ends] & marks[np.maximum(ends - 1, 0)]
    starts_word = np.append(True, _SPACE[raw][:-1])
    return (
        n,
        int(np.count_nonzero((raw & 0xC0) != 0x80) - np.count_nonzero(_SPACE[raw])),
        int(np.count_nonzero(_SYMBOL[raw])),
        len(lines) - len(set(lines)),
        repeated,
        int(np.count_nonzero(_CAPITAL[raw]) + np.count_nonzero((raw[:-1] == 0xC3) & (raw[1:] < 0x9F))),
        int(np.count_nonzero(_LETTER[raw])),
        int(np.count_nonzero(doubled)),
        int(np.count_nonzero(marks[ends] & starts_word[ends])),
        int(np.count_nonzero(ids[1:] == ids[:-1])),
    )


@F.pandas_udf(StructType([StructField(name, LongType()) for name in FEATURES]))
def features(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(text) for text in texts], columns=FEATURES)


def _vote(amount: Column, of: Column, good: float, bad: float, least: int) -> Column:
    """1 for a share up to ``good``, -1 from ``bad`` on, else (and with under
    ``least`` to judge by) 0, which is no vote."""
    share = amount / of
    return F.when(of < least, 0).when(share <= good, 1).when(share >= bad, -1).otherwise(0)


def votes(f: str = "") -> dict[str, Column]:
    """The rules' votes from the columns of ``features``."""
    c = lambda name: F.col(f + name)
    return {
        "symbols": _vote(c("n_symbols"), c("n_words"), 0.05, 0.3, 5),
        "marked_words": _vote(c("n_marked_words"), c("n_words"), 0.03, 0.3, 5),
        "bare_marks": _vote(c("n_bare_marks"), c("n_words"), 0.05, 0.25, 5),
        "capitals": _vote(c("n_capitals"), c("n_letters"), 0.2, 0.6, 20),
        "repeat_words": _vote(c("n_repeat_words"), c("n_words"), 0.2, 0.5, 50),
        "doubled_words": _vote(c("n_doubled_words"), c("n_words"), 0.05, 0.3, 8),
        "letters": _vote(c("word_chars") - c("n_letters"), c("word_chars"), 0.1, 0.25, 150),
    }


def learn(patterns: list[tuple[tuple[int, ...], int]], prior: float = 0.1, rounds: int = 200) -> tuple[float, np.ndarray]:
    """Log-odds of being bad before any vote, and what each rule's vote adds:
    row j holds rule j's weights of a good (0) and a bad (1) vote.

    Expectation-maximisation over the counts of vote patterns. For good and for
    bad documents it estimates how often each rule votes "bad" when it
    votes; not voting says nothing. It starts from rules that are mostly
    right, which names the two classes, and pseudo-counts keep it there when
    there is little to learn from.
    """
    table = np.array([p for p, _ in patterns], np.int64).reshape(len(patterns), -1)
    weight = np.array([n for _, n in patterns], float)
    bad_vote, voted = table == -1, table != 0
    rates = np.tile([[0.02], [0.5]], table.shape[1])  # "bad" votes by class
    share, ahead = prior, np.array([[0.02], [0.5]])
    for _ in range(rounds):
        add = np.where(bad_vote, np.log(rates[1] / rates[0]), np.where(voted, np.log((1 - rates[1]) / (1 - rates[0])), 0))
        is_bad = 1 / (1 + np.exp(-np.log(share / (1 - share)) - add.sum(axis=1)))
        old = rates
        by_class = np.stack([weight * (1 - is_bad), weight * is_bad])
        rates = np.clip((by_class @ bad_vote + 20 * ahead) / (by_class @ voted + 20), 1e-4, 1 - 1e-4)
        share = (by_class[1].sum() + 20 * prior) / (weight.sum() + 20)
        if np.abs(rates - old).max() < 1e-6:
            break
    return float(np.log(share / (1 - share))), np.stack([np.log((1 - rates[1]) / (1 - rates[0])), np.log(rates[1] / rates[0])], axis=1)


def bad_probability(measured: DataFrame, f: str = "") -> Column:
    """Posterior probability that a document is bad, as a column over
    ``measured``, whose rows the rules' accuracies are learnt from.

    At most 3 to the number of rules patterns reach the driver.
    """
    rules = votes(f)
    patterns = measured.groupBy(*[vote.alias(name) for name, vote in rules.items()]).count().collect()
    start, weights = learn([(tuple(row[:-1]), row[-1]) for row in patterns]) if patterns else (0.0, np.zeros((len(rules), 2)))
    odds = F.lit(start)
    for vote, (good, bad) in zip(rules.values(), weights.tolist()):
        odds = odds + F.when(vote == 1, good).when(vote == -1, bad).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def judge_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, the ``FEATURES``, ``base_failed``, ``bad_probability`` and
    ``kept`` for every row of ``docs(doc_id, text)``.

    ``base_failed`` marks texts of under 50 words and those where over half of
    the words lie in repeated windows. The others are kept where the
    probability of being bad is below ``threshold``.

    Null and empty texts have no words and fail. Repeated rows are judged alike.
    Further columns are ignored; an empty table gives no rows.
    """
    measured = stage(docs.sparkSession, docs.select("doc_id", features(F.col("text").cast("string")).alias("f")).select("doc_id", "f.*"), "features")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumn("bad_probability", bad_probability(measured)).withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("bad_probability") < threshold)
    )


def drop_bad(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text isn't probably bad.

    Short texts are judged by the rules that can vote on them, so a clean one
    stays; texts without any word go. Two passes over the texts, first to learn
    and then to judge, spare a shuffle of the texts.
    """
    judged = docs.withColumn("_f", features(F.col("text").cast("string")))
    bad = bad_probability(judged.select("_f"), "_f.")
    return judged.filter((F.col("_f.n_words") > 0) & (bad < threshold)).drop("_f")
