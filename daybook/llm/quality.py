"""Quality rules: decision lists learned from labelled statistics of whole texts.

Sequential covering grows a conjunction of thresholds that separates poor documents from
good ones, prunes it on rows that it has not seen, sets aside what it covers and starts
again.  The rules are read in order as one Spark conditional expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.llm.text import filled
from daybook.llm.words import Words, scrambled, slices

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_distinct_words", "n_marks"]

_IN = {
    "word_chars": ~((np.arange(256) & 0xC0) == 0x80),  # bytes that begin a character
    "n_symbols": np.isin(np.arange(256), list(SYMBOLS)),
    "n_capitals": np.isin(np.arange(256), range(65, 91)),
    "n_marks": np.isin(np.arange(256), list(b"!?")),
}
_SPACES = (32, 9, 10, 11, 12, 13)
_IN["word_chars"][list(_SPACES)] = False


def _sums(flags: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[cuts[1:]] - total[cuts[:-1]]


def _repeated(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text its words inside windows that occur twice or more in it, and its distinct words."""
    doc = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first)).astype(np.uint64)
    own = scrambled(hashes + doc * np.uint64(0x9E3779B97F4A7C15))  # equal words of different texts differ
    _, first = np.unique(own, return_index=True)
    distinct = np.bincount(doc[first].astype(np.int64), minlength=len(words.first) - 1)
    at, windows = words.windows(own, REPEAT_WINDOW)
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    twice = at[order[np.append(same, False) | np.append(False, same)]] if len(at) else at
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, twice, 1), np.add.at(edges, twice + REPEAT_WINDOW, -1)
    return _sums(np.cumsum(edges)[:-1] > 0, words.first), distinct


def _duplicate_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines))


def statistics(docs: DataFrame, text_column: str = "text", keep: list[Column] | None = None) -> DataFrame:
    """``keep`` columns (all by default) and the COUNTS of each whole text; a null text counts nothing."""
    kept = F.struct(*(keep or [docs[c] for c in docs.columns]))
    rows = docs.select(kept.alias("kept"), filled(docs[text_column]).cast("binary").alias("text"))
    schema = T.StructType([rows.schema["kept"], *(T.StructField(c, T.LongType()) for c in COUNTS)])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, words in slices(batch["text"]):
                texts = batch["text"][low:high]
                cuts = np.cumsum([0, *(len(t.as_py()) for t in texts)])
                found = {c: _sums(flags[words.data], cuts) for c, flags in _IN.items()}
                found["n_words"] = np.diff(words.first)
                found["n_repeat_words"], found["n_distinct_words"] = _repeated(words, words.hashes())
                found["n_dup_lines"] = [_duplicate_lines(t.as_py()) for t in texts]
                yield pa.RecordBatch.from_arrays([batch["kept"][low:high], *(pa.array(found[c], pa.int64()) for c in COUNTS)], schema.names)

    return rows.mapInArrow(counted, schema).select("kept.*", *COUNTS)


def measures() -> dict[str, Column]:
    """What rules compare: shares and means, which do not depend on a text's length, and the length."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "words": F.col("n_words").cast("double"), "mean_word_length": F.col("word_chars") / words, "symbols_per_word": F.col("n_symbols") / words,
        "repeated_share": F.col("n_repeat_words") / words, "duplicate_lines": F.col("n_dup_lines").cast("double"),
        "capital_share": F.col("n_capitals") / chars, "distinct_share": F.col("n_distinct_words") / words, "marks_per_word": F.col("n_marks") / words,
    }


@dataclass
class Rule:
    """A conjunction of (measure, "<=" or ">=", threshold) that marks poor documents."""

    conditions: list[tuple[str, str, float]] = field(default_factory=list)

    def covers(self, x: dict[str, np.ndarray], rows: int) -> np.ndarray:
        out = np.ones(rows, bool)
        for name, sign, limit in self.conditions:
            out &= x[name] <= limit if sign == "<=" else x[name] >= limit
        return out

    def column(self) -> Column:
        out, of = F.lit(True), measures()
        for name, sign, limit in self.conditions:
            out &= of[name] <= limit if sign == "<=" else of[name] >= limit
        return out


def _best_condition(x: dict[str, np.ndarray], poor: np.ndarray, inside: np.ndarray) -> tuple[float, tuple[str, str, float] | None]:
    """The condition with the largest information gain over the covered rows."""
    p, n = int(poor[inside].sum()), int((~poor[inside]).sum())
    best, found = 1e-9, None
    for name, values in x.items():
        order = np.argsort(values[inside], kind="stable")
        v, y = values[inside][order], poor[inside][order]
        edge = np.flatnonzero(v[1:] > v[:-1])
        hits = np.cumsum(y)[edge]
        for sign, tp, size in (("<=", hits, edge + 1), (">=", p - hits, len(v) - edge - 1)):
            gain = tp * (np.log2(np.maximum(tp, 1e-9) / size) - np.log2(p / (p + n)))
            if len(gain) and gain.max() > best:
                i = int(gain.argmax())
                best, found = float(gain[i]), (name, sign, float((v[edge[i]] + v[edge[i] + 1]) / 2))
    return best, found


def learn(x: dict[str, np.ndarray], poor: np.ndarray, precision: float = 0.9, least: int = 5, most_rules: int = 20, tries: int = 10, seed: int = 0) -> list[Rule]:
    """Rules in the order found; each holds ``precision`` on rows kept aside for pruning, and covers ``least`` poor ones.

    A rule that fails is dropped and the rows are split anew; learning ends after ``tries`` failures in a row.
    """
    rules, left, random, failed = [], np.ones(len(poor), bool), np.random.default_rng(seed), 0
    while len(rules) < most_rules and failed < tries and (poor & left).sum() >= least:
        grow = left & (random.random(len(poor)) < 2 / 3)
        prune = left & ~grow
        rule, inside = Rule(), grow.copy()
        while (~poor[inside]).any() and len(rule.conditions) < 6:
            condition = _best_condition(x, poor, inside)[1] if poor[inside].any() else None
            if condition is None:
                break
            rule.conditions.append(condition)
            inside = grow & rule.covers(x, len(poor))

        def worth(conditions: list) -> float:
            hit = prune & Rule(conditions).covers(x, len(poor))
            return (poor[hit].sum() - (~poor[hit]).sum()) / max(1, hit.sum()) if conditions else -1.0

        pruned = max((rule.conditions[:k] for k in range(len(rule.conditions), 0, -1)), key=worth, default=[])
        hit = left & Rule(pruned).covers(x, len(poor)) if pruned else np.zeros(len(poor), bool)
        aside = hit & prune
        if poor[hit].sum() < least or poor[hit].mean() < precision or aside.any() and poor[aside].mean() < precision:
            failed += 1
            continue
        rules.append(Rule(pruned))
        left, failed = left & ~hit, 0
    return rules


def fit(labelled: DataFrame, rows: int = 50_000, label_column: str = "quality", id_column: str = "doc_id", **settings) -> list[Rule]:
    """Rules from ``statistics`` with a label (1 good, 0 poor); about ``rows`` rows, chosen by the hash of their ids, reach the driver."""
    of = labelled.select(*(c.alias(k) for k, c in measures().items()), labelled[label_column].cast("int").alias("label"),
                         F.pmod(F.xxhash64(labelled[id_column]), F.lit(1 << 30)).alias("draw")).filter("label is not null")
    share = int(min(1, rows / max(1, of.count())) * (1 << 30))
    sample = of.filter(F.col("draw") < share).orderBy("draw", *measures()).toPandas()
    return learn({k: sample[k].to_numpy(float) for k in measures()}, sample["label"].to_numpy() == 0, **settings)


def verdict(rules: list[Rule]) -> Column:
    """True for documents that no rule marks: the ordered list as one conditional expression."""
    out = F.when(F.lit(False), F.lit(True))
    for rule in rules:
        out = out.when(rule.column(), F.lit(False))
    return out.otherwise(F.lit(True))
