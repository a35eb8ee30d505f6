"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A sentence's score comes from the beginnings of its words; a document is toxic if at least
one sentence is, so sentence scores combine by noisy-or.  Training sees labels of documents
only, and the learned sentence scores then show where the offence lies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.llm.text import SPACES, filled

SENTENCE = re.compile(r"[^.!?\n]+[.!?\n]*")
#: Letters of a word's beginning that make a feature; inflections and compounds of a word share it.
STEM = 4


def stems(sentence: str) -> set[str]:
    return {word[:STEM] for word in sentence.lower().split()}


@dataclass
class ToxicityModel:
    """Log-odds of a sentence: ``bias`` plus the weights of its stems."""

    bias: float
    weights: dict[str, float]

    def score(self, text: str) -> tuple[float, str | None]:
        """Noisy-or over sentences, and the sentence that weighs most in it.

        Sentences without a known stem weigh nothing, so that length alone never makes a
        document toxic.
        """
        clean, worst, most = 1.0, None, 0.0
        lowered = text.lower()
        if any(map(self.weights.__contains__, {w[:STEM] for w in lowered.split()})):
            for sentence in SENTENCE.findall(text):
                if weight := sum(self.weights.get(x, 0.0) for x in stems(sentence)):
                    p = 1 / (1 + float(np.exp(-np.clip(self.bias + weight, -30, 30))))
                    clean *= 1 - p
                    if p > most:
                        worst, most = sentence.strip(), p
        return 1 - clean, worst


def fit(labelled: DataFrame, rows: int = 20_000, features: int = 2_000, text_column: str = "text",
        label_column: str = "toxic", steps: int = 300) -> ToxicityModel:
    """Learn from (text, label 0 or 1); rows that lack either teach nothing.

    Stems are counted over all labelled documents, and the ``features`` that lean most to
    toxic ones are kept.  Weights are fitted on about ``rows`` documents, chosen by hash,
    of which only sentences with such a stem, as numbers, reach the driver.
    """
    known = labelled.select(labelled[text_column].alias("text"), labelled[label_column].cast("int").alias("label")).dropna()
    totals = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel(-5.0, {})
    words = F.split(F.lower("text"), f"[{SPACES}]+")
    stem = F.array_distinct(F.transform(words, lambda w: F.substring(w, 1, STEM)))
    counts = known.select("label", F.explode(stem).alias("stem")).groupBy("stem").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    lift = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    chosen = (
        counts.filter((F.col("toxic") >= 3) & (F.col("stem") != "")).withColumn("lift", lift).filter(F.col("lift") > 1)
        .orderBy((F.col("lift") * F.col("toxic")).desc(), "stem").limit(features).select("stem", "lift").collect()
    )
    number = {r["stem"]: i for i, r in enumerate(chosen)}
    if not number:
        return ToxicityModel(-5.0, {})
    share = int(min(1, rows / (toxic + clean)) * (1 << 30))
    sample = known.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share)

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bag = [[[number[x] for x in sorted(stems(s)) if x in number] for s in SENTENCE.findall(text)] for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["label"], pa.array([[s for s in b if s] for b in bag], pa.list_(pa.list_(pa.int32())))], ["label", "bag"])

    rows_ = sample.mapInArrow(bags, "label int, bag array<array<int>>").toArrow()
    labels, bag = rows_["label"].to_numpy().astype(float), rows_["bag"].to_pylist()
    start = np.array([r["lift"] for r in chosen])
    bias, weights = _noisy_or(labels, bag, start, steps)
    return ToxicityModel(bias, {s: float(w) for s, w in zip(number, weights, strict=True) if w > 0.05})


def _noisy_or(labels: np.ndarray, bags: list[list[list[int]]], weights: np.ndarray, steps: int) -> tuple[float, np.ndarray]:
    """Gradient descent on the documents' log-loss; p(document) = 1 - product of (1 - p(sentence))."""
    doc = np.array([d for d, bag in enumerate(bags) for _ in bag], np.int64)
    sentence = np.array([i for i, s in enumerate(s for bag in bags for s in bag) for _ in s], np.int64)
    feature = np.array([f for bag in bags for s in bag for f in s], np.int64)
    bias, n = -3.0, max(1, len(labels))
    speed, bias_speed = np.zeros_like(weights), 0.0
    for _ in range(steps if len(doc) else 0):
        odds = bias + np.bincount(sentence, weights[feature], len(doc))
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        clean = np.exp(np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-9)), len(labels)))
        toxic = np.maximum(1 - clean, 1e-6)
        # d loss / d odds of a sentence: p if the document is clean, else -p * clean / toxic.
        slope = np.where(labels[doc] == 1, -p * clean[doc] / toxic[doc], p)
        step = np.bincount(feature, slope[sentence], len(weights)) / n + 1e-5 * weights
        speed, bias_speed = 0.9 * speed - 5 * step, 0.9 * bias_speed - 0.5 * slope.sum() / n
        weights, bias = np.maximum(weights + speed, 0), min(bias + bias_speed, -1.0)
    return bias, weights


def score(docs: DataFrame, model: ToxicityModel, text_column: str = "text", keep: list[Column] | None = None) -> DataFrame:
    """``keep`` columns (all by default), ``toxicity`` from 0 to 1 and ``worst_sentence``.

    Null and empty texts score 0 and have no worst sentence, nor has a text without a known stem.
    """
    kept = F.struct(*(keep or [docs[c] for c in docs.columns]))
    rows = docs.select(kept.alias("kept"), filled(docs[text_column]).alias("text"))
    schema = T.StructType([rows.schema["kept"], T.StructField("toxicity", T.DoubleType()), T.StructField("worst_sentence", T.StringType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.score(text.as_py()) for text in batch["text"]]  # one text at a time, to hold few
            yield pa.RecordBatch.from_arrays(
                [batch["kept"], pa.array([p for p, _ in found], pa.float64()), pa.array([s for _, s in found], pa.string())], schema.names)

    return rows.mapInArrow(scored, schema).select("kept.*", "toxicity", "worst_sentence")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``."""
    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row")
    return score(docs, model, text_column, keep=[row]).filter(F.col("toxicity") < threshold).select("row.*")
