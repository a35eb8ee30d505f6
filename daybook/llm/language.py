"""Language identification by n-gram filters that answer for all languages at once.

Every language has a Bloom filter of the byte n-grams that are typical of it.  The filters
are bit-sliced: one table holds, for each slot, a mask of the languages that have that bit,
so a few look-ups return all languages containing an n-gram.  A text's n-grams are counted
for each language, less the hits that its filter would give by chance, and the most decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.llm.text import ascii_lower, filled
from daybook.llm.words import SLICE_BYTES, bytes_of, scrambled

#: Bytes of an n-gram; white space counts, as one space, so word ends are seen.
GRAM = 4
SLOTS_LOG2 = 20
PROBES = 2
#: The most languages that one 64-bit mask tells apart.
MOST_LANGUAGES = 63

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[9:14] = 32


def grams(data: np.ndarray) -> np.ndarray:
    """Hashes of all n-grams of a byte string, spaces and line ends being the same."""
    data = _FOLD[data].astype(np.uint64)
    if len(data) < GRAM:
        return np.zeros(0, np.uint64)
    packed = np.zeros(len(data) - GRAM + 1, np.uint64)
    for i in range(GRAM):
        packed = packed << np.uint64(8) | data[i : len(data) - GRAM + 1 + i]
    return scrambled(packed)


def slots(hashes: np.ndarray) -> list[np.ndarray]:
    """The slots of a filter that each n-gram takes."""
    return [(hashes >> np.uint64(i * SLOTS_LOG2) & np.uint64((1 << SLOTS_LOG2) - 1)).astype(np.int64) for i in range(PROBES)]


@dataclass
class LanguageFilters:
    """masks: for each slot, bit i tells whether languages[i] has it."""

    languages: list[str]
    masks: np.ndarray

    def __post_init__(self):
        filled_ = np.array([(self.masks >> np.uint64(i) & np.uint64(1)).mean() for i in range(len(self.languages))])
        self.chance = filled_**PROBES

    def scores(self, data: np.ndarray) -> np.ndarray:
        """For each language the share of the n-grams that it has, corrected for false positives."""
        found = [self.masks[at] for at in slots(grams(data))]
        both = np.bitwise_and.reduce(found)
        if not len(both):
            return np.zeros(len(self.languages))
        hits = np.array([np.count_nonzero(both & np.uint64(1 << i)) for i in range(len(self.languages))]) / len(both)
        return np.clip((hits - self.chance) / np.maximum(1 - self.chance, 1e-9), 0, 1)


def fit(labelled: DataFrame, rows: int = 20_000, text_column: str = "text", language_column: str = "lang",
        typical: float = 3.0, id_column: str = "doc_id") -> LanguageFilters:
    """Filters learned from about ``rows`` labelled documents, chosen by the hash of their ids.

    An n-gram is typical of a language if its share there is at least ``1 / typical`` of its
    largest share in any language.  Rows without a text or a language teach nothing.  What
    reaches the driver are the filters' slots, not n-grams.
    """
    known = labelled.select(labelled[text_column].alias("text"), labelled[language_column].alias("language"),
                            F.pmod(F.xxhash64(labelled[id_column]), F.lit(1 << 30)).alias("draw")).dropna()
    total = max(1, known.count())
    chosen = known.filter(F.col("draw") < int(min(1, rows / total) * (1 << 30)))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = np.array(batch["language"].to_pylist())
            data, offsets = bytes_of(batch["text"])
            for language in np.unique(languages):
                own = [grams(data[offsets[i] : offsets[i + 1]]) for i in np.flatnonzero(languages == language)]
                gram, n = np.unique(np.concatenate(own), return_counts=True)
                yield pa.RecordBatch.from_pydict(
                    {"language": pa.array([language] * len(gram), pa.string()), "gram": gram.view(np.int64), "n": n.astype(np.int64)})

    text = ascii_lower(F.col("text")).alias("text")
    counts = chosen.select(text, "language").mapInArrow(counted, "language string, gram long, n long")
    counts = counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))
    sizes = {r["language"]: r["n"] for r in counts.groupBy("language").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(sizes)
    if len(languages) > MOST_LANGUAGES:
        raise ValueError(f"{len(languages)} languages; one mask holds {MOST_LANGUAGES}")
    masks = np.zeros(1 << SLOTS_LOG2, np.uint64)
    if not languages:
        return LanguageFilters([], masks)
    share = F.col("n") / F.element_at(F.create_map(*[F.lit(x) for item in sizes.items() for x in item]), F.col("language"))
    bit = F.element_at(F.create_map(*[F.lit(x) for i, k in enumerate(languages) for x in (k, 1 << i)]), F.col("language"))
    kept = (
        counts.select("gram", share.alias("share"), bit.cast("long").alias("bit"))
        .groupBy("gram").agg(F.max("share").alias("most"), F.collect_list(F.struct("share", "bit")).alias("of"))
        .select("gram", F.explode("of").alias("x"), "most").filter(F.col("x.share") * typical >= F.col("most"))
    )
    probes = F.array(*[F.shiftrightunsigned("gram", i * SLOTS_LOG2).bitwiseAND(F.lit((1 << SLOTS_LOG2) - 1)) for i in range(PROBES)])
    taken = kept.select(F.explode(probes).alias("slot"), "x.bit").groupBy("slot").agg(F.bit_or("bit").alias("mask")).toArrow()
    masks[taken["slot"].to_numpy()] = taken["mask"].to_numpy().view(np.uint64)
    return LanguageFilters(languages, masks)


def predict(docs: DataFrame, filters: LanguageFilters, text_column: str = "text", keep: list[Column] | None = None) -> DataFrame:
    """``keep`` columns, lang_pred and score (0 to 1, the winner's part of all languages' corrected counts).

    Texts that are null or have no letter are ``und`` with score 0, and so is every text when
    nothing was learned.  Ties go to the first language by name.
    """
    letters = F.coalesce(docs[text_column].rlike(r"\p{L}"), F.lit(False))
    kept = F.struct(*(keep or [docs[c] for c in docs.columns]))
    rows = docs.select(kept.alias("kept"), F.when(letters, ascii_lower(filled(docs[text_column]))).alias("text"))
    schema = T.StructType([rows.schema["kept"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(filters)  # 8 MB whatever the corpus

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            names, scores = [], []
            data, offsets = bytes_of(batch["text"])
            for i, has_letters in enumerate(batch["text"].is_valid().to_pylist()):
                name, score = "und", 0.0
                if has_letters and model.languages:
                    text = data[offsets[i] : offsets[i + 1]]
                    # Long texts go piece by piece; pieces overlap, so every n-gram counts once.
                    total, n = np.zeros(len(model.languages)), 0
                    for at in range(0, max(1, len(text) - GRAM + 1), SLICE_BYTES):
                        piece = text[at : at + SLICE_BYTES + GRAM - 1]
                        total, n = total + model.scores(piece) * len(piece), n + len(piece)
                    best = int(total.argmax())
                    name, score = model.languages[best], float(total[best] / total.sum()) if total.sum() else 0.0
                names.append(name), scores.append(score)
            yield pa.RecordBatch.from_arrays([batch["kept"], pa.array(names, pa.string()), pa.array(scores, pa.float64())], schema.names)

    return rows.mapInArrow(predicted, schema).select("kept.*", "lang_pred", "score")
