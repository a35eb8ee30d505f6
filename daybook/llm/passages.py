"""Passages of a document that earlier documents have, found by a distributed join of hashed windows.

The documents with smaller ids are the reference.  A document whose words equal an earlier
one's is a single factor.  The others are indexed by seeds: of each window of words, the
least hash among its shorter grams, so that equal windows have equal seeds.  Only windows
whose seed occurs in several documents are hashed and joined; each gets the smallest id that
has it.  Neighbouring windows with the same source are then merged into factors, the spans
that repeat.  Where the smallest id changes inside one copied passage, it is given as several
overlapping factors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.llm.hot_keys import looked_up
from daybook.llm.text import filled, stored
from daybook.llm.words import Words, sequence_hash, slices, sliding_least, word_lists

KEY = ["id", "text_hash"]


def _seeds(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(word at which each window starts, its seed)."""
    gram = (window + 1) // 2
    at, values = words.windows(hashes, gram)
    every = np.full(max(0, len(hashes) - gram + 1), np.iinfo(np.uint64).max, np.uint64)
    every[at] = values
    starts, _ = words.windows(hashes, window)
    return starts, sliding_least(every, window - gram + 1)[starts] if len(starts) else every[:0]


def _index(docs: DataFrame, window: int) -> DataFrame:
    """id, text_hash, n_words, the hash of all words and the distinct seeds of each document."""
    schema = T.StructType([docs.schema["id"], docs.schema["text_hash"]]).add("n_words", "long").add("whole", "long").add(
        "whole_too", "long").add("seeds", T.ArrayType(T.LongType()))

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, words in slices(batch["text"]):
                hashes = words.hashes()
                starts, seeds = _seeds(words, hashes, window)
                cuts = np.searchsorted(starts, words.first)
                own = [np.unique(seeds[a:b]).view(np.int64) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                ends = np.cumsum([0, *map(len, own)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"][low:high], batch["text_hash"][low:high], pa.array(np.diff(words.first).astype(np.int64)),
                     *(pa.array(half, pa.int64()) for half in zip(*(sequence_hash(batch["text"][i].as_py()) for i in range(low, high)), strict=True)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(own)))], schema.names)

    return docs.mapInArrow(indexed, schema)


def _windows(candidates: DataFrame, window: int, wanted: str) -> DataFrame:
    """id, text_hash, at, hash, hash_too of each window whose seed is in its document's array ``wanted``."""
    schema = T.StructType([candidates.schema["id"], candidates.schema["text_hash"]]).add("at", "integer").add(
        "hash", "long").add("hash_too", "long")

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, words in slices(batch["text"]):
                shared = batch[wanted][low:high]
                if not any(shared[i].is_valid and len(shared[i]) for i in range(high - low)):
                    continue
                hashes = words.hashes()
                starts, seeds = _seeds(words, hashes, window)
                doc = np.searchsorted(words.first, starts, "right") - 1
                hit = np.zeros(len(starts), bool)
                cuts = np.searchsorted(starts, words.first)
                for i in (i for i in range(high - low) if shared[i].is_valid):
                    hit[cuts[i] : cuts[i + 1]] = np.isin(seeds[cuts[i] : cuts[i + 1]], shared[i].values.to_numpy().view(np.uint64))
                row = pa.array(doc[hit] + low)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(row), batch["text_hash"].take(row), pa.array((starts - words.first[doc])[hit].astype(np.int32)),
                     *(pa.array(words.windows(hashes, window, b)[1][hit].view(np.int64)) for b in (0, 1))], schema.names)

    return candidates.mapInArrow(matched, schema)


def factors(at: np.ndarray, source: list, window: int) -> list[tuple[int, int, object]]:
    """(first word, word after the last, source) of a greedy parse, given where known windows start.

    A factor goes on as long as the next window is known in the same source.
    """
    out: list[tuple[int, int, object]] = []
    for i, s in zip(at.tolist(), source, strict=True):
        if out and out[-1][1] == i + window - 1 and out[-1][2] == s:
            out[-1] = (out[-1][0], i + window, s)
        else:
            out.append((i, i + window, s))
    return out


def remove_repeats(docs: DataFrame, window: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id, n_words, n_removed, spans and kept, its words that are left, joined by spaces.

    A word goes if a window of ``window`` words around it also occurs in a document with a
    smaller id; windows are judged on the input.  ``spans`` are the factors (start, stop, source).
    Repeated rows and repeated ids never remove each other; a row with a null id is neither
    earlier nor later than any.  Null and empty texts have no words.
    """
    text = filled(docs[text_column])
    rows = docs.select(docs[id_column].alias("id"), F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("text"))
    index = stored(_index(rows, window))
    count, total = index.agg(F.count("*"), F.coalesce(F.sum("n_words"), F.lit(0))).first()  # words: at least the seeds and windows

    whole = ["whole", "whole_too"]
    firsts = index.groupBy(*whole).agg(F.min("id").alias("first"), F.count("*").alias("n"))
    ranked = looked_up(index, firsts, whole, KEY, count).select(*KEY, "n_words", "seeds", F.coalesce(F.col("id") > F.col("first"), F.lit(False)).alias("copy"), "first")
    copies = ranked.filter(F.col("copy") & (F.col("n_words") >= window)).select(
        *KEY, F.array(F.struct(F.lit(0).alias("at"), F.col("first").alias("source"))).alias("known"), F.lit(True).alias("copy"))

    seeds = ranked.filter(~F.col("copy")).select(*KEY, F.explode("seeds").alias("seed"))
    shared = seeds.groupBy("seed").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n")).filter(
        F.col("low") < F.col("high")).drop("high")
    # A document can repeat a window only if another with a smaller id has its seed.
    later = F.when(F.col("id") > F.col("low"), F.col("seed"))
    wanted = looked_up(seeds, shared, ["seed"], KEY, total).groupBy(*KEY).agg(
        F.collect_set("seed").alias("seeds"), F.collect_set(later).alias("later"))
    candidates = rows.join(wanted, KEY, "left")  # an outer join as below, so that texts are shuffled once

    hashes = ["hash", "hash_too"]
    sources = _windows(candidates, window, "seeds").groupBy(*hashes).agg(F.min("id").alias("source"), F.max("id").alias("last"), F.count("*").alias("n")).filter(
        F.col("source") < F.col("last")).drop("last")
    known = looked_up(_windows(candidates, window, "later"), sources, hashes, KEY, total).filter(F.col("source") < F.col("id")).groupBy(*KEY).agg(
        F.array_sort(F.collect_set(F.struct("at", "source"))).alias("known"), F.lit(False).alias("copy"))

    parsed = rows.join(known.union(copies).dropDuplicates(KEY), KEY, "left").drop("text_hash")
    id_type = rows.schema["id"].dataType
    span = T.StructType().add("start", "long").add("stop", "long").add("source", id_type)
    schema = T.StructType([rows.schema["id"]]).add("n_words", "long").add("n_removed", "long").add("spans", T.ArrayType(span)).add("kept", "string")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, removed, spans, kept = [], [], [], []
            for text, known, copy in zip(batch["text"], batch["known"], batch["copy"].to_pylist(), strict=True):
                text, found = text.as_py(), []
                if copy:
                    found = [(0, sum(map(len, word_lists(text))), known.values.field("source")[0].as_py())]
                elif copy is not None:
                    found = factors(known.values.field("at").to_numpy(), known.values.field("source").to_pylist(), window)
                left, total, gone = [], 0, 0
                for words in word_lists(text):
                    at, stays = 0, []
                    while gone < len(found) and found[gone][0] < total + len(words):
                        start, stop = (x - total for x in found[gone][:2])
                        stays += words[at : max(at, start)]
                        at = max(at, min(stop, len(words)))
                        if stop > len(words):  # it goes on in the next list
                            break
                        gone += 1
                    stays += words[at:]
                    total += len(words)
                    if stays:
                        left.append((len(stays), b" ".join(stays)))
                n.append(total), removed.append(total - sum(count for count, _ in left)), kept.append(b" ".join(x for _, x in left))
                spans.append([{"start": a, "stop": b, "source": s} for a, b, s in found])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("source", batch["id"].type)]))),
                 pa.array(kept, pa.binary()).cast(pa.string())], schema.names)

    return parsed.mapInArrow(cut, schema).withColumnRenamed("id", id_column)
