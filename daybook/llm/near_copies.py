"""Near-duplicates by SimHash fingerprints, joined through the anchor points of a covering code.

A fingerprint has 64 bits.  The anchors are the words of a perfect Hamming code on 63 of
them, with the last bit free, so every fingerprint is at most one bit from its home anchor.
Two fingerprints that differ in at most two bits have a word halfway between them, one bit
at most from each.  If a fingerprint is sent to the home anchor of every word within one
bit, 33 anchors, the two meet at that word's anchor.  All that meet at an anchor lie within
two bits of it, so no anchor ever holds more than about 2,100 distinct fingerprints,
whatever the corpus, and comparing them there is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.llm.components import components
from daybook.llm.text import filled, packed, stored

SHINGLE_SEED = 42
#: The covering code serves links of up to two bits.
MOST_BITS = 2

_BITS = np.arange(64, dtype=np.uint64)
#: For each of the six checks of the Hamming code the bits 1 to 63 that it sums.
_CHECKS = [np.uint64(sum(1 << i for i in range(1, 64) if i >> c & 1)) for c in range(6)]


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text: A-Z lower-cased, word shingles with repeats, a bit per majority."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(1, len(words) - shingle + 1)
    ends = ends[shingle - 1 :] if len(words) >= shingle else ends[-1:]
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_digest
    for at in range(0, last, 1 << 14):
        cut = slice(at, min(last, at + (1 << 14)))
        hashes = b"".join([digest(joined[a:b], SHINGLE_SEED) for a, b in zip(starts[cut].tolist(), ends[cut].tolist(), strict=True)])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > last).tobytes(), "big")


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index of a fingerprint, anchor) for the home anchors of all words within one bit of each."""
    syndrome = np.zeros(len(prints), np.uint64)
    for c, check in enumerate(_CHECKS):
        syndrome |= (np.bitwise_count(prints & check).astype(np.uint64) & np.uint64(1)) << np.uint64(c)
    wrong = np.where(syndrome > 0, np.uint64(1) << syndrome, np.uint64(0))
    home = prints ^ wrong
    # Turning bit i of a word that is not an anchor moves its home by the bits i and i ^ syndrome.
    other = _BITS ^ syndrome[:, None]
    row, i = np.nonzero((_BITS < other) & (_BITS > 0) & (syndrome[:, None] > 0))
    moved = prints[row] ^ (np.uint64(1) << _BITS[i]) ^ (np.uint64(1) << other[row, i])
    every = np.arange(len(prints))
    return np.concatenate([every, every, row]), np.concatenate([home, home ^ np.uint64(1), moved])


def _linked(anchor: np.ndarray, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join whatever is connected at each anchor; rows are sorted by anchor."""
    ends = np.append(np.flatnonzero(anchor[1:] != anchor[:-1]) + 1, len(anchor))
    left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(anchor))  # rows to the end of the anchor
    name, one, two, lag = np.arange(len(prints)), [], [], 1
    at = np.flatnonzero(left > lag)
    while len(at):
        near = at[np.bitwise_count(prints[at] ^ prints[at + lag]) <= bits]
        one.append(near), two.append(near + lag)
        lag += 1
        at = at[left[at] > lag]
    a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (one, two))
    while len(a):  # the smallest row that each is connected to
        least = np.minimum(name[a], name[b])
        before = name.copy()
        np.minimum.at(name, a, least), np.minimum.at(name, b, least)
        name = name[name]
        if np.array_equal(name, before):
            break
    moved = np.flatnonzero(name != np.arange(len(name)))
    return prints[moved], prints[name[moved]]


def _links(prints: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints, enough to connect all that differ in ``bits`` or fewer."""

    def replicated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["print"].to_numpy().view(np.uint64)
            row, anchor = anchors(own)
            yield pa.RecordBatch.from_pydict({"anchor": anchor.view(np.int64), "print": own[row].view(np.int64)})

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = (np.zeros(0, np.int64), np.zeros(0, np.uint64))
        for batch in batches:
            anchor = np.concatenate([rest[0], batch["anchor"].to_numpy()])
            own = np.concatenate([rest[1], batch["print"].to_numpy().view(np.uint64)])
            cut = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0  # the last anchor may go on
            rest = (anchor[cut:], own[cut:])
            a, b = _linked(anchor[:cut], own[:cut], bits)
            yield pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})
        a, b = _linked(*rest, bits)
        yield pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})

    spread = prints.mapInArrow(replicated, "anchor long, print long")
    return spread.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compared, "a long, b long")


def _grouped(docs: DataFrame, id_column: str, text_column: str, shingle: int, bits: int) -> tuple[DataFrame, DataFrame]:
    """Stored fingerprints (id, text_hash, print), and for each distinct print the ``first`` document of its component."""
    if not 0 <= bits <= MOST_BITS:
        raise ValueError(f"bits must be 0 to {MOST_BITS}")
    text = filled(docs[text_column])
    rows = docs.select(docs[id_column].alias("id"), F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("text"))
    schema = T.StructType([rows.schema["id"], rows.schema["text_hash"], T.StructField("print", T.LongType())])

    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["text_hash"], pa.array(prints.view(np.int64))], schema.names)

    prints = stored(rows.mapInArrow(printed, schema))
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "text_hash")).alias("first")  # null ids come last
    distinct = prints.groupBy("print").agg(first)
    named = components(_links(prints.select("print").distinct(), bits))
    joined = distinct.join(named, distinct["print"] == named["node"], "left").select(
        "print", F.coalesce("component", "print").alias("component"), "first")
    firsts = joined.groupBy("component").agg(F.min("first").alias("first"))
    return prints, joined.drop("first").join(firsts, "component").select("print", "first")


def near_copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3,
                     bits: int = 2) -> DataFrame:
    """Each row's id, fingerprint (16 hex digits) and component_id, the smallest id that links lead to.

    Fingerprints link when at most ``bits`` of their 64 bits differ.  Null and wordless texts
    have fingerprint zero, which links like any other.  Null ids are never the smallest
    unless a component has no other.  An empty table gives an empty result.
    """
    prints, groups = _grouped(docs, id_column, text_column, shingle, bits)
    return prints.join(groups, "print").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"))


def without_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3,
                        bits: int = 2) -> DataFrame:
    """The rows of ``docs`` that stay, one for each component: that with the smallest id."""
    _, groups = _grouped(docs, id_column, text_column, shingle, bits)
    stay = groups.select(F.struct("first.id", "first.text_hash").alias("key")).distinct()
    key = F.struct(docs[id_column].alias("id"), F.xxhash64(filled(docs[text_column])).alias("text_hash")).alias("key")
    return docs.select(packed(docs), key).join(stay, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
