"""Pack tokenised documents by power-of-two decomposition.

A document of n tokens is cut into pieces whose lengths are powers of two: as many of the
longest length as fit, then one for each set bit of the rest.  Each piece is a sequence of
its own, so no sequence crosses documents and none is padded; pieces of one length form a
bucket, and batches are drawn from one bucket at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.llm.text import filled
from daybook.llm.words import Words, slices

#: Distinct words whose ids a worker remembers; when full, it forgets them all and starts anew.
REMEMBERED_WORDS = 2_000_000
#: Bytes of text whose words are looked up together.
SLICE_BYTES = 2 << 20
#: New words that are tokenised as one text.
JOINED_WORDS = 64
#: New words that are tokenised at once: what the tokenizer returns takes far more memory than the ids kept of it.
WORDS_AT_ONCE = 4096


@cache
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@cache
def _known_words(path: str) -> dict[str, np.ndarray]:
    """What is known of words met before: their ``hash`` in order, where their ids ``begin``, their ``size``, and all ``ids``."""
    return {}


def _runs(ids: np.ndarray, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``ids[begin:begin + size]`` one after another, and where each begins and the last ends."""
    cuts = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
    return ids[np.repeat(begin - cuts[:-1], size) + np.arange(cuts[-1])], cuts


def _encoded(words: Sequence[str], path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words in a row, and how many each has.

    Letters alone, or with a final stop or comma, fall into one or two known pre-tokens: such words are joined, which takes half the time.
    """
    tokenizer = _tokenizer(path)
    parts = [1 if w.isalpha() else 2 * (w[-1:] in (".", ",") and w[:-1].isalpha()) for w in words]
    alone, simple = [i for i, n in enumerate(parts) if not n], [i for i, n in enumerate(parts) if n]
    groups = [simple[i : i + JOINED_WORDS] for i in range(0, len(simple), JOINED_WORDS)]
    encodings = tokenizer.encode_batch([" ".join([words[i] for i in g]) for g in groups], add_special_tokens=False)
    order, sizes, ids = [], [], []
    for group, encoding in zip(groups, encodings, strict=True):
        last = np.flatnonzero(np.diff(encoding.word_ids, append=-1)) + 1  # tokens up to the end of each pre-token
        upto = np.cumsum([parts[i] for i in group])
        if len(last) != upto[-1]:  # a letter that the tokenizer takes for a sign
            alone += group
            continue
        order += group
        sizes.append(np.diff(last[upto - 1], prepend=0))
        ids.append(np.array(encoding.ids, "<u4"))
    for encoding in tokenizer.encode_batch_fast([words[i] for i in alone], add_special_tokens=False):
        ids.append(np.array(encoding.ids, "<u4"))
        sizes.append([len(ids[-1])])
    size, place = np.concatenate(sizes).astype(np.int64), np.argsort(order + alone)
    return _runs(np.concatenate(ids), (np.cumsum(size) - size)[place], size[place])[0], size[place]


def token_ids(words: Words, path: str, remembered: int = REMEMBERED_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and where each text's ids begin and end.

    The tokenizer must drop white space: then the ids of a text are those of its words in a
    row, and each distinct word needs to be tokenised only once.  Words are told apart by their 64-bit hashes.
    """
    known = _known_words(path)
    hashes, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
    if known and len(known["hash"]) > remembered:
        known.clear()
    if not known:
        known.update(hash=hashes[:0], begin=np.zeros(0, np.int64), size=np.zeros(0, np.int32), ids=np.zeros(0, "<u4"))
    place = np.searchsorted(known["hash"], hashes)
    new = np.flatnonzero((np.append(known["hash"], hashes[:1])[place] != hashes) | (place == len(known["hash"])))
    found = []
    for low in range(0, len(new), WORDS_AT_ONCE):
        at = first[new[low : low + WORDS_AT_ONCE]]
        some = [words.data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(words.start[at].tolist(), words.end[at].tolist(), strict=True)]
        found.append(_encoded(some, path))
    if found:
        ids, size = map(np.concatenate, zip(*found, strict=True))
        begin = np.cumsum(size) - size + len(known["ids"])
        for name, values in (("hash", hashes[new]), ("begin", begin), ("size", size)):
            known[name] = np.insert(known[name], place[new], values)
        known["ids"] = np.concatenate([known["ids"], ids])
    at = np.searchsorted(known["hash"], hashes)[which]
    ids, cuts = _runs(known["ids"], known["begin"][at], known["size"][at])
    return ids, cuts[words.first]


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two up to ``longest`` that add up to ``tokens``, the largest first."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in range(longest.bit_length() - 2, -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer: str, end_id: int = 2, longest: int = 4096, id_column: str = "doc_id",
         text_column: str = "text", remembered: int = REMEMBERED_WORDS) -> DataFrame:
    """One row per sequence: id, start, length, ids, doc_tokens, sequence_id, offset and bucket.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit numbers, ``end_id``
    closing each document; ``longest`` is a power of two.  ``tokenizer`` is the path of a
    tokenizers file that drops white space; a worker keeps the ids of ``remembered`` words, about
    40 bytes each, and gives the same result with fewer.  A null or empty text is the end id alone;
    repeated rows and null ids give sequences of their own.
    """
    if longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    end_mark = end_id.to_bytes(4, "little")
    rows = docs.select(docs[id_column].alias("id"), filled(docs[text_column]).cast("binary").alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                           T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType())])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, _, words in slices(batch["text"], SLICE_BYTES):
                all_ids, cuts = token_ids(words, tokenizer, remembered)
                row, start, length, ids, total = [], [], [], [], []
                for i, (begin, end) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True), low):
                    tokens, at = all_ids[begin:end].tobytes() + end_mark, 0
                    for n in piece_lengths(len(tokens) // 4, longest):
                        row.append(i), start.append(at), length.append(n), total.append(len(tokens) // 4)
                        ids.append(tokens[4 * at : 4 * (at + n)])
                        at += n
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(row, pa.int64())), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                     pa.array(ids, pa.binary()), pa.array(total, pa.int64())], schema.names)

    return rows.mapInArrow(pieces, schema).select(
        F.col("id").alias(id_column), "start", "length", "ids", "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
        F.log2("length").cast("int").alias("bucket"),
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences with one folder per bucket, for trainers that read batches of one length."""
    sequences.write.partitionBy("bucket").parquet(path)
