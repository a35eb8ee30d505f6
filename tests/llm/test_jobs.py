"""Columns that the corpus jobs derive from their operators, against plain Python on the same texts."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.llm import jobs, mixing, sharding, web_archive
from daybook.session import scratch_folder


@pytest.fixture(scope="module")
def root(spark, docs):
    folder = scratch_folder(spark, "jobs-test")
    docs.select("doc_id", "text", F.col(docs.columns[2]).alias("source")).write.parquet(f"{folder}/documents.parquet")
    return folder


def _words(text):
    return (text or "").encode().split()


def test_shards(spark, root, texts):
    found = {r.doc_id: (r.size, r.text_crc32) for r in jobs.document_shards(spark, root).collect()}
    assert found == {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in texts}


def test_one_more_shard_moves_few_documents(spark):
    docs = spark.range(8000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    before, after = ({r.doc_id: r.shard for r in sharding.shard(docs, shards=n).collect()} for n in (8, 9))
    moved = sum(before[i] != after[i] for i in before)
    # The new shard must take a ninth; a hash modulo the number of shards would move eight ninths.
    assert 8000 // 9 <= moved < 8000 * 0.4


def test_passages(spark, root, texts):
    first, words = {}, {i: _words(t) for i, t, *_ in texts}
    for i in sorted(words):
        for at in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][at : at + 50]), i)
    expected = {}
    for i, own in words.items():
        gone = {at + k for at in range(len(own) - 49) if first[tuple(own[at : at + 50])] < i for k in range(50)}
        left = b" ".join(w for k, w in enumerate(own) if k not in gone)
        expected[i] = (len(own), len(gone), hashlib.sha256(left).hexdigest())
    assert sum(n for _, n, _ in expected.values()) > 9000
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in jobs.repeated_passages(spark, root).collect()} == expected


def test_packed_tokens(spark, root, texts):
    from tokenizers import Tokenizer

    tokenizer, pieces = Tokenizer.from_file(jobs.tokenizer_path()), defaultdict(list)
    for r in jobs.packed_documents(spark, root).collect():
        pieces[r.doc_id].append(r)
    for i, t, *_ in texts:
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        assert sum(r.length for r in pieces[i]) == len(ids)
        assert all((r.doc_tokens, r.ids_crc32) == (len(ids), zlib.crc32(ids[r.start : r.start + r.length].tobytes())) for r in pieces[i])


def test_mixed_sources_follow_the_tree(spark, root, texts):
    rows = jobs.mixed_sources(spark, root).collect()
    assert {r.doc_id: r.size for r in rows} == {i: len(_words(t)) for i, t, *_ in texts}
    assert all(r.taken == r.size * len(r.draws) and [d.copy for d in r.draws] == list(range(len(r.draws))) for r in rows)
    assert sorted(rows) == sorted(jobs.mixed_sources(spark, root).collect())
    assert len({d["shard"] for r in rows for d in r.draws}) > 10


def test_shards_get_even_parts_of_each_source(spark):
    """Halving exact quotas of blocks keeps every shard near its share of the whole and of each source."""
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), 20).alias("text"),
                                    F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("source"))
    drawn = mixing.draws(docs, shards=4, blocks=1024).where("shard is not null").groupBy("shard", "source").agg(F.sum("size").alias("n")).collect()
    whole, by_source = Counter(), defaultdict(list)
    for r in drawn:
        whole[r["shard"]] += r.n
        by_source[r.source].append(r.n)
    assert len(whole) == 4 and max(whole.values()) < 1.05 * min(whole.values())
    assert all(len(n) == 4 and max(n) < 1.35 * min(n) for n in by_source.values())


def test_tasks_that_read_an_archive_follow_its_bytes(spark, docs, monkeypatch):
    monkeypatch.setattr(web_archive, "TASK_BYTES", 10_000)
    folder = scratch_folder(spark, "archive-tasks-test")
    web_archive.write_archive(docs.select("doc_id", F.lit("http://x/").alias("url"), "text"), folder, "doc_id", "url", "text")
    assert web_archive.read_archive(spark, folder).rdd.getNumPartitions() > 5
