"""Every corpus operator against brute force, an exact round trip or held-out accuracy, and on odd rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from daybook.llm import components, exact_copies, jobs, language, mixing, near_copies, packing, passages, quality, sharding, toxicity, web_archive, words
from daybook.session import scratch_folder


def test_exact_copies(docs, texts):
    groups = defaultdict(list)
    for i, t, *_ in texts:
        groups[(t or "").encode().lower()].append(i)
    expected = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(t).hexdigest()) for t, ids in groups.items() for i in ids}
    assert {r[0]: tuple(r[1:]) for r in exact_copies.copy_groups(docs, keep="largest").collect()} == expected
    left = exact_copies.without_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(min(ids) for ids in groups.values())


def _print(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(docs, texts):
    prints = {i: _print(t) for i, t, *_ in texts}
    low = {i: i for i in prints}
    for _ in prints:
        low = {i: min(low[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    assert {r[0]: (r[1], r[2]) for r in near_copies.near_copy_groups(docs).collect()} == {i: (f"{prints[i]:016x}", low[i]) for i in prints}
    assert sorted(r.doc_id for r in near_copies.without_near_copies(docs).collect()) == sorted(set(low.values()))


def test_fingerprints_within_two_bits_meet_at_an_anchor():
    draw = random.Random(1)
    for _ in range(300):
        one = draw.getrandbits(64)
        two = one ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64))
        row, anchor = near_copies.anchors(np.array([one, two], np.uint64))
        assert set(anchor[row == 0]) & set(anchor[row == 1])
        assert all((int(a) ^ one).bit_count() <= 2 for a in anchor[row == 0])


def test_components(spark):
    draw = random.Random(2)
    links = [(i, i + 1) for i in range(0, 60) if i % 20] + [(100, draw.randrange(101, 160)) for _ in range(40)] + [(7, 7)]
    name = {x: x for pair in links for x in pair}
    for _ in name:
        for a, b in links:
            name[a] = name[b] = min(name[a], name[b])
    found = components.components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == name


def test_repeated_passages(docs, texts):
    words, first = {i: (t or "").encode().split() for i, t, *_ in texts}, {}
    windows = {i: [tuple(w[k : k + 50]) for k in range(len(w) - 49)] for i, w in words.items()}
    for i in sorted(words):
        for w in windows[i]:
            first.setdefault(w, i)
    expected = {}
    for i, own in words.items():
        gone = {k + j for k, w in enumerate(windows[i]) if first[w] < i for j in range(50)}
        expected[i] = (len(own), len(gone), b" ".join(w for k, w in enumerate(own) if k not in gone).decode())
    found = passages.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected
    assert sum(r.n_removed for r in found) > 9000
    assert all(s.source < r.doc_id for r in found for s in r.spans)


def test_documents_that_defeat_a_polynomial_hash_stay_apart(spark):
    """Two words in Thue-Morse order and their complement, made up for the test: only windows that both hold go."""
    order = [i.bit_count() % 2 for i in range(2048)]
    texts = [" ".join("ab"[x] for x in order), " ".join([*(f"w{i}" for i in range(10)), *("ba"[x] for x in order)]), " ".join("ba"[x] for x in order)]
    known = {tuple(texts[0].split()[k : k + 50]) for k in range(1999)}
    own = texts[1].split()
    gone = {k + j for k in range(len(own) - 49) if tuple(own[k : k + 50]) in known for j in range(50)}
    found = passages.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in found} == {0: 0, 1: len(gone), 2: 2048}


def test_long_texts_are_read_in_pieces(monkeypatch):
    """A word longer than a piece, and words at its edges, are neither cut nor lost."""
    text = b"".join(b"%d " % i + b"x" * (i % 97) + b"\n\t" for i in range(3000)) + b"y" * 5000 + b" end"
    words_ = words.words_of(*words.bytes_of(pa.array([text])))
    whole = words_.hashes()
    monkeypatch.setattr(words, "SLICE_BYTES", 300)
    assert (words_.hashes() == whole).all()
    assert [w for part in words.word_lists(text, 300) for w in part] == text.split()


def test_counts_of_quality(spark, docs, texts):
    expected = {}
    for i, text, *_ in texts:
        own, seen, repeated = (text or "").encode().split(), Counter(), set()
        windows = [tuple(own[k : k + 8]) for k in range(len(own) - 7)]
        seen.update(windows)
        for k, w in enumerate(windows):
            repeated |= set(range(k, k + 8)) if seen[w] > 1 else set()
        lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
        expected[i] = (len(own), sum(len(w.decode()) for w in own), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))
    found = quality.statistics(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected


@pytest.mark.parametrize("seed", range(6))
def test_every_split_finds_rules(labelled_counts, seed):
    """Learned on half of few labelled documents, the rules hold on the other half."""
    x, poor = labelled_counts
    half = np.arange(len(poor)) % 2 == 0
    rules = quality.learn({k: v[half] for k, v in x.items()}, poor[half], seed=seed)
    marked = np.any([r.covers(x, len(poor)) for r in rules] or [np.zeros(len(poor), bool)], axis=0)
    assert marked[~half & poor].mean() > 0.8 and marked[~half & ~poor].mean() < 0.1


@pytest.fixture(scope="module")
def labelled_counts(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{root}/labels.parquet").filter("quality is not null").select("doc_id", "quality")
    counted = quality.statistics(spark.read.parquet(f"{root}/documents.parquet")).join(labels, "doc_id").orderBy("doc_id")
    rows = counted.select("quality", *(c.alias(k) for k, c in quality.measures().items())).toPandas()
    return {k: rows[k].to_numpy(float) for k in quality.measures()}, rows["quality"].to_numpy() == 0


def test_archive_round_trip(spark, docs, texts):
    folder = scratch_folder(spark, "archive-test")
    web_archive.write_archive(docs.select("doc_id", F.lit("http://x/\r\ny").alias("url"), "text"), folder, "doc_id", "url", "text")
    found = {int(r.page): r for r in web_archive.read_archive(spark, folder).collect()}
    payload = {i: (t or "").encode() for i, t, *_ in texts}
    assert found.keys() == payload.keys()
    for i, r in found.items():
        first = max(j for j in payload if payload[j] == payload[i])
        assert (r.record_type, r.refers_to) == (("response", None) if i == first else ("revisit", str(first)))
        assert r.payload_bytes == len(payload[i]) and (r.payload is None or bytes(r.payload) == payload[i])
    some = web_archive.read_archive(spark, folder, spark.createDataFrame([("3",), ("7",)], "page string"))
    assert sorted(r.page for r in some.collect()) == ["3", "7"]


def test_packing_round_trip(docs, texts):
    from tokenizers import Tokenizer

    path = jobs.tokenizer_path()
    whole, got = Tokenizer.from_file(path), defaultdict(list)
    for r in packing.pack(docs, path, longest=512).collect():
        assert r.length <= 512 and r.length.bit_count() == 1 and r.offset == 0 and len(r.ids) == 4 * r.length
        got[r.doc_id].append((r.start, bytes(r.ids)))
    for i, t, *_ in texts:
        ids = np.frombuffer(b"".join(x for _, x in sorted(got[i])), "<u4").tolist()
        assert ids == [*whole.encode(t or "", add_special_tokens=False).ids, 2]


def test_new_words_are_tokenised_in_portions(monkeypatch):
    text, sizes, encoded = " ".join(f"word{i}" for i in range(3 * packing.WORDS_AT_ONCE)), [], packing._encoded
    monkeypatch.setattr(packing, "_encoded", lambda some, path: sizes.append(len(some)) or encoded(some, path))
    monkeypatch.setattr(packing, "_known_words", lambda path, known={}: known)
    for _, _, found in words.slices(pa.array([text])):
        packing.token_ids(found, jobs.tokenizer_path())
    assert sizes == [packing.WORDS_AT_ONCE] * 3


def test_a_remembered_word_takes_little_memory_and_is_tokenised_once(monkeypatch):
    from tokenizers import Tokenizer

    known, asked, encoded, path = {}, [], packing._encoded, jobs.tokenizer_path()
    monkeypatch.setattr(packing, "_encoded", lambda some, path: asked.extend(some) or encoded(some, path))
    monkeypatch.setattr(packing, "_known_words", lambda path: known)
    for text in (" ".join(f"{'x' * (i % 9)}{i}, it's" for i in range(2000)), "it's 7xx new, 12, new,", " "):
        for _, _, found in words.slices(pa.array([text])):
            ids, cuts = packing.token_ids(found, path)
            assert ids.tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids and cuts.tolist() == [0, len(ids)]
    assert len(asked) == len(set(asked)) == 2004
    assert sum(x.nbytes for x in known.values()) < 60 * len(asked)


@pytest.mark.parametrize(("before", "after"), [("10000", 1000), ("0", 1000), ("300", 300)])
def test_the_pipeline_hands_texts_to_python_in_short_batches(spark, docs, before, after):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(name, before)
    try:
        corpus_pipeline.pack(spark, docs, "unused")
        sizes = spark.range(2500, numPartitions=1).mapInArrow(
            lambda batches: (pa.RecordBatch.from_pydict({"n": [len(b)]}) for b in batches), "n long").collect()
        assert max(r.n for r in sizes) == after
    finally:
        spark.conf.unset(name)


def test_shards_are_full_and_gapless(docs, texts):
    found = sharding.shard(docs, shards=8).collect()
    by = defaultdict(list)
    for r in found:
        by[r["shard"]].append(r.slot)
    assert len(found) == len(texts) and max(map(len, by.values())) - min(map(len, by.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in by.values())


def test_mix_meets_targets(docs, texts):
    sizes = {i: len((t or "").encode().split()) for i, t, *_ in texts}
    drawn = mixing.draws(docs, shards=4, blocks=64)
    taken = mixing.words_taken(drawn).collect()
    by = Counter()
    for r in taken:
        assert r.size == sizes[r.id] and r.taken % max(1, r.size) == 0 and r.taken <= 3 * r.size
        by[r.source, r.target] += r.taken
    assert len(taken) == len(texts) and sum(t for _, t in by) == pytest.approx(sum(sizes.values()))
    assert all(abs(n - target) <= 4600 for (_, target), n in by.items())
    copies = Counter(r.doc_id for r in mixing.mixed(docs, shards=4, blocks=64).collect())
    assert all(copies[r.id] == r.taken // r.size for r in taken if r.size)


def test_targets_stop_at_the_cap(spark):
    rows = spark.createDataFrame([("a", 10), ("b", 10), ("c", 180), (None, 100)], "source string, source_size long")
    assert {r.source: round(r.target, 6) for r in mixing.targets(rows).collect()} == {"a": 30.0, "b": 30.0, "c": 180.0, None: 60.0}


def test_held_out_accuracy(spark, small_tables, data_root):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{small_tables}/documents.parquet").collect()}
    found = [r for r in jobs.document_languages(spark, small_tables).collect() if r.held_out and docs[r.doc_id].lang]
    assert np.mean([r.lang_pred == docs[r.doc_id].lang for r in found]) > 0.95
    larger = os.path.join(data_root, "sf0.01")
    found = [r for r in jobs.document_toxicity(spark, larger).collect() if r.held_out]
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{larger}/labels.parquet").collect()}
    assert np.mean([r.predicted == labels[r.doc_id] for r in found if r.doc_id in labels]) > 0.9


def test_rules_are_learned_and_read_in_order(spark):
    draw = np.random.default_rng(3)
    x = {"symbols_per_word": draw.random(3000), "capital_share": draw.random(3000)}
    poor = (x["symbols_per_word"] > 0.8) | (x["capital_share"] > 0.9) & (x["symbols_per_word"] < 0.5)
    rules = quality.learn(x, poor)
    marked = np.any([r.covers(x, 3000) for r in rules], axis=0)
    assert (marked == poor).mean() > 0.97
    row = spark.createDataFrame([(10, 40, 9, 0, 0, 0, 10, 0), (10, 40, 0, 0, 0, 0, 10, 0)], ", ".join(f"{c} long" for c in quality.COUNTS))
    assert [r[0] for r in row.select(quality.verdict(rules)).collect()] == [False, True]


def test_a_sentence_gives_a_document_away():
    model = toxicity.ToxicityModel(-3.0, {"rude": 8.0})
    score, worst = model.score("A fine day. Rudely said! All is well.")
    assert score > 0.9 and worst == "Rudely said!" and model.score("") == (0.0, None)


def test_copies_of_one_text_are_drawn_one_by_one(spark, monkeypatch):
    """Both samples keep to their size on 3,000 copies of a text made up for the test."""
    copies = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("the same few words").alias("text"), F.lit("en").alias("lang"))
    monkeypatch.setattr(quality, "learn", lambda x, poor: len(poor))
    assert 200 < quality.fit(quality.statistics(copies).withColumn("quality", F.lit(1)), rows=300) < 400
    assert language.fit(copies, rows=300).languages == ["en"]


@pytest.mark.parametrize("table", ["odd", "nothing"])
def test_odd_rows_keep_their_number(request, spark, table):
    """Nulls, repeated rows, repeated ids and clashing names: one result row per input row, none for an empty table."""
    df = request.getfixturevalue(table)
    n = df.count()
    none = toxicity.fit(df.withColumn("toxic", F.lit(None).cast("int")))
    results = [
        exact_copies.copy_groups(df), near_copies.near_copy_groups(df), passages.remove_repeats(df), quality.statistics(df), toxicity.score(df, none),
        language.predict(df, language.fit(df)), sharding.shard(df), mixing.words_taken(mixing.draws(df)),
    ]
    assert [r.count() for r in results] == [n] * len(results)
    folder = scratch_folder(spark, "odd-archive")
    web_archive.write_archive(df, folder, "doc_id", "source", "text")
    assert web_archive.read_archive(spark, folder).count() == n
    ended = packing.pack(df, jobs.tokenizer_path())
    assert ended.filter("start + length = doc_tokens").count() == n
    distinct = {(r.text or "").lower() for r in df.collect()}
    assert exact_copies.without_copies(df).count() == len(distinct)
    assert near_copies.without_near_copies(df).count() == len({_print(t) for t in distinct})
    assert toxicity.without_toxic(df, none).columns == df.columns


def test_pipeline(spark, small_tables):
    packed = corpus_pipeline.run(spark, small_tables)
    docs = spark.read.parquet(os.path.join(small_tables, "documents.parquet"))
    assert 0 < packed.select("doc_id").distinct().count() <= docs.count()
