"""Operators on whole documents against plain Python, on the tables and on odd rows."""

from __future__ import annotations

import hashlib
import os
import pickle
import re
import time
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from trafficlens.llm import packing
from trafficlens.llm.decontamination import benchmark_searcher, patterns_of
from trafficlens.llm.packing import pack_pieces
from trafficlens.llm.quality import score_quality, train_quality
from trafficlens.llm.queries import contaminated_documents, packed_sequences, quality_scores, secrets_in_documents, similar_documents
from trafficlens.llm.secret_scan import VOCABULARY, encoding_of, find_secrets, mask_secrets, secret_spans
from trafficlens.llm.similarity_join import similarity_groups

FOLDERS = ["small", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def rows_of(spark, folder, table, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{table}.parquet").select(*columns).collect()]


def lower(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def components(rows) -> list:
    sets = [(i, shingles(text)) for i, text in rows]
    parent = {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for (i, a), (j, b) in combinations([x for x in sets if x[0] is not None and x[1]], 2):
        if min(len(a), len(b)) * 100 >= 80 * max(len(a), len(b)) and 100 * len(a & b) >= 80 * len(a | b):
            parent[max(root(i), root(j))] = min(root(i), root(j))
    return [(i, len(s), None if i is None else root(i)) for i, s in sets]


def in_order(rows) -> list:
    return sorted(rows, key=repr)


def test_similar_documents_equal_all_pairs(spark, folder):
    found = similar_documents(spark, folder).select("doc_id", "n_shingles", "component_id").collect()
    assert in_order(map(tuple, found)) == in_order(components(rows_of(spark, folder, "documents", "doc_id", "text")))


def test_chains_of_near_copies(spark):
    """Made-up texts: each shares four fifths with the next, so that the ends meet only through the chain."""
    words = [f"w{i}" for i in range(400)]
    rows = [(100 - k, " ".join(words[4 * k : 4 * k + 104])) for k in range(40)] + [(200, "too short"), (201, "Too  short"), (202, ""), (203, None), (204, "other")]
    rows += [(300 + i, "one text that many rows repeat " * 3) for i in range(50)]
    documents = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, component_id string, key string")
    assert in_order(map(tuple, similarity_groups(documents).collect())) == in_order(components(rows))
    assert similarity_groups(documents.where("false")).count() == 0


def test_a_repeated_id_links_the_copies_of_all_its_texts(spark):
    """Made-up texts: document 1 has two, and each has a near copy."""
    one, two = (" ".join(f"{w}{i}" for i in range(100)) for w in "xy")
    rows = [(1, one), (1, two), (3, f"{two} more"), (2, f"{one} more"), (4, "alone here")]
    found = similarity_groups(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "component_id").distinct().collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 1), (3, 1), (4, 4)]


def test_benchmark_overlap_equals_direct_search(spark, folder):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    windows = defaultdict(set)
    for item, text in rows_of(spark, folder, "benchmark", "item_id", "text"):
        own = words(text)
        for at in range(max(1, len(own) - 9)) if own else ():
            windows[tuple(own[at : at + 10])].add(item)
    want = []
    for doc, text in rows_of(spark, folder, "documents", "doc_id", "text"):
        own, hit, items = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(own) - size + 1):
                if found := windows.get(tuple(own[at : at + size])):
                    hit.update(range(at, at + size))
                    items |= {str(i) for i in found if i is not None}
        want.append((doc, len(own), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)))
    assert in_order(map(tuple, contaminated_documents(spark, folder).collect())) == in_order(want)


def test_patterns_stay_small_and_know_all_their_items():
    """Made-up items: some share a run of words, one repeats a word, one has no id."""
    draw = np.random.default_rng(5)
    items = [(f"i{k}", " ".join(f"w{n}" for n in draw.integers(0, 5000, 80))) for k in range(5000)]
    shared = "a b c d e f g h i j"
    items += [("same", shared), ("alike", f"x {shared} y"), (None, f"{shared} z"), ("again", "t " * 500), ("short", "only three words")]
    names, patterns = patterns_of(items, 10)
    characters = sum(len(text) for _, text in items)
    assert len(pickle.dumps(patterns, protocol=5)) < 8 * characters
    search = benchmark_searcher(names, patterns)
    counts, hits, found = search(pa.array([f"so {shared} q", "t " * 12, None, "a b c", "only three words z", f"{shared} z"]))
    assert found.to_pylist() == [["alike", "same"], ["again"], [], [], ["short"], ["alike", "same"]]
    assert hits.to_pylist() == [[*range(1, 11)], [*range(12)], [], [], [0, 1, 2], [*range(11)]]
    assert counts.to_pylist() == [12, 12, 0, 3, 4, 11]


def base_spans(text: str | None) -> list:
    """Runs of the allowed characters, tested afterwards, as the definition has it."""
    text, found = text or "", []
    for m in re.finditer(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        found += [(m.start(), 0, m.end())] if len(m[2]) >= 6 else []
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_secrets_equal_direct_search(spark, folder):
    kinds = ("assign", "access", "hex")
    want = []
    for doc, text in rows_of(spark, folder, "documents", "doc_id", "text"):
        spans = base_spans(text)
        joined = ",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in spans)
        want.append((doc, *(sum(s[1] == k for s in spans) for k in range(3)), hashlib.sha256(joined.encode()).hexdigest()))
    found = secrets_in_documents(spark, folder).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256").collect()
    assert in_order(map(tuple, found)) == in_order(want)


def test_random_strings_are_found_and_masked(spark):
    """Keys made up for the test, beside digests, ids, words and paths that are no secrets."""
    key = "xK9vQ2mZ7pLr4TnW8sYb"
    fine = "see https://example.org/2024/05/some-article-title-10 and d41d8cd98f00b204e9800998ecf8427e? 123e4567-e89b-12d3-a456-426614174000 international_standardization_2"
    documents = spark.createDataFrame([(1, f"é {key} end", "a"), (2, "123e4567-e89b-12d3-a456-426614174000 international_standardization_2", "b"), (3, None, "c"), (4, "", "d")], "doc_id long, text string, secrets string")
    spans = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in find_secrets(documents).collect()}
    assert spans == {1: [("random", 2, 2 + len(key))], 2: [], 3: [], 4: []}
    assert {r["doc_id"]: r["text"] for r in mask_secrets(documents).collect()}[1] == "é <random> end"
    masked = mask_secrets(spark.createDataFrame([(1, fine)], "doc_id long, text string")).first()["text"]
    assert masked == fine.replace("d41d8cd98f00b204e9800998ecf8427e", "<hex>")


def test_random_letters_are_found_and_words_are_not(spark):
    """Keys without digits, made up for the test."""
    keys = ["xKqvQmZpLrTnWsYb", "QzRtPwXvKjLmHgFdSbNc", "hTqZ/wKxVbnRrPLmJdQs", "qzxvkjwpqhgtrbnmzxkd", "xkqv-mzpl-rtnw-sybh"]
    fine = "internationalization Geschwindigkeitsbegrenzung getElementsByClassName /home/me/tmp/a/b/c I/O-bound-tasks is_a_b_test_of_it yyyy-MM-dd/HH-mm-ss ACGTTGCAAGCTTACGGATC abcdefghijklmnopqrstuvwxyz zzzzzzzzzzzzzzzzzzz =========/------- CONFIGURATION_ERROR_UNKNOWN"
    documents = spark.createDataFrame([(i, f"my {k}.") for i, k in enumerate([*keys, fine])], "doc_id long, text string")
    assert [r["text"] for r in mask_secrets(documents).orderBy("doc_id").collect()] == ["my <random>."] * len(keys) + [f"my {fine}."]


def test_packing_keeps_every_token(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want, total = [], 0
    for doc, text in rows_of(spark, folder, "documents", "doc_id", "text"):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        total += len(ids)
        want += [(doc, k, at, len(ids[at : at + 2048]), zlib.crc32(np.array(ids[at : at + 2048], "<u4").tobytes())) for k, at in enumerate(range(0, len(ids), 2048))]
    found = packed_sequences(spark, folder).collect()
    assert in_order(tuple(r)[:5] for r in found) == in_order(want)
    bins = defaultdict(list)
    for r in found:
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
    for held in bins.values():
        held.sort()
        assert [offset for offset, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))]
        assert sum(n for _, n in held) <= 2048
    assert len(bins) <= -(-total // 2048) + 1


def test_packing_odd_pieces(spark):
    pieces = spark.createDataFrame([(n, "old") for n in [2048, 1, 2047, 1024, 1024, 700, 700, 648, 1348]], "length long, offset string")
    packed = pack_pieces(pieces)
    assert packed.select("sequence_id").distinct().count() == 5
    assert pack_pieces(pieces.where("false")).count() == 0


def test_repeated_pieces_are_dealt_evenly(spark, monkeypatch):
    """Made-up pieces: one row many times, with columns named like those that packing adds on its way."""
    monkeypatch.setattr(packing, "SHARE", 500)
    pieces = spark.range(4000).selectExpr("CAST(NULL AS LONG) AS doc_id", "0 AS piece", "700L AS length", "'x' AS again", "'y' AS share", "'z' AS row")
    packed = pack_pieces(pieces)
    assert packed.columns == [*pieces.columns, "sequence_id", "offset"]
    assert packed.count() == 4000
    assert packed.select("sequence_id").distinct().count() == 2000
    shares = packed.groupBy((F.col("sequence_id") / 2**32).cast("long")).count().collect()
    assert len(shares) > 8 and max(r["count"] for r in shares) < 700


def test_quality_of_held_out_documents(spark, medium):
    scores = quality_scores(spark, medium)
    labels = spark.read.parquet(f"{medium}/labels.parquet").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    known = [tuple(r) for r in scores.join(labels, "doc_id").where("held_out").select("quality", "predicted", "score").collect()]
    assert len(known) > 20
    assert sum(q == p for q, p, _ in known) / len(known) > 0.85
    assert all(0 <= s <= 1 and p == (s >= 0.7) for _, p, s in known)


def test_quality_is_also_learned_from_very_long_documents(spark):
    """Made-up texts, all far longer than the passages taken of each."""
    texts = {1: "Plain words that people read, one after another. " * 6000, 0: "### $$$ @@ x9 //// {{}} 77 " * 9000}
    documents = spark.createDataFrame([(i, texts[i % 2]) for i in range(8)], "doc_id long, text string")
    model = train_quality(documents, documents.selectExpr("doc_id", "doc_id % 2 AS quality"))
    scores = {r["doc_id"]: r["score"] for r in score_quality(documents, model, ["doc_id"]).collect()}
    assert all((s > 0.5) == (i % 2 == 1) for i, s in scores.items())


def test_pipeline_stages_keep_columns_and_clean_documents(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    for name in list(stages)[:-1]:
        kept = stages[name](spark, documents, folder)
        assert kept.columns == documents.columns
        assert kept.count() > 0.5 * documents.distinct().count()
        assert stages[name](spark, documents.where("false"), folder).count() == 0
    groups = defaultdict(set)
    for doc, _, group in components(rows_of(spark, folder, "documents", "doc_id", "text")):
        groups[group].add(doc)
    kept = {r["doc_id"] for r in stages["near copies"](spark, documents, folder).collect()}
    assert kept == {min(g) if None not in g else None for g in groups.values()}


def test_pipeline_keeps_documents_without_labels(spark, small, tmp_path):
    documents = spark.read.parquet(f"{small}/documents.parquet")
    spark.read.parquet(f"{small}/labels.parquet").where("false").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.keep_good(spark, documents, str(tmp_path))
    assert kept.columns == documents.columns
    assert kept.count() == documents.count() > 0


def test_pipeline_packs_what_is_left(spark, small):
    packed = corpus_pipeline.run(spark, small)
    assert packed.count() >= packed.select("doc_id").distinct().count() > 50


def test_time_of_the_secret_scan_follows_the_length_of_a_text():
    """Made-up object ids, as in a database export, beside strings that are no ids."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        encoding = encoding_of(file.read())

    def seconds(n: int) -> float:
        text = "".join(f'"{k:024x}", some_longer_word_{k} ' for k in range(n))
        start = time.process_time()
        assert sum(kind == 2 for _, kind, _ in secret_spans(text, encoding)) == n
        return time.process_time() - start

    seconds(500)
    assert seconds(16_000) < 8 * seconds(4000)
