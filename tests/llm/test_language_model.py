from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from trafficlens.llm import language_model as module
from trafficlens.llm.language_model import score_texts, tokens_of, train_language_model
from trafficlens.llm.queries import language_scores

WORD = re.compile(r"[^\x20\x09-\x0D]+")
END = object()


def words(text: str | None) -> list:
    return [*WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")), END]


def counted(rows) -> dict:
    """Expected counts and base scores by row, from plain Python."""
    held_out = [zlib.crc32(str("" if i is None else i).encode()) % 7 == 2 for i, _ in rows]
    known = Counter(w for (_, text), out in zip(rows, held_out) if not out for w in words(text))
    total, distinct = sum(known.values()), len(known)
    base = [sum(math.log10((known[w] + 1) / (total + distinct + 1)) for w in words(text)) for _, text in rows]
    return [(i, out, len(words(text)), sum(known[w] > 0 for w in words(text)), total, round(b, 5)) for (i, text), out, b in zip(rows, held_out, base)]


def by_text(rows):
    return sorted(rows, key=repr)


@pytest.mark.parametrize(("folder", "held_words"), [("small", 1 << 19), ("small", 50), ("odd", 1000)])
def test_counts_and_base_scores_equal_plain_python(spark, folder, held_words, request, monkeypatch):
    monkeypatch.setattr(module, "HELD_WORDS", held_words)  # the others' counts are joined
    folder = request.getfixturevalue(folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    found = language_scores(spark, folder).collect()
    assert by_text((r["doc_id"], r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 5)) for r in found) == by_text(counted(rows))
    assert all(r["score"] < 0 for r in found)


def test_words_before_help_on_new_texts(spark):
    """Made-up sentences in which each word decides the next but one, beside words that say nothing."""
    rng = np.random.default_rng(1)
    chain = rng.permutation(50)

    def text(start: int) -> str:
        found, at = [], start % 50
        for _ in range(200):
            found += [f"w{at}", f"x{rng.integers(3)}"]
            at = chain[at] if rng.random() < 0.9 else int(rng.integers(50))
        return " ".join(found)

    documents = spark.createDataFrame([(i, text(i)) for i in range(600)], "doc_id long, text string")
    model, counts = train_language_model(documents.where("doc_id % 5 > 0"))
    sums = score_texts(documents.where("doc_id % 5 = 0"), model, counts).groupBy().sum("score", "base_score").first()
    assert sums["sum(score)"] > 0.75 * sums["sum(base_score)"]


def test_chances_of_all_cells_make_one(spark):
    documents = spark.createDataFrame([(i, f"a b c{i} a b d{i % 7}") for i in range(300)], "doc_id long, text string")
    model, _ = train_language_model(documents)
    tokens, first = tokens_of(pa.array(["a b"]))
    cells = np.arange(module.WIDTH**2)
    total = 0.0
    for cell in cells:
        total += 10 ** model.log_chances(tokens, first, np.array([0, cell, 0]))[1]
    assert total == pytest.approx(1, abs=1e-4)


def test_no_documents_and_odd_rows(spark):
    rows = [(1, None, "old"), (1, None, "old"), (None, "", "x"), (2, "A a b " * 50_000, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score string")
    nothing = documents.where("false")
    found = score_texts(documents, *train_language_model(nothing))
    assert found.columns == ["doc_id", "text", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    assert sorted((r["n_tokens"], r["n_known"], r["base_score"]) for r in found.collect()) == [(1, 0, 0), (1, 0, 0), (1, 0, 0), (100_001, 0, 0)]
    assert score_texts(nothing, *train_language_model(documents)).count() == 0
