from __future__ import annotations

import math

import pytest

from trafficlens.llm import top_vectors as module
from trafficlens.llm.queries import best_matches
from trafficlens.llm.top_vectors import top_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, divisor: int, k: int = 5):
    whole = {}
    fine = [(i, [math.floor(256 * x) for x in v]) for i, v, *_ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    for query, own in fine:
        if query % divisor == 0:
            scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in fine if i != query)
            whole[query] = [(rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return {(q, *row) for q, rows in whole.items() for row in rows}


def found(table):
    return sorted(map(tuple, table.select("query_id", "rank", "vec_id", "score").collect()))


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_equals_brute_force_on_tables(spark, folder, request):
    folder = request.getfixturevalue(folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    assert found(best_matches(spark, folder)) == sorted(brute_force(rows, 50))


def test_several_passes_and_blocks_give_the_same(spark, small, monkeypatch):
    vectors = spark.read.parquet(f"{small}/embeddings.parquet")
    whole = found(top_vectors(vectors, "vec_id % 10 = 0"))
    monkeypatch.setattr(module, "PASS_QUERIES", 7)
    monkeypatch.setattr(module, "HELD_SCORES", 64)
    assert found(top_vectors(vectors, "vec_id % 10 = 0")) == whole


def test_odd_vectors(spark):
    rows = [
        (0, [1.0, 0.5], 1), (1, [1.0, 0.5], 1), (2, [1.0, 0.5], 1), (3, [-1.0, 0.0], 1), (4, [2.0], 1), (5, None, 1),
        (6, [None, 1.0], 1), (7, [float("nan"), 1.0], 1), (8, [float("inf"), 1.0], 1), (None, [9.0, 9.0], 1), (50, [-1.0, -1.0], 1), (9, [], 1), (9, [], 1),
    ]
    table = spark.createDataFrame(rows, SCHEMA)
    assert found(top_vectors(table, "vec_id % 50 = 0")) == sorted(brute_force([r for r in rows if r[0] != 4 and r[0] != 9] + [(4, [2.0, 0.0]), (9, [0.0, 0.0]), (9, [0.0, 0.0])], 50))
    assert found(top_vectors(table.where("vec_id = 0"), "vec_id % 50 = 0")) == []
    assert found(top_vectors(table.where("false"), "vec_id % 50 = 0")) == []


def test_a_query_whose_id_also_has_a_row_that_is_not_finite(spark):
    rows = [(0, [float("nan")], 1), (0, [1.0], 1), (0, [None], 1), (1, [2.0], 1)]
    assert found(top_vectors(spark.createDataFrame(rows, SCHEMA).coalesce(1), "vec_id % 50 = 0")) == [(0, 1, 1, 256 * 512)]
