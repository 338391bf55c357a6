"""Cross-validation of the detectors' penalty."""

from __future__ import annotations

from collections import Counter

import pytest

from trafficlens.operators.validation import cross_validate, with_folds
from trafficlens.plans import corpus

ROWS = "row_id long, detector string, label string, features array<double>"


def test_folds_are_even_and_repeatable(spark):
    """Made-up rows, some of which share an id or everything."""
    rows = [(k // 2, "sqli", "Normal", [float(k % 5)] * 6) for k in range(100)] + [(7, "xss", "Xss", [1.0] * 6)] * 4
    labelled = spark.createDataFrame(rows, ROWS)
    first, again = (Counter(map(repr, with_folds(labelled.repartition(n), seed=3).collect())) for n in (2, 5))
    assert first == again
    sizes = Counter((r["detector"], r["fold"]) for r in with_folds(labelled).collect())
    assert sorted(n for (d, _), n in sizes.items() if d == "sqli") == [33, 33, 34]
    assert sorted(n for (d, _), n in sizes.items() if d == "xss") == [1, 1, 2]


def test_each_row_is_predicted_by_the_other_folds(spark):
    """One attack among normal rows is missed, as the rows it is judged by have one label."""
    rows = [(k, "sqli", "SqlInjection" if k == 4 else "Normal", [1.0 + (k == 4)] * 6) for k in range(9)]
    found = {(r["detector"], r["c"]): tuple(r)[2:] for r in cross_validate(spark.createDataFrame(rows, ROWS), [10.0, 1.0]).collect()}
    assert set(found) == {("sqli", 1.0), ("sqli", 10.0), ("xss", 1.0), ("xss", 10.0)}
    assert found["sqli", 1.0][0] == 9 and found["sqli", 1.0][1] >= 1
    assert found["xss", 1.0] == (0, 0, None, True)
    assert found["xss", 10.0] == (0, 0, None, False)


def test_penalties_over_the_corpus(spark, small):
    found = corpus.cross_validate_detectors(spark, small, [100.0, 1.0]).collect()
    labelled = Counter(r["detector"] for r in corpus.label_union(spark, small).collect())
    for detector, rows in labelled.items():
        own = sorted((r for r in found if r["detector"] == detector), key=lambda r: r["c"])
        assert [r["c"] for r in own] == [1.0, 100.0]
        assert {r["rows"] for r in own} == {rows}
        assert all(r["error_rate"] == pytest.approx(r["errors"] / rows) for r in own)
        best = min(own, key=lambda r: (r["errors"], r["c"]))
        assert [r["best"] for r in own] == [r is best for r in own]
        assert best["error_rate"] < 0.3
