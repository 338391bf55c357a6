"""The streaming jobs' per-batch reports reconcile with the batch queries."""

from __future__ import annotations

from collections import Counter

import pytest

from trafficlens.plans import access, http, streams


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_stream_quarantine_summary_matches_batch(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = {
        (r["topic"], r["reason"]): r["messages"]
        for r in streams.stream_quarantine_summary(spark, path).collect()
    }
    want = Counter()
    for r in access.quarantine_summary(spark, path).collect():
        want[(r["topic"], r["reason"])] += r["messages"]
    for r in http.requests_set_aside(spark, path).collect():
        want[(r["topic"], r["reason"])] += 1
    assert got == dict(want)
