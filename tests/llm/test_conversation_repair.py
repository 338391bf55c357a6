"""Repairs of conversations against an exhaustive search. All messages are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from heapq import heappop, heappush

import pytest

from trafficlens.llm import conversation_repair
from trafficlens.llm.conversation_repair import cheapest_edits, conversation_digests, join_ways, repair_conversations, segment_ways


def search(codes: str) -> tuple[int, str]:
    """The cheapest edits by trying all, cheapest first, without joining ways that meet."""
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, at, roles = heappop(heap)
        if at == len(codes) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in "ua":
            heappush(heap, (cost + 3, audit + "I", at, roles + role))
        if at < len(codes):
            heappush(heap, (cost + 4, audit + "D", at + 1, roles))
            if codes[at] != "d":
                more = 3 * codes[at].isupper()
                heappush(heap, (cost + more, audit + "K", at + 1, roles + codes[at].lower()))
                for role in "ua":
                    heappush(heap, (cost + 3 + more, audit + "R", at + 1, roles + role))


def test_cheapest_edits_equal_exhaustive_search():
    draw = random.Random(5)
    for codes in ["", "s", "S", "a", "x", "dd", *("".join(draw.choices("suaSUAxd", k=draw.randint(1, 5))) for _ in range(150))]:
        want = search(codes)
        assert min(way for leave in (0, 3) if (way := cheapest_edits(codes, 0, leave))) == want
        for cut in range(len(codes) + 1):
            cost, parts = join_ways([segment_ways(codes[:cut]), segment_ways(codes[cut:])])
            assert (cost, "".join(audit for _, audit in parts)) == want


def rows_of(conversation: int, *messages: tuple) -> list:
    return [(conversation, *m, "more", 7) for m in messages]


ROWS = [
    *rows_of(1, (0, "system", "Be kind."), (1, "user", "Hello?"), (2, "assistant", "Hello.")),
    *rows_of(2, (3, "assistant", "Yes."), (0, "user", "Is it?"), (5, "user", "cut off in"), (5, "user", "cut off in")),
    *rows_of(3, (None, None, None), (None, "tool", " \n")),
    *rows_of(4, (None, "user", "A question?"), (1, "system", "Late."), (1, "assistant", "An answer. ")),
    *rows_of(None, (2, "assistant", "No id!")),
]


@pytest.mark.parametrize("segment", [512, 2])
def test_reports_and_repaired_messages(spark, monkeypatch, segment):
    monkeypatch.setattr(conversation_repair, "SEGMENT", segment)
    messages = spark.createDataFrame(ROWS, "conv_id long, turn int, role string, text string, position string, cost int")
    report, repaired = repair_conversations(messages)
    assert report.columns == ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert {r[0]: tuple(r)[1:] for r in report.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 0, 1, 1, 1, 8, "KKDD"),
        3: (0, 2, 0, 0, 1, 8, "DD"),
        4: (0, 0, 0, 0, 1, 4, "KKD"),
        None: (0, 0, 0, 0, 0, 3, "IK"),
    }
    lines: dict = {}
    for r in repaired.orderBy("segment", "step").collect():
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert lines == {
        1: ["system:Be kind.", "user:Hello?", "assistant:Hello."],
        2: ["user:Is it?", "assistant:Yes."],
        4: ["user:A question?", "assistant:An answer. "],
        None: ["user:", "assistant:No id!"],
    }
    digests = {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in lines.items()}
    assert {r[0]: r[1] for r in conversation_digests(repaired).collect()} == digests


def test_no_messages(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], "conv_id string, turn int, role string, text string"))
    assert report.count() == repaired.count() == conversation_digests(repaired).count() == 0
