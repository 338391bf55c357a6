"""Fingerprint groups against plain Python."""

from __future__ import annotations

import random
import re

import pytest
from xxhash import xxh64_intdigest

from trafficlens.llm.components import connected_components
from trafficlens.llm.fingerprints import fingerprint_groups, link_fingerprints
from trafficlens.llm.queries import fingerprint_copies


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    spans = [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(b" ".join(s), 42) for s in spans]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(prints: list[int]) -> dict[int, int]:
    """The smallest fingerprint that each reaches, found by comparing all with all."""
    least = {p: p for p in prints}
    todo = sorted(least)
    while todo:
        p = todo.pop(0)
        for q in least:
            if (p ^ q).bit_count() <= 4 and least[p] < least[q]:
                least[q] = least[p]
                todo.append(q)
    return least


def expected(rows: list) -> list:
    prints = [fingerprint(text) for _, text in rows]
    least = groups(prints)
    names = {}
    for (doc, _), p in zip(rows, prints):
        if doc is not None:
            names[least[p]] = min(doc, names.get(least[p], doc))
    return sorted(((doc, f"{p:016x}", names.get(least[p])) for (doc, _), p in zip(rows, prints)), key=repr)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_groups_of_the_tables(spark, folder, request):
    folder = request.getfixturevalue(folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    found = fingerprint_copies(spark, folder).select("doc_id", "fingerprint", "component_id").collect()
    assert sorted(map(tuple, found), key=repr) == expected(rows)


def test_odd_rows(spark):
    rows = [(5, None), (4, ""), (7, " \n"), (3, "one"), (9, "ONE"), (9, "one"), (None, "one"), (None, "alone without an id")]
    documents = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, component_id int, fingerprint string")
    found = fingerprint_groups(documents)
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    by_row = sorted(((r[0], f"{r[1] % 2**64:016x}", r[2]) for r in found.collect()), key=repr)
    assert by_row == expected(rows)
    assert fingerprint_groups(documents.where("false")).count() == 0


@pytest.mark.parametrize("crowded", [1000, 3])
def test_links_of_near_and_random_fingerprints(spark, crowded):
    """Chains and clusters of fingerprints around a few centres, also where files are split."""
    draw = random.Random(3)
    prints = {draw.getrandbits(64) for _ in range(200)}
    for centre in [0, 2**64 - 1, *list(prints)[:5]]:
        for _ in range(60):
            for bit in draw.sample(range(64), draw.randint(1, 5)):
                centre ^= 1 << bit
            prints.add(centre)
    signed = [(p - 2**64 if p >= 2**63 else p,) for p in prints]
    links = link_fingerprints(spark.createDataFrame(signed, "print long"), crowded=crowded)
    assert all(((a ^ b) % 2**64).bit_count() <= 4 for a, b in links.collect())
    found: dict[int, set] = {}
    for node, component in connected_components(links).collect():
        found.setdefault(component, set()).add(node % 2**64)
    want: dict[int, set] = {}
    for p, least in groups(sorted(prints)).items():
        want.setdefault(least, set()).add(p)
    assert sorted(map(sorted, found.values())) == sorted(sorted(g) for g in want.values() if len(g) > 1)


def test_more_bits_than_the_files_can_find(spark):
    with pytest.raises(ValueError):
        link_fingerprints(spark.range(2), bits=5)
