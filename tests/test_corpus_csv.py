"""Reading a corpus exported as CSV keeps every byte of each payload."""

from __future__ import annotations

import os
import tempfile

from trafficlens.sources.corpus import read_corpus, read_payload_csv


def test_csv_bytes_are_preserved(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "sqli_attack.csv")
    # Made-up payloads for the test: quotes, a backslash, a newline, a high byte, an empty cell.
    body = b'payload,other\n"a""b",1\n"c\\\\d",2\n"line\nbreak",3\n"\xe4\xb8",4\n,5\n'
    with open(path, "wb") as f:
        f.write(body)
    rows = read_payload_csv(spark, path, "sqli_attack")
    got = sorted((r["payload"] for r in rows.collect()), key=lambda p: (p is None, p))
    assert got == sorted(['a"b', "c\\\\d", "line\nbreak", "\xe4\xb8"]) + [None]
    labelled = read_corpus(rows)
    assert labelled.count() == 4
