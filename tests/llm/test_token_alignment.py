"""Aligned tokens against whole texts encoded and grouped in plain Python."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from trafficlens.llm import token_alignment
from trafficlens.llm.queries import tokens_of_two_vocabularies
from trafficlens.llm.token_alignment import align_tokens, coalesce, with_link_statistics


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    return first, SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def groups_of(tokenizers, text: str | None) -> list[tuple[list[int], list[int]]]:
    """Groups between the bytes where tokens of both end; none if the tokens don't give the text back."""
    if not text:
        return []
    first, second = tokenizers
    alphabet = {v: k for k, v in enumerate(map(token_alignment_character, range(256)))}
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    of_a = [bytes(alphabet[c] for c in first.id_to_token(i)) for i in a]
    of_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("\u2581", " ").encode() for i in b for p in [second.id_to_piece(i)]]
    whole = (" " + text).encode()
    if b"".join(of_a) != whole or b"".join(of_b) != whole:
        return []
    found, at, ends = [], [0, 0], [np.cumsum([len(t) for t in tokens]) for tokens in (of_a, of_b)]
    for end in np.intersect1d(*ends):
        to = [int(np.searchsorted(e, end)) + 1 for e in ends]
        found.append((a[at[0] : to[0]], b[at[1] : to[1]]))
        at = to
    return found


def token_alignment_character(byte: int) -> str:
    """The character that a byte-level vocabulary has for a byte, found by decoding."""
    return _CHARACTERS[byte]


_CHARACTERS = {}
for _code in range(0x21, 0x144):
    _decoded = decoders.ByteLevel().decode([chr(_code), chr(_code)]).encode("latin-1", "replace") if _code < 0x7F else b""
    if len(_decoded) == 2:
        _CHARACTERS[_decoded[0]] = chr(_code)
_CHARACTERS |= {b: c for c, b in token_alignment.byte_level_alphabet().items() if b not in _CHARACTERS}


def expected(tokenizers, rows: list) -> list:
    found = [(doc, groups_of(tokenizers, text)) for doc, text in rows]
    links = [Counter((a, b) for own_a, own_b in groups for a in own_a for b in own_b) for _, groups in found]
    counts = Counter(pair for own in links for pair in own)
    most: dict[int, int] = {}
    for (a, _), count in counts.items():
        most[a] = max(count, most.get(a, 0))
    want = []
    for (doc, groups), own in zip(found, links):
        shown = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        best = sum(n for pair, n in own.items() if counts[pair] == most[pair[0]])
        sizes = [sum(len(g[k]) for g in groups) for k in range(2)]
        want.append((doc, *sizes, len(groups), own.total(), best, sum(n * counts[pair] for pair, n in own.items()), hashlib.sha256(shown.encode()).hexdigest() if groups else ""))
    return sorted(want, key=repr)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_alignment_of_the_tables(spark, tokenizers, folder, request):
    folder = request.getfixturevalue(folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, tokens_of_two_vocabularies(spark, folder).collect()), key=repr) == expected(tokenizers, rows)


ODD = [None, "", " ", "  two  spaces ", "a\n b\n  c \t d", "\u00a0 x \u00a0  y\u3000 z", "<|endoftext|> and <s> </s> <unk>", "\u2581 marks", "a\u2581b", "caf\u00e9 na\u00efve \u6f22\u5b57 \u0438 \u0442\u0430\u043a", "\U0001f600\U0001f600 \x00\x1c\x85 '  's 're", "aaaa" * 500, "x" * 3 + " " * 50 + "y"]


def test_odd_texts_also_when_little_is_remembered(spark, tokenizers, monkeypatch):
    rows = list(enumerate([*ODD, *ODD[3:6]]))
    documents = spark.createDataFrame([(i, t, "r", 1) for i, t in rows], "doc_id long, text string, row string, n_a int").coalesce(1)
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", 0)
    found = with_link_statistics(align_tokens(documents, ["doc_id", "row"]))
    assert found.columns == ["doc_id", "row", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    own = [(r[0], *r[2:6], *r[7:], hashlib.sha256(r["groups"].encode()).hexdigest() if r["groups"] else "") for r in found.collect()]
    assert sorted(own, key=repr) == expected(tokenizers, rows)
    assert with_link_statistics(align_tokens(documents.where("false"), ["doc_id"])).count() == 0


def test_intervals_that_overlap_are_one_group():
    start, end = np.array([4, 0, 2, 0, 6, 3]), np.array([6, 2, 3, 2, 9, 6])
    assert coalesce(start, end).tolist() == [2, 0, 1, 0, 3, 2]
