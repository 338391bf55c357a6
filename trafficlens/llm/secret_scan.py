"""Secrets in texts: assignments, access keys, long hexadecimal strings, and other random strings.

The last are found by token efficiency. A byte-pair vocabulary writes words and identifiers in few
tokens but needs one for every character or two of a random string, with or without digits. Known digests and
identifiers, which look random but open nothing, are left out of that test.
"""

from __future__ import annotations

import os
import re
from base64 import b64decode
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.text_columns import with_text_columns

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
#: Strings long enough for a key.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
#: MD5, SHA-1 and SHA-2 digests in hexadecimal, UUIDs, plain numbers with separators, and the alphabet.
KNOWN = re.compile(
    r"(?i:(?:(?:md5|sha1|sha256|sha512)[-_=])?(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|(?:abcdefghijklmnopqrstuvwxyz)+)|[0-9+/_=-]+"
)
KINDS = ("assign", "access", "hex", "random")
#: The parts by which a string without digits is judged: in paths and date formats, each separator and short part takes a token of its own.
LETTERS = re.compile(r"[A-Za-z]{3,}")
#: Random strings have more different characters than this; genes, laughter and rows of one letter do not.
FEW_CHARACTERS = 6
#: A string with fewer characters to a token than this is taken for random.
CHARACTERS_PER_TOKEN = 2.0
VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_encodings: dict[int, tiktoken.Encoding] = {}


def encoding_of(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content, built once in each process."""
    key = hash(ranks)
    if key not in _encodings:
        table = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        _encodings[key] = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
    return _encodings[key]


def secret_spans(text: str, encoding: tiktoken.Encoding) -> Iterator[tuple[int, int, int]]:
    """Start, kind (an index of KINDS) and end of each secret, in code points, in no order."""
    held = []
    for match in ASSIGNMENT.finditer(text):
        if match.end(2) - match.start(2) >= 6:
            held.append((match.start(), 0, match.end()))
    held += ((m.start(), kind, m.end()) for kind, pattern in ((1, ACCESS_KEY), (2, HEX)) for m in pattern.finditer(text))
    yield from held
    held.sort()
    starts, reach = [a for a, *_ in held], [0, *accumulate((b for *_, b in held), max)]
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        if len(set(match[0])) <= FEW_CHARACTERS or KNOWN.fullmatch(match[0]) or reach[bisect_left(starts, end)] > start:
            continue
        parts = [match[0]] if re.search("[0-9]", match[0]) else LETTERS.findall(match[0])
        if sum(map(len, parts)) < CHARACTERS_PER_TOKEN * sum(len(encoding.encode_ordinary(part)) for part in parts):
            yield start, 3, end


def _scanner(ranks: bytes):
    encoding = encoding_of(ranks)
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(texts: pa.Array) -> list[pa.Array]:
        found = []
        for text in texts:
            spans = sorted(secret_spans(text.as_py() or "", encoding))
            found.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans])
        return [pa.array(found, pa.list_(kind))]

    return scan


def find_secrets(documents: DataFrame, keep: list[str] | None = None, vocabulary: str | None = None) -> DataFrame:
    """The columns `keep` (default: all) and secrets, an array of (kind, start, end) in text order.

    Positions are code points of text, the end exclusive; spans of different kinds may overlap. A null
    or empty text has none. `vocabulary` is the path of a rank file, by default that of TOKENIZER_DIR.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())
    schema = "secrets array<struct<kind: string, start: long, end: long>>"
    return with_text_columns(documents, documents.columns if keep is None else keep, schema, lambda: _scanner(ranks.value))


def _mask(texts: pa.Array, ranks: bytes) -> list[pa.Array]:
    encoding = encoding_of(ranks)
    masked = []
    for text in texts.to_pylist():
        if text:
            parts, at = [], 0
            for start, kind, end in sorted(secret_spans(text, encoding)):
                if start >= at:
                    parts += text[at:start], f"<{KINDS[kind]}>"
                at = max(at, end)
            text = "".join([*parts, text[at:]])
        masked.append(text)
    return [pa.array(masked, pa.string())]


def mask_secrets(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The same documents with each secret replaced by its kind in angle brackets, and nothing else changed.

    n_chars, where there is one, follows the new text.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())
    masked = with_text_columns(documents, documents.columns, "text string", lambda: lambda texts: _mask(texts, ranks.value))
    if "n_chars" in documents.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return masked.select(documents.columns)
