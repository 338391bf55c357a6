"""Documents as token ids, cut into pieces that fit a training sequence.

A tokenizer that splits text at white space and between letters and marks gives a stretch between such
places the same ids wherever it stands. So each distinct stretch is encoded once and its ids are copied
from then on, which is several times faster than encoding whole texts.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trafficlens.llm.words import LOWER, bounded, byte_table, hash_spans, text_bytes

VOCABULARY = "word_bpe_49k.json"
#: Distinct stretches that a task remembers.
REMEMBERED = 400_000
_SPACE, _ALPHANUMERIC, _MARK, _APOSTROPHE, _OTHER = range(5)
_KINDS = np.full(256, _OTHER, np.uint8)
_KINDS[byte_table((0x20, 0x20), (0x09, 0x0D))] = _SPACE
_KINDS[byte_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A))] = _ALPHANUMERIC
_KINDS[byte_table((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))] = _MARK
_KINDS[0x27] = _APOSTROPHE


class StretchEncoder:
    """Token ids of texts by a lower-casing tokenizer, with the ids of recent stretches remembered."""

    def __init__(self, tokenizer: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.starts = np.zeros(1 << 16, np.int64)
        self.counts = np.zeros(1 << 16, np.int64)
        self.used = 0

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _slots(self, hashes: np.ndarray, at: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where the ids of each distinct stretch are kept; new ones are encoded first."""
        keys = hashes.tolist()
        if len(self.known) + len(keys) > REMEMBERED:
            self._forget()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        if new:
            found = self._encode([data[start[at[i]] : end[at[i]]].tobytes().decode("utf-8", "replace") for i in new])
            counts = np.fromiter(map(len, found), np.int64, len(found))
            first, size = len(self.known), int(counts.sum())
            for name, need in (("ids", self.used + size), ("starts", first + len(new)), ("counts", first + len(new))):
                if need > len(getattr(self, name)):
                    setattr(self, name, np.resize(getattr(self, name), 2 * need))
            self.ids[self.used : self.used + size] = np.fromiter((i for ids in found for i in ids), np.uint32, size)
            self.counts[first : first + len(new)] = counts
            self.starts[first : first + len(new)] = self.used + np.cumsum(counts) - counts
            self.used += size
            self.known.update((keys[i], first + k) for k, i in enumerate(new))
        return np.fromiter((self.known[key] for key in keys), np.int64, len(keys))

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        raw, offsets = text_bytes(texts)
        kinds, data = _KINDS[raw], LOWER[raw]
        before = np.concatenate([[_SPACE], kinds[:-1]]).astype(np.uint8) if len(kinds) else kinds
        cut = (before == _SPACE) | ((before == _ALPHANUMERIC) & ((kinds == _MARK) | (kinds == _APOSTROPHE))) | ((before == _MARK) & (kinds == _ALPHANUMERIC))
        cut[offsets[:-1][offsets[:-1] < len(cut)]] = True
        inside = kinds != _SPACE
        start = np.flatnonzero(cut & inside)
        last = np.ones(len(cut), bool)
        last[:-1] = cut[1:] | ~inside[1:]
        end = np.flatnonzero(last & inside) + 1
        hashes, at, which = np.unique(hash_spans(data, start, end), return_index=True, return_inverse=True)
        slots = self._slots(hashes, at, data, start, end)[which] if len(hashes) else np.zeros(0, np.int64)
        counts = self.counts[slots]
        total = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(self.starts[slots] - total[:-1], counts) + np.arange(total[-1])]
        edges = total[np.searchsorted(start, offsets)]
        for i in range(len(texts)):
            text = raw[offsets[i] : offsets[i + 1]].tobytes()
            if b"<|" in text and any(s.encode() in text for s in self.special):
                yield np.array(self._encode([text.decode("utf-8", "replace")])[0], np.uint32)
            else:
                yield ids[edges[i] : edges[i + 1]]


_encoders: dict[int, StretchEncoder] = {}


def _encoder(tokenizer: str) -> StretchEncoder:
    key = hash(tokenizer)
    if key not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already gives each core a task
        _encoders[key] = StretchEncoder(tokenizer)
    return _encoders[key]


def token_pieces(documents: DataFrame, length: int = 2048, end_id: int = 0, vocabulary: str | None = None, with_ids: bool = True) -> DataFrame:
    """Pieces of at most `length` ids of every document: doc_id, piece, start, length, ids_crc32 and ids.

    A document's ids end with `end_id`, so a null or empty text has one piece with that id alone. Only
    longer documents are cut, at multiples of `length`. ids_crc32 is that of the ids as little-endian
    unsigned 32-bit numbers. Without `with_ids` the ids themselves are left out. Repeated rows give
    repeated pieces. `vocabulary` is a tokenizer file, by default the one in TOKENIZER_DIR.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        tokenizer = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        for batch in batches:
            for part in bounded(batch, "text"):
                rows = []
                for i, ids in enumerate(encoder(part.column("text"))):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), length)):
                        own = ids[start : start + length]
                        rows.append((i, piece, start, len(own), zlib.crc32(own.tobytes()), own))
                text, piece, start, size, crc, own = zip(*rows)
                columns = [part.column("doc_id").take(pa.array(text)), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, size, crc))]
                if with_ids:
                    offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(own).astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    names = [field.split()[0] for field in schema.split(", ")]
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, schema)
