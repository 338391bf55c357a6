"""Words of whole Arrow batches of text, found and hashed with numpy.

A word is a run of bytes that a 256-entry table marks as word bytes. All work is on the UTF-8 bytes of
a batch at once, so the cost is a few nanoseconds a byte, and memory stays within a small multiple of
the batch however long a single text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 18
BATCH_BYTES = 1 << 22
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS = _powers(_BASE, BLOCK + 1)
_INVERSES = _powers(_INVERSE, BLOCK + 1)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)

#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is true for the bytes of the given inclusive ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Everything but space and the control characters from tab to carriage return.
SPACED_WORDS = ~byte_table((0x20, 0x20), (0x09, 0x0D))
#: ASCII letters and digits, and every character beyond ASCII.
ALPHANUMERIC_WORDS = byte_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


@dataclass
class Words:
    """The words of a batch of texts, in order.

    `first` has one entry more than there are texts: words of text i are first[i] to first[i + 1].
    `start` and `end` are byte positions in `raw`, the bytes of all texts of the batch, and in `data`,
    the same with A-Z lowered; `text_start` has the position at which each text begins, and their end.
    """

    raw: np.ndarray
    data: np.ndarray
    text_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.start, self.end)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins; a null counts as empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    data, offsets = text_bytes(texts)
    inside = word_bytes[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]  # a word never goes on in the next text
    edges = edges[(edges > 0) & (edges < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(starts)
    return Words(data, LOWER[data], offsets, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of sorted spans that do not overlap, equal for equal bytes wherever they stand.

    The hash is a polynomial of the bytes modulo 2**64, read off prefix sums that are kept for one
    block at a time.
    """
    before, after, scale = (np.zeros(len(start), np.uint64) for _ in range(3))
    carry, power, inverse = 0, 1, 1
    for at in range(0, len(data), BLOCK):
        block = data[at : at + BLOCK]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[block] * _POWERS[: len(block)], out=sums[1:])
        i, j = np.searchsorted(start, (at, at + len(block)))
        before[i:j] = np.uint64(carry) + np.uint64(power) * sums[start[i:j] - at]
        scale[i:j] = np.uint64(inverse) * _INVERSES[start[i:j] - at]
        i, j = np.searchsorted(end, (at + 1, at + len(block) + 1))
        after[i:j] = np.uint64(carry) + np.uint64(power) * sums[end[i:j] - at]
        carry = (carry + power * int(sums[-1])) & _MASK
        power = power * int(_POWERS[len(block)]) & _MASK
        inverse = inverse * int(_INVERSES[len(block)]) & _MASK
    return mix((after - before) * scale)


def bounded(batch: pa.RecordBatch, column: str, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts have at most so many bytes together; a longer text stands alone."""
    if not len(batch):
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    total = np.cumsum(sizes)
    at = 0
    while at < len(batch):
        done = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, done + most, side="right")))
        yield batch.slice(at, to - at)
        at = to
