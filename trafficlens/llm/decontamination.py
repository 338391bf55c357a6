"""Passages of benchmark items inside documents, by Wu-Manber search over words.

Every run of ten item words is a pattern, as is a whole item with fewer words. For patterns of one
length, a shift table says for each pair of neighbouring words how far a pattern's end must still be.
The search reads the pair at a possible end and jumps by its shift, so that it looks at a small part of
the words. Where the shift is zero, a hash of the run selects the pattern, which is then compared word
by word.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.storage import stored
from trafficlens.llm.text_columns import TextFunction, with_text_columns
from trafficlens.llm.words import ALPHANUMERIC_WORDS, bounded, find_words, mix

#: Characters of benchmark text searched for in one pass over the documents.
PASS_CHARACTERS = 25_000_000
#: Possible ends that one cursor visits; all cursors of a batch move together.
STRETCH = 512
_STEP = np.uint64(0x94D049BB133111EB)


def _run_hashes(words: np.ndarray, at: np.ndarray, length: int, salt: int) -> np.ndarray:
    """A hash of the `length` words from each place on."""
    total = np.full(len(at), salt, np.uint64)
    for k in range(length):
        total *= _STEP
        total += words[at + k]
    return mix(total)


def _same_runs(words: np.ndarray, at: np.ndarray, others: np.ndarray, other_at: np.ndarray, length: int) -> np.ndarray:
    same = np.ones(len(at), bool)
    for k in range(length):
        same &= words[at + k] == others[other_at + k]
    return same


@dataclass
class Patterns:
    """Patterns of one length, sorted by hash, with the shift table.

    A pattern is a place in `words`, the words of all items. Those from `first[i]` to `first[i + 1]` of
    `items` are the numbers of the items that hold pattern i.
    """

    words: np.ndarray
    length: int
    salt: int
    at: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    items: np.ndarray
    shifts: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, at: np.ndarray, item: np.ndarray, length: int) -> Patterns:
        """Patterns at the places `at`, each in one item; a negative number stands for an item without id."""
        salt = 0
        while True:
            hashes = _run_hashes(words, at, length, salt)
            order = np.lexsort((item, hashes))
            hashes, places, items = hashes[order], at[order], item[order]
            new = np.ones(len(at), bool)
            new[1:] = hashes[1:] != hashes[:-1]
            again = np.flatnonzero(~new)
            if _same_runs(words, places[again], words, places[again - 1], length).all():
                break
            salt += 1  # different runs had the same hash
        held = items >= 0
        held[again] &= items[again] != items[again - 1]
        starts = np.flatnonzero(new)
        first = np.concatenate([[0], np.cumsum(held)])[np.append(starts, len(at))].astype(np.int32)
        size = 1 << max(12, (8 * len(starts)).bit_length())
        block = min(2, length)
        shifts = np.full(size, length - block + 1, np.uint8)
        places = places[starts]
        for end in range(block - 1, length):  # later ends have smaller shifts and overwrite
            shifts[cls._pairs(words[places + end], words[places + end - 1] if block == 2 else None, size)] = length - 1 - end
        return cls(words, length, salt, places, hashes[starts], first, items[held], shifts)

    @staticmethod
    def _pairs(last: np.ndarray, before: np.ndarray | None, size: int) -> np.ndarray:
        pair = last if before is None else last + before * _STEP
        return (pair >> np.uint64(20)) & np.uint64(size - 1)

    def search(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ends of occurrences among the words of texts that begin at `first`, and their patterns."""
        length = self.length
        low, high = first[:-1] + length - 1, first[1:]
        cursors = np.maximum(0, -(-(high - low) // STRETCH))
        text = np.repeat(np.arange(len(low)), cursors)
        at = low[text] + (np.arange(len(text)) - np.repeat(np.cumsum(cursors) - cursors, cursors)) * STRETCH
        to = np.minimum(at + STRETCH, high[text])
        possible = []
        while len(at):
            shift = self.shifts[self._pairs(hashes[at], hashes[at - 1] if length > 1 else None, len(self.shifts))]
            possible.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            going = at < to
            at, to = at[going], to[going]
        ends = np.concatenate(possible) if possible else np.zeros(0, np.int64)
        starts = ends + 1 - length
        pattern = np.minimum(np.searchsorted(self.hashes, _run_hashes(hashes, starts, length, self.salt)), len(self.hashes) - 1)
        same = _same_runs(hashes, starts, self.words, self.at[pattern], length)
        return ends[same], pattern[same]

    def items_of(self, patterns: np.ndarray) -> np.ndarray:
        """The numbers of all items that hold one of the patterns."""
        patterns = np.unique(patterns)
        n = self.first[patterns + 1] - self.first[patterns]
        return np.unique(self.items[np.repeat(self.first[patterns] - np.cumsum(n) + n, n) + np.arange(n.sum())])


def patterns_of(items: list[tuple[str | None, str | None]], window: int) -> tuple[list[str], list[Patterns]]:
    """The sorted ids of (item_id, text) pairs, by which items are numbered, and their patterns by length."""
    names = sorted({item for item, _ in items if item is not None})
    numbers = {name: i for i, name in enumerate(names)}
    number = np.array([numbers.get(item, -1) for item, _ in items], np.int32)
    texts = pa.record_batch({"text": pa.array([text for _, text in items], pa.large_string())})
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for part in bounded(texts, "text"):  # a few megabytes at a time, as finding words takes many times their size
        found = find_words(part.column("text"), ALPHANUMERIC_WORDS)
        hashes.append(found.hashes())
        counts.append(found.counts)
    words, count = np.concatenate(hashes), np.concatenate(counts)
    begin, lengths = np.cumsum(count) - count, np.minimum(count, window)
    patterns = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        own = np.flatnonzero(lengths == length)
        n = count[own] - length + 1
        at = np.repeat((begin[own] - np.cumsum(n) + n).astype(np.int32), n)
        at += np.arange(len(at), dtype=np.int32)
        patterns.append(Patterns.of(words, at, np.repeat(number[own], n), length))
    return names, patterns


def benchmark_searcher(names: list[str], patterns: list[Patterns]) -> TextFunction:
    """Finds the number of words of each text, the places of those in a pattern, and the items' ids."""
    def search(texts: pa.Array) -> list[pa.Array]:
        words = find_words(texts, ALPHANUMERIC_WORDS)
        hashes = words.hashes()
        edges = np.zeros(len(hashes) + 1, np.int64)
        items: dict[int, set[int]] = defaultdict(set)
        for group in patterns:
            ends, which = group.search(hashes, words.first)
            np.add.at(edges, ends + 1 - group.length, 1)
            np.add.at(edges, ends + 1, -1)
            text = np.searchsorted(words.first, ends, side="right") - 1
            order = np.argsort(text, kind="stable")
            hit, begin = np.unique(text[order], return_index=True)
            for i, own in zip(hit.tolist(), np.split(which[order], begin[1:])):
                items[i].update(group.items_of(own).tolist())
        places = np.flatnonzero(np.cumsum(edges)[:-1] > 0)
        of_text = np.searchsorted(places, words.first)
        hits = pa.ListArray.from_arrays(pa.array(of_text.astype(np.int32)), pa.array(places - np.repeat(words.first[:-1], np.diff(of_text))))
        found = [[names[k] for k in sorted(items[i])] if i in items else [] for i in range(len(texts))]
        return [pa.array(words.counts, pa.int64()), hits, pa.array(found, pa.list_(pa.string()))]

    return search


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, keep: list[str] | None = None, window: int = 10) -> DataFrame:
    """Each document's words that stand in a passage of a benchmark item.

    `documents` has text and the columns `keep` (default: all of them), which the result returns with
    n_words, hit_words (positions from 0) and items (ids, as strings, sorted). Words are runs of
    letters and digits, A-Z lowered; any character beyond ASCII counts as a letter. A null text has no
    words. An item without an id still marks words; repeated items count once. With no benchmark rows
    nothing is hit.

    A benchmark beyond PASS_CHARACTERS is searched for in several passes over the documents.
    """
    keep = documents.columns if keep is None else keep
    added = "n_words long, hit_words array<long>, items array<string>"
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text")).distinct()
    passes = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARACTERS))
    found, earlier = documents, False
    for k in range(passes):
        share = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).collect()
        patterns = documents.sparkSession.sparkContext.broadcast(patterns_of([tuple(x) for x in share], window))
        held = list(dict.fromkeys([*keep, *(["text"] if k < passes - 1 else []), *(["hits_so_far", "items_so_far"] if earlier else [])]))
        found = with_text_columns(found, held, added, lambda patterns=patterns: benchmark_searcher(*patterns.value))
        if earlier:
            for new, old in (("hit_words", "hits_so_far"), ("items", "items_so_far")):
                found = found.withColumn(new, F.array_sort(F.array_union(new, old))).drop(old)
        if k < passes - 1:
            found = stored(found, "benchmark-hits").withColumnsRenamed({"hit_words": "hits_so_far", "items": "items_so_far"})
            earlier = True
    return found
