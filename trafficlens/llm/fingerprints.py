"""Near copies by 64-bit fingerprints that differ in a few bits only.

A text's fingerprint has a bit set where most of its word shingles' hashes have it, so texts that share
most shingles get fingerprints that are few bits apart.

Pairs are found by multi-index hashing. Of two fingerprints at most four bits apart, one half differs in
two bits at most, and then the balls of radius one around both values of that half share a value. Each
fingerprint is therefore filed under every value of both balls, and only those filed under one value are
compared in full. No file's pairs are written out: a spanning forest of its links is enough to join them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from trafficlens.llm.components import connected_components
from trafficlens.llm.storage import stored
from trafficlens.llm.text_columns import with_text_columns
from trafficlens.llm.words import SPACED_WORDS, find_words

SHINGLE_WORDS = 4
#: Most differing bits of two linked fingerprints. The balls of radius one around halves find no more than four.
LINK_BITS = 4
#: The seed of the shingles' hashes, which is also that of Spark's xxhash64.
SEED = 42
#: Fingerprints that share one half from which on all files around that half are split further.
CROWDED = 1000
_BALL = (0, *(1 << bit for bit in range(32)))
#: Parts of a half, as first bit and width; a half that differs in four bits at most has an equal one.
_PARTS = ((0, 7), (7, 7), (14, 6), (20, 6), (26, 6))


def spaced_shingles(texts: pa.Array, width: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """All word shingles of a batch of texts, as spans of one buffer.

    The buffer holds the words, A-Z lowered, with one space after each. The spans of text i are
    first[i] to first[i + 1]. A text with fewer words than `width` has one, all its words.
    """
    words = find_words(texts, SPACED_WORDS)
    lengths = words.end - words.start
    start = np.cumsum(lengths + 1) - (lengths + 1)
    buffer = np.full(int((lengths + 1).sum()), 0x20, np.uint8)
    held = words.data[SPACED_WORDS[words.data]]
    buffer[np.arange(len(held)) + np.repeat(np.arange(len(lengths)), lengths)] = held
    end = start + lengths
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], counts)
    last = np.minimum(at + width, np.repeat(words.first[1:], counts)) - 1
    return buffer.tobytes(), start[at], end[last], first


def majority_bits(hashes: np.ndarray) -> int:
    """The number whose bits are those set in over half of the hashes; 0 if there are none."""
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(documents: DataFrame, keep: list[str], width: int = SHINGLE_WORDS) -> DataFrame:
    """The columns `keep` and `fingerprint`, a long with the fingerprint's 64 bits.

    Repeated shingles count as often as they occur. A null, empty or wordless text has fingerprint 0.
    """

    def prepare():
        def function(texts: pa.Array) -> list[pa.Array]:
            buffer, start, end, first = spaced_shingles(texts, width)
            hashes = np.fromiter((xxh64_intdigest(buffer[a:b], SEED) for a, b in zip(start.tolist(), end.tolist())), np.uint64, len(start))
            prints = np.array([majority_bits(hashes[a:b]) for a, b in zip(first[:-1], first[1:])], np.uint64)
            return [pa.array(prints.view(np.int64))]

        return function

    return with_text_columns(documents, keep, "fingerprint long", prepare)


def forest(prints: np.ndarray, bits: int) -> Iterator[tuple[int, int]]:
    """Links that join the same fingerprints as all links of at most `bits` differing bits do."""
    rest = prints
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count(rest ^ one) <= bits
            found = rest[near]
            yield from ((int(one), int(other)) for other in found)
            reached.extend(found)
            rest = rest[~near]


def _search_files(bits: int):
    """Rows in order of their file: links within each."""

    def search(prints: np.ndarray, files: np.ndarray) -> set[tuple[int, int]]:
        cuts = np.flatnonzero((files[:, 1:] != files[:, :-1]).any(axis=0)) + 1
        start, end = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(prints)]])
        two = start[end - start == 2]
        two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= bits]
        links = set(zip(prints[two].tolist(), prints[two + 1].tolist()))
        for i in np.flatnonzero(end - start > 2):
            links.update(forest(prints[start[i] : end[i]], bits))
        return links

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, prints = np.zeros((2, 0), np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            if not len(batch):
                continue
            files = np.concatenate([files, np.stack([batch.column(c).to_numpy() for c in ("file", "part")])], axis=1)
            prints = np.concatenate([prints, batch.column("fingerprint").to_numpy().view(np.uint64)])
            ended = np.flatnonzero((files != files[:, -1:]).any(axis=0)) + 1  # the last file may go on in the next batch
            if len(ended):
                yield _link_batch(search(prints[: ended[-1]], files[:, : ended[-1]]))
                files, prints = files[:, ended[-1] :], prints[ended[-1] :]
        if len(prints):
            yield _link_batch(search(prints, files))

    return run


def _link_batch(links: set[tuple[int, int]]) -> pa.RecordBatch:
    ends = np.array(sorted(links), np.uint64).reshape(-1, 2).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])


def _halves(fingerprint: Column) -> tuple[Column, Column]:
    return F.shiftrightunsigned(fingerprint, 32), fingerprint.bitwiseAND(0xFFFFFFFF)


def link_fingerprints(prints: DataFrame, bits: int = LINK_BITS, crowded: int = CROWDED) -> DataFrame:
    """Links a, b between distinct fingerprints that join all those at most `bits` apart.

    `prints` has one column of distinct longs. A file whose half, or one next to it, is shared by
    `crowded` fingerprints is split by parts of the other half, of which one is equal in each pair. So
    no file outgrows a task, however many near copies a text has.
    """
    if bits > LINK_BITS:
        raise ValueError(f"files of this kind find pairs of at most {LINK_BITS} differing bits")
    fingerprint = F.col("fingerprint")
    high, low = _halves(fingerprint)
    side = 1 << 32  # tells the files of low halves from those of high ones
    sides = F.inline(F.array(*(F.named_struct(F.lit("half"), half, F.lit("other"), other) for half, other in ((high, low), (low.bitwiseOR(side), high)))))
    halves = prints.toDF("fingerprint").select("fingerprint", sides)

    def ball(half: str) -> Column:
        return F.explode(F.array(*(F.col(half).bitwiseXOR(F.lit(mask)) for mask in _BALL))).alias("file")

    full = halves.groupBy("half").count().where(F.col("count") >= crowded).select(ball("half")).distinct()
    parts = [F.shiftright("other", first).bitwiseAND((1 << width) - 1) + F.lit(k << 7) for k, (first, width) in enumerate(_PARTS)]
    filed = halves.select("fingerprint", "other", ball("half")).join(full.withColumn("full", F.lit(True)), "file", "left")
    part = F.explode(F.when(F.col("full"), F.array(*parts)).otherwise(F.array(F.lit(-1).cast("long")))).alias("part")
    files = filed.select("file", part, "fingerprint").repartition("file", "part").sortWithinPartitions("file", "part", "fingerprint")
    return files.mapInArrow(_search_files(bits), "a long, b long").distinct()


def fingerprint_groups(documents: DataFrame, width: int = SHINGLE_WORDS, bits: int = LINK_BITS) -> DataFrame:
    """Each document's fingerprint and its group of documents that links reach.

    `documents` has doc_id and text; other columns are ignored. The result has doc_id, fingerprint and
    component_id, the smallest doc_id of the group. Repeated rows stay. Wordless texts have fingerprint
    0 and are linked like any other. A row without doc_id is a member too, but never names a group; a
    group without any id has component_id null.
    """
    prints = stored(with_fingerprints(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), ["doc_id"], width), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    groups = connected_components(stored(link_fingerprints(distinct.select("fingerprint"), bits), "fingerprint-links"))
    grouped = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    grouped = stored(grouped, "grouped-fingerprints")  # stored, so that Spark can split a large group in the joins
    names = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = stored(grouped.join(names, "component").select("fingerprint", "component_id"), "named-fingerprints")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
