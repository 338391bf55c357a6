"""Documents whose sets of word n-grams overlap, found exactly and joined into groups.

Two documents link when the Jaccard similarity of their n-gram sets reaches a threshold. Documents
with equal sets are one candidate. Candidates meet in tiles: those that agree in the minima of several
random orders of their n-grams. Within a tile only sizes within the threshold's band are compared, first
by hashed bitmaps, whose differing bits bound the overlap from above, then by an exact intersection of
the sorted n-gram hashes.

Large groups of copies never become all their pairs. Each document is first compared with the best of
the smallest documents of its tiles; then only tiles that still hold more than one group are searched
in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.components import connected_components
from trafficlens.llm.storage import stored
from trafficlens.llm.words import SPACED_WORDS, bounded, find_words, mix

#: A link at a similarity of exactly 0.8 shares no tile with probability (1 - 0.8**3)**32, about 1e-10.
TILES, ORDERS = 32, 3
#: Rows of a tile that one task compares with each other; larger tiles are cut into blocks.
TILE_ROWS = 4096
_STEP = np.uint64(0xBF58476D1CE4E5B9)
_ORDERS = np.random.default_rng(5).integers(0, 1 << 31, (TILES * ORDERS, 1), np.uint32) * np.uint32(2) + np.uint32(1)


def ngram_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its word n-grams.

    Words are runs without white space, A-Z lowered. A text with fewer words than `width` has one
    n-gram, all its words; one without words, or null, has none.
    """
    words = find_words(texts, SPACED_WORDS)
    hashes = words.hashes()
    grams = hashes[: max(0, len(hashes) - width + 1)].copy()
    for k in range(1, width):
        grams *= _STEP
        grams += hashes[k : len(grams) + k]
    grams = mix(grams)
    for first, last in zip(words.first[:-1], words.first[1:]):
        if last - first >= width:
            yield np.unique(grams[first : last - width + 1])
        elif last > first:
            short = int(last - first)
            for h in hashes[first:last]:
                short = (short * int(_STEP) + int(h)) % 2**64
            yield mix(np.array([short], np.uint64))
        else:
            yield np.zeros(0, np.uint64)


def tile_keys(grams: np.ndarray) -> np.ndarray:
    """One key for each tile that a non-empty set falls into."""
    short = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(TILES * ORDERS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 8192):
        np.minimum(least, (_ORDERS * short[at : at + 8192]).min(axis=1), out=least)
    keys = np.arange(TILES, dtype=np.uint64)
    for part in least.reshape(TILES, ORDERS).T:
        keys = mix(keys * _STEP + part)
    return keys.view(np.int64)


def bitmap(grams: np.ndarray) -> np.ndarray:
    """A bitmap with a bit set for each n-gram's hash; it has four to eight bits for each n-gram."""
    bits = max(64, 1 << (4 * len(grams) - 1).bit_length()) if len(grams) else 64
    marks = np.zeros(bits, np.uint8)
    marks[grams & np.uint64(bits - 1)] = 1
    return np.packbits(marks, bitorder="little").view(np.uint64)


def folded(bits: np.ndarray) -> np.ndarray:
    """The bitmap, or rows of bitmaps, of the same sets at half the length."""
    half = bits.shape[-1] // 2
    return bits[..., :half] | bits[..., half:]


def may_link(sizes: np.ndarray, size: int, different: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets can reach the threshold, given how many bits of their bitmaps differ.

    Each differing bit needs an n-gram that only one of the sets has.
    """
    shared = np.minimum((sizes + size - different) // 2, np.minimum(sizes, size))
    return 100 * shared >= percent * (sizes + size - shared)


def set_print(grams: np.ndarray) -> bytes | None:
    """128 bits that tell a set from others; none for an empty set."""
    return b"".join(np.add.reduce(x).tobytes() for x in (mix(grams + _STEP), mix(grams ^ _STEP))) if len(grams) else None


def _describe(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded(batch, "text"):
                rows: dict[str, list] = {"n_shingles": [], "print": [], "keys": [], "bits": []}
                for grams in ngram_sets(part.column("text"), width):
                    some = len(grams) > 0
                    rows["n_shingles"].append(len(grams))
                    rows["print"].append(set_print(grams))
                    rows["keys"].append(tile_keys(grams) if some else None)
                    rows["bits"].append(bitmap(grams).tobytes() if some else None)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(rows["n_shingles"], pa.int64()), pa.array(rows["print"], pa.binary()), pa.array(rows["keys"], pa.list_(pa.int64())), pa.array(rows["bits"], pa.binary())],
                    ["doc_id", *rows],
                )

    return run


def _gather(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded(batch, "text"):
                prints, grams = [], []
                for own in ngram_sets(part.column("text"), width):
                    prints.append(set_print(own))
                    grams.append(own.tobytes())
                yield pa.RecordBatch.from_arrays([pa.array(prints, pa.binary()), pa.array(grams, pa.binary())], ["print", "grams"])

    return run


def _bound(percent: int):
    """For pairs with sizes and bitmaps: those that may link, with the number of bits that agree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            n, m = (batch.column(c).to_numpy() for c in ("n", "m"))
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                while len(x) != len(y):
                    x, y = (folded(x), y) if len(x) > len(y) else (x, folded(y))
                near.append(int(np.bitwise_count(x ^ y).sum()))
            near = np.array(near, np.int64)
            keep = pa.array(may_link(n, m, near, percent))
            share = pa.array(near / (n + m))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), share], ["a", "b", "apart"]).filter(keep)

    return run


def _verify(percent: int):
    """The pairs whose exact similarity reaches the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.sort(np.concatenate([x, y]))
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def tile_pairs(ids: np.ndarray, groups: np.ndarray, sizes: np.ndarray, bits: list[bytes], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of a tile's rows that may link and belong to different groups."""
    order = np.argsort(sizes, kind="stable")
    ids, groups, sizes = ids[order], groups[order], sizes[order]
    held = [np.frombuffer(bits[i], np.uint64) for i in order]
    length = np.array([len(x) for x in held])
    for level in np.unique(length):
        same, next_up = np.flatnonzero(length == level), np.flatnonzero(length == 2 * level)
        rows = np.concatenate([same, next_up])
        marks = np.stack([held[i] for i in same] + [folded(held[i]) for i in next_up])
        size = sizes[rows]
        for k, i in enumerate(same):
            last = np.searchsorted(size, sizes[i] * 100 // percent, side="right")
            others = k + 1 + np.flatnonzero(groups[rows[k + 1 : last]] != groups[i])
            if len(others):
                apart = np.bitwise_count(marks[others] ^ marks[k]).sum(axis=1, dtype=np.int64)
                for j in rows[others[may_link(size[others], int(sizes[i]), apart, percent)]]:
                    yield (ids[i], ids[j]) if ids[i] < ids[j] else (ids[j], ids[i])


def _search_tiles(percent: int):
    """Runs of rows with one tile, in order: the pairs of each that may link."""

    def pairs(rows: list[pa.RecordBatch]) -> set[tuple[int, int]]:
        table = pa.Table.from_batches(rows)
        columns = (table.column(c).to_numpy() for c in ("doc_id", "component", "n_shingles"))
        return set(tile_pairs(*columns, table.column("bits").to_pylist(), percent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            found: set[tuple[int, int]] = set()
            tiles = np.stack([batch.column(c).to_numpy() for c in ("key", "block")])
            cuts = [0, *(np.flatnonzero((tiles[:, 1:] != tiles[:, :-1]).any(axis=0)) + 1), len(batch)]
            for at, to in zip(cuts[:-1], cuts[1:]):
                if to == at:
                    continue
                if held and last != tuple(tiles[:, at]):
                    found |= pairs(held)
                    held = []
                last = tuple(tiles[:, at])
                held.append(batch.slice(at, to - at))
            yield _pair_batch(found)
        if held:
            yield _pair_batch(pairs(held))

    return run


def _pair_batch(found: set[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*found) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _with_both(pairs: DataFrame, side: DataFrame, **columns: str) -> DataFrame:
    """Pairs with columns of `side` for each end, named by the two letters given for each column."""
    for end, k in (("a", 0), ("b", 1)):
        pairs = pairs.join(side.select(F.col("doc_id").alias(end), *(F.col(c).alias(names[k]) for c, names in columns.items())), end)
    return pairs


def similarity_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Each document's number of distinct word n-grams and its group of linked documents.

    `documents` has doc_id and text; other columns are ignored. The result has doc_id, n_shingles and
    component_id, the smallest doc_id that links reach. A null or wordless text has no n-grams and is
    alone. Rows that repeat a doc_id stay as they are, each with its own size; they count as linked.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = stored(
        documents.mapInArrow(_describe(width), "doc_id long, n_shingles long, print binary, keys array<long>, bits binary"), "ngram-sets"
    )
    some = described.where("n_shingles > 0 AND doc_id IS NOT NULL")
    # Equal sets are one node of the search, numbered apart from documents, as a repeated doc_id may have several sets.
    first = some.groupBy("print").agg(F.min("doc_id").alias("kept")).withColumn("node", F.monotonically_increasing_id())
    first = stored(first, "first-of-equal")  # stored, so that Spark can split many copies in the join
    equal = stored(some.select("doc_id", "print").join(first, "print").select("doc_id", "kept"), "equal-sets")

    nodes = some.join(first.withColumnRenamed("kept", "doc_id"), ["print", "doc_id"]).withColumnsRenamed({"doc_id": "kept", "node": "doc_id"})
    rows = nodes.dropDuplicates(["doc_id"]).select("doc_id", "kept", F.explode("keys").alias("key"))
    rows = stored(rows, "tile-rows")
    tiles = rows.groupBy("key").agg(F.min_by("doc_id", "kept").alias("least"), F.count("*").alias("rows")).where("rows > 1")
    members = stored(rows.drop("kept").join(tiles, "key"), "tiles")

    candidates = stored(members.select("doc_id").distinct().join(first.select(F.col("node").alias("doc_id"), "print", "kept"), "doc_id"), "candidates")
    sets = stored(nodes.select("doc_id", "n_shingles", "bits").dropDuplicates(["doc_id"]).join(candidates, "doc_id", "left_semi"), "bitmaps")
    texts = documents.join(candidates.select(F.col("kept").alias("doc_id")), "doc_id", "left_semi")
    grams = texts.mapInArrow(_gather(width), "print binary, grams binary").dropDuplicates(["print"])
    grams = stored(grams.join(candidates, "print").select("doc_id", "grams"), "ngrams")

    def linked(pairs: DataFrame) -> DataFrame:
        return _with_both(pairs.select("a", "b"), grams, grams="xy").mapInArrow(_verify(percent), "a long, b long")

    near = members.where("doc_id <> least").select(F.col("doc_id").alias("a"), F.col("least").alias("b")).distinct()
    near = _with_both(near, sets, n_shingles="nm", bits="xy").where(f"100 * least(n, m) >= {percent} * greatest(n, m)")
    near = near.mapInArrow(_bound(percent), "a long, b long, apart double").groupBy("a").agg(F.min_by("b", "apart").alias("b"))
    links = stored(linked(near), "links")

    groups = connected_components(links)
    placed = members.join(groups, F.col("doc_id") == F.col("node"), "left").select("key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    placed = stored(placed, "placed")
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("rows")).where("low <> high")
    blocks = F.ceil(F.col("rows") / TILE_ROWS).cast("long")
    own = F.pmod(F.xxhash64("doc_id"), blocks)
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    open_tiles = (
        placed.join(mixed.select("key", "rows"), "key")
        .select("key", "doc_id", "component", blocks.alias("blocks"), own.alias("own"), other.alias("other"))
        .select("key", "doc_id", "component", (F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")).alias("block"))
        .join(sets, "doc_id")
        .repartition("key", "block")
        .sortWithinPartitions("key", "block")
    )
    rest = open_tiles.mapInArrow(_search_tiles(percent), "a long, b long").distinct()
    links = links.union(stored(linked(rest), "links"))

    for end in ("a", "b"):
        links = links.join(first.select(F.col("node").alias(end), F.col("kept").alias(f"{end}_kept")), end)
    groups = connected_components(links.select("a_kept", "b_kept").union(equal.select("doc_id", "kept")))
    return (
        described.select("doc_id", "n_shingles")
        .join(groups, F.col("doc_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )
