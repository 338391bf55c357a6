"""Pieces of documents packed into as few training sequences as possible.

Pieces are dealt into shares that one task can hold. Each share is packed best-fit, longest first; then
a local search exchanges one piece for another, two for one, or moves a piece, between bins with room.
It accepts what raises the sum of squared fills, so that full bins fill up and the emptiest run empty.
The emptiest bins of all shares are packed again together, until there is only one share.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.storage import stored

#: Pieces that one task packs, and the emptiest bins of a share that are packed again with others'.
SHARE, EMPTIEST = 40_000, 12


class Bins:
    """Bins of one capacity, holding positions of `sizes`."""

    def __init__(self, sizes: list[int], capacity: int) -> None:
        self.sizes, self.capacity = sizes, capacity
        self.held: list[list[int]] = []
        self.room: list[int] = []
        self._best_fit()

    def _best_fit(self) -> None:
        open_bins: dict[int, list[int]] = defaultdict(list)  # by room
        rooms = 0  # bit r is set where a bin has r left
        for item in sorted(range(len(self.sizes)), key=lambda i: -self.sizes[i]):
            size = self.sizes[item]
            fitting = rooms >> size
            if fitting:
                room = size + (fitting & -fitting).bit_length() - 1
                at = open_bins[room].pop()
                if not open_bins[room]:
                    rooms ^= 1 << room
            else:
                at, room = len(self.held), self.capacity
                self.held.append([])
                self.room.append(room)
            self.held[at].append(item)
            self.room[at] = room - size
            if room > size:
                open_bins[room - size].append(at)
                rooms |= 1 << (room - size)

    def _exchange(self, full: int, low: int, out: tuple[int, ...], into: int | None) -> None:
        """Take `out` from the bin `low` into `full`, and `into` the other way."""
        moved = sum(self.sizes[i] for i in out) - (self.sizes[into] if into is not None else 0)
        self.held[low] = [i for i in self.held[low] if i not in out] + [into] * (into is not None)
        self.held[full] = [i for i in self.held[full] if i != into] + list(out)
        self.room[full] -= moved
        self.room[low] += moved

    def _better(self, full: int, low: int) -> tuple[tuple[int, ...], int | None] | None:
        """The exchange that fills `full` most from `low`, as (pieces out of low, piece into it)."""
        room, best, found = self.room[full], 0, None
        singles = [((i,), self.sizes[i]) for i in self.held[low]]
        for out, size in singles:
            if best < size <= room:
                best, found = size, (out, None)
        outgoing = singles + [((i, j), a + b) for k, ((i,), a) in enumerate(singles) for (j,), b in singles[:k]]
        by_size = np.array(sorted(size for _, size in outgoing))
        for item in self.held[full]:
            at = int(np.searchsorted(by_size, self.sizes[item] + room, side="right")) - 1
            if at >= 0 and by_size[at] - self.sizes[item] > best:
                best = int(by_size[at]) - self.sizes[item]
                found = (next(out for out, size in outgoing if size == by_size[at]), item)
        return found

    def search(self) -> None:
        """Exchange pieces between bins with room until no bin can be saved or nothing improves."""
        least = -(-sum(self.sizes) // self.capacity)
        count = sum(map(bool, self.held))
        improved = True
        while improved and count > least:
            improved = False
            underfull = sorted((b for b, held in enumerate(self.held) if held and self.room[b]), key=lambda b: -self.room[b])
            low = underfull[0]
            for full in reversed(underfull[1:]):
                while self.room[full] and self.held[low] and (found := self._better(full, low)):
                    # fill moves from the emptier bin to the fuller one, so the squares' sum rises
                    self._exchange(full, low, *found)
                    improved = True
                if not self.held[low]:
                    count -= 1
                    break


def _packer(capacity: int, last: bool):
    def pack(share: pa.Table) -> pa.Table:
        bins = Bins(share.column("length").to_pylist(), capacity)
        bins.search()
        sequence, offset, again = (np.zeros(len(share), np.int64) for _ in range(3))
        kept = [b for b, held in enumerate(bins.held) if held]
        emptiest = set() if last else set(sorted((b for b in kept if bins.room[b]), key=lambda b: -bins.room[b])[:EMPTIEST])
        for number, b in enumerate(kept):
            at = 0
            for item in bins.held[b]:
                sequence[item], offset[item], again[item] = number, at, b in emptiest
                at += bins.sizes[item]
        first = share.column("share")[0].as_py() << 32
        columns = {"sequence_id": pa.array(first + sequence), "offset": pa.array(offset), "again": pa.array(again == 1)}
        return pa.table({c: share.column(c) for c in ("piece", "length", "row")} | columns)

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """The rows of `pieces` with the sequence each is put into, and its offset there.

    Each row has a length from 1 to `capacity`; other columns are kept, but for those named
    sequence_id and offset. Sequences have no gaps before their end. No rows give no sequences.
    """
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    kept = F.struct(*(F.col(f"`{c}`") for c in names)).alias("piece")
    # Shares are dealt by a number that each row keeps, so that repeated rows don't meet in one.
    pieces = stored(pieces.select(kept, F.col("length").cast("long").alias("length"), F.monotonically_increasing_id().alias("row")), "pieces")
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in pieces.schema)}, sequence_id long, offset long, again boolean"
    packed, level = [], 0
    while True:
        shares = max(1, -(-pieces.count() // SHARE))
        spread = pieces.withColumn("share", F.lit(level << 24) + F.pmod(F.xxhash64("row"), F.lit(shares)))
        done = stored(spread.groupBy("share").applyInArrow(_packer(capacity, shares == 1), schema), "packed")
        packed.append(done.where("NOT again"))
        if shares == 1:
            break
        pieces, level = done.where("again").select("piece", "length", "row"), level + 1
    result = packed[0]
    for more in packed[1:]:
        result = result.union(more)
    return result.select(*(F.col(f"piece.`{c}`") for c in names), "sequence_id", "offset")
