"""Each message once, in state that follows the gaps of a topic rather than its messages.

Offsets of a topic partition are cut into blocks. The state of a block is the list of offset ranges that
were delivered, so a block without gaps shrinks to one range, whatever its size. A copy is recognised
however late it comes. Blocks are grouped, not partitions, so a busy partition is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trafficlens.session import ship_package

#: Offsets in a block.
BLOCK = 1 << 14


def merge_offsets(ranges: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges with some more offsets, and which of these are new.

    ``ranges`` has a row (first, last) for each range, in order and apart from each other.  Of equal
    offsets only the first is new.
    """
    new = np.zeros(len(offsets), bool)
    distinct, first = np.unique(offsets, return_index=True)
    before = np.searchsorted(ranges[:, 0], distinct, side="right") - 1
    seen = (before >= 0) & (distinct <= ranges[before, 1]) if len(ranges) else np.zeros(len(distinct), bool)
    new[first[~seen]] = True
    both = np.concatenate([ranges, np.stack([distinct[~seen]] * 2, axis=1)])
    both = both[np.argsort(both[:, 0])]
    starts = np.ones(len(both), bool)
    starts[1:] = both[1:, 0] > both[:-1, 1] + 1
    at = np.flatnonzero(starts)
    return np.stack([both[at, 0], both[np.append(at[1:], len(both)) - 1, 1]], axis=1) if len(both) else both, new


def _first_deliveries(_key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    ranges = np.frombuffer(state.get[0], np.int64).reshape(-1, 2) if state.exists else np.zeros((0, 2), np.int64)
    for batch in batches:
        ranges, new = merge_offsets(ranges, batch["offset"].to_numpy(np.int64))
        if new.any():
            yield batch[new].drop(columns="block")
    state.update((ranges.tobytes(),))


def first_deliveries(stream: DataFrame, block: int = BLOCK) -> DataFrame:
    """A topic stream without repeated deliveries of a (topic, partition, offset)."""
    ship_package(stream.sparkSession)
    blocks = stream.withColumn("block", F.floor(F.col("offset") / block))
    return blocks.groupBy("topic", "partition", "block").applyInPandasWithState(
        _first_deliveries, stream.schema, "ranges binary", "append", GroupStateTimeout.NoTimeout
    )
