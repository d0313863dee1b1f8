"""Sample-based detection of hot keys, which too many sets share for one task. Affects load balance, never results."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from shelfrank.llm.arrays import splitmix64
from shelfrank.operators.columns import aggregate, select_columns

BLOCK = 4096
SAMPLED_PER_BLOCK = 32

# Hot keys are tracked by hash bucket, which bounds the lookup table regardless of corpus size.
_CLASSES = 1 << 22


class HotKeys(NamedTuple):
    """Hash buckets with a hot key (``classes``), the number of ``blocks`` for each, and the estimated ``total`` rows."""

    classes: np.ndarray
    blocks: np.ndarray
    total: int

    def blocks_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the number of blocks for each key: 1 unless the key is hot."""
        buckets = keys & (_CLASSES - 1)
        positions = np.searchsorted(self.classes, buckets)
        return np.where(
            np.append(self.classes, -1)[positions] == buckets,
            np.append(self.blocks, 1)[positions],
            1,
        )


def sample_units(units_df: DataFrame) -> DataFrame:
    """Return the deterministic sample of units whose keys should be passed to :func:`find_hot_keys`."""
    return units_df.filter(f"pmod(xxhash64(doc_id, part), {_sampling_stride()}) = 0")


def find_hot_keys(keys: DataFrame) -> HotKeys:
    """Detect hot keys from the ``key`` values of the units selected by :func:`sample_units`."""
    key_counts_df = aggregate(
        keys, ["key"], {"length": f"count(*) * {_sampling_stride()}"}
    )
    bucketed_df = select_columns(
        key_counts_df, "length", crowd=f"if(length > {BLOCK}, key & {_CLASSES - 1}, -1)"
    )
    stats = (
        aggregate(
            bucketed_df, ["crowd"], {"longest": "max(length)", "total": "sum(length)"}
        )
        .toArrow()
        .sort_by("crowd")
    )
    buckets, max_lengths, totals = (column.to_numpy() for column in stats.columns)
    # Round up to a power of two so the lists of one near-duplicate cluster split identically and yield the same pools.
    num_blocks = 2 << np.ceil(np.log2(max_lengths[buckets >= 0] / BLOCK)).astype(
        np.int64
    )
    return HotKeys(buckets[buckets >= 0], num_blocks, int(totals.sum()))


def assign_blocks(
    doc_id: np.ndarray, part: np.ndarray, num_blocks: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Hash each unit to a block. The assignment is deterministic across task retries."""
    return (splitmix64(splitmix64(doc_id + seed) ^ splitmix64(part)) >> 1).view(
        np.int64
    ) % num_blocks


def _sampling_stride() -> int:
    return max(BLOCK // SAMPLED_PER_BLOCK, 1)
