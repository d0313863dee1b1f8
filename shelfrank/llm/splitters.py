"""Histogram sort: find the splitter keys that partition a table into equal-weight ranges before shuffling any rows.

Each round probes several keys inside every splitter's search interval and computes the exact cumulative weight
below each probe across all partitions. Each interval then narrows to the two probes around its target,
until one of them is within tolerance. See Kale and Krishnan, "A Comparison Based Parallel Sorting Algorithm" (1993).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.columns import aggregate

KEY_BITS = 62
PROBES_PER_ROUND = 1 << 12
MIN_PROBES_PER_SPLITTER = 4


@dataclass(frozen=True)
class KeyRanges:
    """Consecutive key ranges: the first key of each, and the exact cumulative weight and row count before it."""

    first_keys: np.ndarray
    weight_before: np.ndarray
    rows_before: np.ndarray
    rounds: int

    def exchange(self, df: DataFrame) -> DataFrame:
        """Repartition by ``key`` into one partition per ``range``. Unlike a sampled sort, this is stable across retries."""
        ranged_df = df.withColumn(
            "range", _interval_index(df.sparkSession, self.first_keys)
        )
        return ranged_df.repartitionById(len(self.first_keys), "range")


def compute_balanced_ranges(
    weights_df: DataFrame, num_ranges: int, tolerance: float
) -> KeyRanges:
    """Split rows with a ``key`` from 0 to 2**62 - 1 and a ``weight`` into ``num_ranges`` balanced ranges.

    The cumulative weight before a range deviates from its target by at most ``tolerance`` times the mean range weight.
    Rows with the same key stay together; if their weight exceeds the tolerance, the nearest possible boundary is used.
    ``weights_df`` is scanned once per round, and only the per-probe totals are collected to the driver.
    """
    probes = np.arange(PROBES_PER_ROUND + 1) * (2**KEY_BITS // PROBES_PER_ROUND)
    rounds = 0
    while True:
        cum_weight, cum_rows = _cumulative_totals(weights_df, probes)
        rounds += 1
        targets = np.array(
            [int(cum_weight[-1]) * i // num_ranges for i in range(1, num_ranges)],
            np.int64,
        )
        low = np.minimum(
            np.searchsorted(cum_weight, targets, "right") - 1, len(probes) - 2
        )
        nearest = np.where(
            targets - cum_weight[low] <= cum_weight[low + 1] - targets, low, low + 1
        )
        exceeds_tolerance = (
            np.abs(cum_weight[nearest] - targets)
            > tolerance * cum_weight[-1] / num_ranges
        )
        unresolved = np.unique(
            low[
                exceeds_tolerance
                & (cum_rows[low + 1] - cum_rows[low] > 1)
                & (probes[low + 1] - probes[low] > 1)
            ]
        )
        if not len(unresolved):
            selected = np.concatenate([[0], nearest])
            return KeyRanges(
                probes[selected], cum_weight[selected], cum_rows[selected], rounds
            )
        steps = max(PROBES_PER_ROUND // len(unresolved), MIN_PROBES_PER_SPLITTER)
        starts = probes[unresolved, None]
        stops = probes[unresolved + 1, None]
        refined_probes = np.minimum(
            starts + np.arange(1, steps) * -((starts - stops) // steps), stops
        )
        probes = np.unique(
            np.concatenate(
                [probes[[0, -1]], probes[low], probes[low + 1], refined_probes.ravel()]
            )
        )


def _cumulative_totals(weights_df: DataFrame, probes: np.ndarray) -> np.ndarray:
    """Return the cumulative weight and row count below each probe."""
    binned_df = weights_df.select(
        _interval_index(weights_df.sparkSession, probes).alias("probe"), "weight"
    )
    histogram = aggregate(
        binned_df, ["probe"], {"weight": "sum(weight)", "rows": "count(*)"}
    ).toArrow()
    totals = np.zeros((2, len(probes)), np.int64)
    totals[:, histogram["probe"].to_numpy() + 1] = (
        histogram["weight"].to_numpy(),
        histogram["rows"].to_numpy(),
    )
    return totals.cumsum(axis=1)


def _interval_index(spark: SparkSession, boundaries: np.ndarray) -> Column:
    """Return the index of the last boundary that is less than or equal to a row's ``key``."""
    broadcast_boundaries = spark.sparkContext.broadcast(boundaries)

    @F.arrow_udf("int")
    def find_interval(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(broadcast_boundaries.value, keys.to_numpy(), "right") - 1,
            pa.int32(),
        )

    return find_interval("key")
