"""Exact-size sampling that depends only on the seed and the input, not on partitioning.

Each row's key is hashed with the seed, and the rows with the lowest hashes are selected. A first scan
builds a log-scale histogram of the hashes to find a cutoff that keeps slightly more rows than requested.
Only those rows are sorted, regardless of table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shelfrank.functions.sql import nan_to_null, listed, literal, over, quoted
from shelfrank.operators.columns import aggregate, select_columns
from shelfrank.operators.copies import replicate_rows
from shelfrank.operators.joins import join_group_statistics, join_lookup, semi_join
from shelfrank.operators.ranking import top_n_prefilter, top_n_per_key, top_n_rows
from shelfrank.settings import Sampling
from shelfrank.storage.scratch import stage

SAMPLING_METHODS = ("random", "top_demand", "balanced")
TIERS_PER_DOUBLING = 8


def ticket(key: Sequence[str], seed: int) -> str:
    """Return a SQL expression for a seeded hash of ``key``, uniform over the non-negative 64-bit integers."""
    return f"shiftrightunsigned(xxhash64({literal(seed)}, {listed(key)}), 1)"


def sample_rows(
    df: DataFrame, size: int, key: Sequence[str], seed: int, by: Sequence[str] = ()
) -> DataFrame:
    """Uniformly sample ``size`` rows per group, or all rows of a smaller group. ``key`` must be unique."""
    hashed = df.selectExpr("*", f"{ticket(key, seed)} AS _ticket")
    binned = hashed.selectExpr(
        "*", f"floor(log2(_ticket + 1D) * {TIERS_PER_DOUBLING}) AS _tier"
    )
    histogram = aggregate(
        binned, [*by, "_tier"], {"_count": "count(*)", "_top": "max(_ticket)"}
    )
    bins = histogram.selectExpr(
        "*", f"sum(_count) {over(by, '_top')} - _count AS _before"
    ).filter(f"_before < {size}")
    cutoffs = aggregate(bins, by, {"_cutoff": "max(_top)", "_under": "sum(_count)"})
    order = ["_ticket", *key]
    if by:
        candidates = join_group_statistics(hashed, cutoffs, by).filter(
            "_ticket <= _cutoff"
        )
        return select_columns(
            top_n_per_key(candidates, by, order, size, "_place"), *df.columns
        )
    [(cutoff, num_candidates)] = cutoffs.collect()
    candidates = hashed.filter(f"_ticket <= {literal(cutoff)}")
    return select_columns(
        (
            candidates
            if (num_candidates or 0) <= size
            else top_n_rows(candidates, order, size)
        ),
        *df.columns,
    )


def sample_with_duplicates(
    df: DataFrame, size: int, id_column: str, seed: int
) -> DataFrame:
    """Like :func:`sample_rows`, but rows sharing ``id_column`` are exact duplicates, each sampled separately.

    Duplicates would all have the same hash. Rows read directly from Parquet are distinguished by file name
    and row index, so sampling is a filter on the scan. For other sources, only the IDs are sampled, with
    their duplicates numbered, and the full rows are joined back afterwards.
    """
    if with_positions := _with_file_positions(df):
        return select_columns(
            sample_rows(with_positions, size, [id_column, "_file", "_row"], seed),
            *df.columns,
        )
    if df.count() <= size:
        return df
    counts = stage(aggregate(df, [id_column], {"_copies": "count(*)"}))
    sampled_ids = stage(
        sample_rows(replicate_rows(counts), size, [id_column, "_copy"], seed)
    )
    deduplicated = semi_join(df, sampled_ids, [id_column]).dropDuplicates([id_column])
    return select_columns(
        join_lookup(sampled_ids, deduplicated, [id_column], "inner"), *df.columns
    )


def _with_file_positions(df: DataFrame) -> DataFrame | None:
    """Add the file name (``_file``) and row index (``_row``), or return None if not read directly from Parquet."""
    metadata_attrs = df._jdf.queryExecution().analyzed().metadataOutput()
    if not any(
        "row_index" in metadata_attrs.apply(i).dataType().sql()
        for i in range(metadata_attrs.size())
    ):
        return None
    metadata = df.metadataColumn("_metadata")
    return df.select(
        "*", metadata.file_name.alias("_file"), metadata.row_index.alias("_row")
    )


def sample_balanced(
    df: DataFrame, size: int, key: Sequence[str], seed: int, by: str = "category"
) -> DataFrame:
    """Sample an equal share of ``size``, at least one row, from each group. Unused quota is not redistributed."""
    num_groups = select_columns(df, by).distinct().count()
    return sample_rows(df, max(size // max(num_groups, 1), 1), key, seed, [by])


def top_n_by_demand(
    df: DataFrame, size: int, key: Sequence[str], position_column: str | None = None
) -> DataFrame:
    """Return the ``size`` rows with the highest demand, nulls last, breaking ties by lowest ``key``."""
    # Bitwise NOT reverses integer order without the risk of overflow.
    tiebreaker = (
        [f"~{quoted(key[0])}"]
        if isinstance(df.schema[key[0]].dataType, IntegralType)
        else []
    )
    candidates = df.filter(
        top_n_prefilter(df, [nan_to_null("demand_all_time"), *tiebreaker], size)
    )
    return top_n_rows(
        candidates,
        [F.expr(nan_to_null("demand_all_time")).desc(), *key],
        size,
        position_column,
    )


def sample(df: DataFrame, sampling: Sampling, key: Sequence[str]) -> DataFrame:
    """Return a development sample using the configured method."""
    match sampling.method:
        case "random":
            return sample_rows(df, sampling.size, key, sampling.seed)
        case "top_demand":
            return top_n_by_demand(df, sampling.size, key)
        case "balanced":
            return sample_balanced(df, sampling.size, key, sampling.seed)
    raise ValueError(
        f"unknown sampling method '{sampling.method}': use one of {SAMPLING_METHODS}"
    )
