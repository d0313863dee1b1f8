"""Readers for the input feeds shared by most jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.sql import literal
from shelfrank.functions.times import on_or_after_day
from shelfrank.operators.catalog import (
    CHANGE_LOOKBACK,
    LISTING_LOOKBACK,
    build_incremental_catalog,
)
from shelfrank.operators.columns import select_columns
from shelfrank.operators.listings import normalize_types
from shelfrank.schemas import DEMAND, DAILY_LISTINGS_LAYOUT, OFFER_COLUMNS
from shelfrank.sources.inputs import Sources, adapt_feed, read_source, require_columns
from shelfrank.storage.scratch import stage

FEEDS = ("listings", "demand")


def read_listings(
    spark: SparkSession,
    sources: Sources,
    columns: Sequence[str] = OFFER_COLUMNS,
    since: date | None = None,
) -> DataFrame:
    """Read seller listings, casting inventory and minimum order quantity to their standard types.

    ``since`` filters to listings on or after that UTC date. If the table is partitioned by day, as the ingest
    stream writes it, earlier partitions are pruned.
    """
    listings = _read_feed(spark, sources, "listings", "listing_id", columns)
    if since:
        listings = listings.filter(on_or_after_day("ts", since))
        if DAILY_LISTINGS_LAYOUT.partition in listings.columns:
            listings = listings.filter(
                f"{DAILY_LISTINGS_LAYOUT.partition} >= {literal(since)}"
            )
    return normalize_types(select_columns(listings, *columns))


def read_demand(
    spark: SparkSession, sources: Sources, feed: str = "demand"
) -> DataFrame:
    """Read per-component demand from either the JSON or the array-typed feed."""
    return select_columns(
        _read_feed(spark, sources, feed, "demand_id", DEMAND), *DEMAND
    )


def _read_feed(
    spark: SparkSession,
    sources: Sources,
    name: str,
    id_col: str,
    required_cols: Iterable[str],
) -> DataFrame:
    """Read a feed that uses either the library's schema with IDs or the upstream schema without them."""
    return require_columns(
        adapt_feed(read_source(spark, sources, name), id_col), name, required_cols
    )


def read_feeds(
    spark: SparkSession, sources: Sources, since: date | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the listings and demand feeds. The optional ``since`` filter applies only to listings."""
    return read_listings(spark, sources, since=since), read_demand(spark, sources)


def read_changes(spark: SparkSession, sources: Sources, today: date) -> DataFrame:
    """Build scorer input for components that were listed in the last week and have changed since yesterday."""
    listings, demand = read_feeds(spark, sources, since=today - LISTING_LOOKBACK)
    return build_incremental_catalog(listings, demand, since=today - CHANGE_LOOKBACK)


def read_components(spark: SparkSession, sources: Sources) -> DataFrame:
    """Read a user-supplied components table. A missing ``row_id`` is generated and materialized to keep it stable."""
    components = read_source(spark, sources, "components", needs=["pn"])
    if "row_id" in components.columns:
        return components
    return stage(components.selectExpr("monotonically_increasing_id() AS row_id", "*"))
