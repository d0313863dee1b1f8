"""Jobs that clean, parse, deduplicate and join the raw feeds."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfrank import clock
from shelfrank.functions.conditions import ACCEPTED, KEY_NOT_NULL, LISTING_VALID
from shelfrank.functions.times import on_or_after_day
from shelfrank.operators.catalog import (
    CHANGE_LOOKBACK,
    build_change_events,
    listing_rows,
    aggregate_changes,
)
from shelfrank.operators.columns import select_columns
from shelfrank.operators.demand import with_demand_index
from shelfrank.operators.families import families
from shelfrank.operators.listings import (
    get_latest_prices,
    newest_listing,
    select_preferred_listings,
    with_leadtime_weeks,
    with_validation_status,
)
from shelfrank.plans.feeds import read_demand, read_feeds, read_listings
from shelfrank.schemas import LISTINGS, SCORER_INPUT
from shelfrank.sources.inputs import Sources, resolve_output_table

_DEMAND_FIGURES = (
    "demand_id",
    "pn",
    "demand_all_time",
    "demand_index",
    "demand_periods",
)


def clean_listings(
    spark: SparkSession, sources: Sources, *, rejects: str | None = None
) -> DataFrame:
    """Return listings that have a key and valid inventory, with lead time parsed into weeks.

    Rejected rows overwrite the ``rejects`` table, with the rejection reason in ``verdict``.
    """
    listings = read_listings(spark, sources, LISTINGS)
    rejected_df = with_validation_status(listings).filter(f"verdict != '{ACCEPTED}'")
    resolve_output_table(spark, rejects, sources, ["listings"]).replace(rejected_df)
    valid_df = with_leadtime_weeks(listings.filter(LISTING_VALID))
    return select_columns(
        valid_df,
        "listing_id",
        "pn",
        "ts",
        "inventory",
        "moq",
        "leadtime",
        "leadtime_weeks",
    )


def demand_from_json(spark: SparkSession, sources: Sources) -> DataFrame:
    """Parse the current demand index and period count from each demand row's JSON string."""
    return select_columns(
        with_demand_index(read_demand(spark, sources)), *_DEMAND_FIGURES
    )


def demand_from_array(spark: SparkSession, sources: Sources) -> DataFrame:
    """Extract the current demand index and period count from each row of the array-typed demand feed."""
    return select_columns(
        with_demand_index(read_demand(spark, sources, "demand_native")),
        *_DEMAND_FIGURES,
    )


def join_demand(spark: SparkSession, sources: Sources) -> DataFrame:
    """Left join valid listings to demand to build scorer input, with one row per match or unmatched listing."""
    return select_columns(
        listing_rows(*read_feeds(spark, sources)),
        "listing_id",
        "demand_id",
        *SCORER_INPUT,
    )


def latest_listing(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return the latest listing for each component, regardless of inventory."""
    return newest_listing(read_listings(spark, sources).filter(KEY_NOT_NULL))


def best_listing(spark: SparkSession, sources: Sources) -> DataFrame:
    """Deduplicate valid listings by cleaned key, preferring in-stock, then authorized, then most recent."""
    return select_preferred_listings(
        read_listings(spark, sources).filter(LISTING_VALID)
    )


def changed_parts(
    spark: SparkSession,
    sources: Sources,
    *,
    today: date | None = None,
    days: int = CHANGE_LOOKBACK.days,
) -> DataFrame:
    """Return components with a listing or demand row in the last ``days`` days, flagging which feed changed."""
    today = today or clock.today()
    start_date = today - timedelta(days=days)
    events = build_change_events(*read_feeds(spark, sources, start_date))
    return aggregate_changes(
        events.filter(on_or_after_day("changed_at", start_date)), ["pn"]
    )


def first_prices(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return each component's current unit price from its latest listing with parseable price tiers."""
    return get_latest_prices(
        read_listings(spark, sources, ["pn", "listing_id", "ts", "pricing"])
    )


def part_families(spark: SparkSession, sources: Sources) -> DataFrame:
    """Group part numbers into families that are transitively linked by shared cleaned keys."""
    return families(read_listings(spark, sources, ["pn", "pn_clean"]))
