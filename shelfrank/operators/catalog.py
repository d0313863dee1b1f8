"""Build scorer input from the raw listing and demand feeds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.conditions import (
    DEMAND_VALID,
    KEY_NOT_NULL,
    LISTING_VALID,
    STOCK_VALID,
)
from shelfrank.functions.sql import literal
from shelfrank.functions.times import (
    on_or_after_day,
    between_days,
    on_or_before_day,
    utc_day,
)
from shelfrank.operators.columns import (
    aggregate,
    union_by_name,
    select_columns,
    with_columns,
)
from shelfrank.operators.demand import (
    DEMAND_COLUMNS,
    join_all_demand,
    join_latest_demand,
    select_demand_metrics,
    fill_missing_demand,
    newest_demand,
)
from shelfrank.operators.joins import fits_broadcast, join_lookup
from shelfrank.operators.listings import newest_listing, with_leadtime_weeks
from shelfrank.storage.scratch import stage

# Lookback windows, relative to today, for changes, batch listings, current listings and market data.
CHANGE_LOOKBACK = timedelta(days=1)
BATCH_LOOKBACK = timedelta(days=3)
LISTING_LOOKBACK = timedelta(days=7)
MARKET_LOOKBACK = timedelta(days=30)


def filter_usable_listings(listings: DataFrame) -> DataFrame:
    """Keep listings with a non-null key (empty strings are allowed) and a valid stock value."""
    return listings.filter(f"{KEY_NOT_NULL} AND {STOCK_VALID}")


def listing_rows(listings: DataFrame, demand: DataFrame) -> DataFrame:
    """Build scorer input without deduplication, joining each usable listing to all valid demand rows for its key."""
    return join_all_demand(
        with_leadtime_weeks(filter_usable_listings(listings)),
        demand.filter(DEMAND_VALID),
    )


def build_catalog(listings: DataFrame, demand: DataFrame) -> DataFrame:
    """Build scorer input with one row per component, from its latest valid listing and latest valid demand."""
    latest_listings = with_leadtime_weeks(
        newest_listing(listings.filter(LISTING_VALID))
    )
    return join_latest_demand(latest_listings, demand.filter(DEMAND_VALID))


def build_incremental_catalog(
    listings: DataFrame, demand: DataFrame, since: date
) -> DataFrame:
    """Build scorer input for listed components with a listing or demand row dated on or after ``since``.

    Changed keys come from two column-pruned scans of that date range. Both feeds are semi-joined to those keys
    before any parsing or sorting, so the expensive work scales with the size of the change. Unless the feeds are
    small enough to broadcast all their keys, the changed keys are staged first so that their size is known.
    """
    changed_keys = select_columns(
        build_change_events(listings, demand).filter(
            on_or_after_day("changed_at", since)
        ),
        "pn",
    ).distinct()
    if not fits_broadcast(changed_keys):
        changed_keys = stage(changed_keys)
    listings, demand = (
        join_lookup(feed, changed_keys, ["pn"], "left_semi")
        for feed in (listings, demand)
    )
    return join_latest_demand(with_leadtime_weeks(newest_listing(listings)), demand)


def build_change_events(listings: DataFrame, demand: DataFrame) -> DataFrame:
    """Union both feeds into a change log recording the component, timestamp and source feed."""
    events = union_by_name(
        [
            select_columns(
                listings,
                "pn",
                changed_at="ts",
                listing_changed="true",
                demand_changed="false",
            ),
            select_columns(
                demand,
                "pn",
                changed_at="created_at",
                listing_changed="false",
                demand_changed="true",
            ),
        ]
    )
    return events.filter(f"{KEY_NOT_NULL} AND changed_at IS NOT NULL")


def aggregate_changes(events: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return one row per group, with flags indicating which feeds changed."""
    return aggregate(
        events,
        group_by,
        {flag: f"bool_or({flag})" for flag in ("listing_changed", "demand_changed")},
    )


def build_daily_catalog(
    listings: DataFrame, demand: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Build a point-in-time catalog for each ``score_date`` in an inclusive date range.

    A row is effective from its own date until a newer row supersedes it; listings expire after at most three
    more days. Each feed is scanned once for the whole range and deduplicated to one row per component and day,
    so the number of days bounds the rows per key in the subsequent windows and join.
    """
    start = literal(start_date)
    end = literal(end_date)
    valid_to_expr = (
        f"coalesce(lead(_day) OVER (PARTITION BY pn ORDER BY _day) - 1, {end})"
    )

    valid_listings = listings.filter(
        f"{LISTING_VALID} AND {between_days('ts', start_date - BATCH_LOOKBACK, end_date)}"
    )
    daily_listings = with_leadtime_weeks(
        newest_listing(
            with_columns(valid_listings, {"_day": utc_day("ts")}), ["pn", "_day"]
        )
    )
    listing_snapshots = (
        daily_listings.selectExpr(
            "*", f"least(_day + {BATCH_LOOKBACK.days}, {valid_to_expr}) AS _last"
        )
        .filter(f"_last >= {start}")
        .selectExpr(
            "* EXCEPT (_day, _last)",
            f"explode(sequence(greatest(_day, {start}), _last)) AS score_date",
        )
    )

    valid_demand = demand.filter(
        f"{KEY_NOT_NULL} AND {DEMAND_VALID} AND {on_or_before_day('created_at', end_date)}"
    )
    clamped_demand = with_columns(
        select_demand_metrics(valid_demand),
        {"_day": f"greatest({utc_day('created_at')}, {start})"},
    )
    demand_intervals = select_columns(
        newest_demand(clamped_demand, ["pn", "_day"]),
        *DEMAND_COLUMNS,
        "_day",
        _last=valid_to_expr,
        _pn="pn",
    )

    joined_df = listing_snapshots.join(
        demand_intervals,
        F.expr("pn = _pn AND score_date BETWEEN _day AND _last"),
        "left",
    )
    return fill_missing_demand(joined_df).drop("_pn", "_day", "_last")
