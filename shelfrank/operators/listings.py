"""Clean seller listings and deduplicate them to one per component."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import parsing
from shelfrank.functions.conditions import (
    AUTHORIZED,
    IN_STOCK,
    KEY_NOT_EMPTY,
    LISTING_VALIDATION_STATUS,
    UNAVAILABLE,
)
from shelfrank.functions.sql import flag, nan_to_null
from shelfrank.operators.columns import is_derived, select_columns, with_columns
from shelfrank.operators.ranking import first_per_key

# For feeds without source IDs, timestamp ties are broken by these columns in order, highest value first.
TIE_BREAKERS = ("inventory", "moq", "leadtime", "source_type", "descr")


def latest_first_order(listings: DataFrame) -> list[Column]:
    """Return the newest-first sort order: ``ts`` descending with nulls last, then ``listing_id`` descending."""
    tie_breakers = (
        [name for name in TIE_BREAKERS if name in listings.columns]
        if is_derived(listings, "listing_id")
        else []
    )
    return [F.desc(name) for name in ("ts", *tie_breakers, "listing_id")]


def normalize_types(listings: DataFrame) -> DataFrame:
    """Cast ``inventory`` to bigint and ``moq`` to double, regardless of their types in the feed.

    Fractional numeric inventory is rounded. Non-numeric strings and non-integer inventory strings become null.
    """
    dtypes, cast_exprs = dict(listings.dtypes), {}
    if dtypes.get("inventory", "bigint") != "bigint":
        rounded_inventory = f"try_cast(round({nan_to_null('inventory')}) AS BIGINT)"
        cast_exprs["inventory"] = (
            parsing.whole_number("inventory")
            if dtypes["inventory"] == "string"
            else rounded_inventory
        )
    if dtypes.get("moq", "double") != "double":
        cast_exprs["moq"] = (
            parsing.decimal_number("moq")
            if dtypes["moq"] == "string"
            else "double(moq)"
        )
    return with_columns(listings, cast_exprs)


def with_leadtime_weeks(listings: DataFrame) -> DataFrame:
    """Add ``leadtime_weeks``, parsed from the free text in ``leadtime``."""
    return with_columns(listings, {"leadtime_weeks": parsing.leadtime_weeks()})


def with_validation_status(listings: DataFrame) -> DataFrame:
    """Add ``verdict``: either 'accepted' or a rejection reason ('no_key' or 'bad_inventory')."""
    return with_columns(listings, {"verdict": LISTING_VALIDATION_STATUS})


def drop_unavailable(df: DataFrame) -> DataFrame:
    """Keep only rows known to be in stock or to ship within twelve weeks."""
    return df.filter(f"NOT {UNAVAILABLE}")


def newest_listing(listings: DataFrame, keys: Sequence[str] = ("pn",)) -> DataFrame:
    """Return the latest listing for each key."""
    return first_per_key(listings, keys, latest_first_order(listings))


def select_preferred_listings(
    listings: DataFrame, keys: Sequence[str] = ("pn_clean",)
) -> DataFrame:
    """Deduplicate to one listing per key, preferring in stock, then an authorized source, then the latest."""
    preference_order = [
        F.expr(flag(condition)).desc() for condition in (IN_STOCK, AUTHORIZED)
    ]
    return first_per_key(
        listings, keys, [*preference_order, *latest_first_order(listings)]
    )


def get_latest_prices(listings: DataFrame) -> DataFrame:
    """Return each component's unit price from its latest listing with a parseable price."""
    with_pricing = listings.filter(f"{KEY_NOT_EMPTY} AND pricing IS NOT NULL")
    parsed = with_columns(
        with_pricing, {"_ladder": parsing.parse_json_document("pricing")}
    )
    prices = select_columns(
        parsed,
        "pn",
        "listing_id",
        "ts",
        first_price=parsing.first_price("pricing", "_ladder"),
    )
    # Rank unpriced rows last and drop them afterwards; filtering here would parse the pricing JSON twice.
    latest_prices = first_per_key(
        prices, ["pn"], [F.expr("first_price IS NULL"), *latest_first_order(prices)]
    )
    return latest_prices.filter("first_price IS NOT NULL")
