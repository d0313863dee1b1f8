"""Business rule predicates for listing, demand and scorer rows. Comparisons with missing values are never true."""

from shelfrank.functions.sql import nan_to_null

MAX_LEADTIME_WEEKS = 12
MAX_PRACTICAL_MOQ = 10_000

KEY_NOT_NULL = "pn IS NOT NULL"
KEY_NOT_EMPTY = "pn != ''"
STOCK_VALID = "inventory >= 0"
DEMAND_VALID = "demand_all_time >= 0"
HAS_DEMAND = "demand_all_time > 0"
LISTING_VALID = f"({KEY_NOT_EMPTY} AND {STOCK_VALID})"

AUTHORIZED = "source_type = 'Authorized'"
IN_STOCK = f"(inventory > 0 AND {nan_to_null('inventory')} IS NOT NULL)"
ZERO_LEADTIME = "leadtime_weeks = 0"
ORDERABLE = f"({IN_STOCK} OR moq < {MAX_PRACTICAL_MOQ})"
UNAVAILABLE = (
    f"(inventory = 0 AND {nan_to_null('leadtime_weeks')} > {MAX_LEADTIME_WEEKS})"
)

ACCEPTED = "accepted"
LISTING_VALIDATION_STATUS = f"""CASE
    WHEN {LISTING_VALID} THEN '{ACCEPTED}'
    WHEN {KEY_NOT_EMPTY} THEN 'bad_inventory'
    ELSE 'no_key'
END"""
