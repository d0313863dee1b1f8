"""DuckDB reference queries for the feature jobs."""

from shelfrank.plans import common_sql as sql

_FEATURES = f"({sql.with_features('FROM components')})"
_FLAGS = "is_authorized, has_datasheet, in_stock, immediate_availability"


def _scaled_columns(*names: str) -> str:
    return ", ".join(f"{sql.robust_scale(name)} AS {name}" for name in names)


ROW_FEATURES = f"""
    SELECT row_id, log_inventory, log_moq, inv_leadtime_weeks, inv_moq, {_FLAGS},
        availability_score, demand_score
    FROM {_FEATURES}"""

ENGINEER_FEATURES = f"""
    SELECT row_id, {_scaled_columns("log_inventory", "log_moq", "inv_leadtime_weeks", "inv_moq")}, {_FLAGS},
        {_scaled_columns("availability_score", "demand_score", "demand_all_time", "demand_index")}
    FROM {_FEATURES}"""

CUSTOM_FEATURES = f"""
    SELECT *, first_price / nullif(demand_all_time + 1, 0) AS price_demand_ratio
    FROM (
        SELECT row_id, {sql.nan_to_null("first_price")} AS first_price, {_scaled_columns("demand_all_time")}
        FROM components)"""

BATCH_FEATURES = f"SELECT listing_id, pn, {sql.EXTRACT_FEATURES} FROM {sql.LISTINGS}"
