"""Parse the demand feed, in either its JSON or array-of-structs form, and join it to listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfrank.functions import parsing
from shelfrank.functions.conditions import KEY_NOT_NULL
from shelfrank.functions.sql import nan_to_null
from shelfrank.operators.columns import is_derived, with_columns
from shelfrank.operators.joins import skew_left_join
from shelfrank.operators.ranking import first_per_key

DEMAND_COLUMNS = ("demand_all_time", "demand_index")


def with_demand_index(demand: DataFrame) -> DataFrame:
    """Add the latest period's ``demand_index`` and the number of ``demand_periods``.

    ``demand_totals`` may be a JSON string or an array of structs. A missing index never falls back to an
    older period.
    """
    if isinstance(demand.schema["demand_totals"].dataType, ArrayType):
        history_expr = "demand_totals"
        index_expr = nan_to_null("get(_history, 0).demand_index")
        periods_expr = "bigint(array_size(_history))"
    else:
        history_expr = parsing.parse_json_document("demand_totals")
        index_expr, periods_expr = (
            extract("demand_totals", "_history")
            for extract in (parsing.demand_index, parsing.demand_periods)
        )
    parsed_df = demand.selectExpr("*", f"{history_expr} AS _history")
    return with_columns(
        parsed_df, {"demand_index": index_expr, "demand_periods": periods_expr}
    ).drop("_history")


def select_demand_metrics(demand: DataFrame) -> DataFrame:
    """Drop null keys and replace the demand history with the current index to reduce shuffle size."""
    return with_demand_index(demand.filter(KEY_NOT_NULL)).drop(
        "demand_totals", "demand_periods"
    )


def newest_demand(demand: DataFrame, keys: Sequence[str] = ("pn",)) -> DataFrame:
    """Return the latest demand row per key, by ``created_at`` and then highest ``demand_id``.

    If the source feed had no ids, timestamp ties are broken by the highest ``demand_all_time``.
    """
    tiebreakers = ["demand_all_time"] if is_derived(demand, "demand_id") else []
    return first_per_key(
        demand,
        keys,
        [F.desc(name) for name in ("created_at", *tiebreakers, "demand_id")],
    )


def fill_missing_demand(
    df: DataFrame, columns: Sequence[str] = DEMAND_COLUMNS
) -> DataFrame:
    """Replace nulls with 0 in the given demand columns, skipping any that are absent."""
    return with_columns(
        df, {name: f"coalesce({name}, 0)" for name in columns if name in df.columns}
    )


def join_all_demand(
    listings: DataFrame, demand: DataFrame, one_per_key: bool = False
) -> DataFrame:
    """Left join each listing to all demand rows for its ``pn``, defaulting to zero demand when unmatched.

    Set ``one_per_key`` if the listings are already unique by ``pn`` to skip hot key detection.
    """
    return fill_missing_demand(
        skew_left_join(
            listings, select_demand_metrics(demand), "pn", left_is_unique=one_per_key
        )
    )


def join_latest_demand(
    components: DataFrame,
    demand: DataFrame,
    fill_columns: Sequence[str] = DEMAND_COLUMNS,
) -> DataFrame:
    """Left join rows that are unique by ``pn`` to their latest demand, replacing nulls in ``fill_columns`` with 0."""
    return fill_missing_demand(
        components.join(newest_demand(select_demand_metrics(demand)), "pn", "left"),
        fill_columns,
    )
