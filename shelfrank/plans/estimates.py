"""Approximate jobs that trade a small, bounded error for lower cost. All use Spark's mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfrank import clock
from shelfrank.functions.conditions import KEY_NOT_NULL
from shelfrank.functions.sql import literal, quoted
from shelfrank.functions.times import on_or_before_day, utc_day
from shelfrank.operators.catalog import (
    BATCH_LOOKBACK,
    CHANGE_LOOKBACK,
    LISTING_LOOKBACK,
    MARKET_LOOKBACK,
)
from shelfrank.operators.columns import aggregate, select_columns, unpivot, with_columns
from shelfrank.operators.features import add_row_features
from shelfrank.operators.ranking import with_estimated_percentile
from shelfrank.operators.scaling import divisor, approx_quartiles, scalable_columns
from shelfrank.operators.scoring import select_scoring_columns, score
from shelfrank.operators.validation import distinct_sketch, approx_profile_fields
from shelfrank.plans.cleaning import join_demand
from shelfrank.plans.feeds import read_components, read_listings
from shelfrank.schemas import OFFER_COLUMNS, SCORE_DRIVING_COLUMNS
from shelfrank.settings import DEFAULT_SCORING, ScoringSettings
from shelfrank.sources.inputs import Sources
from shelfrank.storage.scratch import stage

QUARTILE_ERROR = 0.0002
LOOKBACKS = tuple(
    lookback.days
    for lookback in (CHANGE_LOOKBACK, BATCH_LOOKBACK, LISTING_LOOKBACK, MARKET_LOOKBACK)
)


def approx_scaler_statistics(
    spark: SparkSession, sources: Sources, *, error: float = QUARTILE_ERROR
) -> DataFrame:
    """Compute approximate quartiles and the scaling divisor for every continuous feature in a single scan."""
    features_df = add_row_features(read_components(spark, sources))
    feature_cols = scalable_columns(features_df)
    quartile_aggs = {name: approx_quartiles(name, error) for name in feature_cols}
    quartiles_df = aggregate(
        features_df, [], {"row_count": "count(*)", **quartile_aggs}
    ).filter("row_count > 0")
    unpivoted_df = unpivot(
        quartiles_df,
        ["row_count"],
        {name: quoted(name) for name in feature_cols},
        "feature",
        "q",
    )
    return select_columns(
        unpivoted_df,
        "feature",
        "row_count",
        q1="q[0]",
        q2="q[1]",
        q3="q[2]",
        divisor=divisor("q[0]", "q[2]"),
    )


def approx_priority_scores(
    spark: SparkSession,
    sources: Sources,
    *,
    error: float = QUARTILE_ERROR,
    settings: ScoringSettings = DEFAULT_SCORING,
) -> DataFrame:
    """Score every valid listing using approximate quartiles; all steps after scaling are exact."""
    id_cols = ("listing_id", "demand_id", "pn")
    feature_cols = (
        "demand_score",
        "availability_score",
        "inv_leadtime_weeks",
        "inv_moq",
    )
    input_df = stage(
        select_scoring_columns(
            join_demand(spark, sources), settings, *id_cols, *SCORE_DRIVING_COLUMNS
        )
    )
    scored_df = score(
        input_df,
        replace(settings, quartile_error=error),
        keep_features=feature_cols,
        percentile=False,
    )
    return select_columns(
        scored_df,
        *id_cols,
        *feature_cols,
        "base_score",
        "boosted_score",
        "priority_score",
    )


def approx_score_percentile(
    spark: SparkSession,
    sources: Sources,
    *,
    settings: ScoringSettings = DEFAULT_SCORING,
) -> DataFrame:
    """Return each row's unrounded score and its percentile, accurate to 0.25 points, without a shuffle."""
    scored_df = score(
        read_components(spark, sources),
        replace(settings, normalize=False),
        percentile=False,
    )
    return with_estimated_percentile(
        select_columns(scored_df, "row_id", "boosted_score"),
        "boosted_score",
        "score_percentile",
    )


def approx_field_coverage(spark: SparkSession, sources: Sources) -> DataFrame:
    """Profile each listing field per load date, with exact row and null counts and an approximate distinct count."""
    fields = [name for name in OFFER_COLUMNS if name not in ("listing_id", "ts")]
    listings = read_listings(spark, sources, [*fields, "loaded_at"])
    return approx_profile_fields(
        with_columns(listings, {"load_date": utc_day("loaded_at")}),
        fields,
        ["load_date"],
    )


def approx_active_parts(
    spark: SparkSession,
    sources: Sources,
    *,
    first: date | None = None,
    last: date | None = None,
    lookbacks: Sequence[int] = LOOKBACKS,
) -> DataFrame:
    """Return the listing count and approximate distinct component count per day and lookback window.

    Listings are pre-aggregated into one HLL sketch per day, and the daily sketches are merged for each window.
    The date range defaults to the 40 days ending today.
    """
    last = last or clock.today()
    first = first or last - timedelta(days=39)
    recent_listings = read_listings(
        spark, sources, ["pn", "ts"], since=first - timedelta(days=max(lookbacks))
    )
    listings = recent_listings.filter(
        f"{KEY_NOT_NULL} AND {on_or_before_day('ts', last)}"
    )
    daily_aggs = {"listed": "count(*)", "keys": distinct_sketch("pn")}
    daily_df = aggregate(
        select_columns(listings, "pn", day=utc_day("ts")), ["day"], daily_aggs
    )

    lookback_expr = (
        f"explode(array({', '.join(map(literal, lookbacks))})) AS lookback_days"
    )
    window_keys = ["as_of_date", "lookback_days"]
    exploded_df = daily_df.selectExpr("*", lookback_expr).selectExpr(
        "*", "explode(sequence(day, day + int(lookback_days))) AS as_of_date"
    )
    window_aggs = {
        "listing_rows": "sum(listed)",
        "active_keys": "hll_sketch_estimate(hll_union_agg(keys))",
    }
    date_spine = spark.sql(
        f"SELECT explode(sequence({literal(first)}, {literal(last)})) AS as_of_date"
    )
    return (
        date_spine.selectExpr("*", lookback_expr)
        .join(aggregate(exploded_df, window_keys, window_aggs), window_keys, "left")
        .fillna(0)
    )
