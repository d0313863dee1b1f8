"""Jobs that find supply and demand gaps not captured by per-part scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.conditions import (
    DEMAND_VALID,
    HAS_DEMAND,
    IN_STOCK,
    KEY_NOT_EMPTY,
    LISTING_VALID,
)
from shelfrank.functions.parsing import normalize_part_number
from shelfrank.functions.sql import over
from shelfrank.functions.times import utc_day
from shelfrank.operators.catalog import MARKET_LOOKBACK, build_catalog
from shelfrank.operators.columns import aggregate, select_columns
from shelfrank.operators.demand import newest_demand
from shelfrank.operators.families import families
from shelfrank.operators.joins import join_lookup
from shelfrank.operators.listings import select_preferred_listings
from shelfrank.operators.ranking import first_per_key
from shelfrank.operators.scoring import select_scoring_columns, score
from shelfrank.plans.feeds import read_feeds, read_listings
from shelfrank.schemas import SCORE_COLUMNS, SCORE_DRIVING_COLUMNS
from shelfrank.settings import DEFAULT_SCORING, ScoringSettings
from shelfrank.sources.inputs import Sources
from shelfrank.storage.scratch import stage


def near_miss_demand(spark: SparkSession, sources: Sources) -> DataFrame:
    """Find demand that scoring misses because its join key matches a listing only after normalization.

    For each such key, return the lexicographically smallest matching listed part number and the number
    of listed variants.
    """
    listings, demand = read_feeds(spark, sources)
    listed_keys = stage(select_columns(listings.filter(KEY_NOT_EMPTY), "pn").distinct())
    unmatched = (
        newest_demand(demand.filter(KEY_NOT_EMPTY))
        .filter(HAS_DEMAND)
        .join(listed_keys, "pn", "left_anti")
    )
    key_variants = aggregate(
        select_columns(listed_keys, "pn", loose_pn=normalize_part_number()).filter(
            "loose_pn != ''"
        ),
        ["loose_pn"],
        {"listed_pn": "min(pn)", "listed_spellings": "count(*)"},
    )
    normalized_demand = stage(
        select_columns(
            unmatched, "pn", "demand_all_time", loose_pn=normalize_part_number()
        )
    )
    return join_lookup(normalized_demand, key_variants, ["loose_pn"], "inner").drop(
        "loose_pn"
    )


def stockout_spells(
    spark: SparkSession,
    sources: Sources,
    *,
    longest_gap_days: int = MARKET_LOOKBACK.days,
) -> DataFrame:
    """Return each period in which a component was listed but out of stock everywhere, with its restock date.

    Days without a valid listing neither start nor end a period. However, stock status is unknown across a
    gap of more than ``longest_gap_days``, so the period ends there with a null ``restocked_date``.
    """
    valid_listings = read_listings(spark, sources).filter(
        f"{LISTING_VALID} AND ts IS NOT NULL"
    )
    daily_stock = aggregate(
        select_columns(valid_listings, "pn", "inventory", day=utc_day("ts")),
        ["pn", "day"],
        {"stocked": f"any({IN_STOCK})"},
    )
    # Gaps and islands: group out-of-stock days with the restock day. A new period starts after a restock or a long gap.
    window = "OVER (PARTITION BY pn ORDER BY day)"
    period_start_expr = f"lag(stocked) {window} OR datediff(day, lag(day) {window}) > {int(longest_gap_days)} AS begins"
    with_period_id = daily_stock.selectExpr("*", period_start_expr).selectExpr(
        "*", f"count_if(begins) {over(['pn'], 'day')} AS spell"
    )
    agg_exprs = {
        "first_date": "min(day)",
        "last_date": "max(day) FILTER (WHERE NOT stocked)",
        "days_seen": "count_if(NOT stocked)",
        "restocked_date": "max(day) FILTER (WHERE stocked)",
    }
    return (
        aggregate(with_period_id, ["pn", "spell"], agg_exprs)
        .filter("days_seen > 0")
        .drop("spell")
    )


def family_scores(
    spark: SparkSession,
    sources: Sources,
    *,
    settings: ScoringSettings = DEFAULT_SCORING,
) -> DataFrame:
    """Score each part family using its total demand and its best current offer.

    Demand is summed across packaging variants, including those without a valid listing, so that each
    family counts as a single product.
    """
    listings, demand = read_feeds(spark, sources)
    family_members = stage(select_columns(families(listings), "pn", "family_pn"))
    group_keys = ["family_pn"]
    member_demand = family_members.join(
        newest_demand(demand.filter(f"{KEY_NOT_EMPTY} AND {DEMAND_VALID}")),
        "pn",
        "left",
    )
    family_demand = aggregate(
        member_demand,
        group_keys,
        {"demand_all_time": "coalesce(sum(demand_all_time), 0L)"},
    )
    offers = _stage_catalog_by_family(listings, demand, family_members, settings).drop(
        "demand_all_time"
    )
    member_counts = aggregate(offers, group_keys, {"members_scored": "count(*)"})
    scoring_input = stage(
        select_preferred_listings(offers, group_keys)
        .join(member_counts, group_keys)
        .join(family_demand, group_keys)
    )
    return select_columns(
        score(scoring_input, settings),
        "family_pn",
        "members_scored",
        "pn",
        "demand_all_time",
        *SCORE_COLUMNS,
    )


def substitute_parts(
    spark: SparkSession,
    sources: Sources,
    *,
    settings: ScoringSettings = DEFAULT_SCORING,
) -> DataFrame:
    """Match each out-of-stock component that has demand to the highest-scoring in-stock member of its family."""
    listings, demand = read_feeds(spark, sources)
    scored = score(
        _stage_catalog_by_family(listings, demand, families(listings), settings),
        settings,
        percentile=False,
    )
    substitutes = first_per_key(
        scored.filter(IN_STOCK), ["family_pn"], [F.desc("priority_score"), "pn"]
    )
    aliases = {
        "substitute_pn": "pn",
        "substitute_inventory": "inventory",
        "substitute_score": "priority_score",
    }
    unmet_demand = select_columns(
        scored.filter(f"{HAS_DEMAND} AND NOT {IN_STOCK}"),
        "family_pn",
        "pn",
        "demand_all_time",
    )
    return join_lookup(
        unmet_demand,
        select_columns(substitutes, "family_pn", **aliases),
        ["family_pn"],
        "inner",
    )


def _stage_catalog_by_family(
    listings: DataFrame,
    demand: DataFrame,
    family_members: DataFrame,
    settings: ScoringSettings,
) -> DataFrame:
    catalog = select_scoring_columns(
        build_catalog(listings, demand),
        settings,
        "pn",
        "ts",
        "listing_id",
        *SCORE_DRIVING_COLUMNS,
    )
    return stage(catalog.join(select_columns(family_members, "pn", "family_pn"), "pn"))
