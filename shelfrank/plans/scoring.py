"""Jobs that score a user-supplied components table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.scores import boosted, standard_boosts
from shelfrank.functions.sql import flag, fold_left, literal
from shelfrank.operators.columns import (
    aggregate,
    union_by_name,
    select_columns,
    with_columns,
)
from shelfrank.operators.explaining import count_boosts, explain_scores
from shelfrank.operators.features import IMPUTED_VALUES
from shelfrank.operators.joins import null_safe_join
from shelfrank.operators.ranking import (
    sort_by_score_desc,
    top_n_per_key,
    with_row_number,
)
from shelfrank.operators.rules import parse_boost_rules
from shelfrank.operators.scoring import (
    FeatureSet,
    normalize,
    score,
    add_score_percentile,
    add_score_rank,
)
from shelfrank.plans.feeds import read_components
from shelfrank.schemas import SCORE_COLUMNS
from shelfrank.session import run_concurrently
from shelfrank.settings import DEFAULT_SCORING, ScoringSettings
from shelfrank.sources.inputs import Sources, read_source

# Example overrides that favour demand. The price weight only takes effect if first_price is in inverse_columns.
DEMAND_LEANING = {
    "demand_score": 0.40,
    "availability_score": 0.20,
    "inv_first_price": 0.15,
}

PRICE_AWARE = ScoringSettings(
    inverse_columns=("leadtime_weeks", "first_price", "moq"),
    weights={
        "demand_score": 0.25,
        "availability_score": 0.25,
        "inv_leadtime_weeks": 0.15,
        "inv_first_price": 0.10,
        "inv_moq": 0.10,
        "is_authorized": 0.10,
        "has_datasheet": 0.05,
    },
)

COLUMN_SETS = {
    "stock_only": ("inventory",),
    "stock_demand": ("inventory", "demand_all_time"),
    "no_leadtime": ("inventory", "moq", "demand_all_time", "source_type"),
}


def priority_scores(
    spark: SparkSession,
    sources: Sources,
    *,
    settings: ScoringSettings = DEFAULT_SCORING,
) -> DataFrame:
    """Score each row from 0 to 100 on demand, inventory, lead time, MOQ and source, sorted by descending score."""
    return sort_by_score_desc(
        select_columns(
            score(read_components(spark, sources), settings),
            "row_id",
            "pn",
            *SCORE_COLUMNS,
        )
    )


def custom_weights(
    spark: SparkSession,
    sources: Sources,
    *,
    overrides: Mapping[str, float] = DEMAND_LEANING,
) -> DataFrame:
    """Score components with ``overrides`` applied on top of the default weights."""
    scored = score(
        read_components(spark, sources), DEFAULT_SCORING.overriding(overrides)
    )
    return select_columns(scored, "row_id", "pn", *SCORE_COLUMNS)


def price_aware_scores(
    spark: SparkSession, sources: Sources, *, settings: ScoringSettings = PRICE_AWARE
) -> DataFrame:
    """Score components with added weights for low price and a datasheet. A missing price is treated as the lowest."""
    price_features = (
        ["inv_first_price"] if "first_price" in settings.inverse_columns else []
    )
    scored = score(
        read_components(spark, sources), settings, keep_features=price_features
    )
    return select_columns(scored, "row_id", "pn", *price_features, *SCORE_COLUMNS)


def unnormalized_scores(
    spark: SparkSession,
    sources: Sources,
    *,
    settings: ScoringSettings = DEFAULT_SCORING,
) -> DataFrame:
    """Return raw boosted scores and their exact percentiles, without normalizing to 0..100."""
    scored = score(read_components(spark, sources), replace(settings, normalize=False))
    return select_columns(scored, "row_id", "pn", *SCORE_COLUMNS)


def imputed_scores(
    spark: SparkSession,
    sources: Sources,
    *,
    settings: ScoringSettings = DEFAULT_SCORING,
) -> DataFrame:
    """Score components after imputing defaults for missing inventory, lead time, MOQ and demand."""
    scored = score(read_components(spark, sources), replace(settings, impute=True))
    return select_columns(scored, "row_id", "pn", *IMPUTED_VALUES, *SCORE_COLUMNS)


def raw_demand_scores(spark: SparkSession, sources: Sources) -> DataFrame:
    """Score components with the high-demand boost based on raw demand, including ``default_score`` for comparison."""
    components = read_components(spark, sources)
    default_scored = FeatureSet.build(components, DEFAULT_SCORING).scaled().boosted()
    raw_demand_expr = boosted(
        "base_score", standard_boosts(components.columns, raw_demand=True)
    )
    combined = with_columns(
        default_scored,
        {"default_score": "boosted_score", "boosted_score": raw_demand_expr},
    )
    scored = add_score_percentile(
        normalize(
            combined,
            {"priority_score": "boosted_score", "default_score": "default_score"},
        )
    )
    return select_columns(
        scored, "row_id", "pn", "demand_all_time", *SCORE_COLUMNS, "default_score"
    )


def partial_schema_scores(
    spark: SparkSession,
    sources: Sources,
    *,
    column_sets: Mapping[str, Sequence[str]] = COLUMN_SETS,
) -> DataFrame:
    """Score each row once per column set, using only that subset of the optional input columns."""
    components = read_components(spark, sources)

    def score_column_set(name: str) -> DataFrame:
        return score(
            select_columns(
                components, "row_id", *column_sets[name], column_set=literal(name)
            ),
            percentile=False,
        )

    scored = union_by_name(run_concurrently(spark, score_column_set, column_sets))
    return select_columns(
        add_score_percentile(scored, ["column_set"]),
        "column_set",
        "row_id",
        *SCORE_COLUMNS,
    )


def rule_boosts(
    spark: SparkSession,
    sources: Sources,
    *,
    settings: ScoringSettings = DEFAULT_SCORING,
) -> DataFrame:
    """Score components using the user-defined ``boost_rules`` table instead of the built-in boosts."""
    components = read_components(spark, sources)
    boosts = parse_boost_rules(
        read_source(spark, sources, "boost_rules"), components.schema
    )
    match_count_expr = fold_left("0L", "+", (flag(boost.condition) for boost in boosts))
    return score(
        components, replace(settings, boosts=boosts), percentile=False
    ).selectExpr(
        "row_id",
        "base_score",
        f"{match_count_expr} AS rules_matched",
        "boosted_score",
        "priority_score",
    )


def score_explanations(
    spark: SparkSession,
    sources: Sources,
    *,
    settings: ScoringSettings = DEFAULT_SCORING,
) -> DataFrame:
    """Return each score's feature contributions, whether the score was zeroed, and which boosts applied."""
    components = read_components(spark, sources)
    explained = explain_scores(components, settings)
    term_columns = [
        name
        for name in explained.columns
        if name.endswith("_term") and name not in components.columns
    ]
    return select_columns(
        explained,
        "row_id",
        *term_columns,
        "zeroed",
        "boosts",
        "boost_factor",
        "boosted_score",
    )


def boost_counts(
    spark: SparkSession,
    sources: Sources,
    *,
    settings: ScoringSettings = DEFAULT_SCORING,
) -> DataFrame:
    """Count the rows each boost applies to."""
    return count_boosts(read_components(spark, sources), settings)


def enrichment_queue(
    spark: SparkSession,
    sources: Sources,
    *,
    threshold: float = 80.0,
    settings: ScoringSettings = DEFAULT_SCORING,
) -> DataFrame:
    """Return components scoring at least ``threshold`` for the enrichment team, sorted by descending score."""
    high_priority = score(read_components(spark, sources), settings).filter(
        f"priority_score >= {literal(threshold)}"
    )
    return sort_by_score_desc(
        select_columns(
            high_priority,
            "row_id",
            "pn",
            "descr",
            "category",
            "priority_score",
            "score_percentile",
        )
    )


def rank_order(
    spark: SparkSession,
    sources: Sources,
    *,
    settings: ScoringSettings = DEFAULT_SCORING,
) -> DataFrame:
    """Rank all rows globally by score, adding a unique ``work_position`` and a ``score_rank`` shared by ties."""
    scored = score(read_components(spark, sources), settings, percentile=False)
    order_by = [F.desc("priority_score"), F.asc_nulls_last("pn"), "row_id"]
    numbered = with_row_number(
        select_columns(scored, "row_id", "pn", "priority_score"),
        order_by,
        "work_position",
    )
    return add_score_rank(numbered, normalized=settings.normalize)


def category_leaders(
    spark: SparkSession,
    sources: Sources,
    *,
    count: int = 10,
    settings: ScoringSettings = DEFAULT_SCORING,
) -> DataFrame:
    """Return the top ``count`` components per category, scoring each category independently."""
    components = read_components(spark, sources)
    group_keys = ["category"]
    scored = score(components, settings, by=group_keys, percentile=False)
    top_components = top_n_per_key(
        scored, group_keys, [F.desc("priority_score"), "row_id"], count, "place"
    )
    return null_safe_join(
        top_components,
        aggregate(components, group_keys, {"category_rows": "count(*)"}),
        group_keys,
    ).selectExpr(
        "row_id",
        "category",
        "bigint(place) AS category_position",
        "category_rows",
        "pn",
        "priority_score",
    )
