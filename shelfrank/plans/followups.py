"""Jobs that derive enrichment tasks and score explanations from the scored catalog for the catalog team."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfrank import clock
from shelfrank.functions.sql import literal
from shelfrank.functions.times import start_of_day
from shelfrank.operators.catalog import build_catalog
from shelfrank.operators.columns import aggregate, select_columns, unpivot
from shelfrank.operators.joins import join_lookup
from shelfrank.operators.scoring import select_scoring_columns, score
from shelfrank.operators.scoring_model import ScoringModel
from shelfrank.plans.catalog import stage_catalog
from shelfrank.plans.feeds import read_demand, read_listings
from shelfrank.schemas import OFFER_COLUMNS
from shelfrank.session import run_concurrently
from shelfrank.settings import DEFAULT_SCORING, ScoringSettings
from shelfrank.sources.inputs import Sources
from shelfrank.storage.scratch import stage

ENRICHED_FIELDS = ("descr", "category", "manuf", "datasheet")


def enrichment_gaps(
    spark: SparkSession,
    sources: Sources,
    *,
    settings: ScoringSettings = DEFAULT_SCORING,
) -> DataFrame:
    """Return each missing description, category, manufacturer or datasheet with its priority and a proposed value.

    The proposed value is the most frequent one across the component's listings; ties go to the smallest. Only
    values for missing fields are shuffled, and they are aggregated in stages to avoid skew on hot keys.
    """
    field_exprs = {name: name for name in ENRICHED_FIELDS}
    gap_keys = ["pn", "field_name"]
    scored_df = score(stage_catalog(spark, sources), settings, percentile=False)
    catalog_values = unpivot(
        scored_df, ["pn", "priority_score"], field_exprs, "field_name", "value"
    )
    gaps = stage(catalog_values.filter("nvl(value, '') = ''").drop("value"))

    listings = read_listings(spark, sources, ["pn", "listing_id", *field_exprs])
    listing_values = unpivot(
        listings, ["pn", "listing_id"], field_exprs, "field_name", "value"
    ).filter("value != ''")
    candidates = join_lookup(
        listing_values, select_columns(gaps, *gap_keys), gap_keys, "left_semi"
    )
    value_counts = aggregate(
        candidates, [*gap_keys, "value"], {"listings": "count(DISTINCT listing_id)"}
    )
    proposal_aggs = {
        "best": "min(struct(-listings, value)).value",
        "listings": "max(listings)",
        "values": "count(*)",
    }
    return select_columns(
        gaps.join(aggregate(value_counts, gap_keys, proposal_aggs), gap_keys, "left"),
        *gap_keys,
        "priority_score",
        proposed_value="best",
        supporting_listings="nvl(listings, 0L)",
        candidate_values="nvl(`values`, 0L)",
    )


def score_change_causes(
    spark: SparkSession,
    sources: Sources,
    *,
    cutoff: datetime | None = None,
    settings: ScoringSettings = DEFAULT_SCORING,
) -> DataFrame:
    """Attribute each score change since ``cutoff`` to the component's own data and to the rest of the catalog.

    The cutoff defaults to the start of today. ``carried_score`` is the component's previous data rescored with
    the current model. ``catalog_effect`` is ``carried_score - previous_score``, and ``own_effect`` is
    ``current_score - carried_score``.
    """
    cutoff = literal(cutoff or start_of_day(clock.today()))
    listings = read_listings(spark, sources, [*OFFER_COLUMNS, "loaded_at"])
    demand = read_demand(spark, sources)
    previous_feeds = listings.filter(f"loaded_at < {cutoff}"), demand.filter(
        f"created_at IS NULL OR created_at < {cutoff}"
    )

    def stage_and_fit(
        feeds: tuple[DataFrame, DataFrame],
    ) -> tuple[DataFrame, ScoringModel]:
        catalog_df = stage(
            select_scoring_columns(build_catalog(*feeds), settings, "pn")
        )
        return catalog_df, ScoringModel.fit(catalog_df, settings)

    def with_score(df: DataFrame, model: ScoringModel, output_col: str) -> DataFrame:
        return select_columns(
            model.score(df), *df.columns, **{output_col: "priority_score"}
        )

    (previous_df, previous_model), (current_df, current_model) = run_concurrently(
        spark, stage_and_fit, [previous_feeds, (listings, demand)]
    )
    previous_scores = with_score(
        with_score(previous_df, previous_model, "previous_score"),
        current_model,
        "carried_score",
    )
    current_scores = select_columns(
        with_score(current_df, current_model, "current_score"), "pn", "current_score"
    )
    return select_columns(
        current_scores.join(previous_scores, "pn", "left"),
        "pn",
        "previous_score",
        "carried_score",
        "current_score",
        catalog_effect="round(carried_score - previous_score, 2)",
        own_effect="round(current_score - carried_score, 2)",
    )
