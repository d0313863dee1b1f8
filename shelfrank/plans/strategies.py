"""Jobs that compare weighting strategies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.columns import select_columns
from shelfrank.operators.ranking import sort_by_score_desc
from shelfrank.operators.strategies import (
    Strategies,
    compute_strategy_agreement,
    add_consensus_score,
    read_strategies,
    score_column,
    add_strategy_scores,
    summarize_strategies,
    sweep_weights,
)
from shelfrank.plans.feeds import read_components
from shelfrank.settings import STRATEGIES
from shelfrank.sources.inputs import Sources, read_source
from shelfrank.storage.scratch import stage


def compare_strategies(
    spark: SparkSession, sources: Sources, *, strategies: Strategies = STRATEGIES
) -> DataFrame:
    """Score each row under every weighting strategy, with one score column per strategy."""
    strategy_scores = add_strategy_scores(read_components(spark, sources), strategies)
    return select_columns(
        strategy_scores, "row_id", "pn", *map(score_column, strategies)
    )


def consensus_ranking(
    spark: SparkSession, sources: Sources, *, strategies: Strategies = STRATEGIES
) -> DataFrame:
    """Sort components by their average score across strategies, in descending order."""
    return sort_by_score_desc(
        add_consensus_score(
            compare_strategies(spark, sources, strategies=strategies), strategies
        ),
        "avg_score",
    )


def strategy_summary(
    spark: SparkSession, sources: Sources, *, strategies: Strategies = STRATEGIES
) -> DataFrame:
    """Return each strategy's mean, minimum and maximum score, and the number of components scoring above 80."""
    return summarize_strategies(
        compare_strategies(spark, sources, strategies=strategies), strategies
    )


def strategy_agreement(
    spark: SparkSession,
    sources: Sources,
    *,
    strategies: Strategies = STRATEGIES,
    top: int = 1000,
) -> DataFrame:
    """Compare each pair of strategies by rank correlation, score difference and overlap of their ``top`` components."""
    strategy_scores = stage(
        compare_strategies(spark, sources, strategies=strategies).drop("pn")
    )
    return compute_strategy_agreement(strategy_scores, "row_id", top, strategies)


def weight_sweep(spark: SparkSession, sources: Sources) -> DataFrame:
    """Score each row under every candidate strategy in the ``weight_sets`` table."""
    strategies = read_strategies(read_source(spark, sources, "weight_sets"))
    # row_id is not a feature, so rename it to a reserved name that weights cannot reference.
    components = read_components(spark, sources).withColumnRenamed("row_id", "_row")
    return sweep_weights(components, strategies).selectExpr(
        "strategy", "_row AS row_id", "base_score", "priority_score"
    )
