"""Score one table with multiple weight sets (strategies). Features are built and scaled once and shared."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Mapping
from dataclasses import replace
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import scores
from shelfrank.functions.sql import nan_to_null, listed, literal, quoted
from shelfrank.operators.columns import aggregate, select_columns, unpivot, with_columns
from shelfrank.operators.ranking import PERCENTILE, compute_rank_metrics, top_n_rows
from shelfrank.operators.scoring import FeatureSet, normalize
from shelfrank.settings import DEFAULT_SCORING, STRATEGIES, ScoringSettings

log = logging.getLogger(__name__)

WEIGHT_SUM_TOLERANCE = 0.01
HIGH_SCORE_THRESHOLD = 80

Strategies = Mapping[str, Mapping[str, float]]


def read_strategies(weights_df: DataFrame) -> Strategies:
    """Collect weight sets from ``strategy``, ``feature`` and ``weight`` columns. Null and NaN weights become 0."""
    strategies: dict[str, dict[str, float]] = {}
    rows = select_columns(weights_df, "strategy", "feature", "weight").collect()
    for strategy, feature, weight in sorted(rows, key=lambda row: row[:2]):
        strategies.setdefault(strategy, {})[feature] = (
            0.0 if weight is None or math.isnan(weight) else weight
        )
    return strategies


def score_column(strategy: str) -> str:
    """Return the name of a strategy's score column in a side-by-side comparison."""
    return f"{strategy}_score"


def add_strategy_scores(
    df: DataFrame,
    strategies: Strategies = STRATEGIES,
    settings: ScoringSettings = DEFAULT_SCORING,
) -> DataFrame:
    """Add one ``<strategy>_score`` column per strategy, each normalized to 0..100 independently."""
    features = _build_shared_features(df, strategies, settings)
    base_df = features.evaluate(
        {score_column(name): features.base_score(w) for name, w in strategies.items()}
    )
    columns = [score_column(name) for name in strategies]
    boosted = with_columns(
        base_df,
        {name: scores.boosted(quoted(name), features.boosts) for name in columns},
    )
    return normalize(features.without_hidden(boosted), {name: name for name in columns})


def sweep_weights(
    df: DataFrame, strategies: Strategies, settings: ScoringSettings = DEFAULT_SCORING
) -> DataFrame:
    """Return one row per input row and strategy, with ``strategy`` and its base, boosted and priority scores.

    The weights are passed as an array literal that each task explodes, so the generated code does not
    grow with the number of strategies.
    """
    features = _build_shared_features(df, strategies, settings)
    aliases = {
        name: f"_weight_{i}"
        for i, name in enumerate(features.usable(features.settings.weights))
    }

    records = [
        {"strategy": strategy}
        | {
            aliases[name]: weight
            for name, weight in weights.items()
            if name in aliases and weight
        }
        for strategy, weights in strategies.items()
    ]
    fields = ", ".join(
        ["strategy: string", *(f"{alias}: double" for alias in aliases.values())]
    )
    weights_array = F.from_json(
        F.lit(json.dumps(records, default=float)), f"array<struct<{fields}>>"
    )
    exploded = features.rows.select("*", F.inline(weights_array))
    terms = [
        f"coalesce({nan_to_null(quoted(name))} * {alias}, 0D)"
        for name, alias in aliases.items()
    ]
    base_expr = scores.zero_if_unavailable(" + ".join(["0D", *terms]), df.columns)
    base_df = replace(features, rows=exploded).evaluate({"base_score": base_expr})
    boosted = with_columns(
        base_df, {"boosted_score": scores.boosted("base_score", features.boosts)}
    )
    pruned = features.without_hidden(boosted.drop(*aliases.values()))
    return normalize(pruned, {"priority_score": "boosted_score"}, ["strategy"])


def add_consensus_score(
    scored: DataFrame, strategies: Strategies = STRATEGIES
) -> DataFrame:
    """Round each strategy's score to one decimal and add their mean as ``avg_score``."""
    columns = [score_column(name) for name in strategies]
    rounded = with_columns(
        scored, {name: f"rint({quoted(name)} * 10D) / 10D" for name in columns}
    )
    mean = f"({' + '.join(map(quoted, columns))}) / {len(columns)}D"
    # Clamp the mean: floating-point rounding can put the mean of equal doubles one ULP outside their range.
    score_array = f"array({listed(columns)})"
    return with_columns(
        rounded,
        {
            "avg_score": f"least(greatest({mean}, array_min({score_array})), array_max({score_array}))"
        },
    )


def summarize_strategies(
    scored: DataFrame, strategies: Strategies = STRATEGIES
) -> DataFrame:
    """Return each strategy's row count, mean, minimum and maximum score, and number of scores above 80."""
    unpivoted = unpivot(
        scored,
        [],
        {name: quoted(score_column(name)) for name in strategies},
        "strategy",
        "score",
    )
    metrics = {
        "row_count": "count(*)",
        "avg_score": "avg(score)",
        "min_score": "min(score)",
        "max_score": "max(score)",
        f"above_{HIGH_SCORE_THRESHOLD}": f"count_if(score > {HIGH_SCORE_THRESHOLD})",
    }
    return aggregate(unpivoted, ["strategy"], metrics)


def compute_strategy_agreement(
    scored: DataFrame, key: str, top_n: int, strategies: Strategies = STRATEGIES
) -> DataFrame:
    """Compute rank correlation, mean absolute score difference and top-N overlap for each pair of strategies.

    Each strategy has at most 10,001 distinct ranks and ``top_n`` top rows, so the input is not shuffled,
    and a single aggregation covers all pairs.
    """
    names = sorted(strategies)
    joined = scored
    for i, name in enumerate(names):
        column = quoted(score_column(name))
        ranks = compute_rank_metrics(
            scored, column, {f"_rank_{i}": PERCENTILE}, rounded=True
        )
        top_keys = select_columns(
            top_n_rows(scored, [F.desc(column), key], top_n),
            key,
            **{f"_leads_{i}": "true"},
        )
        ranked = joined.join(
            F.broadcast(ranks), F.expr(f"{column} = _score"), "left"
        ).drop("_score")
        joined = ranked.join(top_keys, key, "left")

    def build_pair_metrics(a: int, b: int) -> str:
        stddev_product = f"stddev_pop(_rank_{a}) * stddev_pop(_rank_{b})"
        return f"""struct(
            {literal(names[a])} AS strategy_a,
            {literal(names[b])} AS strategy_b,
            try_divide(covar_pop(_rank_{a}, _rank_{b}), {stddev_product}) AS rank_correlation,
            avg(abs({quoted(score_column(names[a]))} - {quoted(score_column(names[b]))})) AS mean_abs_difference,
            count_if(_leads_{a} AND _leads_{b}) AS top_overlap)"""

    pairs = ", ".join(
        build_pair_metrics(a, b) for a, b in combinations(range(len(names)), 2)
    )
    totals = aggregate(joined, [], {"_rows": "count(*)", "_pairs": f"array({pairs})"})
    return totals.filter("_rows > 0").selectExpr("inline(_pairs)")


def _build_shared_features(
    df: DataFrame, strategies: Strategies, settings: ScoringSettings
) -> FeatureSet:
    for name, weights in strategies.items():
        total = math.fsum(weights.values())
        if round(abs(total - 1), 12) > WEIGHT_SUM_TOLERANCE:
            log.warning("the weights of strategy %s sum to %.3f, not 1", name, total)
    unit_weights = {
        feature: 1.0 for weights in strategies.values() for feature in weights
    }
    return FeatureSet.build(df, replace(settings, weights=unit_weights)).scaled()
