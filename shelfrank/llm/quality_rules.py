"""Reject documents whose text statistics are outliers for their language and source."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.sql import literal, quoted
from shelfrank.llm.corpus import checkpoint, configure_arrow_batch_size
from shelfrank.llm.covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_distance,
)
from shelfrank.llm.statistics import COUNT_FIELDS, text_counts
from shelfrank.operators.columns import aggregate, select_columns
from shelfrank.operators.joins import join_lookup

# For each statistic: a SQL expression that is roughly normal across typical documents, and a minimum standard
# deviation. Without that floor, a single symbol would be an outlier in a group where most texts have none.
STATISTICS = {
    "length": ("ln(ln(n_words + 3))", 0.2),
    "word_length": ("ln((word_chars + 1) / (n_words + 1))", 0.06),
    "symbols": ("sqrt(n_symbols / (word_chars + 1))", 0.025),
    "capitals": ("sqrt(n_capitals / (word_chars + 1))", 0.06),
    # No sqrt here: it would make one duplicate in three lines almost as extreme as a text of mostly duplicates.
    "repeated_lines": ("n_dup_lines / (n_lines + 1)", 0.06),
    "repeated_words": ("sqrt(n_repeat_words / (n_words + 1))", 0.15),
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated trigrams. Otherwise it is compared with the passing documents
    that share its ``by`` values. While that group is smaller than ``min_group``, the last grouping column is
    dropped. The outlier threshold is the distance that a normal distribution exceeds with probability ``tail``,
    which is very small because real text statistics are heavy-tailed.
    """

    by: Sequence[str] = ("lang", "source")
    min_words: int = 50
    max_repeat_percent: int = 50
    min_group: int = 60
    support: float = 0.75
    tail: float = 1e-8


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Evaluate each document using the base rules and its robust Mahalanobis distance within its group.

    Adds the text count columns, ``base_failed``, ``distance`` (null if the base rules fail) and ``kept``.
    If ``keep`` lists the few input columns to retain alongside these, the texts are scanned only once.

    A null or empty text has counts of 0, and long texts are not truncated. A null language or source forms its
    own group, and ``by`` columns missing from the input are ignored. Ids are not used: tied and duplicate rows
    count once in the estimates and get the same result. Other columns pass through unless their names collide
    with output columns, and empty input produces empty output.
    """
    configure_arrow_batch_size(docs.sparkSession)
    by = [quoted(name) for name in rules.by if name in docs.columns]
    levels = [
        f"xxhash64(to_json(struct({', '.join([str(depth), *by[:depth]])})))"
        for depth in range(len(by), -1, -1)
    ]
    passthrough_cols = docs.columns if keep is None else keep
    counts_df = docs.select(
        F.struct(*map(quoted, passthrough_cols)).alias("given"),
        F.expr(f"array({', '.join(levels)}) AS groups"),
        text_counts(F.col("text")).alias("counts"),
    ).select("given", "groups", "counts.*")
    failed_expr = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    counts_df = counts_df.selectExpr(
        "*", "groups[0] AS own_group", f"{failed_expr} AS base_failed"
    )
    checkpointed = checkpoint(counts_df.drop("given") if keep is None else counts_df)

    estimates = _resolve_group_estimates(checkpointed.filter("NOT base_failed"), rules)
    joined = join_lookup(
        counts_df if keep is None else checkpointed, estimates, ["own_group"]
    )
    features = select_columns(
        joined,
        *joined.columns,
        **{name: expr for name, (expr, _) in STATISTICS.items()},
    )
    cutoff = chi_square_quantile(1 - rules.tail, len(STATISTICS)) ** 0.5
    output_cols = [*COUNT_FIELDS, "base_failed", "distance", "kept"]
    return features.selectExpr(
        *(
            f"given.{quoted(name)}"
            for name in passthrough_cols
            if name.lower() not in output_cols
        ),
        *COUNT_FIELDS,
        "base_failed",
        f"if(base_failed, NULL, sqrt({squared_distance(list(STATISTICS))})) AS distance",
        f"nvl(distance <= {literal(cutoff)}, false) AS kept",
    )


def _resolve_group_estimates(valid_df: DataFrame, rules: QualityRules) -> DataFrame:
    """For each ``own_group``, return the estimate of the most specific enclosing group that is large enough."""
    # Deduplicate on the counts, or a large set of duplicates would make every other document look like an outlier.
    deduped = select_columns(valid_df, "groups", *COUNT_FIELDS).distinct()
    leaf_counts = checkpoint(aggregate(deduped, ["groups"], {"documents": "count(*)"}))
    exploded = leaf_counts.selectExpr(
        "groups[0] AS own_group", "documents", "posexplode(groups) AS (level, group)"
    )
    group_sizes = join_lookup(
        exploded,
        aggregate(exploded, ["group"], {"size": "sum(documents)"}),
        ["group"],
        "inner",
    )
    agg_args = "struct(group, size), level"
    group_expr = f"nvl(min_by({agg_args}) FILTER (WHERE size >= {rules.min_group}), max_by({agg_args}))"
    resolved = checkpoint(
        aggregate(group_sizes, ["own_group"], {"choice": group_expr}).select(
            "own_group", "choice.*"
        )
    )

    points = select_columns(
        deduped,
        group="explode(groups)",
        **{name: expr for name, (expr, _) in STATISTICS.items()},
    )
    points = checkpoint(
        join_lookup(
            points, resolved.select("group", "size").distinct(), ["group"], "inner"
        )
    )
    estimates = fit_robust_covariance(
        points, {name: floor for name, (_, floor) in STATISTICS.items()}, rules.support
    )
    return checkpoint(
        join_lookup(resolved, estimates, ["group"], "inner").select(
            "own_group", "center", "whitening"
        )
    )
