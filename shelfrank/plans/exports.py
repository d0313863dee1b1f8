"""Jobs that read or write CSV exports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.sql import literal
from shelfrank.operators.columns import aggregate, select_columns, with_columns
from shelfrank.operators.explaining import count_boosts
from shelfrank.operators.ranking import sort_by_score_desc
from shelfrank.operators.scoring import score
from shelfrank.operators.strategies import (
    Strategies,
    score_column,
    add_strategy_scores,
    summarize_strategies,
)
from shelfrank.plans.cleaning import join_demand
from shelfrank.plans.feeds import FEEDS
from shelfrank.schemas import SCORE_COLUMNS, SCORE_DRIVING_COLUMNS
from shelfrank.settings import DEFAULT_SCORING, STRATEGIES, ScoringSettings
from shelfrank.sources.csv_files import (
    ALL_FILES,
    EXPORT_COLUMNS,
    Exports,
    export_folder,
    read_csv,
    write_csv,
)
from shelfrank.sources.inputs import Sources, read_source
from shelfrank.storage.scratch import stage

log = logging.getLogger(__name__)


def csv_source(
    spark: SparkSession, sources: Sources, *, pattern: str = ALL_FILES
) -> DataFrame:
    """Read CSV exports with differing headers into one typed DataFrame; unparseable numbers become null.

    The ``export_lines`` input is a directory of CSV files or a table of their raw lines. All non-hidden files
    are read, regardless of name, unless the glob ``pattern`` excludes them. Skipped files are logged.
    """
    return select_columns(
        Exports.open(spark, sources, pattern).typed(), "file_name", *EXPORT_COLUMNS
    )


def validate_batch(
    spark: SparkSession, sources: Sources, *, pattern: str = ALL_FILES
) -> DataFrame:
    """Return a validation result for each input file. A valid file has records and the key column.

    Each issue type is logged with its severity and message. See ``Exports.verdicts`` for per-file details.
    """
    validation_df = stage(Exports.open(spark, sources, pattern).verdicts())
    issues_df = validation_df.selectExpr("file_name", "inline(issues)")
    issue_aggs = {"files": "count(*)", "example": "min(file_name)"}
    for issue_summary in aggregate(
        issues_df, ["severity", "issue_type", "message"], issue_aggs
    ).collect():
        log.warning("%s %s: %s, in %d files such as %s", *issue_summary)
    return validation_df.selectExpr(
        "file_name",
        "is_valid",
        "total_rows",
        "valid_rows",
        "issues.issue_type AS issue_types",
        "quality_score",
    )


def scores_csv_export(
    spark: SparkSession,
    sources: Sources,
    *,
    settings: ScoringSettings = DEFAULT_SCORING,
    target: str | None = None,
) -> DataFrame:
    """Score all valid listings and export them in descending score order, overwriting any previous export.

    The files contain inputs, features and scores. The returned DataFrame is read back from them.
    """
    output_dir = export_folder(spark, target, sources, FEEDS)
    # Materialize the join to avoid recomputing it: the sort scans its input twice, and the scorer more often.
    scored_df = score(stage(join_demand(spark, sources)), settings, keep_features=True)
    write_csv(sort_by_score_desc(scored_df), output_dir)
    return select_columns(
        read_csv(spark, output_dir, scored_df.schema),
        "listing_id",
        "demand_id",
        "pn",
        "descr",
        *SCORE_COLUMNS,
    )


def export_scores(
    spark: SparkSession,
    sources: Sources,
    *,
    settings: ScoringSettings = DEFAULT_SCORING,
    target: str | None = None,
) -> DataFrame:
    """Score a user-supplied table and export it in descending score order, overwriting any previous export.

    Row IDs are not required. The files contain the input columns and the scores. The run summary is logged and
    added to every row read back: ``total_rows``, ``avg_score`` and a ``<name>_rows`` match count for each boost.
    """
    output_dir = export_folder(spark, target, sources, ["components"])
    components = read_source(spark, sources, "components", needs=["pn"])
    scored_df = score(components, settings)
    write_csv(sort_by_score_desc(scored_df), output_dir)
    total_rows, avg_score = scored_df.selectExpr(
        "count(*)", "avg(priority_score)"
    ).first()
    boost_counts = {
        f"{row.boost}_rows": row.matched_rows
        for row in count_boosts(components, settings).collect()
    }
    summary = {"total_rows": total_rows, "avg_score": avg_score, **boost_counts}
    log.info(
        "exported to %s: %s",
        output_dir,
        ", ".join(f"{name} {value}" for name, value in summary.items()),
    )
    summary_exprs = {name: literal(value) for name, value in summary.items()} | {
        "avg_score": f"double({literal(avg_score)})"
    }
    return with_columns(read_csv(spark, output_dir, scored_df.schema), summary_exprs)


def csv_strategy_comparison(
    spark: SparkSession,
    sources: Sources,
    *,
    strategies: Strategies = STRATEGIES,
    pattern: str = ALL_FILES,
    target: str | None = None,
) -> DataFrame:
    """Score the records of exported files under each strategy and write the comparison as CSV.

    Missing values are filled with defaults and files without the key column are skipped. The output
    is ordered by the first strategy's score, and each strategy's summary is logged.
    """
    output_dir = export_folder(spark, target, sources, ["export_lines"])
    records = Exports.open(spark, sources, pattern).typed(keyed_only=True)
    input_df = stage(
        select_columns(
            records, "pn", *SCORE_DRIVING_COLUMNS, "demand_index", "datasheet"
        )
    )
    score_cols = [score_column(name) for name in strategies]
    comparison_df = select_columns(
        add_strategy_scores(input_df, strategies, ScoringSettings(impute=True)),
        "pn",
        *score_cols,
    )
    write_csv(sort_by_score_desc(comparison_df, score_cols[0]), output_dir)
    for summary in summarize_strategies(comparison_df, strategies).collect():
        log.info(
            "strategy %s: %d rows, mean %.2f, from %.2f to %.2f, %d above 80", *summary
        )
    return read_csv(spark, output_dir, comparison_df.schema)
