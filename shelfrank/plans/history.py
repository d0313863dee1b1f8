"""Jobs that read the score table and maintain its daily snapshot history."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank import clock
from shelfrank.functions.scores import PRIORITY_BANDS, band
from shelfrank.functions.sql import nan_to_null, literal
from shelfrank.functions.times import utc_day
from shelfrank.operators.columns import aggregate, union_by_name, select_columns
from shelfrank.operators.history import (
    TOP_PARTS_LIMIT,
    get_daily_max_scores,
    build_daily_snapshots,
    get_retained_days,
    get_latest_days,
    latest_scores_view,
    filter_processed_on,
    top_parts_view,
)
from shelfrank.operators.joins import align_by_key
from shelfrank.operators.ranking import top_n_rows
from shelfrank.schemas import SNAPSHOTS_LAYOUT
from shelfrank.sources.inputs import (
    Sources,
    is_source,
    resolve_output_table,
    read_source,
    scan_source,
)
from shelfrank.sources.tables import Table, open_table

_SCORED = ("pn", "priority_score", "processed_at")


def latest_scores(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return all score rows for the latest processing date, across all runs on that date."""
    scores_df = read_source(spark, sources, "stored_scores", _SCORED)
    return spark.sql(
        latest_scores_view("{stored}", scores_df.columns), stored=scores_df
    )


def top_parts(
    spark: SparkSession, sources: Sources, *, count: int = TOP_PARTS_LIMIT
) -> DataFrame:
    """Return the top ``count`` positive scores for the latest processing date, in descending order."""
    scores_df = read_source(spark, sources, "stored_scores", _SCORED)
    return spark.sql(
        top_parts_view("{stored}", scores_df.columns, count), stored=scores_df
    )


def align_score_tables(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compare the last two processing dates to find added, removed and changed components."""
    scores_df = read_source(spark, sources, "stored_scores", _SCORED).filter(
        f"{nan_to_null('priority_score')} IS NOT NULL"
    )
    current_date, previous_date, *_ = (
        *get_latest_days(scores_df, utc_day("processed_at"), 2),
        None,
        None,
    )
    score_dfs = {
        "previous_score": filter_processed_on(scores_df, previous_date),
        "current_score": filter_processed_on(scores_df, current_date),
    }
    return align_by_key(score_dfs, "priority_score").selectExpr(
        "*",
        "current_score - previous_score AS score_change",
        """CASE WHEN previous_score IS NULL THEN 'new' WHEN current_score IS NULL THEN 'gone' ELSE 'both'
        END AS presence""",
    )


def score_history(
    spark: SparkSession,
    sources: Sources,
    *,
    run_time: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Build daily ranked snapshots from the stored scores and overwrite the matching history partitions."""
    run_time = run_time or clock.now()
    table = _open_history_table(spark, sources, target)
    scores_df = scan_source(spark, sources, "stored_scores", [*_SCORED, "category"])
    table.replace_partitions(build_daily_snapshots(scores_df, run_time))
    return select_columns(table.read(), *SNAPSHOTS_LAYOUT.columns)


def snapshot_retention(
    spark: SparkSession,
    sources: Sources,
    *,
    today: date | None = None,
    daily: int = 30,
    monthly: int = 12,
    target: str | None = None,
) -> DataFrame:
    """Prune the history to the last ``daily`` days plus the first snapshot of each of the last ``monthly`` months.

    Expired days are moved out of the table as whole partitions, so no rows are read or rewritten.
    ``target`` is a directory, such as the one the nightly run writes to, or an external catalog table.
    It may be the input history itself, which is then pruned in place.
    """
    today = today or clock.today()
    in_place = target and is_source(spark, target, sources, "score_snapshots")
    table = (
        open_table(spark, target, SNAPSHOTS_LAYOUT)
        if in_place
        else _open_history_table(spark, sources, target)
    )
    partition_days = table.days()
    retained_days = get_retained_days(partition_days, today, daily, monthly)
    table.drop_days([day for day in partition_days if day not in retained_days])
    is_recent = f"snapshot_date > {literal(today - timedelta(days=daily))}"
    return select_columns(
        table.read(),
        *SNAPSHOTS_LAYOUT.columns,
        kept_as=f"if({is_recent}, 'daily', 'monthly')",
    )


def score_trends(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute each component's first, last and mean snapshot score, and its least-squares slope per day."""
    agg_exprs = {
        "snapshots": "count(*)",
        "first_date": "min(snapshot_date)",
        "last_date": "max(snapshot_date)",
        "first_score": "min_by(score, snapshot_date)",
        "last_score": "max_by(score, snapshot_date)",
        "avg_score": "avg(score)",
        "slope_per_day": "regr_slope(score, unix_date(snapshot_date))",
    }
    return aggregate(
        get_daily_max_scores(read_source(spark, sources, "score_snapshots")),
        ["pn"],
        agg_exprs,
    )


def rank_movers(
    spark: SparkSession, sources: Sources, *, days: int = 7, count: int = 100
) -> DataFrame:
    """Return the largest rank gains and losses between the latest snapshot and the last one at least ``days`` older."""
    ranks_df = scan_source(
        spark, sources, "score_snapshots", ["snapshot_date", "pn", "score_rank"]
    ).filter("snapshot_date IS NOT NULL AND pn IS NOT NULL AND score_rank IS NOT NULL")
    recent_dates = get_latest_days(ranks_df, "snapshot_date", days + 1)
    comparison_dates = {
        "earlier_rank": next(
            (day for day in recent_dates if (recent_dates[0] - day).days >= days), None
        ),
        "current_rank": next(iter(recent_dates), None),
    }
    rank_dfs = {
        name: ranks_df.filter(f"snapshot_date = {literal(day)}")
        for name, day in comparison_dates.items()
    }
    rank_changes_df = align_by_key(rank_dfs, "score_rank", best="min").selectExpr(
        "pn",
        "if(earlier_rank > current_rank, 'up', 'down') AS direction",
        *comparison_dates,
        "earlier_rank - current_rank AS rank_gain",
    )
    top_gains_df = top_n_rows(
        rank_changes_df.filter("rank_gain > 0"), [F.desc("rank_gain"), "pn"], count
    )
    return union_by_name(
        [
            top_gains_df,
            top_n_rows(
                rank_changes_df.filter("rank_gain < 0"), ["rank_gain", "pn"], count
            ),
        ]
    )


def band_transitions(spark: SparkSession, sources: Sources) -> DataFrame:
    """Count the priority band transitions between consecutive snapshots of the same component."""
    daily_scores_df = get_daily_max_scores(
        read_source(spark, sources, "score_snapshots")
    )
    transitions_df = select_columns(
        daily_scores_df,
        "pn",
        "snapshot_date",
        from_band=band("score", PRIORITY_BANDS, "unscored"),
    ).selectExpr(
        "from_band",
        "lead(from_band) OVER (PARTITION BY pn ORDER BY snapshot_date) AS to_band",
    )
    counts_df = aggregate(
        transitions_df.filter("to_band IS NOT NULL"),
        transitions_df.columns,
        {"transitions": "count(*)"},
    )
    return counts_df.selectExpr(
        "*",
        "transitions / sum(transitions) OVER (PARTITION BY from_band) AS transition_share",
    )


def score_drift(spark: SparkSession, sources: Sources) -> DataFrame:
    """Measure the drift in score distribution between consecutive processing dates.

    ``stability_index`` is the population stability index (PSI) over ten equal-width score bins, each
    smoothed with a pseudocount of 0.5. Above about 0.25, scores from the two dates should not be compared.
    """
    scores_df = scan_source(spark, sources, "stored_scores", _SCORED).filter(
        f"processed_at IS NOT NULL AND {nan_to_null('priority_score')} IS NOT NULL"
    )
    bin_expr = "least(greatest(floor(priority_score / 10), 0), 9)"
    bin_shares = ", ".join(
        f"(count_if(tenth = {bin_index}) + 0.5D) / (count(*) + 5)"
        for bin_index in range(10)
    )
    daily_stats_df = aggregate(
        select_columns(
            scores_df,
            "priority_score",
            score_date=utc_day("processed_at"),
            tenth=bin_expr,
        ),
        ["score_date"],
        {
            "scored_rows": "count(*)",
            "mean": "avg(priority_score)",
            "shares": f"array({bin_shares})",
        },
    )
    lagged_df = daily_stats_df.selectExpr(
        "*",
        "lag(struct(score_date, mean, shares)) OVER (ORDER BY score_date) AS previous",
    )
    psi_terms = (
        "zip_with(shares, previous.shares, (new, old) -> (new - old) * ln(new / old))"
    )
    return lagged_df.filter("previous IS NOT NULL").selectExpr(
        "score_date",
        "previous.score_date AS previous_date",
        "scored_rows",
        "mean - previous.mean AS mean_shift",
        f"reduce({psi_terms}, 0D, (total, term) -> total + term) AS stability_index",
    )


def _open_history_table(
    spark: SparkSession, sources: Sources, target: str | None
) -> Table:
    """Open the history table, initializing it from the source snapshots if it does not exist."""
    table = resolve_output_table(
        spark, target, sources, ["stored_scores", "score_snapshots"], SNAPSHOTS_LAYOUT
    )
    if not table.exists():
        table.replace(
            scan_source(spark, sources, "score_snapshots", SNAPSHOTS_LAYOUT.columns)
        )
    return table
