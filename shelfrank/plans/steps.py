"""Individual pipeline steps, each exposed as a standalone job over a full table.

Each job shows the output of one filter, feature or scoring stage, which is useful for debugging a
score or reusing a step in a custom job.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank import clock
from shelfrank.functions import conditions, features, scores
from shelfrank.functions.sql import nan_to_null, literal
from shelfrank.operators import listings as cleaning
from shelfrank.operators import scaling
from shelfrank.operators.catalog import LISTING_LOOKBACK
from shelfrank.operators.columns import union_by_name, select_columns, with_columns
from shelfrank.operators.features import IMPUTED_VALUES, add_row_features, fill_missing
from shelfrank.operators.history import filter_processed_within, add_run_metadata
from shelfrank.operators.joins import semi_join
from shelfrank.operators.ranking import top_n_prefilter, top_n_rows
from shelfrank.operators.sampling import SAMPLING_METHODS, sample_rows, sample
from shelfrank.operators.scoring import (
    FeatureSet,
    normalize,
    score,
    add_score_percentile,
)
from shelfrank.plans.cleaning import changed_parts
from shelfrank.plans.feeds import (
    read_components,
    read_demand,
    read_feeds,
    read_listings,
)
from shelfrank.schemas import OFFER_COLUMNS, SCORE_COLUMNS, SCORES_LAYOUT
from shelfrank.settings import DEFAULT_SCORING, DEFAULT_SEED, Sampling, ScoringSettings
from shelfrank.sources.csv_files import Exports, export_folder, read_csv, write_csv
from shelfrank.sources.inputs import (
    Sources,
    resolve_output_table,
    read_source,
    scan_source,
)

_LISTING = ("listing_id", "pn", "ts", "inventory", "moq")
_STORED = ("pn", "priority_score", "processed_at")


def table_scan(
    spark: SparkSession,
    sources: Sources,
    *,
    table: str = "listings",
    columns: Sequence[str] = OFFER_COLUMNS,
) -> DataFrame:
    """Read only the given columns from an input table."""
    return scan_source(spark, sources, table, columns)


def valid_listings(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return listings with a non-empty key and non-negative inventory."""
    return read_listings(spark, sources, _LISTING).filter(conditions.LISTING_VALID)


def valid_demand(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return demand rows with a non-null key and non-negative demand."""
    is_valid = f"{conditions.KEY_NOT_NULL} AND {conditions.DEMAND_VALID}"
    return read_demand(spark, sources).filter(is_valid).drop("demand_totals")


def recent_days(
    spark: SparkSession,
    sources: Sources,
    *,
    today: date | None = None,
    days: int = LISTING_LOOKBACK.days,
) -> DataFrame:
    """Return listings whose UTC date is on or after ``today`` minus ``days``."""
    today = today or clock.today()
    return read_listings(spark, sources, _LISTING, since=today - timedelta(days=days))


def recent_interval(
    spark: SparkSession,
    sources: Sources,
    *,
    now: datetime | None = None,
    hours: int = 168,
) -> DataFrame:
    """Return stored scores from the last ``hours`` hours. The cutoff is exact, so the oldest day is partial."""
    now = now or clock.now()
    return select_columns(
        filter_processed_within(
            read_source(spark, sources, "stored_scores"), now, hours
        ),
        *_STORED,
    )


def orderable_listings(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return listings that are in stock or have a practical minimum order quantity (MOQ)."""
    return read_listings(spark, sources, _LISTING).filter(conditions.ORDERABLE)


def drop_unavailable(spark: SparkSession, sources: Sources) -> DataFrame:
    """Keep components that are known to be in stock or to ship within 12 weeks."""
    available = cleaning.drop_unavailable(read_components(spark, sources))
    return select_columns(available, "row_id", "pn", "inventory", "leadtime_weeks")


def batch_filter(
    spark: SparkSession, sources: Sources, *, condition: str | Column = "true"
) -> DataFrame:
    """Filter listings by ``condition``, then return the latest listing for each component."""
    filtered = (
        read_listings(spark, sources).filter(conditions.KEY_NOT_NULL).filter(condition)
    )
    return select_columns(cleaning.newest_listing(filtered), *_LISTING)


def score_threshold(
    spark: SparkSession, sources: Sources, *, threshold: float = 80.0
) -> DataFrame:
    """Return stored scores of at least ``threshold``."""
    meets_threshold = f"{nan_to_null('priority_score')} >= {literal(threshold)}"
    return scan_source(spark, sources, "stored_scores", _STORED).filter(meets_threshold)


def normalize_types(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return the inventory and MOQ of exported records as both raw strings and parsed numbers."""
    raw_records = Exports.open(spark, sources).as_text()
    projected = select_columns(
        raw_records,
        "file_name",
        "inventory",
        "moq",
        inventory_text="inventory",
        moq_text="moq",
    )
    return cleaning.normalize_types(projected)


def leadtime_weeks(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return each listing's raw lead time and its parsed value in weeks."""
    return cleaning.with_leadtime_weeks(
        read_listings(spark, sources, ["listing_id", "leadtime"])
    )


def impute_defaults(spark: SparkSession, sources: Sources) -> DataFrame:
    """Impute defaults for missing component inventory, lead time, MOQ and demand."""
    return select_columns(
        fill_missing(read_components(spark, sources)), "row_id", *IMPUTED_VALUES
    )


def project_scores(
    spark: SparkSession, sources: Sources, *, label: str = "stored"
) -> DataFrame:
    """Select the key and score columns of stored scores, prefixing the latter with ``label`` for comparison."""
    aliases = {
        f"{label}_score": "priority_score",
        f"{label}_percentile": "score_percentile",
    }
    return select_columns(
        read_source(spark, sources, "stored_scores"), "pn", "processed_at", **aliases
    )


def log_features(
    spark: SparkSession,
    sources: Sources,
    *,
    columns: Sequence[str] = DEFAULT_SCORING.log_columns,
) -> DataFrame:
    """Compute the log-transformed feature for each of ``columns``."""
    feature_exprs = {f"log_{name}": features.log_feature(name) for name in columns}
    return select_columns(read_components(spark, sources), "row_id", **feature_exprs)


def inverse_features(
    spark: SparkSession,
    sources: Sources,
    *,
    columns: Sequence[str] = DEFAULT_SCORING.inverse_columns,
) -> DataFrame:
    """Compute the inverse feature for each of ``columns``."""
    feature_exprs = {f"inv_{name}": features.inverse_feature(name) for name in columns}
    return select_columns(read_components(spark, sources), "row_id", **feature_exprs)


def binary_features(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute the authorized-source, datasheet, in-stock and immediate-shipping flags."""
    components = read_components(spark, sources)
    return select_columns(
        components, "row_id", **features.flag_features(components.columns)
    )


def availability_score(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute each component's availability score, from 0 to 2."""
    return select_columns(
        add_row_features(read_components(spark, sources)),
        "row_id",
        "availability_score",
    )


def demand_score(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute each component's demand feature before scaling."""
    return select_columns(
        add_row_features(read_components(spark, sources)), "row_id", "demand_score"
    )


def robust_scale(
    spark: SparkSession,
    sources: Sources,
    *,
    columns: Sequence[str] = ("inventory", "first_price"),
    by: Sequence[str] = (),
) -> DataFrame:
    """Scale numeric columns by subtracting the median and dividing by the interquartile range."""
    return select_columns(
        scaling.robust_scale(read_components(spark, sources), columns, by),
        "row_id",
        *columns,
    )


def base_score(
    spark: SparkSession,
    sources: Sources,
    *,
    settings: ScoringSettings = DEFAULT_SCORING,
) -> DataFrame:
    """Return each component's score before boosts are applied."""
    return select_columns(
        _build_scaled_features(spark, sources, settings).boosted(),
        "row_id",
        "base_score",
    )


def zero_unavailable(
    spark: SparkSession,
    sources: Sources,
    *,
    settings: ScoringSettings = DEFAULT_SCORING,
) -> DataFrame:
    """Return each component's weighted sum and base score. The base score is 0 for unavailable components."""
    scaled = _build_scaled_features(spark, sources, settings)
    weighted_sum_expr = scores.weighted_sum(
        {name: settings.weights[name] for name in scaled.usable(settings.weights)}
    )
    return select_columns(
        scaled.boosted(), "row_id", "base_score", weighted_sum=weighted_sum_expr
    )


def boosted_score(
    spark: SparkSession,
    sources: Sources,
    *,
    settings: ScoringSettings = DEFAULT_SCORING,
) -> DataFrame:
    """Return each component's score before and after the business boosts."""
    return select_columns(
        _build_scaled_features(spark, sources, settings).boosted(),
        "row_id",
        "base_score",
        "boosted_score",
    )


def normalize_scores(spark: SparkSession, sources: Sources) -> DataFrame:
    """Min-max scale base scores to 0..100 across all stored runs. Null and NaN scores yield null."""
    stored = scan_source(
        spark, sources, "stored_scores", ["pn", "processed_at", "base_score"]
    )
    scaled = normalize(
        with_columns(stored, {"base_score": nan_to_null("base_score")}),
        {"normalized_score": "base_score"},
    )
    return with_columns(
        scaled, {"normalized_score": "nvl2(base_score, normalized_score, NULL)"}
    )


def score_percentile(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute each stored score's exact percentile within its run. Null and NaN scores yield null."""
    stored = scan_source(spark, sources, "stored_scores", _STORED)
    is_missing = f"{nan_to_null('priority_score')} IS NULL"
    ranked = add_score_percentile(
        stored.filter(f"NOT {is_missing}"), ["processed_at"], normalized=False
    )
    return union_by_name([ranked, stored.filter(is_missing)])


def listed_demand(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return demand rows for components that have a listing."""
    listings, demand = read_feeds(spark, sources)
    return semi_join(demand.drop("demand_totals"), listings)


def parts_with_demand(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return listings for components with positive demand."""
    positive_demand = read_demand(spark, sources).filter(conditions.HAS_DEMAND)
    return semi_join(read_listings(spark, sources, _LISTING), positive_demand)


def changed_listings(
    spark: SparkSession, sources: Sources, *, today: date | None = None
) -> DataFrame:
    """Return the full listing history of components that changed since yesterday."""
    today = today or clock.today()
    changed_keys = changed_parts(spark, sources, today=today)
    return semi_join(read_listings(spark, sources, _LISTING), changed_keys)


def distinct_parts(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return the distinct non-null part numbers in the listings."""
    return (
        read_listings(spark, sources, ["pn"]).filter(conditions.KEY_NOT_NULL).distinct()
    )


def top_k(
    spark: SparkSession, sources: Sources, *, by: str = "inventory", count: int = 1000
) -> DataFrame:
    """Return the ``count`` components with the highest ``by`` values, breaking ties by lowest ``row_id``."""
    components = select_columns(read_components(spark, sources), "row_id", "pn", by)
    candidates = components.filter(
        top_n_prefilter(components, [nan_to_null(by), "~row_id"], count)
    )
    return top_n_rows(candidates, [F.expr(nan_to_null(by)).desc(), "row_id"], count)


def random_sample(
    spark: SparkSession, sources: Sources, *, size: int = 1000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a random sample of exactly ``size`` components, or all of them if there are fewer."""
    return sample_rows(read_components(spark, sources), size, ["row_id"], seed)


def sampling_methods(
    spark: SparkSession, sources: Sources, *, size: int = 1000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the sample each sampling method would produce for a development run, labelled by ``method``."""
    components = select_columns(
        read_components(spark, sources), "row_id", "pn", "category", "demand_all_time"
    )
    return union_by_name(
        sample(components, Sampling(method, size, seed), ["row_id"]).selectExpr(
            f"'{method}' AS method", "*"
        )
        for method in SAMPLING_METHODS
    )


def concat_batches(
    spark: SparkSession,
    sources: Sources,
    *,
    run_time: datetime | None = None,
    settings: ScoringSettings = DEFAULT_SCORING,
) -> DataFrame:
    """Union the stored batches with the newly scored ones, without deduplicating."""
    run_time = run_time or clock.now()
    new_scores = score(
        read_components(spark, sources), settings, by=["batch_id"], percentile=False
    )
    combined = union_by_name(
        [
            read_source(spark, sources, "stored_scores"),
            add_run_metadata(new_scores, run_time),
        ]
    )
    return select_columns(combined, "pn", "batch_id", "priority_score", "processed_at")


def save_scores(
    spark: SparkSession,
    sources: Sources,
    *,
    run_time: datetime | None = None,
    settings: ScoringSettings = DEFAULT_SCORING,
    target: str | None = None,
) -> DataFrame:
    """Score the components, add the run timestamp and job version, and overwrite the target table."""
    run_time = run_time or clock.now()
    table = resolve_output_table(spark, target, sources, ["components"])
    table.replace(
        add_run_metadata(
            score(read_components(spark, sources), settings, keep_features=True),
            run_time,
        )
    )
    return select_columns(
        table.read(), "row_id", "pn", *SCORE_COLUMNS, "processed_at", "job_version"
    )


def csv_sink(
    spark: SparkSession, sources: Sources, *, target: str | None = None
) -> DataFrame:
    """Export the stored scores as CSV files with headers, overwriting any previous export."""
    stored = read_source(spark, sources, "stored_scores")
    output_dir = export_folder(spark, target, sources, ["stored_scores"])
    write_csv(stored, output_dir)
    return select_columns(
        read_csv(spark, output_dir, stored.schema),
        "pn",
        "descr",
        "priority_score",
        "processed_at",
    )


def partitioned_tables(
    spark: SparkSession, sources: Sources, *, target: str | None = None
) -> DataFrame:
    """Rewrite the stored scores to a new date-partitioned, clustered table, which also compacts small files."""
    table = resolve_output_table(
        spark, target, sources, ["stored_scores"], SCORES_LAYOUT
    )
    table.replace(read_source(spark, sources, "stored_scores"))
    return table.read()


def _build_scaled_features(
    spark: SparkSession, sources: Sources, settings: ScoringSettings
) -> FeatureSet:
    return FeatureSet.build(read_components(spark, sources), settings).scaled()
