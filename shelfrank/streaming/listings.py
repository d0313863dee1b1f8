"""Streaming jobs that ingest listings and demand and incrementally update the catalog tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.conditions import (
    ACCEPTED,
    DEMAND_VALID,
    KEY_NOT_NULL,
    LISTING_VALID,
)
from shelfrank.functions.sql import literal
from shelfrank.functions.times import utc_day
from shelfrank.operators.catalog import build_change_events, aggregate_changes
from shelfrank.operators.columns import (
    union_by_name,
    select_columns,
    create_local_table,
    with_columns,
)
from shelfrank.operators.demand import (
    select_demand_metrics,
    fill_missing_demand,
    newest_demand,
)
from shelfrank.operators.joins import join_lookup
from shelfrank.operators.listings import (
    newest_listing,
    with_leadtime_weeks,
    with_validation_status,
)
from shelfrank.operators.ranking import first_per_key
from shelfrank.operators.scoring import select_scoring_columns, score
from shelfrank.operators.scoring_model import ScoringModel
from shelfrank.plans.feeds import FEEDS, read_components, read_demand
from shelfrank.schemas import (
    MICRO_BATCH_LAYOUT,
    DEMAND,
    DEMAND_NATIVE,
    LISTINGS,
    DAILY_LISTINGS_LAYOUT,
    OFFER_COLUMNS,
    SCORE_COLUMNS,
    SCORER_INPUT,
    TableLayout,
)
from shelfrank.session import run_concurrently
from shelfrank.settings import DEFAULT_SCORING, ScoringSettings
from shelfrank.sources.inputs import Sources, resolve_output_folder
from shelfrank.sources.tables import FolderTable
from shelfrank.storage.scratch import stage
from shelfrank.streaming.deliveries import (
    AVAILABLE_NOW,
    TriggerSettings,
    run_micro_batches,
    read_source_stream,
)
from shelfrank.streaming.upserts import LatestRecordStore


def stream_listing_ingest(
    spark: SparkSession,
    sources: Sources,
    *,
    target: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate incoming listings and write them to ``accepted`` or, with the rejection reason, to ``quarantine``.

    Duplicates share the same date, so only the date partitions present in a micro-batch are checked.
    """
    folder = resolve_output_folder(spark, target, sources, ["listings"])
    listings_df = read_source_stream(spark, sources, "listings", LISTINGS, pace)
    validated_df = with_columns(
        with_validation_status(with_leadtime_weeks(listings_df)),
        {"listing_date": utc_day("ts")},
    )
    table_filters = {
        FolderTable(
            spark, f"{folder}/accepted", DAILY_LISTINGS_LAYOUT
        ): f"verdict = '{ACCEPTED}'",
        FolderTable(
            spark, f"{folder}/quarantine", DAILY_LISTINGS_LAYOUT
        ): f"verdict != '{ACCEPTED}'",
    }
    for table in table_filters:
        table.create(validated_df.schema)

    def write_batch(batch_df: DataFrame, table: FolderTable) -> None:
        filtered_df = batch_df.filter(table_filters[table])
        deduplicated_df = first_per_key(filtered_df, ["listing_id"], ["listing_id"])
        table.append_missing(
            deduplicated_df, ["listing_id"], among=table.partitions_of(filtered_df)
        )

    run_micro_batches(
        validated_df,
        lambda batch_df, _: run_concurrently(
            spark, partial(write_batch, batch_df), table_filters
        ),
        folder,
        pace,
    )
    stored_df = union_by_name(table.read() for table in table_filters)
    return select_columns(
        stored_df,
        "listing_id",
        "pn",
        "listing_date",
        "inventory",
        "leadtime_weeks",
        "verdict",
    )


def stream_latest_listing(
    spark: SparkSession,
    sources: Sources,
    *,
    fold_at: float = 0.2,
    target: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of the latest listing for each component, regardless of how late listings arrive.

    See :class:`~shelfrank.streaming.upserts.LatestRecordStore` for the storage layout and ``fold_at``.
    """
    folder = resolve_output_folder(spark, target, sources, ["listings"])
    keyed_df = read_source_stream(spark, sources, "listings", LISTINGS, pace).filter(
        KEY_NOT_NULL
    )
    listings_df = select_columns(
        keyed_df,
        "pn",
        "listing_id",
        "ts",
        "inventory",
        "moq",
        "leadtime",
        "source_type",
    )
    store = LatestRecordStore(spark, folder, newest_listing, fold_at, pace)
    store.create(listings_df.schema)
    run_micro_batches(listings_df, store.upsert, folder, pace)
    return store.read()


def stream_changed_parts(
    spark: SparkSession,
    sources: Sources,
    *,
    target: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the ``queue`` table of components to rescore from both feeds, partitioned by change date.

    A micro-batch overwrites only the partitions it affects. The merged rows are first written to the
    ``pending`` table, from which a partition is recovered if the job stops partway through overwriting it.
    """
    folder = resolve_output_folder(spark, target, sources, FEEDS)
    changes_df = build_change_events(
        read_source_stream(spark, sources, "listings", LISTINGS, pace),
        read_source_stream(spark, sources, "demand", DEMAND, pace),
    )
    events_df = changes_df.selectExpr(
        f"{utc_day('changed_at')} AS change_date",
        "pn",
        "listing_changed",
        "demand_changed",
    )
    queue_table = FolderTable(
        spark, f"{folder}/queue", TableLayout(partition="change_date")
    )
    pending_table = pace.table(spark, f"{folder}/pending")
    for table in (queue_table, pending_table):
        table.create(events_df.schema)

    def enqueue_changes(batch_df: DataFrame, _: int) -> None:
        existing_df = union_by_name([queue_table.read(), pending_table.read()]).filter(
            queue_table.partitions_of(batch_df)
        )
        pending_table.replace(
            aggregate_changes(
                union_by_name([existing_df, batch_df]), ["change_date", "pn"]
            )
        )
        queue_table.replace_partitions(pending_table.read())

    run_micro_batches(events_df, enqueue_changes, folder, pace)
    return select_columns(queue_table.read(), *events_df.columns)


def stream_catalog_scores(
    spark: SparkSession,
    sources: Sources,
    *,
    settings: ScoringSettings = DEFAULT_SCORING,
    demand_as_array: bool = False,
    fold_at: float = 0.2,
    target: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Rescore the whole catalog and republish the ``scores`` table after each micro-batch of listings or demand.

    Each component's latest valid listing and latest valid demand record are persisted in separate
    tables, so the two may arrive in either order. A small micro-batch only appends to those tables; see
    :class:`~shelfrank.streaming.upserts.LatestRecordStore` for ``fold_at``.
    """
    folder = resolve_output_folder(spark, target, sources, FEEDS)
    listings_df = select_columns(
        read_source_stream(spark, sources, "listings", LISTINGS, pace).filter(
            LISTING_VALID
        ),
        *OFFER_COLUMNS,
    )
    raw_demand_df = read_source_stream(
        spark, sources, "demand", DEMAND_NATIVE if demand_as_array else DEMAND, pace
    )
    demand_df = select_demand_metrics(raw_demand_df.filter(DEMAND_VALID))
    listing_store = LatestRecordStore(
        spark, f"{folder}/offers", newest_listing, fold_at, pace
    )
    demand_store = LatestRecordStore(
        spark, f"{folder}/requests", newest_demand, fold_at, pace
    )
    scores_table = pace.table(spark, f"{folder}/scores")
    listing_store.create(listings_df.schema)
    demand_store.create(demand_df.schema)
    stores_by_id_column = {
        "listing_id": (listing_store, listings_df.columns),
        "demand_id": (demand_store, demand_df.columns),
    }

    def publish_scores() -> None:
        joined_df = fill_missing_demand(
            with_leadtime_weeks(listing_store.read()).join(
                demand_store.read(), "pn", "left"
            )
        )
        scores_table.replace(
            score(
                stage(select_columns(joined_df, *SCORER_INPUT, "listing_id")), settings
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def upsert_records(id_column: str) -> None:
            store, columns = stores_by_id_column[id_column]
            store.upsert(
                select_columns(batch_df.filter(f"{id_column} IS NOT NULL"), *columns),
                batch_id,
            )

        run_concurrently(spark, upsert_records, stores_by_id_column)
        publish_scores()

    run_micro_batches(
        union_by_name([listings_df, demand_df]), process_batch, folder, pace
    )
    if not scores_table.exists():
        publish_scores()
    return select_columns(
        scores_table.read(), "pn", "listing_id", "demand_all_time", *SCORE_COLUMNS
    )


def stream_listing_scores(
    spark: SparkSession,
    sources: Sources,
    *,
    settings: ScoringSettings = DEFAULT_SCORING,
    target: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Score each listing as it arrives and append it to the ``scores`` table.

    The first run fits a model on ``components`` and saves it, and later runs reuse that model. Each
    micro-batch is written to its own partition, so a replay overwrites it without creating duplicates.
    """
    folder = resolve_output_folder(spark, target, sources, [*FEEDS, "components"])
    model = ScoringModel.load(spark, f"{folder}/model")
    if model is None:
        model = ScoringModel.fit(read_components(spark, sources), settings)
        model.save(spark, f"{folder}/model")
    model.require(settings)
    valid_demand_df = read_demand(spark, sources).filter(DEMAND_VALID)
    demand_df = stage(
        select_scoring_columns(
            newest_demand(select_demand_metrics(valid_demand_df)),
            model.settings,
            "pn",
            "demand_all_time",
        )
    )

    valid_listings_df = with_leadtime_weeks(
        read_source_stream(spark, sources, "listings", LISTINGS, pace).filter(
            LISTING_VALID
        )
    )
    listings_df = select_scoring_columns(
        valid_listings_df, model.settings, "listing_id", "pn", "leadtime_weeks"
    )
    table = FolderTable(spark, f"{folder}/scores", MICRO_BATCH_LAYOUT)

    def score_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        joined_df = fill_missing_demand(join_lookup(batch_df, demand_df, ["pn"]))
        return with_columns(model.score(joined_df), {"delivery": literal(batch_id)})

    run_micro_batches(
        listings_df,
        lambda batch_df, batch_id: table.replace_partitions(
            score_batch(batch_df, batch_id)
        ),
        folder,
        pace,
    )
    if not table.exists():
        table.create(
            score_batch(
                create_local_table(spark, dict(listings_df.dtypes), []), 0
            ).schema
        )
    score_columns = ("base_score", "boosted_score", "priority_score")
    return select_columns(
        table.read(),
        "listing_id",
        "pn",
        "leadtime_weeks",
        "demand_all_time",
        *score_columns,
    )
