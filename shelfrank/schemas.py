"""Schemas of the source feeds, and schemas and storage layouts of the output tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from shelfrank.functions.sql import literal
from shelfrank.functions.times import to_utc

LISTINGS = {
    "listing_id": "bigint",
    "pn": "string",
    "pn_clean": "string",
    "ts": "timestamp",
    "leadtime": "string",
    "descr": "string",
    "category": "string",
    "manuf": "string",
    "inventory": "bigint",
    "moq": "double",
    "source_type": "string",
    "datasheet": "string",
    "pricing": "string",
    "loaded_at": "timestamp",
}

DEMAND = {
    "demand_id": "bigint",
    "pn": "string",
    "demand_all_time": "bigint",
    "demand_totals": "string",
    "created_at": "timestamp",
}

DEMAND_NATIVE = {
    **DEMAND,
    "demand_totals": "array<struct<period_month:string,demand_index:double>>",
}

# Columns that describe an offer. Price tiers and ingestion time are read only by the jobs that need them.
OFFER_COLUMNS = tuple(name for name in LISTINGS if name not in ("pricing", "loaded_at"))

SCORER_INPUT = (
    "pn",
    "pn_clean",
    "descr",
    "category",
    "manuf",
    "inventory",
    "leadtime_weeks",
    "moq",
    "source_type",
    "datasheet",
    "demand_all_time",
    "demand_index",
)

# Input columns that the default weights and boosts depend on.
SCORE_DRIVING_COLUMNS = (
    "inventory",
    "leadtime_weeks",
    "moq",
    "source_type",
    "demand_all_time",
)

SCORE_COLUMNS = ("base_score", "boosted_score", "priority_score", "score_percentile")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to data types into a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class TableLayout:
    """Partitioning, clustering and schema of a table.

    Attributes:
        partition: Partition column, or None for an unpartitioned table.
        day_of: Timestamp column whose UTC date populates the partition column, if the input does not supply it.
        cluster_by: Columns to cluster rows by within each partition.
        shuffle: Whether to repartition by the partition column before writing. Unnecessary for
            single-partition writes.
        required: Columns that must not be null.
        columns: Declared column names and types, if the table has a fixed schema.
    """

    partition: str | None = None
    day_of: str | None = None
    cluster_by: tuple[str, ...] = ()
    shuffle: bool = True
    required: tuple[str, ...] = ()
    columns: Mapping[str, str] = field(default_factory=dict)

    def written_at(self, run_time: datetime) -> str:
        """Return a predicate that selects one run's rows in a date-partitioned table and enables partition pruning."""
        date_filter = f"{self.partition} = {literal(to_utc(run_time).date())}"
        return (
            f"{date_filter} AND {self.day_of} = {literal(run_time)}"
            if self.day_of
            else date_filter
        )


UNPARTITIONED_LAYOUT = TableLayout()
DAILY_LISTINGS_LAYOUT = TableLayout(partition="listing_date")
MICRO_BATCH_LAYOUT = TableLayout(partition="delivery", shuffle=False)

SCORES_LAYOUT = TableLayout(
    partition="processed_date",
    day_of="processed_at",
    cluster_by=("category", "source_type", "is_authorized"),
    required=("pn",),
    columns={
        "pn": "string",
        "pn_clean": "string",
        "descr": "string",
        "category": "string",
        "manuf": "string",
        "inventory": "bigint",
        "first_price": "double",
        "leadtime_weeks": "bigint",
        "moq": "double",
        "source_type": "string",
        "demand_all_time": "bigint",
        "demand_index": "double",
        "availability_score": "double",
        "is_authorized": "bigint",
        "has_datasheet": "bigint",
        "base_score": "double",
        "priority_score": "double",
        "score_percentile": "double",
        "processed_at": "timestamp",
        "batch_id": "string",
        "job_version": "string",
    },
)

SNAPSHOTS_LAYOUT = TableLayout(
    partition="snapshot_date",
    cluster_by=("category", "score_rank"),
    columns={
        "snapshot_date": "date",
        "pn": "string",
        "priority_score": "double",
        "score_rank": "bigint",
        "category": "string",
        "created_at": "timestamp",
    },
)

RUN_LOG_LAYOUT = TableLayout(
    partition="run_date",
    day_of="run_timestamp",
    columns={
        "run_id": "string",
        "run_timestamp": "timestamp",
        "environment": "string",
        "total_processed": "bigint",
        "total_scored": "bigint",
        "processing_duration_seconds": "double",
        "success_rate": "double",
        "avg_score": "double",
        "score_distribution": (
            "struct<very_high:bigint,high:bigint,medium:bigint,low:bigint,very_low:bigint,zero:bigint>"
        ),
        "job_version": "string",
        "config_version": "string",
    },
)

QUALITY_LOG_LAYOUT = TableLayout(
    partition="report_date",
    day_of="report_timestamp",
    columns={
        "report_id": "string",
        "report_timestamp": "timestamp",
        "batch_id": "string",
        "total_rows": "bigint",
        "valid_rows": "bigint",
        "quality_score": "double",
        "issues": (
            "array<struct<issue_type:string,severity:string,message:string,"
            "affected_rows:bigint,field_name:string>>"
        ),
        "field_coverage": (
            "array<struct<field_name:string,coverage_pct:double,null_count:bigint,unique_values:bigint>>"
        ),
    },
)

OUTPUT_TABLES = {
    "stored_scores": SCORES_LAYOUT,
    "score_snapshots": SNAPSHOTS_LAYOUT,
    "run_log": RUN_LOG_LAYOUT,
    "quality_log": QUALITY_LOG_LAYOUT,
}

# Tables owned by upstream systems. No job may write to them, whether or not it reads them.
INPUT_TABLES = (
    "listings",
    "demand",
    "demand_native",
    "components",
    "export_lines",
    "weight_sets",
    "boost_rules",
)
