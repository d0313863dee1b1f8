"""Test helpers for building small DataFrames and comparing results."""

import importlib
import itertools
import math
from collections import defaultdict
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.sources.tables import FolderTable, VersionedTable

# Disable broadcast joins and AQE so that small tables are shuffled like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


# The frozen current time for the sample tables.
NOW = utc("2024-02-09 23:59:59")


def table(spark, schema, rows):
    """Create a DataFrame from tuples, or from dicts that may omit columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def column(df, name, key=None):
    """Collect a column's values as a list, or as a dict keyed by the ``key`` column."""
    records = df.toArrow().to_pylist()
    return (
        {record[key]: record[name] for record in records}
        if key
        else [record[name] for record in records]
    )


def get_reference_sql(job):
    """Return a job's DuckDB reference query, or None if its result is not exactly determined."""
    try:
        return getattr(
            importlib.import_module(f"{job.__module__}_sql"), job.__name__.upper(), None
        )
    except ModuleNotFoundError:
        return None


def run_duckdb_query(folder, query, **extra_tables):
    """Run a DuckDB query over the Parquet files in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        for name, data in extra_tables.items():
            connection.register(name, data)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two tables have the same columns and rows, ignoring row order, within floating-point tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual.column_names}\n{actual_row}\n{expected_row}"


def _sort_rows(arrow_table):
    def sort_key(row):
        non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
        return non_float_reprs, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    columns = [
        [None if value != value else value for value in values.to_pylist()]
        for values in arrow_table.columns
    ]
    sortable_columns = [
        [
            value.timestamp() if isinstance(value, datetime) else value
            for value in values
        ]
        for values in columns
    ]
    return [
        row
        for _, row in sorted(
            zip(map(sort_key, zip(*sortable_columns)), zip(*columns)),
            key=lambda pair: pair[0],
        )
    ]


def _same_value(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_stable_after_shuffle_loss(df):
    """Simulate executor loss by discarding all shuffle output, and assert that every row keeps its partition."""
    spark_context = df.sparkSession._jsc.sc()
    tracker = spark_context.env().mapOutputTracker()
    with_partition_id_df = df.selectExpr("*", "spark_partition_id() AS task")
    first_shuffle_id = spark_context.newShuffleId()
    expected = with_partition_id_df.toArrow()
    shuffle_ids = [
        shuffle_id
        for shuffle_id in range(first_shuffle_id, spark_context.newShuffleId())
        if tracker.containsShuffle(shuffle_id)
    ]
    for shuffle_id in shuffle_ids:
        tracker.unregisterAllMapAndMergeOutput(shuffle_id)
    assert_same_rows(with_partition_id_df.toArrow(), expected)
    assert any(tracker.getNumAvailableOutputs(shuffle_id) for shuffle_id in shuffle_ids)


@contextmanager
def written_plans():
    """Capture the physical plan of every Parquet write in the block, including staging, grouped by session."""
    plans = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans[writer._spark].append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield plans


@contextmanager
def stopping(after_writes):
    """Inject a failure once ``after_writes`` table writes have completed, and expect the block to raise it."""
    write_counter = itertools.count(1)

    def inject_failure(write):
        def wrapper(*args, **kwargs):
            write_number = next(write_counter)
            if write_number <= after_writes:
                write(*args, **kwargs)
            if write_number >= after_writes:
                raise RuntimeError("stopped for the test")

        return wrapper

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        for method_name in ("replace", "replace_partitions", "append_missing"):
            patch.setattr(
                FolderTable,
                method_name,
                inject_failure(getattr(FolderTable, method_name)),
            )
        patch.setattr(VersionedTable, "replace", inject_failure(VersionedTable.replace))
        yield
