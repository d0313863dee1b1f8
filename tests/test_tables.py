"""Tables stay consistent across failed, retried and resumed writes."""

import uuid
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfrank import adapt_feed, open_table, stage
from shelfrank.plans.catalog import catalog_scores
from shelfrank.plans.cleaning import join_demand
from shelfrank.schemas import TableLayout
from shelfrank.sources.inputs import SourceError
from shelfrank.sources.tables import SchemaError, VersionedTable
from shelfrank.storage.scratch import get_shared_folder, staging_scope
from tests.helpers import assert_same_rows, column, get_physical_plan, table, utc

DAY_PARTITIONED_LAYOUT = TableLayout(
    partition="day", day_of="at", cluster_by=("pn",), required=("pn",)
)


def records(spark, *rows):
    return table(
        spark,
        "pn string, at timestamp",
        [(pn, day and utc(f"2024-01-{day:02} 23:00")) for pn, day in rows],
    )


def held(target_table):
    return sorted(column(target_table.read(), "pn"))


def inject_task_failure(df):
    return df.repartition(2).selectExpr(
        "if(pn = 'bad', raise_error('lost'), pn) AS pn", "at"
    )


@pytest.fixture(params=["folder", "catalog"])
def location(request, tmp_path):
    return (
        str(tmp_path / "a table")
        if request.param == "folder"
        else f"default.t{uuid.uuid4().hex}"
    )


@pytest.mark.parametrize(
    "layout", [TableLayout(), DAY_PARTITIONED_LAYOUT], ids=["plain", "by day"]
)
def test_replace_is_atomic(spark, location, layout):
    target_table = open_table(spark, location, layout)
    assert not target_table.exists()
    target_table.replace(records(spark, ("a", 1), ("b", 2)))
    with pytest.raises(Exception, match="lost"):
        target_table.replace(inject_task_failure(records(spark, ("c", 1), ("bad", 2))))
    assert held(open_table(spark, location)) == ["a", "b"]
    target_table.replace(target_table.read().filter("pn = 'b'"))
    assert held(open_table(spark, location)) == ["b"]
    target_table.replace(records(spark).selectExpr("*", "1 AS added"))
    assert held(target_table) == []
    assert "added" in target_table.read().columns


def test_replace_partitions_does_not_rewrite_other_partitions(spark, location):
    target_table = open_table(spark, location, DAY_PARTITIONED_LAYOUT)
    target_table.replace_partitions(
        records(spark, ("a", 1), ("b", 2), ("undated", None))
    )
    other_partition_files = {
        path for path in target_table.read().inputFiles() if "2024-01-02" not in path
    }
    target_table.replace_partitions(records(spark, ("c", 2)))
    with pytest.raises(Exception, match="lost"):
        target_table.replace_partitions(
            inject_task_failure(records(spark, ("d", 1), ("bad", 1)))
        )
    assert held(target_table) == ["a", "c", "undated"]
    assert other_partition_files < set(target_table.read().inputFiles())
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(
        target_table.read().filter("day = DATE '2024-01-01'")
    )


def test_append_evolves_schema_and_inserts_only_missing_rows(spark, location):
    target_table = open_table(spark, location, DAY_PARTITIONED_LAYOUT)
    target_table.append_missing(records(spark, ("old", 1)))
    batch_df = records(spark, ("a", 1), ("a", 1), ("b", None), ("c", 3)).selectExpr(
        "*", "0.5D AS bonus"
    )
    target_table.append_missing(batch_df.limit(1))
    for _ in range(2):
        target_table.append_missing(batch_df)
    assert held(target_table) == ["a", "a", "b", "c", "old"]
    assert column(open_table(spark, location).read(), "bonus", "pn") == {
        "old": None,
        "a": 0.5,
        "b": 0.5,
        "c": 0.5,
    }


def test_append_rejects_type_changes_and_null_keys(spark, location):
    target_table = open_table(spark, location, DAY_PARTITIONED_LAYOUT)
    target_table.append_missing(records(spark, ("a", 1)))
    with pytest.raises(SchemaError, match="pn is int, not string"):
        target_table.append_missing(
            records(spark, ("b", 1)).selectExpr("7 AS pn", "at", "1 AS added")
        )
    with pytest.raises(Exception, match="pn must not be null"):
        target_table.append_missing(records(spark, ("b", 1), (None, 1)))
    assert (held(target_table), target_table.read().columns) == (
        ["a"],
        ["pn", "at", "day"],
    )


def test_partitioned_writes_to_unpartitioned_table_are_rejected(spark, location):
    open_table(spark, location).replace(
        records(spark, ("a", 1), ("b", 2)).selectExpr("*", "date(at) AS day")
    )
    target_table = open_table(spark, location, DAY_PARTITIONED_LAYOUT)
    for write in (target_table.replace_partitions, target_table.append_missing):
        with pytest.raises(SchemaError, match="not stored by day"):
            write(records(spark, ("c", 2)))
    assert held(target_table) == ["a", "b"]


def test_table_written_by_plain_spark_can_be_extended_and_replaced(spark, tmp_path):
    path = str(tmp_path / "theirs")
    records(spark, ("a", 1), ("b", 2)).selectExpr(
        "*", "date(at) AS day"
    ).write.partitionBy("day").parquet(path)
    target_table = open_table(spark, path, DAY_PARTITIONED_LAYOUT)
    target_table.replace_partitions(
        records(spark, ("c", 2)).selectExpr("*", "1 AS added")
    )
    assert column(target_table.read(), "added", "pn") == {"a": None, "c": 1}
    target_table.read().write.partitionBy("day").parquet(
        f"{path}/_incoming-1/contents=current"
    )
    assert held(target_table) == [
        "a",
        "c",
    ], "a replacement that was never swapped in must not count"
    target_table.replace(records(spark, ("d", 3)))
    assert held(target_table) == ["d"]


def test_dropping_partitions_does_not_delete_files(spark, tmp_path):
    directory_table = open_table(spark, str(tmp_path), DAY_PARTITIONED_LAYOUT)
    directory_table.replace(records(spark, ("a", 1), ("b", 2), ("undated", None)))
    catalog_table = directory_table.register(f"t{uuid.uuid4().hex}")
    assert set(catalog_table.days()) == {date(2024, 1, 1), date(2024, 1, 2), None}
    catalog_table.drop_days([date(2024, 1, 1), None])
    assert (held(catalog_table), held(directory_table)) == (["b"], ["b"])
    assert len(list(tmp_path.glob("*/_superseded-*/day=*/*.parquet"))) == 2


def test_managed_table_rejects_partition_drops_and_is_backed_up_on_replace(spark):
    table_name = f"t{uuid.uuid4().hex}"
    records(spark, ("theirs", 1)).selectExpr("*", "date(at) AS day").write.partitionBy(
        "day"
    ).saveAsTable(table_name)
    target_table = open_table(spark, table_name, DAY_PARTITIONED_LAYOUT)
    with pytest.raises(ValueError, match="not external"):
        target_table.drop_days([date(2024, 1, 1)])
    target_table.replace(records(spark, ("ours", 1)))
    [backup_name] = column(spark.sql(f"SHOW TABLES LIKE '{table_name}_*'"), "tableName")
    backup_path = column(
        spark.sql(f"DESCRIBE EXTENDED {backup_name}"), "data_type", "col_name"
    )["Location"]
    assert (held(target_table), column(spark.read.parquet(backup_path), "pn")) == (
        ["ours"],
        ["theirs"],
    )


@pytest.mark.parametrize(
    ("keep_for", "kept"), [(None, 6), (timedelta(hours=1), 6), (timedelta(0), 2)]
)
def test_writer_deletes_only_its_own_expired_versions(spark, tmp_path, keep_for, kept):
    VersionedTable(spark, str(tmp_path)).replace(records(spark, ("earlier run", 1)))
    target_table = VersionedTable(spark, str(tmp_path), keep_for=keep_for)
    for i in range(5):
        target_table.replace(records(spark, (str(i), 1)))
    versions = sorted(tmp_path.glob("version-*"))
    assert len(versions) == kept and held(open_table(spark, str(tmp_path))) == ["4"]
    assert column(spark.read.parquet(str(versions[0])), "pn") == ["earlier run"]


def test_staged_data_is_written_to_checkpoint_dir_and_deleted_on_scope_exit(spark):
    unscoped_df = stage(spark.range(3))
    with staging_scope():
        scoped_file = Path(
            stage(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not scoped_file.exists()
    assert unscoped_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_sources_accept_table_names_paths_and_dataframes(spark, tiny):
    spark.read.parquet(f"{tiny}/listings.parquet").createOrReplaceTempView("offers")
    expected_df = join_demand(spark, tiny)
    for demand_source in (
        f"{tiny}/demand.parquet",
        spark.read.parquet(f"{tiny}/demand.parquet"),
    ):
        assert_same_rows(
            join_demand(spark, {"listings": "offers", "demand": demand_source}),
            expected_df,
        )


def test_adapt_feed_generates_ids_and_maps_column_names(spark, tiny):
    listings_df, demand_df = (
        spark.read.parquet(f"{tiny}/{name}.parquet") for name in ("listings", "demand")
    )
    external_df = listings_df.drop("listing_id", "loaded_at").withColumnsRenamed(
        {"descr": "desc", "ts": "timestamp"}
    )
    sources = {
        "listings": adapt_feed(external_df, "listing_id"),
        "demand": adapt_feed(demand_df, "demand_id"),
    }
    assert_same_rows(
        join_demand(spark, sources).drop("listing_id"),
        join_demand(spark, tiny).drop("listing_id"),
    )
    assert (
        sources["listings"].select("listing_id").distinct().count()
        == external_df.distinct().count()
    )


def test_jobs_accept_array_typed_demand_feed(spark, awkward):
    array_df = spark.read.parquet(f"{awkward}/demand_native.parquet")
    json_df = array_df.selectExpr(
        "* EXCEPT (demand_totals)", "to_json(struct(demand_totals)) AS demand_totals"
    )
    array_sources, json_sources = (
        {"listings": f"{awkward}/listings.parquet", "demand": df}
        for df in (array_df, json_df)
    )
    assert_same_rows(
        join_demand(spark, array_sources), join_demand(spark, json_sources)
    )


def test_errors_name_missing_sources_and_columns(spark, tiny, tmp_path):
    listings_path = f"{tiny}/listings.parquet"
    for sources in (
        {"demand": "no_such_table"},
        {"demand": str(tmp_path / "nothing")},
        {"demand": str(tmp_path)},
        {},
    ):
        with pytest.raises(SourceError, match="source 'demand' is missing"):
            catalog_scores(spark, {"listings": listings_path, **sources})
    with pytest.raises(
        SourceError, match=r"source 'listings' lacks the columns \['moq'\]"
    ):
        catalog_scores(
            spark, {"listings": spark.read.parquet(listings_path).drop("moq")}
        )
