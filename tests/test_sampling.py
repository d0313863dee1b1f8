"""Samples have the exact size, are unbiased, preserve row values, and depend only on the seed and the data."""

import math
from collections import Counter

import pytest

from shelfrank import Sampling
from shelfrank.operators import copies, sampling
from shelfrank.plans import common_sql as sql
from shelfrank.plans.steps import random_sample, sampling_methods
from tests.helpers import column


def assert_proportional_sample(sample, population):
    for group, group_size in Counter(population).items():
        expected = group_size * len(sample) / len(population)
        assert abs(sample.count(group) - expected) <= 5 * math.sqrt(expected) + 5, group


@pytest.mark.parametrize("size", [0, 1, 777, 20_000, 30_000])
def test_sample_has_exact_size_and_is_uniform(spark, size):
    sampled_ids = column(
        sampling.sample_rows(spark.range(20_000), size, ["id"], seed=1), "id"
    )
    assert len(set(sampled_ids)) == len(sampled_ids) == min(size, 20_000)
    assert_proportional_sample(
        [row_id // 2000 for row_id in sampled_ids],
        [row_id // 2000 for row_id in range(20_000)],
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    def sample_ids(df, seed):
        return set(column(sampling.sample_with_duplicates(df, 100, "id", seed), "id"))

    df = spark.range(5000)
    assert sample_ids(df, 1) == sample_ids(df.repartition(3), 1) != sample_ids(df, 2)


def test_duplicate_rows_are_sampled_independently(spark, monkeypatch):
    monkeypatch.setattr(copies, "COPIES_PER_BLOCK", 700)
    df = (
        spark.range(30_000)
        .selectExpr("if(id % 3 = 0, -1L, id) AS id")
        .selectExpr("id", "id * 2 AS payload")
    )
    sampled_rows = sampling.sample_with_duplicates(df, 3000, "id", seed=1).collect()
    assert len(sampled_rows) == 3000
    assert all(row.payload == row.id * 2 for row in sampled_rows)
    assert max(Counter(row.id for row in sampled_rows if row.id >= 0).values()) == 1
    assert_proportional_sample(
        [row.id < 0 for row in sampled_rows],
        [row_id % 3 == 0 for row_id in range(30_000)],
    )


ORDERABLE_WITH_DEMAND_SQL = f"""
    SELECT pn, pn_clean, descr, category, manuf, inventory, leadtime_weeks, moq, source_type, datasheet,
        coalesce(demand_all_time, 0) AS demand_all_time,
        {sql.nan_to_null("demand_totals[1].demand_index")} AS demand_index, listing_id, leadtime
    FROM {sql.LISTINGS} LEFT JOIN (FROM demand_native {sql.qualify_first_row("pn", sql.LATEST_DEMAND_ORDER)}) USING (pn)
    WHERE pn <> '' AND {sql.on_or_after("ts", "2024-02-02")} AND (inventory > 0 OR moq < 10000)"""


def test_unknown_sampling_method_raises(spark):
    with pytest.raises(ValueError, match="unknown sampling method"):
        sampling.sample(spark.range(3), Sampling("lucky"), ["id"])
