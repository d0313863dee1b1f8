"""Test quantiles, ranks, joins and part families against brute force, forcing their large-table code paths."""

import random
import re

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfrank.operators import joins, ranking
from shelfrank.operators.columns import union_by_name
from shelfrank.operators.families import families
from shelfrank.operators.joins import (
    skew_left_join,
    join_lookup,
    null_safe_join,
    anti_join,
)
from shelfrank.operators.listings import newest_listing
from shelfrank.operators.quantiles import grouped_quantiles, quantiles
from shelfrank.operators.ranking import (
    PERCENTILE,
    RANK_FROM_TOP,
    sort_by_score_desc,
    with_row_number,
    with_rank_metrics,
)
from tests.helpers import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    column,
    get_physical_plan,
    table,
)

QUANTILE_LEVELS = (0.0, 0.1, 0.25, 0.5, 0.75, 1.0)

_rng = np.random.default_rng(3)
DISTRIBUTIONS = {
    "long tail": _rng.lognormal(3, 4, 4002),
    "narrow band far from zero": 1e12 + _rng.random(4002),
    "neighbouring doubles": 1 + _rng.integers(0, 500, 4002) * np.finfo(float).eps,
    "clusters within clusters": np.array([1 + 1e-6, *(1 + 1e-11 * _rng.random(4001))]),
    "a third tied": np.where(_rng.random(4002) < 1 / 3, -0.0, _rng.normal(size=4002)),
    "extremes": _rng.choice([-1e305, -5e-324, 0.0, 5e-324, 1e295, 1e300, 1e305], 4002),
}


def get_max_partition_fraction(df):
    partition_sizes = column(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


def test_quantiles_are_exact_for_any_distribution(spark):
    df = spark.createDataFrame(pd.DataFrame(DISTRIBUTIONS))
    actual = quantiles(
        df, {name: f"`{name}`" for name in DISTRIBUTIONS}, QUANTILE_LEVELS
    )
    for name, values in DISTRIBUTIONS.items():
        np.testing.assert_array_max_ulp(
            actual[name], np.quantile(values, QUANTILE_LEVELS), maxulp=1
        )


def test_grouped_quantiles_are_exact_and_include_null_group(spark, configured):
    groups = {
        **DISTRIBUTIONS,
        None: DISTRIBUTIONS["narrow band far from zero"][:77],
        "single": np.array([4.0]),
    }
    df = table(
        spark,
        "kind string, x double",
        [(name, x) for name, values in groups.items() for x in values],
    )
    with configured(CLUSTER_LIKE_CONF):
        actual = column(
            grouped_quantiles(df, {"q": "x"}, QUANTILE_LEVELS, ["kind"]), "q", "kind"
        )
    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        np.testing.assert_array_max_ulp(
            actual[name], np.quantile(values, QUANTILE_LEVELS), maxulp=1
        )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.one_of(st.none(), st.floats()), min_size=1, max_size=30))
def test_min_median_and_max_are_exact_for_arbitrary_doubles(spark, values):
    valid_values = sorted(
        value for value in values if value is not None and value == value
    )
    odd_sample = valid_values[: len(valid_values) - 1 + len(valid_values) % 2]
    df = table(spark, "x double", [(x,) for x in [*odd_sample, None, float("nan")]])
    expected = (
        {"x": [odd_sample[0], odd_sample[len(odd_sample) // 2], odd_sample[-1]]}
        if odd_sample
        else {}
    )
    assert quantiles(df, {"x": "x"}, [0, 0.5, 1]) == expected


@pytest.mark.parametrize("by", [[], ["kind"]])
@pytest.mark.parametrize("rounded", [False, True])
def test_rank_metrics_match_pandas(spark, configured, by, rounded):
    kinds = _rng.choice([None, "a", "a", "b"], 3000)
    pdf = pd.DataFrame(
        {"kind": kinds, "x": DISTRIBUTIONS["a third tied"][:3000].round(2)}
    )
    scores = pdf.groupby(by, dropna=False).x if by else pdf.x
    ranks = scores.rank(method="min", ascending=False).astype(int)
    expected = pdf.assign(pct=scores.rank(pct=True) * 100, place=ranks)
    with configured(CLUSTER_LIKE_CONF):
        df = table(spark, "kind string, x double", pdf.itertuples(index=False))
        ranked_df = with_rank_metrics(
            df, "x", {"pct": PERCENTILE, "place": RANK_FROM_TOP}, by, rounded
        )
        schema = "kind string, x double, pct double, place long"
        assert_same_rows(
            ranked_df, table(spark, schema, expected.itertuples(index=False))
        )


def test_row_numbers_are_consecutive_across_range_partitions(spark, configured):
    with configured(CLUSTER_LIKE_CONF):
        numbered_df = with_row_number(
            spark.range(5000).selectExpr("id", "id % 3 AS x"),
            [F.desc("x"), "id"],
            "place",
        )
        actual = column(numbered_df, "id", "place")
    assert actual == dict(
        enumerate(sorted(range(5000), key=lambda i: (-(i % 3), i)), 1)
    )


def test_large_top_n_uses_distributed_sort(spark, monkeypatch):
    monkeypatch.setattr(ranking, "MOST_LEADERS_MERGED", 10)
    top_df = ranking.top_n_rows(spark.range(500), [F.desc("id")], 50, "place")
    assert list(map(tuple, top_df.collect())) == [
        (500 - rank, rank) for rank in range(1, 51)
    ]
    assert "TakeOrdered" not in get_physical_plan(top_df)


@pytest.mark.parametrize(
    "value",
    ["id * id", "if(id % 3 = 0, 7, 1)", "1000000000000 + id", "if(id < 5, id, NULL)"],
)
def test_top_n_prefilter_keeps_top_rows_and_bounds_candidate_count(
    spark, monkeypatch, value
):
    monkeypatch.setattr(ranking, "SPARE_CONTENDERS", 20)
    df = spark.range(30_000).selectExpr("id", f"{value} AS value")
    candidate_ids = set(
        column(df.where(ranking.top_n_prefilter(df, ["value", "~id"], 50)), "id")
    )
    assert (
        set(column(df.orderBy(F.desc("value"), "id").limit(50), "id")) <= candidate_ids
        and len(candidate_ids) <= 70
    )


def test_detects_all_hot_keys_regardless_of_count(spark, configured):
    with configured({"spark.sql.shuffle.partitions": "400"}):
        assert len(joins._find_hot_keys(spark.range(3_000_000), "id % 150")) == 150


def test_sort_spreads_tied_scores_across_partitions(spark, configured):
    with configured(CLUSTER_LIKE_CONF):
        df = sort_by_score_desc(
            spark.range(0, 40_000, 1, 16).selectExpr(
                "if(id % 4 = 0, id, 7) AS priority_score"
            )
        )
        partition_sizes = pd.Series(
            column(df.selectExpr("spark_partition_id() AS task"), "task")
        ).value_counts()
    assert partition_sizes.max() < 0.25 * 40_000


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_join_matches_unsalted_join(spark, configured, how, match_nulls):
    key_expr = "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE int(id % 997) END"
    df = spark.range(0, 8000, 1, 8).selectExpr(f"{key_expr} AS k", "id")
    lookup_df = table(
        spark, "k long, v long", [(7, -7), (None, -1), *((k, k) for k in range(500))]
    )
    with configured(CLUSTER_LIKE_CONF):
        joined_df = join_lookup(df, lookup_df, ["k"], how, match_nulls)
        assert "_salt" in get_physical_plan(joined_df)
        assert_same_rows(
            joined_df,
            (
                null_safe_join(df, lookup_df, ["k"], how)
                if match_nulls
                else df.join(lookup_df, "k", how)
            ),
        )


def test_salted_join_handles_sessions_with_different_shuffle_partitions(
    spark, configured
):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "13")
    df = other_session.range(0, 9000, 1, 16).selectExpr("0L AS id")
    with configured(CLUSTER_LIKE_CONF):
        assert join_lookup(df, spark.range(10), ["id"], "inner").count() == 9000


def test_salted_join_spreads_duplicate_rows_across_partitions(spark, configured):
    df = spark.range(0, 90_000, 1, 16).selectExpr("if(id % 3 = 0, 0L, id) AS k")
    lookup_df = spark.range(90_000).selectExpr("id AS k", "id AS v")
    with configured(CLUSTER_LIKE_CONF):
        assert get_max_partition_fraction(df.join(lookup_df, "k")) > 1 / 3
        assert (
            get_max_partition_fraction(join_lookup(df, lookup_df, ["k"], "inner"))
            < 0.25
        )


def test_skew_left_join_handles_hot_keys_on_either_side(spark, configured):
    def make_skewed_df(hot_key, name):
        key_expr = f"CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN 'only {name}' WHEN 2 THEN string(id) ELSE '{hot_key}' END"
        return spark.range(0, 60_000, 1, 16).selectExpr(
            f"{key_expr} AS k", f"id AS {name}"
        )

    left_df = make_skewed_df(2, "a")
    right_df = make_skewed_df(8, "b")
    with configured(CLUSTER_LIKE_CONF):
        joined_df = skew_left_join(left_df, right_df, "k")
        unsalted_df = left_df.join(right_df, "k", "left")
        assert_same_rows(joined_df, unsalted_df)
        assert (
            get_max_partition_fraction(joined_df)
            < 0.25
            < get_max_partition_fraction(unsalted_df)
        )


def test_anti_join_broadcasts_small_input_to_avoid_shuffling_stored_keys(
    spark, configured
):
    incoming_df = spark.range(99_990, 100_005)
    stored_df = spark.range(100_000)
    with configured({"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        unmatched_df = anti_join(incoming_df, stored_df, ["id"])
        assert re.search("BroadcastHashJoin.*LeftSemi", get_physical_plan(unmatched_df))
        assert sorted(column(unmatched_df, "id")) == list(range(100_000, 100_005))


def test_newest_listing_applies_window_group_limit_before_shuffle(spark, tiny):
    plan = get_physical_plan(
        newest_listing(spark.read.parquet(f"{tiny}/listings.parquet"))
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_union_by_name_keeps_duplicates_and_allows_missing_columns(spark):
    union_df = union_by_name(
        [table(spark, "a int, b int", [(1, 2), (1, 2)]), table(spark, "b int", [(2,)])]
    )
    assert_same_rows(
        union_df, table(spark, "a int, b int", [(1, 2), (1, 2), (None, 2)])
    )


def test_families_finds_connected_components_in_chain_and_star_graphs(spark):
    names = [f"c{i:03}" for i in range(120)]
    random.Random(5).shuffle(names)
    chain = [(f"link{i:03}", name) for i in range(119) for name in names[i : i + 2]]
    star = [(f"spoke{i:04}", name) for i in range(2000) for name in ("hub", f"{i}")]
    isolated = [
        ("hub", None),
        ("x", ""),
        ("y", ""),
        (None, "hub"),
        ("", names[0]),
        ("", "hub"),
    ]
    families_df = families(
        table(spark, "pn string, pn_clean string", chain + star + isolated + chain)
    )
    expected = {(pn, "link000", 119) for pn, _ in chain} | {
        (pn, "spoke0000", 2000) for pn, _ in star
    }
    assert sorted(map(tuple, families_df.collect())) == sorted(
        expected | {(pn, pn, 1) for pn in ("hub", "x", "y")}
    )
