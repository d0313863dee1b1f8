"""Results stay correct when shuffle output is lost, as happens on executor failure.

Spark recomputes the lost stages but keeps the output of tasks that had already finished. That is safe only
if partitioning is deterministic, so that the retry assigns every row to the same partition as before.
"""

import pytest

from shelfrank.jobs import JOBS
from tests.helpers import CLUSTER_LIKE_CONF, assert_stable_after_shuffle_loss


@pytest.mark.parametrize(
    "name", ["join_demand", "catalog_scores", "unnormalized_scores"]
)
def test_partitioning_is_deterministic_after_shuffle_loss(
    spark, small, configured, name
):
    keys_by_table = {
        "listings": "listing_id",
        "demand": "demand_id",
        "components": "row_id",
    }
    sources = {
        table: spark.read.parquet(f"{small}/{table}.parquet").repartition(5, key)
        for table, key in keys_by_table.items()
    }
    with configured(CLUSTER_LIKE_CONF):
        assert_stable_after_shuffle_loss(JOBS[name](spark, sources))
