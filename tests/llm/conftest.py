"""Fixtures for the corpus operators."""

import pytest

from shelfrank.llm.similarity import crowds, verification


@pytest.fixture(autouse=True)
def few_partitions(configured):
    with configured({"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(params=["roomy", "cramped"])
def task_limits(request, monkeypatch, configured):
    """Run with the default limits, then with limits low enough to force tiling, blocking and salted joins on a small corpus."""
    use_low_limits = request.param == "cramped"
    if use_low_limits:
        monkeypatch.setattr(crowds, "BLOCK", 8)
        monkeypatch.setattr(verification, "BLOCK_ELEMENTS", 256)
    with configured(
        {"spark.sql.autoBroadcastJoinThreshold": "-1"} if use_low_limits else {}
    ):
        yield request.param
