"""Every deterministic job returns the same rows as its reference SQL query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfrank.jobs import JOBS
from shelfrank.plans import exports
from shelfrank.plans.common_sql import CHANGED_ROWS
from tests.helpers import (
    assert_same_rows,
    column,
    get_physical_plan,
    run_duckdb_query,
    get_reference_sql,
    written_plans,
)

DETERMINISTIC_JOBS = [name for name, job in JOBS.items() if get_reference_sql(job)]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "GlobalLimit",
)

# For the edge-case dataset, disable automatic broadcast joins to get the physical plans of a large cluster,
# and use a non-UTC session time zone, which must not affect any result.
SPARK_CONF_BY_DATASET = {
    "awkward": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
}


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield a future with the result rows and all physical plans for each selected test case.

    Small jobs spend most of their time waiting, so they run concurrently.
    """

    def run_job(name, data_dir, spark_conf):
        session = spark.newSession()
        for key, value in spark_conf.items():
            session.conf.set(key, value)
        result = JOBS[name](session, data_dir)
        return result.toArrow(), "".join(
            [get_physical_plan(result), *plans.pop(session, [])]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    with written_plans() as plans, ThreadPoolExecutor(5) as pool:
        yield {
            (name, tables): pool.submit(
                run_job,
                name,
                request.getfixturevalue(tables),
                SPARK_CONF_BY_DATASET.get(tables, {}),
            )
            for name, tables in (
                (case["name"], case["tables"]) for case in selected_cases
            )
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
@pytest.mark.parametrize("name", DETERMINISTIC_JOBS)
def test_job_matches_reference_sql(request, outcomes, name, tables):
    actual, plan = outcomes[name, tables].result()
    assert_same_rows(
        actual,
        run_duckdb_query(
            request.getfixturevalue(tables), get_reference_sql(JOBS[name])
        ),
    )
    assert tables == "empty" or not [
        operator for operator in UNSCALABLE_OPERATORS if operator in plan
    ]


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in DETERMINISTIC_JOBS]
)
def test_jobs_without_reference_sql_handle_empty_tables(outcomes, name, tables):
    actual, _ = outcomes[name, tables].result()
    assert actual.num_rows == {"approx_active_parts": 160, "fitted_weights": 6}.get(
        name, 0
    )


@pytest.mark.parametrize(
    ("name", "ordered_by"),
    [
        ("catalog_scores", "priority_score"),
        ("priority_scores", "priority_score"),
        ("top_parts", "priority_score"),
        ("consensus_ranking", "avg_score"),
        ("score_analysis", "score_date"),
    ],
)
def test_results_are_sorted_descending(spark, tiny, configured, name, ordered_by):
    with configured({"spark.sql.adaptive.enabled": "false"}):
        values = column(JOBS[name](spark, tiny), ordered_by)
    assert values == sorted(values, reverse=True)


def test_csv_export_does_not_recompute_join(spark, tiny, monkeypatch):
    plans, write_csv = [], exports.write_csv
    monkeypatch.setattr(
        exports,
        "write_csv",
        lambda df, path: (plans.append(get_physical_plan(df)), write_csv(df, path)),
    )
    exports.scores_csv_export(spark, tiny)
    assert plans and "listings.parquet" not in plans[-1]
