"""Run every query on three datasets and compare it with its SQL definition, if it has one."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from pagetide.plans.catalog import QUERIES
from pagetide.plans.definitions import has_definition, build_sql_definition
from pagetide.session import session_settings
from tests.comparison import assert_matches_sql
from tests.support import TINY_LIMITS, get_executed_plan, written_plans

# The edge-case dataset also exercises skew handling and a time zone with daylight saving time.
SETTINGS = {
    "sample_dir": {},
    "awkward_dir": {**TINY_LIMITS, "spark.sql.session.timeZone": "America/Los_Angeles"},
    "empty_dir": {},
}
SLOW_OPERATORS = ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def check_plan(plan: str) -> None:
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]


def check_query(spark: SparkSession, name: str, data_dir: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    check_plan(get_executed_plan(result_df))
    if has_definition(name):
        assert_matches_sql(result_df, build_sql_definition(name), data_dir)
    else:
        result_df.toArrow()


@pytest.fixture(scope="module", params=SETTINGS)
def checks(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[str, Future]]:
    """Run the selected checks on one dataset concurrently, since each leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_query
        and item.callspec.params["checks"] == request.param
    ]
    settings = session_settings(spark, SETTINGS[request.param])
    with settings, written_plans(check_plan), ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(check_query, spark, name, data_dir)
            for name in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query(checks: dict[str, Future], name: str) -> None:
    checks[name].result()
