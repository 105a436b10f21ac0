"""Compare every exact query with its reference SQL on supplied and handcrafted datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cutover.queries import all_queries
from cutover.queries.statements import has_statement, build_statement
from tests.support import assert_tables_equal, run_sql_statement

QUERIES = {name: query for name, query in all_queries().items() if has_statement(name)}
DEPENDENCY_QUERIES = [
    name for name in QUERIES if "\ndependencies AS" in build_statement(name)
]
DATE_DEPENDENT_QUERIES = (
    "refresh_task_report",
    "stale_commitments",
    "team_finish_forecast",
    "weekly_burnup",
)
CASES = [
    *((dataset, name) for dataset in ("odd", "empty", "sf0.001") for name in QUERIES),
    *(("tangled", name) for name in DEPENDENCY_QUERIES),
    *(("small", name) for name in DATE_DEPENDENT_QUERIES),
    *(
        ("untouched", name)
        for name in ("task_report", "status_upsert", "stream_status_shares")
    ),
]


@pytest.fixture(scope="module")
def results(request, spark, folder_of):
    """Run the selected cases concurrently, as one query on such small tables leaves most cores idle."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["dataset"], case["name"]): pool.submit(
            run_query, case["name"], folder_of(case["dataset"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("dataset", "name"), CASES)
def test_query_matches_reference_sql(results, folder_of, dataset, name):
    assert_tables_equal(
        results[dataset, name].result(), run_sql_statement(name, folder_of(dataset))
    )
