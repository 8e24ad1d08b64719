"""Compare every query that has an exact SQL equivalent against that SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from martwright.queries import refreshes
from martwright.queries.equivalents import equivalent_sql
from martwright.queries.index import all_queries
from tests.comparison import assert_matches_sql

QUERIES = all_queries()
STATEMENTS = equivalent_sql()

# These differ only in how they orchestrate the full refresh stages, so one dataset is enough.
REFRESH_VARIANTS = (
    refreshes.refresh_restart,
    refreshes.replay_from_raw,
    refreshes.rerun_idempotency_check,
)
CASES = [
    (name, tables)
    for tables in ("realistic_tables", "awkward_tables", "empty_tables")
    for name, query in QUERIES.items()
    if name in STATEMENTS
    and (tables == "realistic_tables" or query not in REFRESH_VARIANTS)
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Start the selected comparisons in a thread pool, since each alone leaves most cores idle."""

    def compare(name: str, folder: str) -> None:
        assert_matches_sql(QUERIES[name](spark, folder), STATEMENTS[name], folder)

    selected = (
        test for test in request.session.items if "comparisons" in test.fixturenames
    )
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"])
        for test in selected
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, tables): pool.submit(compare, name, request.getfixturevalue(tables))
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name, tables", CASES)
def test_query_matches_equivalent_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("tables", ["awkward_tables", "empty_tables"])
def test_operational_load_matches_sql_without_broadcast_joins(
    request, spark, configure, tables
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    name = "operational_load"
    folder = request.getfixturevalue(tables)
    assert_matches_sql(QUERIES[name](spark, folder), STATEMENTS[name], folder)


def test_every_sql_statement_has_matching_query():
    assert STATEMENTS.keys() <= QUERIES.keys()
