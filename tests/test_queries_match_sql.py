"""Tests that each query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.odd_tables import generate_edge_case_rows
from tests.support import assert_matches_sql, write_tables
from tieout.queries.catalog import get_all_queries
from tieout.scaling.groups import ROWS_PER_TASK_SETTING

QUERIES = get_all_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := vars(importlib.import_module(f"{query.__module__}_sql")).get(
            name.upper()
        )
    )
}
SKEW_AWARE_QUERIES = """
    price_coverage missing_prices price_exceptions price_detail price_daily_summary
    price_quality_rollup dashboard tag_highlights price_qa_run duplicate_items match_items
    match_waterfall posting_error_causes break_drilldown misposting_clusters audit_sample
    master_history
""".split()

CASES = [
    (dataset, name) for dataset in ("realistic", "odd", "empty") for name in STATEMENTS
]
CASES += [("hot", name) for name in SKEW_AWARE_QUERIES]


@pytest.fixture(scope="module")
def setups(spark, sample_dir, tmp_path_factory):
    """Map each dataset name to its Spark session and data directory."""
    edge_case_dir = write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_rows()
    )
    dst_session = spark.newSession()
    skew_session = spark.newSession()
    # Timestamps are timezone-naive, so a session time zone with DST must not affect results.
    dst_session.conf.set("spark.sql.session.timeZone", "America/New_York")
    skew_session.conf.set(ROWS_PER_TASK_SETTING, 6)
    return {
        "realistic": (spark, sample_dir),
        "odd": (dst_session, edge_case_dir),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"), {})),
        "hot": (skew_session, edge_case_dir),
    }


@pytest.fixture(scope="module")
def comparisons(request, setups):
    """Run the selected cases concurrently, since none is large enough to saturate Spark."""

    def compare(dataset, name):
        session, data_dir = setups[dataset]
        return assert_matches_sql(
            QUERIES[name](session, data_dir), data_dir, STATEMENTS[name]
        )

    tests = [test for test in request.session.items if test.module is request.module]
    selected_cases = [test.callspec.params["case"] for test in tests]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(comparisons, case):
    n_rows = comparisons[case].result()
    if case[0] == "realistic":
        assert n_rows > 0
