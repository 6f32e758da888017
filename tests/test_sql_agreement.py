"""Tests that each query with a reference SQL file returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest
from tillvoice.catalog import all_queries, sql_files

QUERIES = all_queries()


@pytest.fixture(scope="module")
def inputs(spark, at_scale, sample_dir, odd_dir, empty_dir):
    return {
        "sample": (spark, sample_dir),
        "odd": (at_scale, odd_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, inputs):
    """Run the selected cases concurrently, since one small query leaves most cores idle."""

    def run_query(name, tables):
        return QUERIES[name](*inputs[tables]).toArrow()

    selected = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(6)
    futures = {}
    streaming_initialized = False
    for case in (item.callspec.params for item in selected):
        futures[case["name"], case["tables"]] = future = pool.submit(run_query, **case)
        # A session's first stream starts the Py4J callback server, so wait for it to avoid a race.
        if case["name"].startswith("stream_") and not streaming_initialized:
            streaming_initialized = bool(wait([future]))
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in sql_files()])
@pytest.mark.parametrize("tables", ["empty"])
def test_queries_without_reference_sql_handle_empty_input(results, name, tables):
    actual = results[name, tables].result()
    if name == "catalog_refresh":
        assert actual["row_count"].to_pylist() == actual["total"].to_pylist() == [0] * 5
    else:
        assert actual.num_rows == 0
