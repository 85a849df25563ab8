"""Check each catalog query against its reference SQL, or its guarantees if it has no exact result."""

import importlib
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from airlattice.queries.catalog import all_queries
from tests import guarantees
from tests.support import assert_same_rows, huge_data_paths, run_sql, shared_dataset

QUERIES = all_queries()


@pytest.fixture(scope="module", params=["ordinary", "awkward", "empty"])
def runs(request, spark, awkward_dir, empty_dir):
    """Run the selected queries concurrently on one dataset, since planning dominates run time."""
    data_dirs = {
        "ordinary": shared_dataset("sf0.001"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    data_dir = data_dirs[request.param]
    selected_params = (
        t.callspec.params for t in request.session.items if t.module is request.module
    )
    query_names = [
        params["name"] for params in selected_params if params["runs"] == request.param
    ]

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    code_path_overrides = (
        huge_data_paths(spark) if request.param == "awkward" else nullcontext()
    )
    with code_path_overrides, ThreadPoolExecutor(4) as pool:
        yield data_dir, {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query(runs, name, empty_dir):
    data_dir, futures = runs
    result = futures[name].result()
    assert result.num_rows or data_dir == empty_dir
    if hasattr(guarantees, name):
        getattr(guarantees, name)(result, data_dir)
    else:
        sql_module = importlib.import_module(f"{QUERIES[name].__module__}_sql")
        assert_same_rows(result, run_sql(getattr(sql_module, name.upper()), data_dir))
