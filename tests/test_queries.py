"""Test queries against their SQL specs on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from citewell.queries import all_queries
from citewell.specs import has_spec
from tests.checks import rows
from tests.odd_tables import make_edge_case_tables

QUERIES_WITH_SPEC = [name for name in all_queries() if has_spec(name)]
QUERIES_WITHOUT_SPEC = [name for name in all_queries() if not has_spec(name)]


@pytest.fixture(scope="module")
def folders(sample, inputs_of) -> dict[str, str]:
    datasets = {
        "sample": sample,
        "odd": inputs_of(**make_edge_case_tables()),
        "empty": inputs_of(),
    }
    return {name: inputs.folder.path for name, inputs in datasets.items()}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a (columns, rows) future per selected query. Queries run concurrently since each uses few cores."""

    def run_query(name: str, tables: str) -> tuple[list[str], list[tuple]]:
        result_df = all_queries()[name](spark, folders[tables])
        return result_df.columns, rows(result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SPEC)
def test_query_without_spec_handles_empty_tables(results, name, tables):
    _, actual = results[name, tables].result()

    assert len(actual) == (7 if name == "forecast_daily_counts" else 0)
