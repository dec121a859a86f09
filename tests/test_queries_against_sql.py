"""Compare each query with its reference SQL on the shared, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from tests.awkward_tables import generate_edge_case_tables, write_data_folder
from tests.support import as_if_large, assert_matches_sql, get_physical_plan
from tillbook.errors import MissingInputError
from tillbook.queries.catalog import QUERIES
from tillbook.queries.statements import has_statement

QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def compare(spark, name, folder):
    result_df = QUERIES[name](spark, str(folder))
    plan = get_physical_plan(result_df)
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]
    assert_matches_sql(
        result_df, name, **{path.stem: path for path in folder.glob("*.parquet")}
    )


@pytest.fixture(scope="module", params=["shared", "awkward", "empty"])
def tables(request):
    return request.param


@pytest.fixture(scope="module")
def comparisons(request, tables, spark, data_root, tmp_path_factory):
    """Run the selected comparisons in a thread pool, since each mostly waits on tiny Spark jobs."""
    folder = data_root / "sf0.01"
    if tables != "shared":
        records = generate_edge_case_tables() if tables == "awkward" else {}
        folder = write_data_folder(tmp_path_factory.mktemp(tables), records)
    cases = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    query_names = [case["name"] for case in cases if case["tables"] == tables]
    with as_if_large(spark) if tables == "awkward" else nullcontext():
        pool = ThreadPoolExecutor(max_workers=6)
        yield {name: pool.submit(compare, spark, name, folder) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, tables, name):
    expects_error = (tables, name) == ("empty", "sheet_ingest")
    with pytest.raises(MissingInputError) if expects_error else nullcontext():
        comparisons[name].result()
