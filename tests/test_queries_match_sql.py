"""Check that queries with reference SQL match it in columns, types, rows and ordering."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from barlytics.errors import DataQualityError
from barlytics.queries.catalog import all_queries, has_sql, sql_for
from tests.odd_tables import write_odd_tables, write_tables
from tests.support import assert_same_rows, in_order, run_sql, arrow_to_tuples

QUERIES = all_queries()

# These queries sum unrounded doubles, so their low-order bits depend on summation order.
UNROUNDED_SUM_QUERIES = {
    "volume_spike_moves",
    "market_index",
    "cross_market_correlation",
    "signal_backtest",
}

# These queries run a job that raises DataQualityError on empty input.
NON_EMPTY_QUERIES = {
    "extract_bars",
    "transform_bars",
    "transform_bar_files",
    "transform_findings",
    "load_prices",
    "load_report",
    "metadata_listing",
    "join_metadata",
    "append_audit",
    "publish_reports",
    "publish_dashboard",
}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def kind(request):
    return request.param


@pytest.fixture(scope="module")
def tables(kind, data_dir, tmp_path_factory):
    if kind == "sample":
        return data_dir
    write = write_odd_tables if kind == "odd" else write_tables
    return write(tmp_path_factory.mktemp(kind))


@pytest.fixture(scope="module")
def results(request, spark, kind, tables):
    """Run the selected queries concurrently, since each leaves most cores idle on small tables."""
    selected = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in selected]
    names = [case["name"] for case in cases if case["kind"] == kind]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda n: QUERIES[n](spark, tables).toArrow(), name)
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query(results, kind, tables, name):
    if kind == "empty" and name in NON_EMPTY_QUERIES:
        with pytest.raises(DataQualityError):
            results[name].result()
    elif has_sql(name):
        assert_matches_sql(results[name].result(), tables, name)
    elif kind == "sample":
        assert results[name].result().num_rows > 0
    else:
        assert results[name].exception() is None


def assert_matches_sql(actual, tables, name):
    sql = sql_for(name)
    expected = run_sql(tables, sql)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    normalize = list if sql.splitlines()[-1].startswith("ORDER BY") else in_order
    tolerance = 1e-10 if name in UNROUNDED_SUM_QUERIES else 0
    assert_same_rows(
        normalize(arrow_to_tuples(actual)),
        normalize(arrow_to_tuples(expected)),
        tolerance,
    )
