"""Test named queries on sample, edge-case and empty data, using reference SQL where available."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from marketlake.plans.registry import expected_sql, named_queries
from tests.support.compare import assert_same_rows, sql_result

QUERIES = named_queries()
SQL = expected_sql()
# These queries return estimates, fitted model output or file counts and are tested separately.
WITHOUT_SQL = {
    "approx_distinct_counts",
    "approx_price_quantiles",
    "approx_similar_coins",
    "coin_behaviour_clusters",
    "market_factors",
    "quote_anomaly_scores",
    "silver_compaction",
    "volatility_forecast",
}
EMPTY_INPUT_ROW_COUNTS = {"catalog_lake_tables": 1, "silver_column_profile": 19}


@pytest.fixture(scope="class")
def results(spark, request):
    """Yield futures by name for the test class's queries, run concurrently in separate sessions."""
    data_dir = request.getfixturevalue(request.cls.data)
    class_tests = (test for test in request.session.items if test.cls is request.cls)
    query_names = [test.callspec.params["name"] for test in class_tests]

    def run_query(name):
        return QUERIES[name](spark.newSession(), data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


class TestOnOddRows:
    data = "odd_dir"

    @pytest.mark.parametrize("name", QUERIES)
    def test_result(self, name, results, request):
        result = results[name].result()
        assert result.num_rows > 0
        if name in SQL:
            assert_same_rows(
                result, sql_result(name, request.getfixturevalue(self.data))
            )


class TestOnSampleData(TestOnOddRows):
    data = "sample_dir"


class TestOnEmptyTables:
    data = "empty_dir"

    @pytest.mark.parametrize("name", QUERIES)
    def test_result(self, name, results):
        assert results[name].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_every_query_has_docstring():
    assert all(inspect.getdoc(query) for query in QUERIES.values())
