"""Check that every query with an exact result matches its reference SQL."""

import pytest
from skyledger.plans.reports import queries as reports
from skyledger.plans.reports import sql as reports_sql
from skyledger.plans.transform import queries as transform
from skyledger.plans.transform import sql as transform_sql
from skyledger.schemas import OBSERVATIONS
from skyledger.streaming import queries as streaming
from skyledger.streaming import sql as streaming_sql
from tests.compare import assert_tables_equal, run_sql

ORDERED_QUERIES = {
    reports.temperature_trends: reports_sql.TEMPERATURE_TRENDS,
    reports.peak_hour: reports_sql.PEAK_HOUR,
    reports.precip_visibility: reports_sql.PRECIP_VISIBILITY,
}

# Query -> (reference SQL, number of distinct processing_time values, one per run or batch).
TIMESTAMPED_QUERIES = {
    transform.transform_incremental: (transform_sql.ADDED_ROWS, 1),
    transform.full_rebuild: (transform_sql.FLATTENED_SLOTS, 1),
    streaming.stream_ingest: (streaming_sql.FIRST_READABLE_ROWS, 3),
}


def parametrize_queries(queries: dict):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@parametrize_queries(ORDERED_QUERIES)
def test_matches_sql_including_row_order(spark, data_dir, query):
    assert_tables_equal(
        query(spark, data_dir), run_sql(ORDERED_QUERIES[query], data_dir), ordered=True
    )


@parametrize_queries(TIMESTAMPED_QUERIES)
def test_matches_sql_with_one_processing_time_per_run(spark, data_dir, query):
    statement, expected_runs = TIMESTAMPED_QUERIES[query]
    result_df = query(spark, data_dir)
    assert result_df.columns == OBSERVATIONS.names
    assert (
        result_df.select("processing_time").distinct().dropna().count() == expected_runs
    )
    assert_tables_equal(result_df.drop("processing_time"), run_sql(statement, data_dir))
