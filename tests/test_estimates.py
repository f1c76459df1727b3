"""Tests that sketch estimates stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from skyledger.plans.reports import queries as reports
from skyledger.plans.reports.sql import SORTED_TEMPERATURES
from skyledger.plans.warehouse import queries as warehouse
from skyledger.plans.warehouse.sql import EXACT_COVERAGE, SORTED_LAGS
from tests.compare import to_records, run_sql


def assert_quantile(
    estimate: float, sorted_values: list, quantile: float, error: float
) -> None:
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = error * len(sorted_values) + 1
    assert min_rank <= max_rank, "the estimate is not one of the values"
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def zip_with_sql_results(spark, data_dir: str, query, statement: str) -> zip:
    return zip(
        to_records(query(spark, data_dir)),
        to_records(run_sql(statement, data_dir)),
        strict=True,
    )


def test_temperature_quantiles(spark, data_dir):
    rows = zip_with_sql_results(
        spark, data_dir, reports.approx_temperature_quantiles, SORTED_TEMPERATURES
    )
    for actual, (*group_key, temperatures) in rows:
        assert actual[:3] == (*group_key, len(temperatures))
        for estimate, quantile in zip(actual[3:], (0.05, 0.5, 0.95), strict=True):
            assert_quantile(estimate, temperatures, quantile, error=0.005)


def test_processing_lag(spark, data_dir):
    rows = zip_with_sql_results(
        spark, data_dir, warehouse.approx_processing_lag, SORTED_LAGS
    )
    for (*date_and_counts, median, p99, max_lag), (date, lags) in rows:
        assert date_and_counts == [date, len(lags), sum(lag > 172_800 for lag in lags)]
        assert max_lag == lags[-1]
        assert_quantile(median, lags, 0.5, error=0.002)
        assert_quantile(p99, lags, 0.99, error=0.002)


def test_distinct_coverage(spark, data_dir):
    for actual, exact in zip_with_sql_results(
        spark, data_dir, warehouse.approx_distinct_coverage, EXACT_COVERAGE
    ):
        assert actual[:2] == exact[:2]
        assert actual[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)
