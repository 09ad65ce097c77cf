"""Tests that approximate aggregates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from stockflow.audit.feeds import run_approx_capture_lag
from stockflow.plans.estimates import (
    run_approx_active_products,
    run_approx_frequent_products,
    run_approx_shipment_sizes,
)
from tests.support import query_duckdb, collect_sorted_rows


@pytest.fixture(params=["large", "awkward"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_values(
    source: str, num_key_columns: int, sql: str
) -> dict[tuple, tuple]:
    rows = [tuple(row.values()) for row in query_duckdb(source, sql).to_pylist()]
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


def assert_percentiles(
    estimates: list[int], quantiles: list[float], values: list[int]
) -> None:
    assert estimates == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        lower_rank = bisect_left(values, estimate)
        upper_rank = bisect_right(values, estimate)
        assert lower_rank < upper_rank
        assert lower_rank / len(values) <= quantile + 0.005
        assert upper_rank / len(values) >= quantile - 0.005


def test_approx_shipment_sizes_within_tolerance(spark, source):
    sql = """SELECT product_id, list_sort(list(-qty::BIGINT)) FROM stock_movements
             WHERE type = 'out' AND qty < 0 GROUP BY ALL"""
    exact_sizes = query_exact_values(source, 1, sql)
    for product_id, shipment_count, *estimates in collect_sorted_rows(
        run_approx_shipment_sizes(spark, source)
    ):
        (values,) = exact_sizes.pop((product_id,))
        assert shipment_count == len(values)
        assert_percentiles(estimates, [0.5, 0.9, 0.99], values)
    assert not exact_sizes


def test_approx_capture_lag_within_tolerance(spark, source):
    change_table_prefixes = {
        "warehouses": "warehouse",
        "locations": "location",
        "products": "product",
        "stock_movements": "movement",
    }
    sql = " UNION ALL ".join(
        f"""SELECT '{table}', rowtime::DATE,
                   list_sort(list(epoch_ms(date_trunc('millisecond', rowtime)) - __source_ts_ms))
            FROM (SELECT DISTINCT * FROM {prefix}_changes)
            WHERE __op IN ('c', 'u', 'd') AND __source_ts_ms IS NOT NULL GROUP BY 2"""
        for table, prefix in change_table_prefixes.items()
    )
    exact_lags = query_exact_values(source, 2, sql)
    for table, day, change_count, max_lag, *estimates in collect_sorted_rows(
        run_approx_capture_lag(spark, source)
    ):
        (values,) = exact_lags.pop((table, day))
        assert (change_count, max_lag) == (len(values), values[-1])
        assert_percentiles(estimates, [0.5, 0.95, 0.99], values)
    assert not exact_lags


def test_approx_active_products_within_tolerance(spark, source):
    sql = """SELECT warehouse_id, date_trunc('week', m.created_at)::DATE AS week, count(*),
                    count(DISTINCT product_id), count(DISTINCT reference_no)
             FROM stock_movements m JOIN locations l ON l.id = m.location_id
             WHERE m.created_at IS NOT NULL GROUP BY warehouse_id, ROLLUP (week)"""
    exact_counts = query_exact_values(source, 2, sql)
    for warehouse_id, week, movement_count, *estimates in collect_sorted_rows(
        run_approx_active_products(spark, source)
    ):
        expected_movement_count, *distinct_counts = exact_counts.pop(
            (warehouse_id, week)
        )
        assert movement_count == expected_movement_count
        for estimate, count in zip(estimates, distinct_counts, strict=True):
            assert abs(estimate - count) <= max(2, 0.05 * count)
    assert not exact_counts


@pytest.mark.parametrize("min_share", [0.002, 0.2])
def test_approx_frequent_products_within_tolerance(spark, source, min_share):
    sql = """SELECT warehouse_id, product_id, count(*),
                    (sum(count(*)) OVER (PARTITION BY warehouse_id))::BIGINT
             FROM stock_movements m JOIN locations l ON l.id = m.location_id
             WHERE type = 'out' GROUP BY 1, 2"""
    exact_counts = query_exact_values(source, 2, sql)
    frequent_products = collect_sorted_rows(
        run_approx_frequent_products(spark, source, min_share)
    )
    for warehouse_id, product_id, warehouse_line_count, estimate in frequent_products:
        count, total = exact_counts.pop((warehouse_id, product_id))
        assert warehouse_line_count == total
        assert count >= total * min_share / 2
        assert abs(estimate - count) <= total * min_share / 2
    assert all(count < total * min_share for count, total in exact_counts.values())
