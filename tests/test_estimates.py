"""Tests for approximate aggregates and fitted models, against exact values and held-out days."""

import math
from datetime import date, timedelta

import numpy as np
import pytest

from martwright.operators import clustering
from martwright.plans import forecast
from martwright.plans.cleaning import clean_and_deduplicate
from martwright.queries import dashboard, insights, quality
from martwright.sources.layouts import ORDER_HEADER
from tests.comparison import fetch_sql_rows
from tests.samples import make_input_df, make_records, values


@pytest.fixture(params=["large_tables", "awkward_tables", "empty_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_quartile_rank_error_is_within_tolerance(spark, folder):
    sql = "SELECT column_name, list(amount::DOUBLE ORDER BY amount) FROM amounts GROUP BY ALL"
    amounts = dict(fetch_sql_rows(sql, folder))
    fences = quality.approx_outlier_fences(spark, folder).collect()
    assert sorted(fence.column_name for fence in fences) == sorted(amounts)
    for fence in fences:
        sorted_amounts, count = amounts[fence.column_name], fence.value_count
        assert count == len(sorted_amounts)
        for quantile, estimate in ((0.25, fence.q1), (0.75, fence.q3)):
            min_rank = max(math.floor((quantile - 0.001) * count), 1)
            max_rank = min(math.ceil((quantile + 0.001) * count) + 1, count)
            assert (
                sorted_amounts[min_rank - 1] <= estimate <= sorted_amounts[max_rank - 1]
            )
        iqr_margin = 1.5 * (fence.q3 - fence.q1)
        bounds = fence.lower_bound, fence.upper_bound
        assert bounds == pytest.approx((fence.q1 - iqr_margin, fence.q3 + iqr_margin))
        assert fence.outlier_count == sum(
            not bounds[0] <= x <= bounds[1] for x in sorted_amounts
        )


def test_distinct_counts_are_within_five_percent(spark, folder):
    sql = """
        SELECT grain, left(if(grain = 'all', 'all', order_date::VARCHAR), width), count(*),
               count(DISTINCT sales_order_id), count(DISTINCT customer_id),
               count(DISTINCT product_id)
        FROM sales_lines, (VALUES ('month', 7), ('year', 4), ('all', 3)) grains (grain, width)
        WHERE order_date IS NOT NULL GROUP BY ALL ORDER BY ALL
    """
    estimates = values(dashboard.approx_distinct_rollup(spark, folder))
    for estimated, exact in zip(estimates, fetch_sql_rows(sql, folder), strict=True):
        assert estimated[:3] == exact[:3]
        assert estimated[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_segments_have_low_inertia_and_are_numbered_by_ascending_sales(spark, folder):
    sql = """
        SELECT customer_id, DATE '2025-07-01' - max(order_date)::DATE,
               count(DISTINCT sales_order_id), coalesce(sum(line_total), 0)
        FROM sales_lines WHERE order_date::DATE BETWEEN '2022-01-01' AND '2025-06-30'
        GROUP BY ALL ORDER BY ALL
    """
    customers = values(insights.customer_segments(spark, folder))
    expected_rfm = [(*row[:3], float(row[3])) for row in fetch_sql_rows(sql, folder)]
    assert [customer[:4] for customer in customers] == expected_rfm
    if customers:
        features = np.array(customers)[:, 1:4]
        segments = np.array(customers)[:, 4]
        points = np.log1p(features.clip(min=0))
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        masks = [segments == segment for segment in range(1, 6)]
        inertia = sum(
            ((points[mask] - points[mask].mean(axis=0)) ** 2).sum() for mask in masks
        )
        mean_sales = [features[mask, 2].mean() for mask in masks]
        assert set(segments) == {1, 2, 3, 4, 5}
        assert inertia <= 0.4 * (points**2).sum()
        assert mean_sales == sorted(mean_sales)


@pytest.mark.parametrize(
    "tables, error_share", [("realistic_tables", 1), ("large_tables", 0.6)]
)
def test_forecast_beats_mean_baseline_on_held_out_days(
    request, spark, tables, error_share
):
    folder = request.getfixturevalue(tables)
    sql = """
        SELECT territory_id, order_date::DATE, count(*) FROM headers
        WHERE territory_id IS NOT NULL AND order_date >= '2022-01-01' GROUP BY ALL
    """
    orders = {
        (territory, day): count for territory, day, count in fetch_sql_rows(sql, folder)
    }
    days = [date(2022, 1, 1) + timedelta(n) for n in range(1277)]
    train_days, test_days = days[:-91], days[-91:]
    territories = sorted(
        {territory for territory, day in orders if day <= train_days[-1]}
    )
    means = {
        t: np.mean([orders.get((t, day), 0) for day in train_days]) for t in territories
    }

    rows = values(insights.order_volume_forecast(spark, folder))
    actuals = [
        (t, day, orders.get((t, day), 0)) for t in territories for day in test_days
    ]
    assert [row[:3] for row in rows] == actuals
    squared_error = sum((actual - predicted) ** 2 for _, _, actual, predicted in rows)
    assert squared_error < error_share * sum(
        (actual - means[t]) ** 2 for t, _, actual in actuals
    )


def test_forecast_ignores_data_after_training_period(spark):
    def run_forecast(*orders: tuple) -> list[tuple]:
        orders_with_ids = ((order_id, *order) for order_id, order in enumerate(orders))
        rows = make_records("sales_order_id territory_id order_date", *orders_with_ids)
        headers_df = clean_and_deduplicate(
            make_input_df(spark, "src_order_header", rows), ORDER_HEADER
        )
        result_df = forecast.forecast_orders(
            headers_df, date(2024, 1, 1), date(2024, 1, 31), horizon=3
        )
        return values(result_df, "territory_id", "order_day", "predicted_orders")

    history = [
        (1, "2024-01-31 23:00:00"),
        (None, "2024-01-05"),
        (2, "soon"),
        (3, "2023-12-31"),
    ]
    forecasts = run_forecast(*history)
    assert forecasts == run_forecast(
        *history, *[(1, "2024-02-01"), (4, "2024-02-02")] * 20
    )
    assert [(territory, 0 <= orders < 1) for territory, _, orders in forecasts] == [
        (1, True)
    ] * 3
    assert run_forecast() == []


def test_fit_raises_on_non_convergence(spark, realistic_tables, monkeypatch):
    monkeypatch.setattr(forecast, "_MAX_NEWTON_STEPS", 1)
    monkeypatch.setattr(clustering, "_MAX_PASSES", 1)
    monkeypatch.setattr(clustering, "_SETTLED", 0)
    for query in (insights.order_volume_forecast, insights.customer_segments):
        with pytest.raises(ArithmeticError, match="did not settle"):
            query(spark, realistic_tables)
