"""Daily order forecasts per territory.

Small territories have too few orders to fit individually, so a single Poisson regression learns
trend, day-of-week effects and seasonality across all territories. The forecast is then allocated
by each territory's recency-weighted share of orders. The model trains on one count per calendar
day, regardless of the number of orders and territories.
"""

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    isnotnull,
    lit,
    posexplode,
    zeroifnull,
)

from martwright.functions.columns import literal_array
from martwright.functions.numbers import to_double
from martwright.plans.sales import filter_dated_rows
from martwright.scratch import materialize

_YEARLY_HARMONICS = 2
_SHARE_HALF_LIFE_DAYS = 730

# The L2 penalty shrinks the model towards a flat forecast; it only matters with very few orders.
_RIDGE_PENALTY = 1.0
_MAX_NEWTON_STEPS = 500

# Convergence tolerance: the maximum relative change in any day's expected orders in one step.
_SETTLED = 1e-7


def forecast_orders(
    headers: DataFrame, first_day: date, last_day: date, horizon: int
) -> DataFrame:
    """Train on the date range and return predictions and actuals for the next ``horizon`` days."""
    training_days = (last_day - first_day).days + 1
    day = col("day")
    daily_orders = materialize(
        filter_dated_rows(headers)
        .withColumn("day", datediff("order_day", lit(first_day)))
        .filter(isnotnull("territory_id") & day.between(0, training_days + horizon - 1))
        .groupBy("territory_id", "day")
        .agg(count("*").alias("orders"))
    )
    # Decimal weights keep the sums, and therefore the forecast, independent of partitioning.
    decay_weight = F.pow(0.5, (training_days - day) / _SHARE_HALF_LIFE_DAYS).cast(
        "decimal(13,12)"
    )
    training_df = daily_orders.filter(day < training_days).withColumn(
        "recent", col("orders") * decay_weight
    )
    daily_totals = training_df.groupBy("day").sum("orders", "recent").collect()

    counts = {day_index: orders for day_index, orders, _ in daily_totals}
    weighted_total = float(
        sum(weighted_orders for *_, weighted_orders in daily_totals) or 1
    )
    rates = literal_array(
        _predict_order_counts(counts, training_days, horizon) / weighted_total, "double"
    )
    forecast = (
        training_df.groupBy("territory_id")
        .agg(to_double(F.sum("recent")).alias("recent"))
        .select("*", posexplode(rates).alias("ahead", "rate"))
        .withColumn("day", training_days + col("ahead"))
    )
    return forecast.join(daily_orders, ["territory_id", "day"], "left").select(
        "territory_id",
        date_add(lit(first_day), day).alias("order_day"),
        zeroifnull("orders").alias("actual_orders"),
        (col("recent") * col("rate")).alias("predicted_orders"),
    )


def _build_features(days: np.ndarray, training_days: int) -> np.ndarray:
    """Build the design matrix: intercept, weekday indicators, trend and yearly Fourier terms.

    The trend is logarithmic so that growth flattens rather than compounds. Fourier terms are
    included only if the training period covers a full year.
    """
    years = days / 365.25
    harmonics = range(1, _YEARLY_HARMONICS + 1) if training_days >= 365 else ()
    fourier_terms = (
        func(2 * np.pi * k * years) for k in harmonics for func in (np.sin, np.cos)
    )
    weekday_indicators = (days % 7 == weekday for weekday in range(7))
    return np.column_stack(
        [np.ones(len(days)), *weekday_indicators, np.log1p(years), *fourier_terms]
    )


def _predict_order_counts(
    counts: Mapping[int, int], training_days: int, horizon: int
) -> np.ndarray:
    """Fit a Poisson regression with Newton's method and predict the next ``horizon`` days.

    ``counts`` maps day index to order count. Missing days are treated as 0.
    """
    observed = np.array(
        [counts.get(day, 0) for day in range(training_days)], dtype=float
    )
    features = _build_features(np.arange(training_days + horizon), training_days)
    x_train = features[:training_days]
    x_future = features[training_days:]
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        expected = observed.mean() * np.exp(x_train @ weights)
        gradient = x_train.T @ (observed - expected) - _RIDGE_PENALTY * weights
        hessian = x_train.T @ (x_train * expected[:, None]) + _RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        max_change = np.abs(x_train @ step).max()
        weights += step / max(1.0, max_change)
        if max_change < _SETTLED:
            return observed.mean() * np.exp(x_future @ weights)
    raise ArithmeticError(
        f"The forecast did not settle within {_MAX_NEWTON_STEPS} steps"
    )
