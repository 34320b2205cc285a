"""Demand forecasting and discount response models per category."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    explode,
    get,
    greatest,
    isnotnull,
    lit,
    pmod,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    unix_date,
    when,
    zeroifnull,
)

from cartlake.functions.columns import total
from cartlake.operators.joins import null_safe_join
from cartlake.reports.measures import lines_with_order_times, units
from cartlake.sources.scratch import materialize_with_metrics

DAYS_PER_WEEK = 7
# Ridge penalty on the slope, in squared days. Shrinks the trend to 58% with a week of history and 99% with a month.
TREND_PENALTY = 20


def category_demand_forecast(
    fact_orders: DataFrame, cart_dates: DataFrame, horizon: int = 28
) -> DataFrame:
    """Forecast daily units per category for `horizon` days after the last sale, and backtest the last `horizon` days.

    The forecast is the category's linear trend times a shop-wide day-of-week factor. Both shrink smoothly
    towards the mean when history is short. The backtest is fitted separately, on earlier days only.
    """
    lines = lines_with_order_times(fact_orders, cart_dates)
    daily, bounds = materialize_with_metrics(
        lines.groupBy("category", unix_date("order_day").alias("day")).agg(units()),
        first=zeroifnull(F.min("day")),
        last=zeroifnull(F.max("day")),
    )
    next_day = bounds["last"] + 1
    backtest, future = (
        _forecast(daily, bounds["first"], start, horizon)
        for start in (next_day - horizon, next_day)
    )
    is_backtest = col("day") < next_day
    return null_safe_join(
        backtest.unionByName(future), daily, ["category", "day"], "left"
    ).select(
        "category",
        date_from_unix_date("day").alias("order_day"),
        is_backtest.alias("backtest"),
        when(is_backtest, zeroifnull("units")).alias("actual_units"),
        "forecast_units",
    )


def _forecast(
    daily: DataFrame, history_start: int, start: int, horizon: int
) -> DataFrame:
    """Forecast from day `start`, training only on earlier days. Days missing from `daily` count as zero sales."""
    day = col("day")
    train_days = np.arange(min(history_start, start - 1), start)
    train_units = when(day < start, col("units"))
    weekday = pmod(day, lit(DAYS_PER_WEEK))
    weekday_units = np.zeros(DAYS_PER_WEEK)
    moments = np.zeros(DAYS_PER_WEEK)
    for index, *sums in (
        daily.groupBy(weekday)
        .agg(total(train_units), total(train_units * (day - train_days.mean())))
        .collect()
    ):
        weekday_units[index], moments[index] = sums
    factors = _weekday_factors(train_days, weekday_units, moments)

    # Weight each day by its factor so that weekly seasonality does not bias the trend.
    weights = factors[train_days % DAYS_PER_WEEK]
    centre = np.average(train_days, weights=weights)
    trends = daily.groupBy("category").agg(
        (total(train_units) / weights.sum()).alias("level"),
        (
            total(train_units * (day - centre))
            / (weights @ (train_days - centre) ** 2 + TREND_PENALTY)
        ).alias("slope"),
    )
    prediction = (col("level") + col("slope") * (day - centre)) * get(
        lit(factors.tolist()), weekday
    )
    forecast_grid = trends.withColumn(
        "day", explode(sequence(lit(start), lit(start + horizon - 1)))
    )
    return forecast_grid.select(
        "category", "day", greatest(prediction, lit(0.0)).alias("forecast_units")
    )


def _weekday_factors(
    train_days: np.ndarray, weekday_units: np.ndarray, moments: np.ndarray
) -> np.ndarray:
    """Estimate each weekday's sales relative to the shop-wide trend. `moments` sums units times mean-centred day."""
    t = train_days - train_days.mean()
    day_counts, sum_t, sum_t_sq = (
        np.bincount(train_days % DAYS_PER_WEEK, t**power, DAYS_PER_WEEK)
        for power in range(3)
    )
    mean_t = sum_t / np.maximum(day_counts, 1)
    # Estimate the slope from within-weekday variation so that seasonality is not mistaken for growth.
    slope = (moments - weekday_units * mean_t).sum() / (
        (sum_t_sq - sum_t * mean_t).sum() + TREND_PENALTY
    )
    expected = day_counts * weekday_units.sum() / len(train_days) + slope * sum_t
    ratios = np.divide(
        np.maximum(weekday_units, 0),
        expected,
        out=np.ones(DAYS_PER_WEEK),
        where=expected > 0,
    )
    # Seasonality needs repeated weekdays, so its weight is 0% with one week of history, 63% with two, 98% with three.
    seasonal_weight = 1 - np.exp(-(np.maximum(day_counts - 1, 0).mean() ** 2))
    return 1 + seasonal_weight * (ratios - 1)


def discount_response_model(fact_orders: DataFrame) -> DataFrame:
    """Fit a least-squares regression of order line quantity on discount percentage for each category."""
    sales = fact_orders.filter(isnotnull("quantity") & isnotnull("discount_pct"))
    quantity = col("quantity")
    discount = col("discount_pct")
    can_fit = F.min(discount) < F.max(discount)
    return sales.groupBy("category").agg(
        count("*").alias("lines"),
        when(can_fit, regr_intercept(quantity, discount)).alias("intercept"),
        when(can_fit, regr_slope(quantity, discount)).alias("slope"),
        when(
            can_fit & (F.min(quantity) < F.max(quantity)), regr_r2(quantity, discount)
        ).alias("r_squared"),
    )
