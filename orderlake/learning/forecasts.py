"""Forecast next week's sales per product or customer using exponential smoothing with weekly seasonality.

Individual series are too short and sparse to fit separately, so they share the weekday seasonality and two
parameters, tuned to minimise absolute error on the last observed week: the smoothing half-life, and the decay
rate for inactivity relative to a series' usual interval between sales. The full history is used; older sales
are down-weighted only by the exponential decay.
"""

import logging
from datetime import date
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import WEEK, order_day
from orderlake.functions.money import (
    sum_amounts,
    cast_amounts_to_double,
    amount_to_double,
    exact_sum,
    zero_if_null,
)
from orderlake.plans.cleaning import all_not_null
from orderlake.session import materialize

log = logging.getLogger(__name__)

HALF_LIVES = (14, 7, 28, 4)
INACTIVITY_DECAY_RATES = (0.25, 0.0, 0.5, 1.0)


def forecast_demand(sales: DataFrame, as_of: date) -> DataFrame:
    """Return actual, prior-week and forecast units per known product for each of the seven days after ``as_of``."""
    daily_df = _aggregate_daily_amounts(sales, "product_id", "quantity")
    weekday_shares = _compute_weekday_shares(daily_df, as_of)
    age = F.datediff(F.lit(as_of), "day")
    is_ingested = F.col("batch_date") <= as_of
    day_structs = [
        F.struct(
            F.date_add(F.lit(as_of), horizon).alias("sales_day"),
            sum_amounts("total", age == -horizon).alias("actual_units"),
            sum_amounts("total", is_ingested & (age == WEEK.days - horizon)).alias(
                "baseline_units"
            ),
            F.lit(weekday_shares[-horizon]).alias("share"),
        )
        for horizon in range(1, WEEK.days + 1)
    ]
    weekly_df = _forecast_next_week(
        daily_df, as_of, weekday_shares, F.array(*day_structs).alias("days")
    )
    return cast_amounts_to_double(
        weekly_df.select(
            F.col("series").alias("product_id"), F.inline("days"), "forecast"
        )
        .withColumn("forecast_units", F.expr("forecast * share"))
        .drop("forecast", "share")
    )


def forecast_customer_value(sales: DataFrame, as_of: date) -> DataFrame:
    """Return each known customer's to-date, prior-week, and actual and forecast next-week revenue at ``as_of``."""
    daily_df = _aggregate_daily_amounts(sales, "customer_id", "line_total")
    is_ingested = F.col("batch_date") <= as_of
    weekly_df = _forecast_next_week(
        daily_df,
        as_of,
        _compute_weekday_shares(daily_df, as_of),
        sum_amounts("total", is_ingested).alias("past_revenue"),
        sum_amounts("total", is_ingested & _in_week_after(as_of - WEEK)).alias(
            "baseline_revenue"
        ),
        sum_amounts("total", _in_week_after(as_of)).alias("actual_revenue"),
    )
    return cast_amounts_to_double(
        weekly_df.withColumnsRenamed(
            {"series": "customer_id", "forecast": "forecast_revenue"}
        )
    )


def _aggregate_daily_amounts(sales: DataFrame, key: str, value_col: str) -> DataFrame:
    grouped = sales.filter(all_not_null([key])).groupBy(
        F.col(key).alias("series"), order_day().alias("day"), "batch_date"
    )
    return materialize(grouped.agg(exact_sum(value_col).alias("total"))).withColumn(
        "amount", amount_to_double("total")
    )


def _in_week_after(day: date) -> Column:
    return F.datediff("day", F.lit(day)).between(1, WEEK.days)


def _age_days_as_of(as_of: date) -> Column:
    """Return a row's age in days, or null if it was ingested or is dated after ``as_of``."""
    age = F.datediff(F.lit(as_of), "day")
    return F.when((F.col("batch_date") <= as_of) & (age >= 0), age)


def _compute_weekday_shares(daily_df: DataFrame, as_of: date) -> list[float]:
    """Return each weekday's share of weekly sales, indexed by days before ``as_of``.

    Medians are used so that a single bad batch does not skew the result.
    """
    # Days before the first batch contain only late-arriving orders, so they are not representative of their weekday.
    observed_df = daily_df.filter(
        F.col("day") >= F.lit(daily_df.agg(F.min("batch_date")).first()[0])
    )
    totals_df = observed_df.groupBy(_age_days_as_of(as_of).alias("age")).agg(
        amount_to_double(sum_amounts("total")).alias("total")
    )
    by_weekday = totals_df.filter("age >= 0 AND total > 0").groupBy(
        F.col("age") % WEEK.days
    )
    medians = dict(by_weekday.agg(F.median("total")).collect())
    fallback = sum(medians.values()) / len(medians) if medians else 1.0
    volumes = [medians.get(age, fallback) for age in range(WEEK.days)]
    return [volume / sum(volumes) for volume in volumes]


def _compute_smoothing_states(
    daily_df: DataFrame, as_of: date, weekday_shares: list[float], *agg_exprs: Column
) -> DataFrame:
    """Compute ``agg_exprs``, the weekly level per half-life, and inactivity for each series known by ``as_of``."""
    age = F.col("age")

    def weekly_level(half_life: int) -> Column:
        # Exclude days before a series' first sale from the denominator, as they do not indicate low demand.
        weighted_sum = F.sum(F.col("amount") * F.pow(0.5, age / half_life))
        return weighted_sum / _decayed_week_count(
            F.max(age) + 1, weekday_shares, half_life
        )

    # Measure sales frequency from the first batch date, as one bad order timestamp could stretch the span to decades.
    span_sql = f"greatest(least(max(age), datediff(DATE '{as_of}', min(batch_date))) - min(age), 0)"
    state = F.struct(
        *[
            weekly_level(half_life).alias(f"level_{half_life}")
            for half_life in HALF_LIVES
        ],
        F.expr(
            f"min(age) * count(DISTINCT age) / ({span_sql} + 4) AS sale_days_missed"
        ),
    )
    return (
        daily_df.withColumn("age", _age_days_as_of(as_of))
        .groupBy("series")
        .agg(*agg_exprs, state.alias("state"), F.min("batch_date").alias("known_since"))
        .filter(F.col("known_since") <= as_of)
        .drop("known_since")
    )


def _decayed_week_count(
    n_days: Column, weekday_shares: list[float], half_life: int
) -> Column:
    """Sum the decayed weekday shares of the latest ``n_days`` days, using a geometric series for whole weeks."""
    cumulative_weights = [
        0.0,
        *accumulate(
            0.5 ** (day / half_life) * share for day, share in enumerate(weekday_shares)
        ),
    ]
    weekly_decay = 0.5 ** (WEEK.days / half_life)
    tail_decay = F.pow(weekly_decay, F.floor(n_days / WEEK.days))
    return cumulative_weights[-1] * (1 - tail_decay) / (
        1 - weekly_decay
    ) + tail_decay * F.get(F.lit(cumulative_weights), n_days % WEEK.days)


def _smoothed_level(half_life: int, decay_rate: float) -> Column:
    return F.expr(
        f"greatest(state.level_{half_life} * exp(-{decay_rate} * state.sale_days_missed), 0)"
    )


def _forecast_next_week(
    daily_df: DataFrame, as_of: date, weekday_shares: list[float], *agg_exprs: Column
) -> DataFrame:
    history_df = daily_df.filter(F.col("batch_date") <= as_of)
    backtest_cutoff = as_of - WEEK
    actual = amount_to_double(
        sum_amounts("total", _in_week_after(backtest_cutoff))
    ).alias("actual")
    backtest_df = _compute_smoothing_states(
        history_df, backtest_cutoff, weekday_shares, actual
    )
    param_grid = list(product(HALF_LIVES, INACTIVITY_DECAY_RATES))
    errors = backtest_df.agg(
        *[
            zero_if_null(F.sum(F.abs(_smoothed_level(*params) - F.col("actual"))))
            for params in param_grid
        ]
    ).first()
    half_life, decay_rate = param_grid[list(errors).index(min(errors))]
    log.info(
        "forecast as of %s: half-life %d days, fade %.2f", as_of, half_life, decay_rate
    )
    forecast = F.round(_smoothed_level(half_life, decay_rate), 6)
    return (
        _compute_smoothing_states(daily_df, as_of, weekday_shares, *agg_exprs)
        .withColumn("forecast", forecast)
        .drop("state")
    )
