"""Forecast daily rides per carrier to detect low-volume days before their batch is exported."""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, explode, expr, lit, sequence

from fare_ledger.operators.joins import lookup_join
from fare_ledger.operators.rides import get_active_rides, get_carrier_wallets
from fare_ledger.workspace import materialize

_TREND_DAYS = 14
_TREND_DAMPING = 0.95
_SHARE_HALF_LIFE_DAYS = 28


def forecast_rides(
    ledger: DataFrame,
    merchants: DataFrame,
    first_day: date,
    last_day: date,
    days_ahead: int,
) -> DataFrame:
    """Return ``forecast_rides`` and ``actual_rides`` per carrier for the days after ``last_day``.

    A single carrier's counts are too noisy to estimate trend or weekly seasonality, so both are
    fitted on all carriers combined, from ``first_day`` to ``last_day``. The network forecast is
    then allocated to carriers by their recency-weighted share of rides.
    """
    carriers = get_carrier_wallets(merchants)
    rides = get_active_rides(ledger).selectExpr(
        "credit_wallet_no AS wallet_no", "date(date_of) AS ride_day"
    )
    ride_counts = rides.groupBy("wallet_no", "ride_day").agg(
        count("*").alias("actual_rides")
    )
    daily_rides = materialize(
        lookup_join(ride_counts, carriers, ["wallet_no"], "left_semi")
    )
    history = (
        daily_rides.filter(col("ride_day").between(first_day, last_day))
        .withColumn("age", datediff(lit(last_day), "ride_day"))
        .withColumn(
            "recent", expr(f"actual_rides * pow(0.5, age / {_SHARE_HALF_LIFE_DAYS})")
        )
    )
    forecast_days = sequence(
        lit(last_day + timedelta(1)), lit(last_day + timedelta(days_ahead))
    )
    horizon = datediff("ride_day", lit(last_day))
    damped_steps = (
        _TREND_DAMPING * (1 - F.pow(_TREND_DAMPING, horizon)) / (1 - _TREND_DAMPING)
    )
    network_forecast = (
        _fit_network_model(history, first_day, last_day)
        .withColumn("ride_day", explode(forecast_days))
        .withColumn("level", col("level") + col("slope") * damped_steps)
        .selectExpr(
            "ride_day", "level * pattern[weekday(ride_day)] / recent AS per_recent"
        )
    )
    weights = history.groupBy("wallet_no").agg(F.sum("recent").alias("recent"))
    grid = lookup_join(carriers, weights, ["wallet_no"]).withColumn(
        "ride_day", explode(forecast_days)
    )
    return lookup_join(
        lookup_join(grid, network_forecast, ["ride_day"]),
        daily_rides,
        ["wallet_no", "ride_day"],
    ).selectExpr(
        "wallet_no",
        "ride_day",
        "coalesce(actual_rides, 0) AS actual_rides",
        "greatest(recent * per_recent, 0D) AS forecast_rides",
    )


def _fit_network_model(
    history: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return one row with the last day's ``level``, the ``slope`` and the weekday ``pattern``.

    The trend compares the last two 14-day periods, so day-of-week effects cancel out.
    """
    history_days = (last_day - first_day).days + 1
    if history_days < 2 * _TREND_DAYS:
        raise ValueError(
            f"a forecast needs at least {2 * _TREND_DAYS} days to learn from"
        )
    weekday_counts = Counter(
        (first_day + timedelta(offset)).weekday() for offset in range(history_days)
    )

    def mean_sql(condition: str, num_days: int) -> str:
        return f"sum(IF({condition}, actual_rides, 0)) / {num_days}"

    latest_mean, previous_mean = (
        mean_sql(f"age div {_TREND_DAYS} = {lag}", _TREND_DAYS) for lag in (0, 1)
    )
    slope = f"({latest_mean} - {previous_mean}) / {_TREND_DAYS}"
    weekday_factors = ", ".join(
        f"{mean_sql(f'weekday(ride_day) = {day}', weekday_counts[day])} / ({mean_sql('true', history_days)})"
        for day in range(7)
    )
    return history.selectExpr(
        f"{latest_mean} + {slope} * {_TREND_DAYS - 1} / 2 AS level",
        f"{slope} AS slope",
        f"array({weekday_factors}) AS pattern",
        "sum(recent) AS recent",
    )
