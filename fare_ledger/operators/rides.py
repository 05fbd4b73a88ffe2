"""Card usage analytics and carrier settlement for rides."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lit,
    struct,
    zeroifnull,
)

from fare_ledger.functions.amounts import amount_literal, total
from fare_ledger.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    WEEK,
    epoch_micros,
    floor_to,
    month_start,
)
from fare_ledger.functions.wallets import RIDE_TYPE
from fare_ledger.operators.joins import lookup_join
from fare_ledger.operators.messages import exported_amount, flag_flat_fare_rides
from fare_ledger.schemas import TOTAL_TYPE
from fare_ledger.workspace import materialize

_TAP_KEYS = ["card_num", "credit_wallet_no"]


def get_active_rides(ledger: DataFrame, debit_type: str = RIDE_TYPE) -> DataFrame:
    """Return the ledger's active rides with a non-null timestamp."""
    return ledger.filter("d = 0 AND date_of IS NOT NULL").filter(
        col("tran_type") == debit_type
    )


def get_flat_fare_rides(ledger: DataFrame, wallets: DataFrame) -> DataFrame:
    """Return active flat-fare (SL) rides with a non-null timestamp and card number."""
    rides = get_active_rides(ledger).filter("card_num IS NOT NULL")
    return flag_flat_fare_rides(rides, wallets).filter("flat_fare").drop("flat_fare")


def get_carrier_wallets(merchants: DataFrame) -> DataFrame:
    """Return the ``wallet_no`` of every carrier."""
    return merchants.filter("merchant_kind = 'carrier'").select("wallet_no")


def find_tap_bursts(ledger: DataFrame, gap_seconds: int = MINUTE) -> DataFrame:
    """Sessionize taps per card and carrier into bursts of two or more, with gaps up to ``gap_seconds``.

    ``excess_total`` is the cost of all taps after the first. Bursts are built in three stages so
    that no task sorts all taps of a hot card: aggregate taps into gap-sized time buckets without
    sorting, merge buckets within each day, then merge only the bursts near midnight across days.
    """
    time_bucket = floor_to(
        epoch_micros(col("date_of")), gap_seconds * MICROS_PER_SECOND
    )
    bucket_stats = (
        get_active_rides(ledger)
        .dropna(subset=_TAP_KEYS)
        .groupBy(*_TAP_KEYS, "date_of", "id")
        .agg(F.max("credit_value").alias("amount"))
        .groupBy(*_TAP_KEYS, time_bucket)
        .agg(
            F.min(struct("date_of", "id", "amount")).alias("opening"),
            F.max("date_of").alias("ended_at"),
            count("*").alias("taps"),
            F.sum("amount").alias("amount"),
        )
    )
    max_gap = f"INTERVAL {gap_seconds} SECONDS"
    daily_bursts = _merge_adjacent_bursts(
        bucket_stats.withColumn("day", expr("date(ended_at)")), max_gap
    )
    first_day = f"date(opening.date_of - {max_gap})"
    last_day = f"date(ended_at + {max_gap})"
    partition_day = expr(f"IF({first_day} = {last_day}, {first_day}, NULL)")
    candidates = daily_bursts.withColumn("day", partition_day).filter(
        "taps > 1 OR day IS NULL"
    )
    return (
        _merge_adjacent_bursts(candidates, max_gap)
        .filter("taps > 1")
        .selectExpr(
            *_TAP_KEYS,
            "opening.date_of AS started_at",
            "ended_at",
            "opening.id AS first_id",
            "taps",
            f"CAST(amount - coalesce(opening.amount, 0) AS {TOTAL_TYPE}) AS excess_total",
        )
    )


def _merge_adjacent_bursts(bursts: DataFrame, max_gap: str) -> DataFrame:
    """Merge consecutive bursts at most ``max_gap`` apart for the same card, carrier and ``day``."""
    day_window = Window.partitionBy(*_TAP_KEYS, "day").orderBy("ended_at")
    gap = col("opening.date_of") - lag("ended_at").over(day_window)
    return (
        bursts.withColumn("breaks", gap > expr(max_gap))
        .withColumn("burst", count_if("breaks").over(day_window))
        .groupBy(*_TAP_KEYS, "day", "burst")
        .agg(
            F.min("opening").alias("opening"),
            F.max("ended_at").alias("ended_at"),
            F.sum("taps").alias("taps"),
            total("amount").alias("amount"),
        )
    )


def compute_peak_usage(
    rides: DataFrame, fare: Decimal, window_seconds: int = WEEK
) -> DataFrame:
    """Compute each card's peak ride count in a rolling window, and when it was first reached.

    Rides are counted per timestamp and partitioned into window-length periods. Each count is also
    replicated to the next period, so every period has its full lookback and is sorted independently.
    """
    window_micros = window_seconds * MICROS_PER_SECOND
    ride_counts = (
        rides.select("id", "card_num", "date_of")
        .distinct()
        .groupBy("card_num", "date_of")
        .agg(count("*").alias("rides"))
        .withColumn("at", epoch_micros(col("date_of")))
        .withColumn("lead", explode(array(lit(0), lit(window_micros))))
        .withColumn("period", floor_to(col("at"), window_micros) + col("lead"))
    )
    # Subtract two running totals: Spark recomputes a sliding frame for every row, but evaluates
    # an expanding frame incrementally.
    period_window = Window.partitionBy("card_num", "period").orderBy("at")
    running_total, total_before_window = (
        F.sum("rides").over(
            period_window.rangeBetween(Window.unboundedPreceding, frame_end)
        )
        for frame_end in (Window.currentRow, -window_micros)
    )
    return (
        ride_counts.withColumn(
            "in_span", running_total - zeroifnull(total_before_window)
        )
        .filter("lead = 0")
        .groupBy("card_num")
        .agg(
            F.sum("rides").alias("rides"),
            F.max("in_span").alias("peak_rides"),
            expr("min(struct(-in_span, date_of)).date_of AS peak_end"),
        )
        .withColumn(
            "peak_cost", (col("peak_rides") * amount_literal(fare)).cast(TOTAL_TYPE)
        )
    )


def compute_arrival_delays(ledger: DataFrame, merchants: DataFrame) -> DataFrame:
    """Compute the distribution of ride ingestion delays, in calendar days, per credited wallet."""
    delay_band_sql = """
        CASE WHEN delay < 0 THEN 'negative'
             WHEN delay = 0 THEN 'same_day'
             WHEN delay = 1 THEN 'next_day'
             WHEN delay <= 7 THEN '2_to_7'
             ELSE 'over_7' END AS band
    """
    band_stats = (
        get_active_rides(ledger)
        .withColumn("delay", expr("datediff(date(loaded_at), date(date_of))"))
        .groupBy("credit_wallet_no", expr(delay_band_sql))
        .agg(count("*").alias("rides"), total("credit_value").alias("total"))
        .withColumn(
            "share", expr("rides / sum(rides) OVER (PARTITION BY credit_wallet_no)")
        )
    )
    merchant_names = merchants.selectExpr(
        "wallet_no AS credit_wallet_no", "merchant_name"
    )
    return lookup_join(band_stats, merchant_names, ["credit_wallet_no"]).select(
        "credit_wallet_no", "band", "merchant_name", "rides", "total", "share"
    )


def compute_settlement(
    ledger: DataFrame, wallets: DataFrame, merchants: DataFrame, fare: Decimal
) -> DataFrame:
    """Compute amounts payable per carrier and month, with carrier subtotals and a grand total.

    Reloaded rides are deduplicated so that each is paid once.
    """
    rides = get_active_rides(ledger).withColumnRenamed("credit_wallet_no", "wallet_no")
    rides = lookup_join(
        rides, get_carrier_wallets(merchants), ["wallet_no"], "left_semi"
    )
    monthly_totals = materialize(
        flag_flat_fare_rides(rides.drop("loaded_at").distinct(), wallets)
        .groupBy("wallet_no", month_start(col("date_of")).alias("ride_month"))
        .agg(
            count("*").alias("rides"),
            count_if("flat_fare").alias("sl_rides"),
            total("credit_value").alias("ledger_total"),
            total(exported_amount(fare)).alias("payable"),
        )
    )
    subtotal_exprs = [
        *(
            zeroifnull(F.sum(count_col)).alias(count_col)
            for count_col in ("rides", "sl_rides")
        ),
        *(
            total(amount_col).alias(amount_col)
            for amount_col in ("ledger_total", "payable")
        ),
    ]
    # Unlike a rollup, this gives the grand total even when there are no rides.
    carrier_totals = monthly_totals.groupBy("wallet_no").agg(
        lit("carrier").alias("level"), *subtotal_exprs
    )
    grand_total = monthly_totals.agg(lit("all").alias("level"), *subtotal_exprs)
    return (
        monthly_totals.selectExpr("'month' AS level", "*")
        .unionByName(carrier_totals, allowMissingColumns=True)
        .unionByName(grand_total, allowMissingColumns=True)
    )
