"""Build adjustments for flat-fare rides exported at a price that differs from the tariff."""

from collections.abc import Mapping
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from fare_ledger.functions.amounts import amount_literal, total
from fare_ledger.functions.times import time_literal
from fare_ledger.operators.messages import flag_flat_fare_rides, with_ledger_id
from fare_ledger.schemas import TOTAL_TYPE

# Maps each effective-from timestamp to the fare that applies until the next one.
Tariff = Mapping[datetime, Decimal]

_RIDE_KEYS = ["id", "value_date", "tran_type", "debit_wallet_no", "credit_wallet_no"]


def fare_at(timestamp: Column, tariff: Tariff) -> Column:
    """Return the fare in effect at ``timestamp``. The earliest fare also applies before its start."""
    first_start, *later_starts = sorted(tariff)
    fare = amount_literal(tariff[first_start])
    for start in later_starts:
        fare = when(
            timestamp >= time_literal(start), amount_literal(tariff[start])
        ).otherwise(fare)
    return fare


def build_fare_adjustments(
    journal: DataFrame, wallets: DataFrame, tariff: Tariff
) -> DataFrame:
    """Build an adjustment message for each SL ride whose ``billed`` amount differs from the tariff.

    Rows are deduplicated and the parts of a split ride are summed. Only the ride's first batch
    (``original_cutoff``) is used, since later batches are resends.
    """
    messages = flag_flat_fare_rides(with_ledger_id(journal), wallets)
    first_billings = (
        messages.filter("flat_fare AND id IS NOT NULL AND value_date IS NOT NULL")
        .distinct()
        .groupBy(*_RIDE_KEYS, "batch_cutoff")
        .agg(total("credit_value").alias("billed"))
        .groupBy(*_RIDE_KEYS)
        .agg(expr("min(struct(batch_cutoff AS original_cutoff, billed)) AS billing"))
    )
    difference = fare_at(col("value_date"), tariff) - col("billing.billed")
    return first_billings.filter(difference != 0).select(
        col("id").cast("string").alias("doc_no"),
        "value_date",
        difference.cast(TOTAL_TYPE).alias("credit_value"),
        *_RIDE_KEYS[2:],
        "billing.*",
    )
