"""Validate and decode wallet numbers, and identify the card side of a transaction."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

# The transaction type of a ride, the only one that has the card on its debit side.
RIDE_TYPE = "7c1d5e02-3b6a-4f48-9a10-52e8c4d7b903"

# The wallet series whose rides are exported at a flat fare.
FLAT_FARE_SERIES = "SL"

# Maps a wallet number prefix to the start and end positions (1-based, inclusive) of its card number.
CardLayouts = Mapping[str, tuple[int, int]]
CARD_LAYOUTS: CardLayouts = {"20": (2, 11), "21": (3, 12)}

_EAN_WEIGHTS = (1, 3) * 6 + (1,)


def is_ride(debit_type: str = RIDE_TYPE) -> Column:
    """Check whether ``tran_type`` is the ride type, returning false if it is null."""
    return col("tran_type").eqNullSafe(debit_type)


def card_side_wallet(debit_type: str = RIDE_TYPE) -> Column:
    """Return the card's wallet: the debit wallet for rides, otherwise the credit wallet."""
    debit = col("debit_wallet_no")
    credit = col("credit_wallet_no")
    return when(is_ride(debit_type), debit).otherwise(credit)


def counterparty_wallet(debit_type: str = RIDE_TYPE) -> Column:
    """Return the counterparty's wallet: the credit wallet for rides, otherwise the debit wallet."""
    debit = col("debit_wallet_no")
    credit = col("credit_wallet_no")
    return when(is_ride(debit_type), credit).otherwise(debit)


def ean_fault(wallet_no: Column) -> Column:
    """Return the EAN-13 error (``missing``, ``bad_format``, ``bad_check_digit``); null if valid."""
    number = wallet_no.try_cast("bigint")
    # The checksum is taken modulo 10, so higher-order digits need not be stripped from each term.
    checksum = sum(
        (number / 10**power).cast("bigint") * weight
        for power, weight in enumerate(_EAN_WEIGHTS)
    )
    return (
        when(wallet_no.isNull(), "missing")
        .when(~wallet_no.rlike(r"\A\d{13}\z"), "bad_format")
        .when(checksum % 10 != 0, "bad_check_digit")
    )


def decode_card(wallet_no: Column, layouts: CardLayouts = CARD_LAYOUTS) -> Column:
    """Extract the card number from a valid EAN-13 wallet number, preserving leading zeros.

    The longest matching prefix selects the layout. An invalid number or an unknown prefix returns
    null rather than an incorrect card number.
    """
    card_num = lit(None).cast("string")
    for prefix in sorted(layouts, key=len):
        start, end = layouts[prefix]
        digits = wallet_no.substr(start, end - start + 1)
        card_num = when(wallet_no.startswith(prefix), digits).otherwise(card_num)
    return when(ean_fault(wallet_no).isNull(), card_num)
