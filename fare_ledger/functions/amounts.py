"""Helpers for monetary amounts, which are always exact decimals."""

import re
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from fare_ledger.schemas import AMOUNT_TYPE, TOTAL_TYPE

# Amount format: an optional minus sign, up to 16 integer digits and up to two decimal places.
_AMOUNT_PATTERN = r"-?(?:\d{1,16}(?:\.\d\d?)?|\.\d\d?)"


def parse_amount(text: Column) -> Column:
    """Parse a string as an amount, returning null if it is malformed or would lose precision."""
    return when(text.rlike(rf"\A{_AMOUNT_PATTERN}\z"), text).cast(AMOUNT_TYPE)


def parse_amount_argument(text: str) -> Decimal:
    """Parse a job argument like :func:`parse_amount`, raising ``ValueError`` if it is invalid."""
    if not re.fullmatch(_AMOUNT_PATTERN, text, re.ASCII):
        raise ValueError(f"expected an amount such as 19 or 19.50, got {text!r}")
    return Decimal(text)


def amount_literal(amount: Decimal) -> Column:
    """Create a literal of the ledger's amount type."""
    return lit(str(amount)).cast(AMOUNT_TYPE)


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)
