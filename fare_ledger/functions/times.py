"""Helpers for timezone-naive timestamps.

Ledger timestamps have no time zone. Spark's pattern-based parsers and formatters use the session
time zone and shift values that fall into a daylight-saving gap, so these helpers use casts and
interval arithmetic instead. Their results are independent of the session time zone.
"""

import re
from contextlib import suppress
from datetime import datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod, regexp_replace, trunc

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS_PER_SECOND = 1_000_000

# Timestamp format used in feeds and requests: day.month.year with optional hour:minute:second.
_TIMESTAMP_PATTERN = r"(\d\d?)\.(\d\d?)\.((?!0000)\d{4})( \d\d?:\d\d?:\d\d?)?"
_ISO_TIMESTAMP_PATTERN = r"\A(.+)-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d).*"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_timestamp(text: Column) -> Column:
    """Parse a day-first timestamp, returning null if invalid. The time defaults to midnight."""
    # The second alternative matches all other input, so its replacement always casts to null.
    iso_text = regexp_replace(
        text, rf"(?s)\A(?:{_TIMESTAMP_PATTERN}\z|.*)", "$3-$2-$1$4"
    )
    return iso_text.try_cast("timestamp_ntz")


def parse_time_argument(text: str) -> datetime:
    """Parse a job argument like :func:`parse_timestamp`, raising ``ValueError`` if invalid."""
    if re.fullmatch(_TIMESTAMP_PATTERN, text, re.ASCII):
        day, month, year, *time_parts = map(int, re.findall(r"\d+", text))
        with suppress(ValueError):
            return datetime(year, month, day, *time_parts)
    raise ValueError(
        f"expected a real day.month.year[ hour:minute:second], got {text!r}"
    )


def format_timestamp(moment: Column) -> Column:
    """A time as a history feed spells it: ``03.07.2017 08:05:00``."""
    return regexp_replace(
        moment.cast("string"), _ISO_TIMESTAMP_PATTERN, "$3.$2.$1 $4:$5:$6"
    )


def format_file_timestamp(moment: Column) -> Column:
    """Format a timestamp for a file name, e.g. ``03072017_080500``."""
    return regexp_replace(
        moment.cast("string"), _ISO_TIMESTAMP_PATTERN, "$3$2$1_$4$5$6"
    )


def time_literal(moment: datetime | str) -> Column:
    """Create a ``timestamp_ntz`` literal from a naive ``datetime`` or an ISO string."""
    return lit(str(moment)).cast("timestamp_ntz")


def business_cutoff(run_time: Column) -> Column:
    """Return the cutoff for a run: the last second of the previous day."""
    return run_time.cast("date").cast("timestamp_ntz") - expr("INTERVAL 1 SECOND")


def business_cutoff_datetime(run_time: datetime) -> datetime:
    """Compute :func:`business_cutoff` for a Python ``datetime``."""
    return datetime.combine(run_time.date(), time()) - timedelta(seconds=1)


def month_start(moment: Column) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(moment.cast("date"), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, truncated toward zero."""
    return (end - start).cast("bigint")


def epoch_seconds(moment: Column) -> Column:
    """Convert a naive timestamp to seconds since 1970-01-01 00:00:00, as an exact decimal."""
    return (moment - expr(_EPOCH)).cast("decimal(19,6)")


def epoch_micros(moment: Column) -> Column:
    """Convert a naive timestamp to whole microseconds since the epoch."""
    return (epoch_seconds(moment) * MICROS_PER_SECOND).cast("bigint")


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a naive timestamp; the inverse of :func:`epoch_micros`."""
    return expr(_EPOCH) + expr("INTERVAL 1 MICROSECOND") * micros


def floor_to(value: Column, step: Column | int) -> Column:
    """Round ``value`` down to a multiple of ``step``, toward negative infinity."""
    return value - pmod(value, lit(step))
