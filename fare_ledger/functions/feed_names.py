"""Build and parse feed file names: ``<feed>_transport_<cutoff as ddMMyyyy_HHmmss>.xml``."""

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, regexp_replace

from fare_ledger.functions.times import format_file_timestamp, parse_timestamp
from fare_ledger.schemas import CLIENT_FEED, HISTORY_FEED, WALLET_FEED, FeedLayout

_SUFFIX_PATTERN = r"\d{8}_\d{6}\.xml"
_FEED_TYPE_PATTERN = "|".join(
    layout.feed for layout in (CLIENT_FEED, WALLET_FEED, HISTORY_FEED)
)
ANY_FEED_NAME_PATTERN = f"(?:{_FEED_TYPE_PATTERN})_transport_{_SUFFIX_PATTERN}"


def _prefix(layout: FeedLayout) -> str:
    return f"{layout.feed}_transport_"


def feed_name(layout: FeedLayout, cutoff: Column) -> Column:
    """Build the feed file name for each row's cutoff."""
    return concat(lit(_prefix(layout)), format_file_timestamp(cutoff), lit(".xml"))


def feed_name_for_cutoff(layout: FeedLayout, cutoff: datetime) -> str:
    """Build the same name as :func:`feed_name` from a Python ``datetime``."""
    return f"{_prefix(layout)}{cutoff:%d%m%Y_%H%M%S}.xml"


def feed_name_pattern(layout: FeedLayout) -> str:
    """Return a regex that matches file names of the given feed type."""
    return _prefix(layout) + _SUFFIX_PATTERN


def is_feed_name(layout: FeedLayout, name: str) -> bool:
    """Check whether ``name`` matches the file name pattern of the given feed type."""
    return re.fullmatch(feed_name_pattern(layout), name) is not None


def named_cutoff(file_name: Column, layout: FeedLayout = HISTORY_FEED) -> Column:
    """Parse the cutoff directly after the first feed prefix in a file name; null if invalid."""
    raw_cutoff = regexp_extract(file_name, _prefix(layout) + r"(\d{8}_\d{6})?", 1)
    cutoff_text = regexp_replace(
        raw_cutoff, r"(..)(..)(....)_(..)(..)(..)", "$1.$2.$3 $4:$5:$6"
    )
    return parse_timestamp(cutoff_text)
