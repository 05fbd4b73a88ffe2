"""The parts of a URL, as built-in expressions. A null URL or one without ``://`` has empty ones."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    regexp_extract,
    reverse,
    split,
    translate,
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def ascii_lower(text: Column) -> Column:
    """The text with A to Z lower-cased, and all other letters as they are."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, lower-cased."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def reversed_host(host: Column) -> Column:
    """``org.example.`` for ``example.org``: a prefix of its subdomains' keys and of no others."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def capture_key(url: Column) -> Column:
    """``org.example.)/a?b`` for ``https://Example.org/a?b#c``, so that a site sorts together."""
    return concat(
        reversed_host(extract_host(url)),
        lit(")"),
        extract_path(url),
        _extract_url_part(url, 3),
    )


def _extract_url_part(url: Column, number: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, number)
