"""Document numbers: ledger ids as strings, suffixed ``_1``, ``_2``, ... for split transactions."""

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, when


def has_suffix(doc_no: Column) -> Column:
    """Check whether the document number contains an underscore at any position."""
    return doc_no.contains("_")


def base_doc_no(doc_no: Column) -> Column:
    """Strip the suffix, if any, from a document number, returning null if the result is empty.

    Exactly two trailing characters are removed, wherever the underscore is. ``12_10`` therefore
    becomes ``12_``, an invalid ledger id, so the tenth part of a split is reported as unmatched.
    """
    base_length = length(doc_no) - when(has_suffix(doc_no), 2).otherwise(0)
    return when(base_length > 0, doc_no.substr(lit(1), base_length))


def parse_ledger_id(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a 64-bit id, returning null if invalid."""
    return when(text.rlike(r"\A-?\d+\z"), text).try_cast("bigint")


def base_id(doc_no: Column) -> Column:
    """Return the id of the ledger row that a document number refers to."""
    return parse_ledger_id(base_doc_no(doc_no))
