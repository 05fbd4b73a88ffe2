"""Parse and validate history feed records, and report parse failures.

An *operation* is a record whose six fields were parsed successfully. A *reject* is a record that
failed to parse, or an entire file that is unusable.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, struct

from fare_ledger.functions.amounts import parse_amount
from fare_ledger.functions.times import parse_timestamp
from fare_ledger.operators.shredding import split_records

RECORD_ERRORS = ("repeated_field", "bad_time", "bad_amount")
REJECT_COLUMNS = ["file_name", "position", "reason", "bad_text"]

# The unique key of a record, and the sort key that orders records as they were received.
RECORD_KEY = ["file_name", "position"]
DELIVERY_ORDER = ["received_at", *RECORD_KEY]


class FeedError(ValueError):
    """Raised when a job in strict mode encounters an unreadable file or record."""


def validate_records(files: DataFrame, type_amounts: bool = True) -> DataFrame:
    """Parse records into typed rows, reporting validation errors in ``reason`` and ``bad_text``.

    Returns one row per record and one per file without records. ``reason`` is null for an
    operation, the file status for an unusable file, and the first applicable of ``repeated_field``,
    ``bad_time`` and ``bad_amount`` for an invalid record. If ``type_amounts`` is false, the amount
    remains a string and is not validated.
    """
    amount = parse_amount(col("credit_value")) if type_amounts else col("credit_value")
    parsed_fields = struct(
        parse_timestamp(col("value_date")).alias("moment"), amount.alias("amount")
    )
    reason_sql = """
        CASE WHEN file_status != 'readable' THEN file_status
             WHEN repeated_field IS NOT NULL THEN 'repeated_field'
             WHEN moment IS NULL AND value_date IS NOT NULL THEN 'bad_time'
             WHEN amount IS NULL AND credit_value IS NOT NULL THEN 'bad_amount' END
    """
    bad_text_sql = """
        coalesce(repeated_field,
                 CASE WHEN moment IS NULL THEN value_date END,
                 CASE WHEN amount IS NULL THEN credit_value END)
    """
    # The inline() generator blocks predicate pushdown, so values are parsed once rather than
    # again for every filter that references them.
    return (
        split_records(files)
        .select("*", inline(array(parsed_fields)))
        .withColumns(
            {
                "reason": expr(reason_sql),
                "bad_text": expr(bad_text_sql),
                "value_date": col("moment"),
                "credit_value": col("amount"),
            }
        )
        .drop("moment", "amount", "repeated_field")
    )


def is_operation() -> Column:
    """Return a predicate matching the operations in :func:`validate_records` output."""
    return expr("position IS NOT NULL AND reason IS NULL")


def select_operations(validated_records: DataFrame) -> DataFrame:
    """Select the operations from :func:`validate_records` output."""
    return validated_records.filter(is_operation()).drop(
        "file_status", "reason", "bad_text"
    )


def select_rejects(validated_records: DataFrame) -> DataFrame:
    """Select rejects from :func:`validate_records` output. File-level rejects have a null ``position``."""
    return validated_records.filter("reason IS NOT NULL").select(*REJECT_COLUMNS)


def parse_operations(files: DataFrame) -> DataFrame:
    """Parse files into operations, each with its source file's columns and its position."""
    return select_operations(validate_records(files))


def raise_on_first_error(errors: DataFrame) -> None:
    """Raise :class:`FeedError` naming the first ``file_name`` and its ``reason``, if any."""
    first_error = (
        errors.select("file_name", "reason").orderBy("file_name", "reason").first()
    )
    if first_error:
        raise FeedError(f"{first_error.file_name}: {first_error.reason}")
