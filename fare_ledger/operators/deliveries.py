"""Detect duplicate document deliveries and uploads from uncommitted runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, struct

from fare_ledger.functions.amounts import total
from fare_ledger.operators.joins import lookup_join, find_duplicate_key_rows
from fare_ledger.operators.records import DELIVERY_ORDER, RECORD_KEY, parse_operations
from fare_ledger.operators.timeline import find_nearest_marks
from fare_ledger.schemas import OPERATION_COLUMNS, TOTAL_TYPE
from fare_ledger.workspace import materialize

_VALUE_COLUMNS = OPERATION_COLUMNS[1:]


def get_latest_versions(operations: DataFrame) -> DataFrame:
    """Return the latest operation, in delivery order, for each non-null ``doc_no``.

    ``deliveries`` counts the document's operations, and ``first_received_at`` is its first arrival.
    """
    return merge_versions(as_versions(operations))


def as_versions(operations: DataFrame) -> DataFrame:
    """Convert each operation with a ``doc_no`` to a version record with a single delivery."""
    with_doc_no = operations.filter("doc_no IS NOT NULL")
    return with_doc_no.selectExpr(
        "*", "1L AS deliveries", "received_at AS first_received_at"
    )


def merge_versions(versions: DataFrame) -> DataFrame:
    """Merge version records into the latest one per document, regardless of input order."""
    return (
        versions.groupBy("doc_no")
        .agg(
            F.max(struct(*DELIVERY_ORDER, *_VALUE_COLUMNS)).alias("latest"),
            F.sum("deliveries").alias("deliveries"),
            F.min("first_received_at").alias("first_received_at"),
        )
        .select("doc_no", "latest.*", "deliveries", "first_received_at")
    )


def find_duplicate_documents(operations: DataFrame) -> DataFrame:
    """Return documents delivered more than once. ``excess_total`` is at risk of double booking."""
    operations = materialize(operations.select(*DELIVERY_ORDER, *OPERATION_COLUMNS))
    delivery = struct(*DELIVERY_ORDER, "credit_value")
    return (
        find_duplicate_key_rows(operations, ["doc_no"])
        .groupBy("doc_no")
        .agg(
            count("*").alias("deliveries"),
            count_distinct("file_name").alias("files"),
            count_distinct(struct(*_VALUE_COLUMNS)).alias("versions"),
            F.min(delivery).alias("earliest"),
            F.max(delivery).alias("latest"),
            total("credit_value").alias("delivered"),
        )
        .selectExpr(
            "doc_no",
            "deliveries",
            "files",
            "versions",
            "earliest.file_name AS first_file",
            "latest.file_name AS last_file",
            f"CAST(delivered - coalesce(earliest.credit_value, 0) AS {TOTAL_TYPE}) AS excess_total",
        )
    )


def find_failed_run_uploads(
    files: DataFrame, runs: DataFrame, journal: DataFrame
) -> DataFrame:
    """Return the operations uploaded by runs that did not commit.

    Each file is attributed to the latest run started at or before its arrival. ``in_journal`` flags
    documents that were journaled anyway, and ``also_committed`` those a committed run also delivered.
    """
    run_starts = runs.groupBy(col("started_at").alias("received_at")).agg(
        expr("max(struct(run_id, exit_code <=> 0 AS committed)) AS mark")
    )
    run_lookup = find_nearest_marks(files, run_starts, [], "received_at").select(
        "received_at", "before.mark.*"
    )
    columns = [*RECORD_KEY, "run_id", "doc_no", "credit_value"]
    uploads = materialize(
        lookup_join(parse_operations(files), run_lookup, ["received_at"]).select(
            *columns, "committed"
        )
    )
    document_flags = (
        journal.selectExpr("doc_no", "true AS journaled")
        .unionByName(
            uploads.filter("committed").selectExpr("doc_no", "false AS journaled")
        )
        .groupBy("doc_no")
        .agg(
            expr("any(journaled) AS in_journal"),
            expr("any(NOT journaled) AS also_committed"),
        )
    )
    rolled_back = uploads.filter("NOT committed").select(*columns)
    return lookup_join(rolled_back, document_flags, ["doc_no"]).fillna(False)
