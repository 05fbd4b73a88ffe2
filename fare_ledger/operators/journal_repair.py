"""Rebuild the journal with exactly one row per document."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from fare_ledger.functions.feed_names import named_cutoff
from fare_ledger.operators.joins import absent_from, lookup_join, skew_safe_except_all
from fare_ledger.operators.records import DELIVERY_ORDER, parse_operations
from fare_ledger.schemas import JOURNAL_COLUMNS, OPERATION_COLUMNS


def repaired_journal(journal: DataFrame, files: DataFrame) -> DataFrame:
    """Keep each document's earliest journal row and backfill missing ones from delivered feeds.

    ``origin`` records each row's source, and ``dropped_rows`` counts the duplicates removed. A
    backfilled document uses its first delivery, with the batch cutoff parsed from that file's name.
    """
    nulls_last = ", ".join(
        f"{column} IS NULL, {column}" for column in OPERATION_COLUMNS[1:]
    )
    deduplicated = (
        journal.filter("doc_no IS NOT NULL")
        .groupBy("doc_no")
        .agg(
            expr(f"min(struct(batch_cutoff, {nulls_last})) AS message"),
            expr("count(*) - 1 AS dropped_rows"),
        )
        .selectExpr("doc_no", "message.*", "'journal' AS origin", "dropped_rows")
    )
    files_with_cutoff = files.withColumn("batch_cutoff", named_cutoff(col("file_name")))
    delivered = parse_operations(files_with_cutoff.filter("batch_cutoff IS NOT NULL"))
    backfilled = (
        absent_from(delivered.filter("doc_no IS NOT NULL"), journal, ["doc_no"])
        .groupBy("doc_no")
        .agg(F.min(struct(*DELIVERY_ORDER, *JOURNAL_COLUMNS[1:])).alias("message"))
        .selectExpr("doc_no", "message.*", "'feed' AS origin", "0L AS dropped_rows")
    )
    columns = [*JOURNAL_COLUMNS, "origin", "dropped_rows"]
    return deduplicated.select(*columns).unionByName(backfilled.select(*columns))


def dropped_rows(journal: DataFrame, repaired: DataFrame) -> DataFrame:
    """Return the journal rows removed by the repair: duplicates and rows with a null ``doc_no``."""
    retained = repaired.filter("dropped_rows > 0").select(*JOURNAL_COLUMNS)
    duplicates = skew_safe_except_all(
        lookup_join(journal, retained, ["doc_no"], "left_semi"), retained
    )
    return duplicates.unionByName(journal.filter("doc_no IS NULL"))
