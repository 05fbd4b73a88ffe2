"""Reconcile the delivered feeds with the ledger, in both directions."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, bool_or, col, count, expr, lit

from fare_ledger.functions.times import seconds_between, time_literal
from fare_ledger.functions.wallets import RIDE_TYPE
from fare_ledger.operators.deliveries import get_latest_versions
from fare_ledger.operators.joins import (
    absent_from,
    count_matches,
    flag_presence,
    lookup_join,
    prune_to_batch_keys,
    present_in,
    repeat_rows,
)
from fare_ledger.operators.matching import (
    MATCH_KEYS,
    CardMapping,
    to_keyed_ledger,
    find_matched_keys,
    find_unmatched,
    with_ledger_keys,
)
from fare_ledger.operators.messages import (
    flag_flat_fare_rides,
    journaled_ids,
    with_ledger_id,
)
from fare_ledger.operators.pairing import LEFT, RIGHT, pair_closest
from fare_ledger.operators.records import RECORD_KEY
from fare_ledger.operators.timeline import find_nearest_marks
from fare_ledger.schemas import TOTAL_TYPE
from fare_ledger.workspace import materialize

REPORT_COLUMNS = [
    "file_name",
    "tran_type",
    "doc_no",
    "value_date",
    "credit_value",
    "debit_wallet_no",
    "credit_wallet_no",
]


def findings(
    validated_records: DataFrame,
    ledger: DataFrame,
    mapping: CardMapping,
    debit_type: str = RIDE_TYPE,
) -> DataFrame:
    """Return the operations with no ledger match, along with all rejects."""
    return find_unmatched(
        _to_keyed_records(validated_records, mapping, debit_type), ledger
    ).select(*validated_records.columns)


def get_findings_bucketed(
    validated_records: DataFrame,
    ledger_keys: DataFrame,
    mapping: CardMapping,
    debit_type: str = RIDE_TYPE,
) -> DataFrame:
    """Compute :func:`findings` from stored, bucketed ledger keys, without shuffling them at any batch size."""
    keyed_records = materialize(
        _to_keyed_records(validated_records, mapping, debit_type)
    )
    matched_keys = find_matched_keys(keyed_records, ledger_keys)
    return lookup_join(keyed_records, matched_keys, MATCH_KEYS, "left_anti").select(
        *validated_records.columns
    )


def get_batch_findings(
    validated_records: DataFrame,
    ledger: DataFrame,
    mapping: CardMapping,
    debit_type: str = RIDE_TYPE,
) -> DataFrame:
    """Compute :func:`findings` for a small batch, pruning a large ledger so most of it is only scanned."""
    validated_records = materialize(validated_records)
    pruned_ledger = prune_to_batch_keys(ledger, with_ledger_id(validated_records), "id")
    return findings(validated_records, pruned_ledger, mapping, debit_type)


def with_report_copies(operations: DataFrame, journal: DataFrame | None) -> DataFrame:
    """Add ``copies``, the number of journal rows with the operation's ``doc_no`` (at least 1).

    A document that was journaled twice may have been booked twice, so it is counted twice. Without
    a journal every operation is reported once.
    """
    if journal is None:
        return operations.withColumn("copies", expr("1L"))
    doc_numbers = present_in(
        journal.select("doc_no"), operations, ["doc_no"], nearly_unique=True
    )
    with_counts = count_matches(operations, doc_numbers, ["doc_no"], "copies")
    return with_counts.withColumn("copies", expr("greatest(copies, 1)"))


def build_sorted_report(
    operations: DataFrame, journal: DataFrame | None = None
) -> DataFrame:
    """Expand operations into report rows, sorted ascending by all columns with nulls last."""
    report_rows = with_report_copies(operations.select(*REPORT_COLUMNS), journal)
    return repeat_rows(
        report_rows, "copies", order_by=[asc_nulls_last(c) for c in REPORT_COLUMNS]
    )


def summarize_report(
    operations: DataFrame, journal: DataFrame | None = None
) -> DataFrame:
    """Compute :func:`build_sorted_report` counts and totals per file and type, without expanding rows."""
    return (
        with_report_copies(operations, journal)
        .groupBy("file_name", "tran_type")
        .agg(
            F.sum("copies").alias("cnt"),
            expr("sum(credit_value * CAST(copies AS decimal(19)))")
            .cast(TOTAL_TYPE)
            .alias("total"),
            count("*").alias("operations"),
        )
    )


def explain_unmatched(keyed_operations: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each unmatched operation with the first ``reason`` it fails to match the ledger."""
    unmatched = materialize(
        find_unmatched(keyed_operations, ledger).select(
            *RECORD_KEY, "doc_no", "credit_value", *MATCH_KEYS
        )
    )
    id_matches = materialize(
        present_in(to_keyed_ledger(ledger).select(*MATCH_KEYS), unmatched, ["base_id"])
    )
    flagged = flag_presence(unmatched, id_matches, ["base_id"], "id_known")
    flagged = flag_presence(flagged, id_matches, ["base_id", "card_num"], "card_agrees")
    flagged = flag_presence(
        flagged, id_matches, ["base_id", "value_date"], "time_agrees"
    )
    reason_sql = """
        CASE WHEN base_id IS NULL THEN 'no_base_id'
             WHEN value_date IS NULL THEN 'no_time'
             WHEN card_num IS NULL THEN 'no_card'
             WHEN NOT id_known THEN 'id_missing'
             WHEN card_agrees THEN 'time_differs'
             WHEN time_agrees THEN 'card_differs'
             ELSE 'both_differ' END AS reason
    """
    return flagged.selectExpr(*RECORD_KEY, "doc_no", "credit_value", reason_sql)


def find_nearest_ledger_rows(
    keyed_operations: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Join each unmatched operation to its card's nearest ledger row in time, with no distance limit.

    Ties are broken by earlier timestamp, then by smaller id.
    """
    unmatched = materialize(
        find_unmatched(keyed_operations, ledger).select(
            *RECORD_KEY, "card_num", "value_date"
        )
    )
    ledger_rows = ledger.selectExpr("card_num", "date_of AS value_date", "id AS mark")
    neighbors = find_nearest_marks(
        unmatched,
        present_in(ledger_rows, unmatched, ["card_num"]),
        ["card_num"],
        "value_date",
    )
    nearest = expr("""
        CASE WHEN before IS NULL OR after.at - value_date < value_date - before.at THEN after
             ELSE before END
    """)
    return lookup_join(
        unmatched, neighbors.withColumn("nearest", nearest), ["card_num", "value_date"]
    ).select(
        *RECORD_KEY,
        "card_num",
        col("nearest.mark").alias("ledger_id"),
        col("nearest.at").alias("ledger_date_of"),
        seconds_between(col("value_date"), col("nearest.at")).alias("offset_seconds"),
    )


def pair_unmatched(
    keyed_operations: DataFrame, ledger: DataFrame, reach_seconds: int = 300
) -> DataFrame:
    """Pair unmatched operations one-to-one with unmatched ledger rows of the same card.

    This reconciles transactions that were reloaded with a new id or timestamp. The closest in time
    are paired first, up to a tolerance of ``reach_seconds``.
    """
    delivered_keys = keyed_operations.select(*MATCH_KEYS, lit(LEFT).alias("side"))
    ledger_keys = to_keyed_ledger(ledger).select(*MATCH_KEYS, lit(RIGHT).alias("side"))
    unmatched = (
        delivered_keys.unionByName(ledger_keys)
        .dropna()
        .groupBy(*MATCH_KEYS)
        .agg(F.min("side").alias("side"), F.max("side").alias("last_side"))
        .filter("side = last_side")
        .selectExpr("card_num AS key", "side", "base_id AS id", "value_date AS at")
    )
    return pair_closest(unmatched, reach_seconds).selectExpr(
        "key AS card_num",
        "left_id AS base_id",
        "left_at AS value_date",
        "right_id AS ledger_id",
        "right_at AS ledger_date_of",
    )


def find_undelivered_rows(
    ledger: DataFrame, keyed_operations: DataFrame, journal: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return active ledger rows, dated and loaded by ``cutoff``, that have no matching operation.

    ``journaled`` indicates that the row's id was exported. ``id_delivered`` indicates that the id
    was delivered, but with a different timestamp or card.
    """
    cutoff_ts = time_literal(cutoff)
    expected = ledger.filter("d = 0").filter(
        (col("date_of") <= cutoff_ts) & (col("loaded_at") <= cutoff_ts)
    )
    delivered = materialize(
        keyed_operations.selectExpr(
            "base_id AS id", "value_date AS date_of", "card_num"
        )
    )
    presence_flags = (
        journaled_ids(journal)
        .selectExpr("id", "true AS in_journal")
        .unionByName(delivered.selectExpr("id", "false AS in_journal"))
        .groupBy("id")
        .agg(
            expr("any(in_journal) AS journaled"),
            expr("any(NOT in_journal) AS id_delivered"),
        )
    )
    undelivered = absent_from(expected, delivered, ["id", "date_of", "card_num"])
    return (
        lookup_join(undelivered, presence_flags, ["id"])
        .select(
            "id", "date_of", "card_num", "credit_value", "journaled", "id_delivered"
        )
        .fillna(False)
    )


def find_amount_mismatches(
    operations: DataFrame,
    ledger: DataFrame,
    wallets: DataFrame,
    debit_type: str = RIDE_TYPE,
) -> DataFrame:
    """Return matched transactions whose latest documents do not sum to the ledger amount.

    Flat-fare rides are excluded because they are intentionally exported at a different price.
    """
    delivered_totals = (
        with_ledger_keys(get_latest_versions(operations), wallets, debit_type)
        .groupBy(*MATCH_KEYS)
        .agg(
            count("*").alias("documents"),
            F.sum("credit_value").alias("delivered_total"),
        )
    )
    ledger_amounts = (
        flag_flat_fare_rides(to_keyed_ledger(ledger), wallets, debit_type)
        .groupBy(*MATCH_KEYS)
        .agg(
            F.max("credit_value").alias("ledger_value"),
            bool_or("flat_fare").alias("flat_fare"),
        )
    )
    return (
        delivered_totals.join(ledger_amounts.hint("merge"), MATCH_KEYS)
        .filter("NOT flat_fare AND delivered_total IS DISTINCT FROM ledger_value")
        .withColumnsRenamed({"base_id": "id", "value_date": "date_of"})
        .drop("flat_fare")
    )


def _to_keyed_records(
    validated_records: DataFrame, mapping: CardMapping, debit_type: str
) -> DataFrame:
    """Add ledger join keys to operations and rejects. Rejects get a null ``base_id`` so they never match."""
    candidates = validated_records.filter("position IS NOT NULL OR reason IS NOT NULL")
    keyed_records = with_ledger_keys(candidates, mapping, debit_type)
    return keyed_records.withColumn(
        "base_id", expr("IF(reason IS NULL, base_id, NULL)")
    )
