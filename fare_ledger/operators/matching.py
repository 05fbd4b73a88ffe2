"""Match delivered operations to ledger rows.

The join keys are the base id, timestamp and card number. Null keys never match. The amount and
the ledger's ``d`` flag are ignored, so deactivated rows still match.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from fare_ledger.functions.documents import base_id, has_suffix
from fare_ledger.functions.wallets import RIDE_TYPE, card_side_wallet
from fare_ledger.operators.joins import (
    absent_from,
    count_matches,
    skew_safe_left_join,
    probe_bucketed_keys,
    lookup_join,
    prune_to_key_ranges,
)
from fare_ledger.operators.records import RECORD_KEY

MATCH_KEYS = ["base_id", "value_date", "card_num"]

# A ``card_num`` lookup table that is unique on ``wallet_no``, or a function that derives the card.
CardMapping = DataFrame | Callable[[Column], Column]


def resolve_card(
    rows: DataFrame, wallet_column: str, mapping: CardMapping
) -> DataFrame:
    """Add ``card_num`` for each row's wallet, or null if the wallet maps to no card."""
    if not isinstance(mapping, DataFrame):
        return rows.withColumn("card_num", mapping(col(wallet_column)))
    cards = mapping.select(col("wallet_no").alias(wallet_column), "card_num")
    return lookup_join(rows, cards, [wallet_column])


def with_ledger_keys(
    operations: DataFrame, mapping: CardMapping, debit_type: str = RIDE_TYPE
) -> DataFrame:
    """Add ``base_id``, ``card_wallet_no`` and ``card_num`` to produce *keyed* operations."""
    key_exprs = {
        "base_id": base_id(col("doc_no")),
        "card_wallet_no": card_side_wallet(debit_type),
    }
    return resolve_card(operations.withColumns(key_exprs), "card_wallet_no", mapping)


def to_keyed_ledger(ledger: DataFrame) -> DataFrame:
    """Rename the ledger's id and timestamp columns to match the operations' join keys."""
    return ledger.withColumnsRenamed({"id": "base_id", "date_of": "value_date"})


def find_unmatched(keyed_operations: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the keyed operations that match no ledger row."""
    return absent_from(
        keyed_operations, to_keyed_ledger(ledger), MATCH_KEYS, nearly_unique=True
    )


def find_matched_keys(keyed_operations: DataFrame, ledger_keys: DataFrame) -> DataFrame:
    """Return stored operations' keys found in bucketed ``ledger_keys``, avoiding its shuffle."""
    pruned_keys = prune_to_key_ranges(
        to_keyed_ledger(ledger_keys), keyed_operations, "base_id"
    )
    return probe_bucketed_keys(keyed_operations, pruned_keys, "semi")


def join_ledger(keyed_operations: DataFrame, ledger: DataFrame) -> DataFrame:
    """Left join keyed operations to all matching ledger rows; unmatched operations get nulls."""
    ledger_rows = to_keyed_ledger(ledger).selectExpr(
        *MATCH_KEYS,
        "base_id AS ledger_id",
        "d",
        "credit_value AS ledger_value",
        "loaded_at",
    )
    return skew_safe_left_join(keyed_operations, ledger_rows, MATCH_KEYS)


def join_journal(operations: DataFrame, journal: DataFrame) -> DataFrame:
    """Left join operations to journal rows on ``doc_no``; ``batch_cutoff`` is null if unmatched."""
    return skew_safe_left_join(
        operations, journal.select("doc_no", "batch_cutoff"), ["doc_no"]
    )


def add_match_counts(
    keyed_operations: DataFrame, ledger: DataFrame, journal: DataFrame
) -> DataFrame:
    """Count the matching journal and ledger rows for each keyed operation."""
    ledger_counts = (
        to_keyed_ledger(ledger)
        .groupBy(*MATCH_KEYS)
        .agg(
            expr("count(*) AS ledger_rows"),
            expr("count_if(d = 0) AS active_ledger_rows"),
        )
    )
    with_journal_counts = count_matches(
        keyed_operations, journal, ["doc_no"], "journal_rows"
    )
    return (
        lookup_join(with_journal_counts, ledger_counts, MATCH_KEYS)
        .fillna(0, ["ledger_rows", "active_ledger_rows"])
        .select(
            *RECORD_KEY,
            "doc_no",
            has_suffix(col("doc_no")).alias("has_suffix"),
            "base_id",
            "card_wallet_no",
            "card_num",
            "journal_rows",
            "ledger_rows",
            "active_ledger_rows",
        )
    )
