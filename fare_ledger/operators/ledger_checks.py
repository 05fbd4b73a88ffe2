"""Data quality checks for the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, struct

from fare_ledger.functions.amounts import total
from fare_ledger.functions.wallets import card_side_wallet
from fare_ledger.operators.joins import (
    flag_presence,
    lookup_join,
    find_duplicate_key_rows,
)

# Maps each rule name to a SQL predicate that is true for failing rows.
EXPORT_RULES = {
    "no_time": "date_of IS NULL",
    "time_after_load": "date_of > loaded_at",
    "bad_flag": "d IS NULL OR d NOT IN (0, 1)",
    "no_amount": "credit_value IS NULL",
    "negative_amount": "credit_value < 0",
    "unknown_type": "NOT type_known",
    "no_wallet": "debit_wallet_no IS NULL OR credit_wallet_no IS NULL",
    "card_conflict": "(card_num = wallet_card) IS NOT TRUE",
}

_TRANSACTION_COLUMNS = [
    "date_of",
    "card_num",
    "credit_value",
    "tran_type",
    "debit_wallet_no",
    "credit_wallet_no",
]


def failing_rows(
    ledger: DataFrame, wallets: DataFrame, tran_types: DataFrame
) -> DataFrame:
    """Return the rows that fail any of :data:`EXPORT_RULES`, with a ``failed_rules`` array."""
    cards = wallets.selectExpr("wallet_no", "card_num AS wallet_card")
    enriched = lookup_join(
        ledger.withColumn("wallet_no", card_side_wallet()), cards, ["wallet_no"]
    )
    rule_exprs = ", ".join(
        f"IF({predicate}, '{rule}', NULL)" for rule, predicate in EXPORT_RULES.items()
    )
    return (
        flag_presence(enriched, tran_types, ["tran_type"], "type_known")
        .filter(" OR ".join(f"({predicate})" for predicate in EXPORT_RULES.values()))
        .selectExpr(
            *ledger.columns, f"array_compact(array({rule_exprs})) AS failed_rules"
        )
    )


def count_failures_per_rule(ledger: DataFrame, failures: DataFrame) -> DataFrame:
    """Count failing rows per rule, including rules with no failures.

    ``failures`` must include the ``journaled`` flag.
    """
    count_exprs = ", ".join(f"""
        '{rule}',
        count_if(failed_rules IS NULL),
        count_if(array_contains(failed_rules, '{rule}')),
        count_if(array_contains(failed_rules, '{rule}') AND NOT journaled)
        """ for rule in EXPORT_RULES)
    columns = "rule, checked_rows, failing_rows, pending_failing_rows"
    return (
        failures.select("failed_rules", "journaled")
        .unionByName(ledger.select(), allowMissingColumns=True)
        .selectExpr(f"stack({len(EXPORT_RULES)}, {count_exprs}) AS ({columns})")
    )


def find_duplicate_ids(ledger: DataFrame) -> DataFrame:
    """Find duplicate ids and classify each as a conflict, an exact repeat or a reload."""
    kind_expr = """
        CASE WHEN transactions > 1 THEN 'conflict'
             WHEN flags = 1 AND first_loaded_at = last_loaded_at THEN 'exact_repeat'
             ELSE 'reloaded' END AS kind
    """
    return (
        find_duplicate_key_rows(ledger, ["id"])
        .groupBy("id")
        .agg(
            count("*").alias("row_count"),
            count_distinct(struct(*_TRANSACTION_COLUMNS)).alias("transactions"),
            count_distinct("card_num").alias("cards"),
            count_distinct(struct("d")).alias("flags"),
            expr("count_if(d = 0)").alias("active_rows"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .selectExpr("id", kind_expr, "* EXCEPT (id, flags)")
    )


def compute_daily_totals(ledger: DataFrame) -> DataFrame:
    """Compute control totals for each ``value_day`` of a stored ledger."""
    return ledger.groupBy("value_day").agg(
        count("*").alias("row_count"),
        expr("count_if(d = 0)").alias("active_rows"),
        expr("count_if(date(loaded_at) > value_day)").alias("late_rows"),
        total("credit_value").alias("total"),
    )
