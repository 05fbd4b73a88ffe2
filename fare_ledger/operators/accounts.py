"""Balances, fund tracing and reference data checks for wallets and their holders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

from fare_ledger.functions.amounts import total
from fare_ledger.functions.wallets import card_side_wallet, ean_fault, is_ride
from fare_ledger.operators.graphs import (
    connected_components,
    compute_earliest_arrivals,
    build_membership_edges,
)
from fare_ledger.operators.joins import count_matches, flag_presence, lookup_join
from fare_ledger.schemas import OPERATION_COLUMNS, TOTAL_TYPE
from fare_ledger.workspace import materialize


def to_wallet_entries(transactions: DataFrame) -> DataFrame:
    """Unpivot to one row per non-null side, with ``wallet_no``, ``credited`` and ``debited``."""
    unpivot_sql = """
        stack(2, credit_wallet_no, credit_value, NULL, debit_wallet_no, NULL, credit_value)
        AS (wallet_no, credited, debited)
    """
    return transactions.selectExpr("*", unpivot_sql).filter("wallet_no IS NOT NULL")


def build_daily_statement(journal: DataFrame) -> DataFrame:
    """Aggregate exported credits and debits per wallet and day, with a running ``balance``.

    Resent messages are deduplicated.
    """
    messages = journal.dropna(subset=["value_date", "credit_value"]).select(
        *OPERATION_COLUMNS
    )
    balance_window = Window.partitionBy("wallet_no").orderBy("value_day")
    return (
        to_wallet_entries(messages.distinct())
        .groupBy("wallet_no", expr("date(value_date) AS value_day"))
        .agg(
            count("*").alias("entries"),
            total("credited").alias("credited"),
            total("debited").alias("debited"),
        )
        .withColumn(
            "balance",
            F.sum(expr("credited - debited")).over(balance_window).cast(TOTAL_TYPE),
        )
    )


def find_unresolved_wallets(
    operations: DataFrame, wallets: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Return card-side wallets that do not resolve to a card, with a ``reason`` and usage totals."""
    wallet_lookup = wallets.selectExpr("wallet_no", "card_num", "true AS registered")
    unresolved = (
        lookup_join(
            operations.withColumn("wallet_no", card_side_wallet()),
            wallet_lookup,
            ["wallet_no"],
        )
        .filter("card_num IS NULL")
        .groupBy("wallet_no", "registered")
        .agg(
            count("*").alias("operations"),
            count_distinct("file_name").alias("files"),
            total("credit_value").alias("total"),
        )
    )
    reason = coalesce(
        expr("CASE WHEN registered THEN 'no_card' WHEN merchant THEN 'merchant' END"),
        ean_fault(col("wallet_no")),
        lit("unregistered"),
    )
    return flag_presence(unresolved, merchants, ["wallet_no"], "merchant").select(
        "wallet_no", reason.alias("reason"), "operations", "files", "total"
    )


def trace_voided_funds(ledger: DataFrame, wallets: DataFrame) -> DataFrame:
    """Return card wallets reachable from deactivated credits, with the earliest arrival time.

    Wallets that received such a credit are the sources. Funds propagate through every later active
    transaction from a reached card wallet to another card wallet.
    """

    def filter_to_card_wallets(df: DataFrame, wallet_col: str) -> DataFrame:
        return lookup_join(
            df,
            wallets.selectExpr(f"wallet_no AS {wallet_col}"),
            [wallet_col],
            "left_semi",
        )

    credits = filter_to_card_wallets(
        ledger.filter("date_of IS NOT NULL"), "credit_wallet_no"
    )
    sources = materialize(
        credits.filter((col("d") == 1) & ~is_ride())
        .groupBy(col("credit_wallet_no").alias("node"))
        .agg(F.min("date_of").alias("reached_at"))
    )
    transfers = filter_to_card_wallets(
        credits.filter("d = 0"), "debit_wallet_no"
    ).selectExpr(
        "debit_wallet_no AS origin", "credit_wallet_no AS target", "date_of AS at"
    )
    reached = flag_presence(
        compute_earliest_arrivals(sources, transfers), sources, ["node"], "is_source"
    )
    return reached.withColumnRenamed("node", "wallet_no")


def resolve_person_ids(holders: DataFrame) -> DataFrame:
    """Assign each holder a ``person_id``, the smallest id among that person's registrations.

    Registrations match on phone number, or on name and birth date, and matches are transitive.
    All-zero phone numbers are placeholders and are not used for matching.
    """
    phone_digits = regexp_replace("phone", "[^0-9]", "")
    name = regexp_replace(trim(lower("full_name")), " +", " ")
    match_keys = array(
        when(phone_digits.rlike("[1-9]"), phone_digits),
        when(name != "", concat(col("birth_date").cast("string"), lit(" "), name)),
    )
    holder_keys = holders.select(
        "holder_id", explode(match_keys).alias("trait")
    ).dropna()
    components = connected_components(
        build_membership_edges(holder_keys, "holder_id", "trait")
    )
    duplicate_holders = components.selectExpr("node AS holder_id", "root AS person_id")
    resolved_holders = lookup_join(
        holders.select("holder_id"), duplicate_holders, ["holder_id"]
    ).selectExpr("holder_id", "coalesce(person_id, holder_id) AS person_id")
    return count_matches(
        resolved_holders, duplicate_holders, ["person_id"], "others"
    ).selectExpr("holder_id", "person_id", "others + 1 AS registrations")
