"""Reconcile past exports across the runs, the journal and the delivered feeds."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    min_by,
    struct,
    when,
)

from fare_ledger.functions.amounts import parse_amount, total
from fare_ledger.functions.feed_names import named_cutoff
from fare_ledger.functions.times import business_cutoff
from fare_ledger.functions.wallets import card_side_wallet
from fare_ledger.operators.joins import lookup_join
from fare_ledger.operators.messages import flag_flat_fare_rides, with_ledger_id
from fare_ledger.operators.records import validate_records, is_operation
from fare_ledger.operators.shredding import WELL_FORMED_STATUSES
from fare_ledger.schemas import OPERATION_COLUMNS, TOTAL_TYPE


def compute_batch_totals(journal: DataFrame) -> DataFrame:
    """Return the message count, distinct document count and total amount for each batch."""
    return journal.groupBy("batch_cutoff").agg(
        count("*").alias("messages"),
        count_distinct("doc_no").alias("documents"),
        total("credit_value").alias("total"),
    )


def compute_control_totals(
    ledger: DataFrame, journal: DataFrame, operations: DataFrame
) -> DataFrame:
    """Return counts and totals of active ledger rows, messages and operations per day and type."""
    sources = {
        "ledger": ledger.filter("d = 0").withColumnRenamed("date_of", "value_date"),
        "journal": journal,
        "feed": operations,
    }
    tagged_dfs, aggregates = [], []
    for name, df in sources.items():
        columns = ["date(value_date) AS value_day", "tran_type", "credit_value"]
        tagged_dfs.append(df.selectExpr(*columns, f"'{name}' AS source"))
        is_from_source = col("source") == name
        aggregates.append(count_if(is_from_source).alias(f"{name}_rows"))
        aggregates.append(
            total(when(is_from_source, col("credit_value"))).alias(f"{name}_total")
        )
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("value_day", "tran_type")
        .agg(*aggregates)
        .selectExpr(
            "*",
            "journal_rows = feed_rows AND journal_total = feed_total AS feed_agrees",
        )
    )


def find_value_differences(journal: DataFrame, operations: DataFrame) -> DataFrame:
    """Return ``OPERATION_COLUMNS`` combinations whose row counts differ between journal and feed."""
    side_sql = """
        CASE WHEN feed_rows = 0 THEN 'journal_only'
             WHEN journal_rows = 0 THEN 'feed_only'
             ELSE 'count_differs' END AS side
    """
    return (
        journal.selectExpr(*OPERATION_COLUMNS, "true AS journaled")
        .unionByName(operations.selectExpr(*OPERATION_COLUMNS, "false AS journaled"))
        .groupBy(*OPERATION_COLUMNS)
        .agg(
            expr("count_if(journaled) AS journal_rows"),
            expr("count_if(NOT journaled) AS feed_rows"),
        )
        .filter("journal_rows != feed_rows")
        .selectExpr("*", side_sql)
    )


def build_export_calendar(
    runs: DataFrame, journal: DataFrame, files: DataFrame
) -> DataFrame:
    """Return daily run, message and delivery counts from the first run's cutoff to the last."""
    cutoff_day = business_cutoff(col("started_at")).cast("date")
    run_counts = runs.groupBy(cutoff_day.alias("cutoff_day")).agg(
        count("*").alias("runs"), expr("count_if(exit_code = 0) AS committed_runs")
    )
    message_counts = journal.groupBy(expr("date(batch_cutoff) AS cutoff_day")).agg(
        count("*").alias("messages")
    )
    is_first_in_file = expr("coalesce(position, 1) = 1")
    is_unreadable = ~col("file_status").isin(*WELL_FORMED_STATUSES)
    delivery_counts = (
        validate_records(
            files.withColumn("cutoff_day", named_cutoff(col("file_name")).cast("date"))
        )
        .groupBy("cutoff_day")
        .agg(
            count_if(is_first_in_file).alias("files"),
            count_if(is_first_in_file & is_unreadable).alias("unreadable_files"),
            count_if(is_operation()).alias("operations"),
        )
    )
    calendar = run_counts.selectExpr(
        "explode(sequence(min(cutoff_day), max(cutoff_day))) AS cutoff_day"
    )
    for daily_counts in (run_counts, message_counts, delivery_counts):
        calendar = calendar.join(daily_counts, "cutoff_day", "left")
    return calendar.fillna(0)


def find_dangling_messages(
    journal: DataFrame, wallets: DataFrame, holders: DataFrame
) -> DataFrame:
    """Summarize, per batch, messages whose wallet or client is missing from that batch's feeds."""
    wallets_with_holders = lookup_join(
        wallets, holders.select("holder_id", "registered_at"), ["holder_id"]
    )
    wallet_lookup = wallets_with_holders.withColumn("known", lit(True))
    problem_sql = """
        CASE WHEN known IS NULL THEN 'wallet_unknown'
             WHEN opened_at IS NULL OR opened_at > batch_cutoff THEN 'wallet_not_in_feed'
             WHEN holder_id IS NOT NULL AND (registered_at IS NULL OR registered_at > batch_cutoff)
               THEN 'client_not_in_feed'
             WHEN closed_at < value_date THEN 'wallet_closed' END
    """
    return (
        lookup_join(
            journal.withColumn("wallet_no", card_side_wallet()),
            wallet_lookup,
            ["wallet_no"],
        )
        .withColumn("problem", expr(problem_sql))
        .filter("problem IS NOT NULL")
        .groupBy("batch_cutoff", "problem")
        .agg(
            count("*").alias("messages"),
            count_distinct("wallet_no").alias("wallet_count"),
            total("credit_value").alias("total"),
        )
    )


def audit_fares(journal: DataFrame, wallets: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare each batch's billed amounts for SL rides with the fare of its first committed run."""
    fare_arg = min_by("fare_arg", struct("started_at", "run_id"))
    fares = (
        runs.filter("exit_code = 0")
        .groupBy(business_cutoff(col("started_at")).alias("batch_cutoff"))
        .agg(parse_amount(fare_arg).alias("fare"))
    )
    prices = (
        with_ledger_id(
            flag_flat_fare_rides(journal, wallets).filter("flat_fare").distinct()
        )
        .filter("id IS NOT NULL")
        .groupBy("batch_cutoff", "id")
        .agg(total("credit_value").alias("price"))
        .groupBy("batch_cutoff", "price")
        .agg(count("*").alias("rides"), total("price").alias("billed"))
    )
    return (
        lookup_join(prices, fares, ["batch_cutoff"])
        .groupBy("batch_cutoff", "fare")
        .agg(
            F.sum("rides").alias("rides"),
            total("billed").alias("billed_total"),
            expr("sum(rides * int(price != fare)) AS mispriced_rides"),
        )
        .withColumn("overbilled", expr("billed_total - rides * fare").cast(TOTAL_TYPE))
    )
