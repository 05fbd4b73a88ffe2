"""Queries that parse, validate and load the delivered feed archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fare_ledger.functions.wallets import RIDE_TYPE
from fare_ledger.jobs import loads
from fare_ledger.jobs.findings import store_findings
from fare_ledger.operators import deliveries, file_overlap, file_quality, records
from fare_ledger.operators.feed_content import is_credited_to
from fare_ledger.operators.shredding import shred_xml
from fare_ledger.plans import defaults
from fare_ledger.sources.store import Store
from fare_ledger.sources.tables import Tables, read_feed_files
from fare_ledger.workspace import new_temp_path


def xml_shred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shred the archived XML documents into one untyped row per record."""
    shredded = shred_xml(Tables(spark, data_dir).files.drop("received_at"))
    return shredded.withColumn("repeated_field", col("repeated_field").isNotNull())


def feed_file_validation(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return each file's status and control totals; ``strict`` fails on the first corrupt file."""
    return file_quality.validate_files(Tables(spark, data_dir).files, strict)


def feed_record_quarantine(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Quarantine and return records that fail type conversion, with the reason and raw text."""
    store = Store(spark, out_dir or new_temp_path(spark, "bad-records"))
    rejects = records.select_rejects(
        records.validate_records(Tables(spark, data_dir).files)
    )
    return store.snapshot(loads.QUARANTINE, rejects.filter("position IS NOT NULL"))


def feed_element_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive's XML elements by path to detect schema drift."""
    return file_quality.profile_element_paths(Tables(spark, data_dir).files)


def wallet_lookup_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    tran_type: str = RIDE_TYPE,
    wallet_no: str = defaults.BUSIEST_CARRIER,
    out_dir: str | None = None,
) -> DataFrame:
    """Search archived operations by credit wallet and transaction type, returning raw amounts.

    Invalid files and bad records may contain matches, so they are also logged and stored.
    """
    store = Store(spark, out_dir or new_temp_path(spark, "archive-search"))
    validated = records.validate_records(
        Tables(spark, data_dir).files, type_amounts=False
    )
    findings = validated.filter(
        is_credited_to(wallet_no, tran_type) | col("reason").isNotNull()
    )
    return store_findings(findings, store).select(
        "file_name",
        "position",
        "credit_wallet_no",
        "tran_type",
        "value_date",
        "credit_value",
    )


def operations_upsert(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert the archive in monthly increments, keeping the latest version of each document.

    The last month is replayed to simulate a restart; its files are counted only once.
    """
    files = read_feed_files(spark, data_dir, splits_per_core=12)
    store = Store(spark, out_dir or new_temp_path(spark, "documents"))
    months = loads.monthly_increments(files, "received_at")
    for start, end in [*months, months[-1]]:
        loads.upsert_documents(
            loads.filter_arrived_between(files, "received_at", start, end), store
        )
    return loads.read_current_documents(store)


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents delivered more than once and the amount at risk of being posted twice."""
    return deliveries.find_duplicate_documents(
        records.parse_operations(Tables(spark, data_dir).files)
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose operations exactly duplicate an earlier file's, regardless of layout."""
    return file_overlap.find_exact_resends(Tables(spark, data_dir).files)


def near_duplicate_feeds(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """Find pairs of files with near-duplicate document sets, such as amended resends."""
    return file_overlap.find_similar_files(Tables(spark, data_dir).files, threshold)


def feed_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files that share documents and must therefore be withdrawn or reloaded together."""
    return file_overlap.group_overlapping_files(Tables(spark, data_dir).files)
