"""Access the input tables at ``<folder>/<name>.parquet`` and the versions that jobs maintain."""

from collections.abc import Container
from dataclasses import dataclass
from datetime import datetime
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from fare_ledger.operators.deactivation import filter_by_period
from fare_ledger.schemas import TABLE_SCHEMAS, to_ddl
from fare_ledger.session import run_concurrently
from fare_ledger.sources.store import Change, Store
from fare_ledger.workspace import escape_glob

LEDGER = "ledger"
OPENING_JOURNAL = "opening_journal"
MESSAGES = "messages"

# Bucketed key sets: ledger IDs with their timestamps and card numbers, and the IDs in a journal.
LEDGER_KEYS = "ledger_keys"
EXPORTED_IDS = "exported_ids"

LEDGER_ORDER = ["value_month", "value_day", "id"]
ROWS_PER_PART = 500_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        f"{escape_glob(folder)}/{name}.parquet"
    )


def read_table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a stream, picking up new files in later micro-batches."""
    # Using a glob lets the path match either a single file or a folder of files.
    path = f"{escape_glob(folder)}/{{{name}.parquet}}"
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def read_feed_files(
    spark: SparkSession,
    folder: str,
    splits_per_core: int = 1,
    table: str = "feed_files",
) -> DataFrame:
    """Read the archived documents with enough partitions to parse them on all cores.

    XML compresses well, so one split can hold a lot of parsing work. A scan that already has enough
    splits is not repartitioned, so a large archive is never shuffled. Jobs that filter the files
    afterwards should increase ``splits_per_core``.
    """
    files = read_table(spark, folder, table)
    num_cores = spark.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() >= num_cores * splits_per_core:
        return files
    return files.repartition(num_cores, "file_name")


def read_feed_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the archived documents, repartitioning so even small micro-batches use all cores."""
    files = read_table_stream(spark, folder, "feed_files")
    return files.repartition(spark.sparkContext.defaultParallelism, "file_name")


def repartition_ledger_if_large(rows: DataFrame, count: int) -> DataFrame:
    """Range-partition ledger rows by day and ID if their ``count`` exceeds ``ROWS_PER_PART``.

    Expects the storage schema. A partitioned write sorts all rows in each task, and one split of
    compressed files can hold millions. Only exact duplicates cannot be split across partitions.
    """
    if count <= ROWS_PER_PART:
        return rows
    num_partitions = max(
        ceil(count / ROWS_PER_PART), rows.sparkSession.sparkContext.defaultParallelism
    )
    partitioned = rows.repartitionByRange(
        num_partitions, *LEDGER_ORDER, xxhash64(*TABLE_SCHEMAS["card_ledger"])
    )
    return partitioned.sortWithinPartitions(*LEDGER_ORDER)


def add_to_ledger(
    change: Change, rows: DataFrame, keys_of: DataFrame, period: str = "value_month"
) -> DataFrame:
    """Append rows in the storage schema to the ledger. A new ledger is partitioned by ``period``.

    ``keys_of`` should be the cheapest source of the same IDs, timestamps and card numbers.
    """
    require_mutable_ledger(change.tables)
    written_df, _ = run_concurrently(
        rows.sparkSession,
        lambda: change.append(LEDGER, rows, [period]),
        lambda: change.add_keys(
            LEDGER_KEYS, keys_of.select("id", "date_of", "card_num")
        ),
    )
    return written_df


def require_mutable_ledger(stored_tables: Container[str]) -> None:
    """Raise if the ledger is from an earlier release with no key table or correction history."""
    if LEDGER in stored_tables and LEDGER_KEYS not in stored_tables:
        raise ValueError(
            "a ledger from an earlier release is read-only; start a new store from it"
        )


def read_ledger(store: Store) -> DataFrame:
    """Read a stored ledger, dropping any columns added by the job that maintains it."""
    return store.read(LEDGER).select(*TABLE_SCHEMAS["card_ledger"])


def read_committed_messages(store: Store) -> DataFrame:
    """Read the messages committed since the journal store was initialized."""
    return store.read(MESSAGES, to_ddl(TABLE_SCHEMAS["message_journal"]))


def read_journal(store: Store) -> DataFrame:
    """Read the full journal: the initial snapshot plus all messages committed since."""
    return store.read(OPENING_JOURNAL).unionByName(read_committed_messages(store))


@dataclass(frozen=True)
class Tables:
    """Lazy accessors for the input tables in a folder.

    ``ledger_dir`` and ``journal_dir`` point to the stores that corrections and exports commit to.
    If set, the store's latest commit must exist and is read instead of the input table.
    """

    spark: SparkSession
    folder: str
    ledger_dir: str | None = None
    journal_dir: str | None = None

    @property
    def ledger(self) -> DataFrame:
        if self.ledger_dir:
            return read_ledger(Store(self.spark, self.ledger_dir))
        return read_table(self.spark, self.folder, "card_ledger")

    def ledger_between(self, start: datetime, end: datetime) -> DataFrame:
        """Read rows from ``start`` to ``end`` inclusive, pruning other days in a stored ledger."""
        df = (
            Store(self.spark, self.ledger_dir).read(LEDGER)
            if self.ledger_dir
            else self.ledger
        )
        return filter_by_period(df, start, end).select(*TABLE_SCHEMAS["card_ledger"])

    @property
    def ledger_keys(self) -> DataFrame | None:
        """The ledger's bucketed keys, or ``None`` if no correction or load has stored them."""
        if self.ledger_dir and LEDGER_KEYS in (
            store := Store(self.spark, self.ledger_dir)
        ):
            return store.read(LEDGER_KEYS)
        return None

    @property
    def journal(self) -> DataFrame:
        if self.journal_dir:
            return read_journal(Store(self.spark, self.journal_dir))
        return read_table(self.spark, self.folder, "message_journal")

    @property
    def files(self) -> DataFrame:
        return read_feed_files(self.spark, self.folder)

    @property
    def wallets(self) -> DataFrame:
        return read_table(self.spark, self.folder, "wallets")

    @property
    def holders(self) -> DataFrame:
        return read_table(self.spark, self.folder, "card_holders")

    @property
    def requests(self) -> DataFrame:
        return read_table(self.spark, self.folder, "deactivation_requests")

    @property
    def runs(self) -> DataFrame:
        return read_table(self.spark, self.folder, "export_runs")

    @property
    def taps(self) -> DataFrame:
        return read_table(self.spark, self.folder, "sl_taps")

    @property
    def merchants(self) -> DataFrame:
        return read_table(self.spark, self.folder, "merchants")

    @property
    def tran_types(self) -> DataFrame:
        return read_table(self.spark, self.folder, "tran_types")
