"""Incremental loads. Each increment is committed atomically with its load progress."""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from fare_ledger.functions.times import month_start, time_literal
from fare_ledger.operators.deactivation import add_storage_columns
from fare_ledger.operators.deliveries import as_versions, merge_versions
from fare_ledger.operators.joins import absent_from, lookup_join, skew_safe_except_all
from fare_ledger.operators.records import (
    REJECT_COLUMNS,
    validate_records,
    is_operation,
    select_operations,
    select_rejects,
)
from fare_ledger.schemas import OPERATION_COLUMNS
from fare_ledger.session import run_concurrently
from fare_ledger.sources.documents import list_documents, read_documents
from fare_ledger.sources.store import Store
from fare_ledger.sources.tables import add_to_ledger
from fare_ledger.workspace import materialize, materialize_with_count

OPERATIONS = "operations"
DOCUMENTS = "documents"
QUARANTINE = "quarantine"
LOADED_FILES = "loaded_files"
LAST_INSTANT = "last_instant"


def monthly_increments(
    arrivals: DataFrame, column: str
) -> list[tuple[datetime | None, datetime]]:
    """Return :func:`filter_arrived_between` bounds for each calendar month, oldest first.

    Each increment ends at its month's latest arrival time. Empty input gives one empty increment.
    """
    months = arrivals.groupBy(month_start(col(column))).agg(
        F.max(column).alias("latest")
    )
    upper_bounds = sorted(month.latest for month in months.collect())
    return list(pairwise([None, *(upper_bounds or [datetime.min])]))


def loaded_until(store: Store) -> datetime | None:
    """Return the store's arrival-time watermark, or ``None`` if it has never been loaded."""
    watermark = store.progress.get("loaded_until")
    return datetime.fromisoformat(watermark) if watermark else None


def filter_arrived_between(
    df: DataFrame, column: str, after: datetime | None, until: datetime
) -> DataFrame:
    """Filter to arrival times in ``(after, until]``. The lower bound is optional."""
    df = df.filter(col(column) <= time_literal(until))
    return df.filter(col(column) > time_literal(after)) if after else df


def filter_arrived_since(
    df: DataFrame, column: str, watermark: datetime | None, until: datetime
) -> DataFrame:
    """Like :func:`filter_arrived_between`, but inclusive, to catch late rows at the watermark."""
    df = filter_arrived_between(df, column, None, until)
    return df.filter(col(column) >= time_literal(watermark)) if watermark else df


def load_ledger(source: DataFrame, store: Store, until: datetime) -> bool:
    """Append ledger rows that arrived since the last load. Returns False if there is nothing to do.

    Rows are stored by ``value_day``, so reads can be pruned to a date range. Late-arriving rows are
    appended as new files for their day, without rewriting existing data. Rows at the previous
    watermark are reread, and those already stored are subtracted with ``EXCEPT ALL`` semantics.
    """
    watermark = loaded_until(store)
    if watermark and until < watermark:
        return False
    stored = store.read(LAST_INSTANT, source.schema)
    new_rows = filter_arrived_between(source, "loaded_at", watermark, until)
    if watermark:
        rows_at_watermark = filter_arrived_since(
            source, "loaded_at", watermark, watermark
        )
        new_rows = new_rows.unionByName(skew_safe_except_all(rows_at_watermark, stored))
    if until == watermark and new_rows.isEmpty():
        return False
    by_day = add_storage_columns(new_rows).hint("rebalance", "value_day")
    with store.commit(loaded_until=str(until)) as change:
        appended = add_to_ledger(change, by_day, keys_of=new_rows, period="value_day")
        recent_rows = stored.unionByName(appended.select(*source.columns))
        change.replace(
            LAST_INSTANT, filter_arrived_since(recent_rows, "loaded_at", until, until)
        )
    return True


def ingest_folder(folder: str, store: Store) -> bool:
    """Ingest operations from a folder's new and changed documents. Returns False if there are none.

    A *document* is a single file or a multipart feed. It is reread only when its file paths, sizes
    or modification times change, for example when a partially written file is completed. Its new
    rows then replace the old ones. Unusable files and invalid records are quarantined.
    """
    listing = list_documents(store.spark, folder)
    version = bit_xor(xxhash64("path", "size", "modified")).alias("version")
    pending = listing.groupBy("document").agg(version)
    if LOADED_FILES in store:
        pending = absent_from(pending, store.read(LOADED_FILES), pending.columns)
    pending, pending_count = materialize_with_count(pending, count("*"))
    if LOADED_FILES in store and not pending_count:
        return False
    files = read_documents(
        store.spark, folder, listing.join(pending, "document", "left_semi")
    )
    validated = _renumber_positions_across_parts(materialize(validate_records(files)))
    key = ["document"]
    rejects = validated.filter("reason IS NOT NULL").select(*REJECT_COLUMNS, *key)
    with store.commit() as change:
        run_concurrently(
            store.spark,
            lambda: change.upsert(
                OPERATIONS, select_operations(validated), key, cleared=pending
            ),
            lambda: change.upsert(
                QUARANTINE, rejects.hint("rebalance"), key, cleared=pending
            ),
            lambda: change.upsert(LOADED_FILES, pending, key),
        )
    return True


def upsert_documents(files: DataFrame, store: Store) -> bool:
    """Upsert the latest document versions from new files. Returns False if no files are new.

    Files may arrive in any order. Only the documents they reference are written. Unusable
    files, invalid records and operations without a ``doc_no`` are quarantined.
    """
    files = _find_unloaded_files(files, store)
    if files is None:
        return False
    validated = materialize(validate_records(files))
    versions = as_versions(select_operations(validated))
    if DOCUMENTS in store:
        versions = versions.unionByName(store.read(DOCUMENTS, keys_of=versions))
    no_doc_no_reason = when(is_operation() & col("doc_no").isNull(), "no_doc_no")
    rejects = select_rejects(
        validated.withColumn("reason", coalesce("reason", no_doc_no_reason))
    )
    with store.commit() as change:
        run_concurrently(
            store.spark,
            lambda: change.upsert(DOCUMENTS, merge_versions(versions), ["doc_no"]),
            lambda: change.append(QUARANTINE, rejects.hint("rebalance")),
            lambda: change.append(
                LOADED_FILES, validated.select("file_name").distinct()
            ),
        )
    return True


def read_current_documents(store: Store) -> DataFrame:
    """Return the latest version of each document with its source file and delivery history."""
    columns = [*OPERATION_COLUMNS, "file_name", "deliveries", "first_received_at"]
    return store.read(DOCUMENTS).select(*columns)


def _renumber_positions_across_parts(validated: DataFrame) -> DataFrame:
    """Offset each part's record positions so that they are unique across the feed."""
    running_count = F.sum("records").over(
        Window.partitionBy("document").orderBy("path")
    )
    part_offsets = (
        validated.filter("path != document")
        .groupBy("document", "path")
        .agg(count("position").alias("records"))
        .select("path", (running_count - col("records")).alias("before"))
    )
    with_offsets = lookup_join(validated, materialize(part_offsets), ["path"])
    position = col("position") + zeroifnull("before")
    return with_offsets.withColumn("position", position).drop("path", "before")


def _find_unloaded_files(files: DataFrame, store: Store) -> DataFrame | None:
    """Return the files not yet loaded into the store, or ``None`` if all are loaded.

    File names are checked first to avoid joining file contents when all are new, the common case.
    """
    if LOADED_FILES not in store:
        return files
    loaded = store.read(LOADED_FILES).withColumn("loaded", lit(True))
    flagged = files.join(loaded, "file_name", "left")
    total_count, loaded_count = flagged.selectExpr("count(*)", "count(loaded)").first()
    if loaded_count == total_count:
        return None
    return flagged.filter("loaded IS NULL").drop("loaded") if loaded_count else files
