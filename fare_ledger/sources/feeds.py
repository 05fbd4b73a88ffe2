"""Read and write XML feeds.

A *feed* is a folder of well-formed UTF-8 part files, named after the feed, so that executors can
read and write it in parallel. An *archive* is a folder of feeds. A single job can write or replace
many feeds in an archive at once.

Values are serialized as strings. Characters that are invalid in XML are removed, and null and empty
values are omitted. A feed with no records is an empty root element, never an empty file.

Feeds are fully staged and then committed by :mod:`~fare_ledger.sources.swaps`, so a failed job
leaves all existing feeds intact. If a job is killed mid-swap, the readers in this module reject
the affected feeds until the swap is rolled back.
"""

from decimal import Decimal
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, count, expr, lit, regexp_extract

from fare_ledger.functions.amounts import parse_amount, total
from fare_ledger.functions.feed_names import feed_name_pattern, is_feed_name
from fare_ledger.functions.xml import xml_safe
from fare_ledger.operators.shredding import shred_xml
from fare_ledger.schemas import ROOT_TAG, FeedLayout
from fare_ledger.sources.documents import copy_documents
from fare_ledger.sources.filesystem import Folder
from fare_ledger.sources.swaps import Swap, recover_swaps, require_no_pending_swap
from fare_ledger.workspace import escape_glob

# About 7 MB of history records, small enough for a reader to load and validate in memory.
RECORDS_PER_FILE = 25_000

# Consumers treat every file in a feed as a document, so suppress the empty `_SUCCESS` marker.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

# Each task commits its own files. Staging has no readers, so the job commit need not be atomic.
_COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


class FeedTotals(NamedTuple):
    """A feed's record count and total amount."""

    records: int
    total: Decimal


def write_feed(entries: DataFrame, path: str, layout: FeedLayout) -> int:
    """Write ``entries`` to ``path``, overwriting any existing feed, and return the record count."""
    spark = entries.sparkSession
    observation = Observation()
    folder, name = _split_feed_path(path, layout)
    observed_df = entries.hint("rebalance").observe(
        observation, count("*").alias("records")
    )
    if write_archive(observed_df.withColumn("feed_name", lit(name)), folder, layout):
        return observation.get["records"]
    write_empty_feed(spark, path, layout)
    return 0


def write_empty_feed(spark: SparkSession, path: str, layout: FeedLayout) -> None:
    """Write a feed with no records to ``path``, overwriting any existing feed."""
    folder, name = _split_feed_path(path, layout)
    clear_archived_feeds(
        spark.range(0, 1, 1, 1).select(lit(name).alias("feed_name")), folder
    )


def write_archive(entries: DataFrame, folder: str, layout: FeedLayout) -> list[str]:
    """Write one feed per ``feed_name``, overwriting only those feeds, and return their names."""
    return _commit_to_archive(
        entries.sparkSession, _xml_writer(entries, layout), folder
    )


def clear_archived_feeds(names: DataFrame, folder: str) -> None:
    """Overwrite the named feeds with empty ones. The ``feed_name`` values must be distinct."""
    _commit_to_archive(names.sparkSession, _empty_list_writer(names), folder)


def archived_feeds(spark: SparkSession, folder: str, layout: FeedLayout) -> list[str]:
    """List the names of the archived feeds that match ``layout``."""
    _require_no_pending_feed_swap(spark, folder, layout)
    return [
        name for name in Folder(spark, folder).names() if is_feed_name(layout, name)
    ]


def recover_feeds(spark: SparkSession, folder: str, layout: FeedLayout) -> list[str]:
    """Roll back interrupted swaps involving this feed type and return the affected names."""
    return recover_swaps(spark, folder, partial(is_feed_name, layout))


def deliver_feed(
    spark: SparkSession, source: str, target: str, layout: FeedLayout
) -> None:
    """Copy a feed to staging on the executors, then swap it in at ``target``."""
    folder, name = _split_feed_path(target, layout)
    swap = Swap(spark, folder)
    if not copy_documents(spark, source, f"{swap.drafts.uri}/{name}"):
        raise FileNotFoundError(f"there is no feed in {source}")
    swap.commit({name: name})


def feed_figures(spark: SparkSession, path: str, layout: FeedLayout) -> FeedTotals:
    """Compute a feed's record count and total amount. A malformed file fails the job."""
    amount = col("credit_value") if "credit_value" in layout.columns else lit("0")
    totals = read_feed(spark, path, layout).agg(count("*"), total(parse_amount(amount)))
    return FeedTotals(*totals.collect()[0])


def read_feed_parts(spark: SparkSession, path: str, layout: FeedLayout) -> DataFrame:
    """Read the part files of a feed, or of a folder's matching feeds, tagged with ``feed_name``."""
    _require_no_pending_feed_swap(spark, path, layout)
    parts = spark.read.text(escape_glob(path), wholetext=True, recursiveFileLookup=True)
    feed_path_pattern = rf"/({feed_name_pattern(layout)})(?:/[^/]+)?\z"
    name = regexp_extract("_metadata.file_path", feed_path_pattern, 1)
    return parts.filter(name != "").select(
        name.alias("feed_name"), "_metadata.file_name", col("value").alias("xml_text")
    )


def read_feed(spark: SparkSession, path: str, layout: FeedLayout) -> DataFrame:
    """Parse :func:`read_feed_parts` into string columns. A malformed file fails the query."""
    records = shred_xml(read_feed_parts(spark, path, layout), layout, strict=True)
    return records.select("feed_name", *layout.columns)


def scan_feed(spark: SparkSession, path: str, layout: FeedLayout) -> DataFrame:
    """Parse XML files of any size into string columns without loading whole files into memory.

    Use only for trusted files or when the record count can be verified. The reader matches records
    at any depth, trusts the declared encoding, and does not detect truncation between records.
    """
    _require_no_pending_feed_swap(spark, path, layout)
    schema = ", ".join(f"{tag} string" for tag in layout.elements.values())
    reader = spark.read.schema(schema).options(
        ignoreSurroundingSpaces=False, mode="FAILFAST"
    )
    return reader.xml(escape_glob(path), rowTag=layout.row_tag).selectExpr(
        *(f"nullif({tag}, '') AS {column}" for column, tag in layout.elements.items())
    )


def _xml_writer(entries: DataFrame, layout: FeedLayout) -> DataFrameWriter:
    elements = (
        xml_safe(expr(f"string({column})")).alias(tag)
        for column, tag in layout.elements.items()
    )
    return (
        entries.select("feed_name", *elements)
        .write.format("xml")
        .options(
            rootTag=ROOT_TAG,
            rowTag=layout.row_tag,
            indent="",
            **_NO_SUCCESS_MARKER_OPTIONS,
        )
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
    )


def _empty_list_writer(names: DataFrame) -> DataFrameWriter:
    # The XML writer cannot emit an empty root element, and only CSV allows a custom `.xml` suffix.
    empty_docs = names.select("feed_name", lit(f"<{ROOT_TAG}/>").alias("document"))
    return empty_docs.write.format("csv").options(
        extension="xml", **_NO_SUCCESS_MARKER_OPTIONS
    )


def _commit_to_archive(
    spark: SparkSession, writer: DataFrameWriter, folder: str
) -> list[str]:
    """Stage all feeds in one job, then commit them in an all-or-nothing swap."""
    swap = Swap(spark, folder)
    writer.options(**_COMMITTER_V2_OPTIONS).partitionBy("feed_name").save(
        swap.drafts.uri
    )
    names = [
        entry.removeprefix("feed_name=")
        for entry in swap.drafts.names()
        if "=" in entry
    ]
    swap.commit({name: f"feed_name={name}" for name in names})
    return names


def _require_no_pending_feed_swap(
    spark: SparkSession, path: str, layout: FeedLayout
) -> None:
    """Raise if the feed at ``path``, or any matching feed in that folder, has a pending swap."""
    folder, _, name = path.rstrip("/").rpartition("/")
    if is_feed_name(layout, name):
        require_no_pending_swap(
            spark, folder or ".", lambda entry_name: entry_name == name
        )
    else:
        require_no_pending_swap(spark, path, partial(is_feed_name, layout))


def _split_feed_path(path: str, layout: FeedLayout) -> tuple[str, str]:
    """Split into folder and feed name, validating the name so writes only ever overwrite feeds."""
    folder, _, name = path.rpartition("/")
    if not is_feed_name(layout, name):
        raise ValueError(f"{path} does not end in the name of a {layout.feed} feed")
    return folder or ".", name
