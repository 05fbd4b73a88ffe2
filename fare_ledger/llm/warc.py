"""WARC 1.1 archives with deduplicated payloads and random access by URL.

``records/`` holds ``.warc.gz`` files with one gzip member per record, so that any record can be
read by its byte range. ``index/`` is a :mod:`capture index <fare_ledger.llm.capture_index>` of
those ranges by reversed-host URL key; it is written last. A revisit's entry also has the range of
the response it refers to, so fetching any capture takes at most two reads of the archive.
"""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    from_json,
    inline,
    length,
    lit,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema as spark_schema

from fare_ledger.llm.batches import rows_to_batches, batches_to_tuples
from fare_ledger.llm.capture_index import lookup_entries, write_index
from fare_ledger.llm.frames import exclude_keys
from fare_ledger.llm.member_files import MemberReader, MemberWriter
from fare_ledger.llm.urls import capture_key
from fare_ledger.operators.joins import lookup_join
from fare_ledger.session import register_pickle_by_value
from fare_ledger.sources.filesystem import Folder
from fare_ledger.sources.task_files import resolve_executor_uri
from fare_ledger.workspace import Scratch

register_pickle_by_value(__name__)

# The profile that the WARC standard defines for a revisit with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_END_OF_HEADERS = b"\r\n\r\n"
_READ_BATCH_BYTES = 2**18

_RANGE_TYPE = pa.struct(
    {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_RANGES_SCHEMA = pa.schema({"record": _RANGE_TYPE, "response": _RANGE_TYPE})
_WRITTEN_RECORDS_SCHEMA = pa.schema(
    [
        ("url", pa.string()),
        ("sha1", pa.binary()),
        ("record_id", pa.string()),
        *_RANGES_SCHEMA,
    ]
)
_CAPTURES_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "target_uri": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    file_bytes: int = 256 * 2**20,
    entries_per_block: int = 1024,
) -> None:
    """Archive and index every row of ``page_id``, ``url`` and ``html`` in a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response record and the others as revisit records. Rows tied for the largest id
    are all responses, and null ids rank lowest. Null HTML becomes an empty payload, and a null or
    empty URL becomes ``about:blank``. URL characters not allowed in a header are percent-encoded.
    A page must fit in one task. Other columns are ignored, and empty input gives an empty archive.
    """
    spark = pages.sparkSession
    if Folder(spark, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_files, f"{resolve_executor_uri(spark, folder)}/records", date, file_bytes
    )
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(
        col("page_id").cast("long"),
        "url",
        unhex(F.sha1(payload)).alias("sha1"),
        length(payload).alias("size"),
        payload.alias("content"),
    )

    def write_records(df: DataFrame) -> DataFrame:
        """Write in sorted order, so a retried task produces the same files and leaves no orphans."""
        sorted_df = df.sortWithinPartitions("page_id", "sha1", "url")
        return sorted_df.mapInArrow(
            write_partition, spark_schema(_WRITTEN_RECORDS_SCHEMA)
        )

    with Scratch(spark) as scratch:
        duplicates = scratch.store(
            _find_duplicate_payloads(
                scratch.store(pages.drop("content")), min_revisit_bytes
            )
        )
        version_key = struct("page_id", "sha1")
        originals = exclude_keys(pages, version_key, duplicates.select(version_key))
        responses = scratch.store(write_records(originals))
        revisit_targets = responses.groupBy("sha1").agg(
            F.max(struct("record_id", "url", "record")).alias("content")
        )
        duplicates = lookup_join(duplicates, revisit_targets, ["sha1"], "inner")
        revisits = scratch.store(write_records(duplicates))
        entries = responses.union(revisits).select(
            capture_key(col("url")).alias("key"),
            to_json(struct("record", "response")).alias("value"),
        )
        write_index(entries, f"{folder}/index", entries_per_block)


def fetch_captures(urls: DataFrame, folder: str) -> DataFrame:
    """Look up the ``url`` column in the index and return each matching capture once.

    Matching ignores the scheme, the fragment and the case of the host. URLs that are null or lack
    ``://`` share one index key. Returns ``page_id``, ``target_uri``, ``record_type``,
    ``refers_to`` (the page id of a revisit's response), ``payload_digest`` (base32 SHA-1) and the
    full ``payload``, including for revisits. A payload digest mismatch raises an error.
    """
    uri = f"{resolve_executor_uri(urls.sparkSession, folder)}/records"
    entries = lookup_entries(
        urls.select(capture_key(col("url")).alias("key")), f"{folder}/index"
    )
    # Fix the partition count: Spark would size partitions by the index entries, not the records.
    num_partitions = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        entries.select(inline(array(from_json("value", spark_schema(_RANGES_SCHEMA)))))
        .repartition(
            num_partitions,
            "record.file",
            floor(col("record.offset") / _READ_BATCH_BYTES),
        )
        .sortWithinPartitions("record")
        .mapInArrow(partial(_read_captures, uri), spark_schema(_CAPTURES_SCHEMA))
    )


def _find_duplicate_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return pages of at least ``min_bytes`` whose payload also appears under a larger page id."""
    pages = pages.where(col("size") >= min_bytes)
    latest_ids = (
        pages.groupBy("sha1")
        .agg(F.max("page_id").alias("latest"), count("*").alias("copies"))
        .where("copies > 1")
    )
    duplicates = lookup_join(pages, latest_ids, ["sha1"], "inner").where(
        "NOT page_id <=> latest"
    )
    return duplicates.select(*pages.columns)


def _write_files(
    uri: str, date: str, file_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition to WARC files and yield each record's metadata and byte range.

    A row's ``content`` is either its payload or, for a revisit, a reference to the response.
    """
    rows = enumerate(batches_to_tuples(batches))
    partition_id = TaskContext.get().partitionId()
    for first_row in rows:
        writer, written = MemberWriter(uri), []
        for row_index, (page_id, url, sha1, size, content) in chain([first_row], rows):
            uuid_name = f"{uri} {partition_id} {row_index} {page_id} {sha1.hex()}"
            record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>"
            fields = {
                "WARC-Type": "response",
                "WARC-Record-ID": record_id,
                "WARC-Date": date,
                "WARC-Target-URI": _target_uri(url),
                "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
                "Page-ID": page_id,
            }
            if isinstance(content, bytes):
                record, response_range = _format_record(fields, size, content), None
            else:
                fields |= _revisit_fields(content, date)
                record, response_range = (
                    _format_record(fields, size, b""),
                    content["record"],
                )
            written.append((url, sha1, record_id, writer.add(record), response_range))
            if writer.size >= file_bytes:
                break
        file = writer.publish(".warc.gz")
        output_rows = (
            (*metadata, (file, *byte_range), response_range)
            for *metadata, byte_range, response_range in written
        )
        yield from rows_to_batches(output_rows, _WRITTEN_RECORDS_SCHEMA)


def _revisit_fields(response: Mapping, date: str) -> dict[str, str]:
    return {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": response["record_id"],
        "WARC-Refers-To-Target-URI": _target_uri(response["url"]),
        "WARC-Refers-To-Date": date,
    }


def _target_uri(url: str | None) -> str:
    return quote(url or _PLACEHOLDER_URL, safe=string.punctuation)


def _format_record(
    fields: Mapping[str, object], payload_size: int, payload: bytes
) -> bytes:
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": payload_size,
    }
    block = _format_headers("HTTP/1.1 200 OK", http_fields) + payload
    content_fields = {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return (
        _format_headers("WARC/1.1", {**fields, **content_fields})
        + block
        + _END_OF_HEADERS
    )


def _format_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _END_OF_HEADERS


def _parse_warc_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its header fields and HTTP payload."""
    headers, _, rest = record.partition(_END_OF_HEADERS)
    fields = dict(line.split(": ", 1) for line in headers.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])].partition(_END_OF_HEADERS)[2]


def _read_captures(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with closing(MemberReader(uri)) as record_reader, closing(
        MemberReader(uri)
    ) as response_reader:
        read_response = lru_cache(maxsize=4)(
            lambda *byte_range: _parse_warc_record(response_reader.read(*byte_range))
        )

        def read_capture(
            record_range: Mapping, response_range: Mapping | None
        ) -> tuple:
            fields, payload = _parse_warc_record(
                record_reader.read(*record_range.values())
            )
            response_fields = {}
            if response_range:
                response_fields, payload = read_response(*response_range.values())
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            if fields["WARC-Payload-Digest"] != f"sha1:{digest}":
                raise ValueError(
                    f"{fields['WARC-Record-ID']} contradicts its payload digest"
                )
            target_uri = fields["WARC-Target-URI"]
            record_type = fields["WARC-Type"]
            return (
                _get_page_id(fields),
                target_uri,
                record_type,
                _get_page_id(response_fields),
                digest,
                payload,
            )

        yield from rows_to_batches(
            (read_capture(*ranges) for ranges in batches_to_tuples(batches)),
            _CAPTURES_SCHEMA,
        )


def _get_page_id(fields: Mapping[str, str]) -> int | None:
    return int(fields["Page-ID"]) if "Page-ID" in fields else None
