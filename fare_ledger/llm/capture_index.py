"""A two-level index mapping URL keys to capture locations.

Entries are sorted by key and stored as compressed blocks of JSON lines. Each index file ends with a
sparse directory, which has one entry per block, and a small table lists the files. A lookup runs a
binary search on the file list, another on the file's directory, and a range read of each candidate
block. Keys and blocks are distributed across tasks to avoid skew from URLs with many captures.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from functools import lru_cache
from itertools import islice
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema as spark_schema

from fare_ledger.llm.batches import rows_to_batches, batches_to_tuples
from fare_ledger.llm.member_files import MemberReader, MemberWriter
from fare_ledger.session import register_pickle_by_value
from fare_ledger.sources.task_files import resolve_executor_uri
from fare_ledger.workspace import escape_glob

register_pickle_by_value(__name__)

_MEMBERS_SCHEMA = pa.schema(
    {
        "first_key": pa.string(),
        "last_key": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "file": pa.string(),
    }
)
_BLOCK_REQUESTS_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_ENTRIES_SCHEMA = pa.schema({"key": pa.string(), "value": pa.string()})


class _Member(NamedTuple):
    """Key range and file location of a block or directory."""

    first_key: str
    last_key: str
    offset: int
    length: int
    file: str


def write_index(entries: DataFrame, folder: str, entries_per_block: int = 1024) -> None:
    """Write an index of non-null ``key`` and ``value`` strings to a new folder. Keys may repeat."""
    uri = resolve_executor_uri(entries.sparkSession, folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = batches_to_tuples(batches)
        writer = None
        directory = []
        while block := list(islice(rows, entries_per_block)):
            writer = writer or MemberWriter(f"{uri}/blocks")
            directory.append((block[0][0], block[-1][0], *writer.add(_to_jsonl(block))))
        if writer:
            location = writer.add(_to_jsonl(directory))
            file = _Member(
                directory[0][0], directory[-1][1], *location, writer.publish(".cdx.gz")
            )
            yield from rows_to_batches([file], _MEMBERS_SCHEMA)

    partitioned = entries.select("key", "value").repartitionByRange("key", "value")
    files = partitioned.sortWithinPartitions("key", "value").mapInArrow(
        write_partition, spark_schema(_MEMBERS_SCHEMA)
    )
    files.write.parquet(f"{folder}/files")


def lookup_entries(keys: DataFrame, folder: str) -> DataFrame:
    """Return the entries (``key``, ``value``) matching each distinct ``key`` in ``keys``."""
    spark = keys.sparkSession
    blocks_uri = f"{resolve_executor_uri(spark, folder)}/blocks"
    # Safe to collect: at most one row per shuffle partition of the job that wrote the index.
    listing = spark.read.schema(spark_schema(_MEMBERS_SCHEMA)).parquet(
        f"{escape_glob(folder)}/files"
    )
    files = sorted(_Member(*row) for row in listing.collect())

    def find_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(MemberReader(blocks_uri)) as reader:

            @lru_cache(maxsize=2)
            def read_directory(file: _Member) -> list[_Member]:
                lines = _from_jsonl(reader.read(file.file, file.offset, file.length))
                return [_Member(*line, file.file) for line in lines]

            block_requests = (
                (key, block.file, block.offset, block.length)
                for (key,) in batches_to_tuples(batches)
                for file in _find_members_for_key(files, key)
                for block in _find_members_for_key(read_directory(file), key)
            )
            yield from rows_to_batches(block_requests, _BLOCK_REQUESTS_SCHEMA)

    def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(MemberReader(blocks_uri)) as reader:
            load_block = lru_cache(maxsize=1)(
                lambda *location: _from_jsonl(reader.read(*location))
            )
            matches = (
                entry
                for key, *location in batches_to_tuples(batches)
                for entry in _find_entries_for_key(load_block(*location), key)
            )
            yield from rows_to_batches(matches, _ENTRIES_SCHEMA)

    return (
        keys.select("key")
        .dropna()
        .distinct()
        .repartitionByRange("key")
        .sortWithinPartitions("key")
        .mapInArrow(find_blocks, spark_schema(_BLOCK_REQUESTS_SCHEMA))
        .repartition("file", "offset")
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_blocks, spark_schema(_ENTRIES_SCHEMA))
    )


def _find_members_for_key(members: Sequence[_Member], key: str) -> Sequence[_Member]:
    start = bisect_left(members, key, key=attrgetter("last_key"))
    return members[start : bisect_right(members, key, key=attrgetter("first_key"))]


def _find_entries_for_key(entries: Sequence[list], key: str) -> Sequence[list]:
    start = bisect_left(entries, key, key=itemgetter(0))
    return entries[start : bisect_right(entries, key, start, key=itemgetter(0))]


def _to_jsonl(rows: Iterable[tuple]) -> bytes:
    return "".join(json.dumps(row) + "\n" for row in rows).encode()


def _from_jsonl(content: bytes) -> list[list]:
    return json.loads(b"[" + b",".join(content.splitlines()) + b"]")
