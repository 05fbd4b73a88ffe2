"""Read and write folders of documents on the executors, one row per file.

Uses PyArrow file systems because Spark's file sources are unsuitable for externally named files.
Spark writers cannot set a file name. Spark readers silently skip empty files and certain names,
and cannot exclude files listed in a table without reading them first.
"""

import hashlib
import re
import shutil
import uuid
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    regexp_replace,
    substring_index,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fare_ledger.functions.feed_names import ANY_FEED_NAME_PATTERN
from fare_ledger.session import register_pickle_by_value
from fare_ledger.sources.filesystem import Folder
from fare_ledger.sources.swaps import require_no_pending_swap
from fare_ledger.sources.task_files import (
    resolve_executor_uri,
    list_in_pages,
    open_folder,
)
from fare_ledger.workspace import materialize, materialize_with_count

register_pickle_by_value(__name__)

ENTRIES_PER_PAGE = 5000

_WRITE_RESULT_SCHEMA = (
    "file_name string, size_bytes bigint, sha256 string, written boolean"
)
_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size": pa.int64(),
        "modified": pa.int64(),
    }
)
_STAGING_SUFFIX = ".incoming"
_LISTING_TASKS_PER_CORE = 4
_BYTES_PER_TASK = 128 * 2**20
_BYTES_PER_BATCH = 4 * 2**20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 16 * 2**10

# Writer artifacts to ignore: temporary folders, checksum files and success markers.
_METADATA_FILE_PATTERN = re.compile(r"_temporary|\..+\.crc|_SUCCESS")


def list_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return a materialized recursive file listing, built on the executors one level at a time.

    Each page of results is stored before the next is fetched, regardless of folder size. The
    columns are the relative ``path``, ``size``, ``modified`` time and ``document``, which is the
    feed's path for a part file and the file's own path otherwise. Raises if the folder's direct
    children have a pending swap, since a feed could be missing.
    """
    uri = resolve_executor_uri(spark, folder)
    require_no_pending_swap(spark, folder)

    def list_level(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(uri)
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield from _list_folder(system, root, path)

    folders = spark.range(0, 1, 1, 1).selectExpr("'' AS path")
    files_by_level = []
    while True:
        entries = folders.mapInArrow(list_level, from_arrow_schema(_LISTING_SCHEMA))
        entries, num_subfolders = materialize_with_count(entries, count_if("is_folder"))
        files_by_level.append(entries.where("NOT is_folder").drop("is_folder"))
        if not num_subfolders:
            break
        num_tasks = min(
            num_subfolders,
            _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        )
        folders = entries.where("is_folder").select("path").repartition(num_tasks)
    document = regexp_replace(
        "path", rf"((?:\A|/){ANY_FEED_NAME_PATTERN})/[^/]+\z", "$1"
    )
    return reduce(DataFrame.unionByName, files_by_level).withColumn(
        "document", document
    )


def read_documents(
    spark: SparkSession, folder: str, listed: DataFrame | None = None
) -> DataFrame:
    """Read a folder recursively into ``path``, ``document``, ``file_name`` and ``xml_text``.

    Pass rows from :func:`list_documents` as ``listed`` to read only those files. Part files use
    their feed's name as ``file_name``. Content is decoded as UTF-8 regardless of its declared
    encoding. A file with invalid UTF-8 becomes a single replacement character, so it fails parsing.
    """
    uri = resolve_executor_uri(spark, folder)
    if listed is None:
        listed = list_documents(spark, folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(uri)
        for batch in batches:
            texts, buffered_size = [], 0
            for num_read, path in enumerate(batch["path"].to_pylist(), start=1):
                texts.append(_decode(_read_file(system, f"{root}/{path}")))
                buffered_size += len(texts[-1])
                if buffered_size >= _BYTES_PER_BATCH or num_read == batch.num_rows:
                    yield batch[num_read - len(texts) : num_read].append_column(
                        "xml_text", texts
                    )
                    texts, buffered_size = [], 0

    total_bytes = listed.agg(
        zeroifnull(F.sum(col("size") + _FILE_OPEN_COST_BYTES))
    ).first()[0]
    num_tasks = max(
        spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_TASK
    )
    file_name = substring_index("document", "/", -1).alias("file_name")
    return (
        listed.select("path", "document")
        .repartition(num_tasks, "path")
        .mapInArrow(read_partition, "path string, document string, xml_text string")
        .select("path", "document", file_name, "xml_text")
    )


def write_documents(documents: DataFrame, folder: str) -> DataFrame:
    """Write each non-null ``xml_text`` to the folder as a UTF-8 file named ``file_name``.

    Executors stage each file in the sibling ``<folder>.incoming`` and then move it, so partial
    files are never visible. Files whose content already matches are skipped, making task retries
    and resumed runs idempotent. Returns materialized results read back from the target files:
    ``file_name``, ``size_bytes``, ``sha256`` and ``written`` (false if the file was skipped).
    """
    uri = resolve_executor_uri(documents.sparkSession, folder)
    for folder_uri in (uri, uri + _STAGING_SUFFIX):
        Folder(documents.sparkSession, folder_uri).create()

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(uri)
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [
                    _write_file(system, root, name.as_py(), content.as_py())
                    for name, content in zip(*batch.columns)
                ]
            )

    contents = documents.where("xml_text IS NOT NULL").selectExpr(
        "file_name", "binary(xml_text)"
    )
    return materialize(contents.mapInArrow(write_partition, _WRITE_RESULT_SCHEMA))


def copy_documents(spark: SparkSession, source: str, target: str) -> int:
    """Copy a folder's top-level files to another folder byte for byte and return the file count.

    Executors list and copy the files, preserving their names. Each copy is staged in the sibling
    ``<target>.incoming``, so failed or duplicate task attempts are safe.
    """
    source_uri, target_uri = (
        resolve_executor_uri(spark, folder) for folder in (source, target)
    )
    for folder_uri in (target_uri, target_uri + _STAGING_SUFFIX):
        Folder(spark, folder_uri).create()

    def list_source(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            yield from _list_folder(*open_folder(source_uri), "")

    def copy_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (src_fs, src_root), (dst_fs, dst_root) = open_folder(source_uri), open_folder(
            target_uri
        )
        num_copied = 0
        for batch in batches:
            for name in batch["path"].to_pylist():
                with src_fs.open_input_stream(
                    f"{src_root}/{name}", compression=None
                ) as content:
                    _write_via_staging(dst_fs, dst_root, name, content)
            num_copied += batch.num_rows
        yield pa.record_batch({"copied": [num_copied]})

    entries = spark.range(0, 1, 1, 1).mapInArrow(
        list_source, from_arrow_schema(_LISTING_SCHEMA)
    )
    files = entries.where("NOT is_folder").select("path")
    partitioned = files.repartition(spark.sparkContext.defaultParallelism, "path")
    return sum(
        row.copied
        for row in partitioned.mapInArrow(copy_partition, "copied long").collect()
    )


def _list_folder(
    system: fs.FileSystem, root: str, path: str
) -> Iterator[pa.RecordBatch]:
    for page in list_in_pages(
        system, f"{root}/{path}" if path else root, ENTRIES_PER_PAGE
    ):
        entries = [
            {
                "path": entry.path.removeprefix(f"{root}/"),
                "is_folder": entry.type == fs.FileType.Directory,
                "size": entry.size,
                "modified": entry.mtime_ns,
            }
            for entry in page
            if not _METADATA_FILE_PATTERN.fullmatch(entry.base_name)
        ]
        yield pa.RecordBatch.from_pylist(entries, _LISTING_SCHEMA)


def _read_file(system: fs.FileSystem, path: str) -> bytes:
    with system.open_input_stream(path, compression=None) as stream:
        return stream.read()


def _decode(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return "\N{REPLACEMENT CHARACTER}"


def _write_via_staging(
    system: fs.FileSystem, root: str, name: str, content: pa.NativeFile
) -> None:
    staging_path = f"{root}{_STAGING_SUFFIX}/{uuid.uuid4().hex}"
    with system.open_output_stream(staging_path, compression=None) as stream:
        shutil.copyfileobj(content, stream, _BYTES_PER_BATCH)
    system.move(staging_path, f"{root}/{name}")


def _write_file(system: fs.FileSystem, root: str, name: str, content: bytes) -> dict:
    if "/" in name or name in ("", ".", ".."):
        raise ValueError(f"{name!r} cannot name a file inside the folder")
    path = f"{root}/{name}"
    stored_content = (
        _read_file(system, path) if system.get_file_info(path).is_file else None
    )
    if written := stored_content != content:
        _write_via_staging(system, root, name, pa.BufferReader(content))
        stored_content = _read_file(system, path)
    return {
        "file_name": name,
        "size_bytes": len(stored_content),
        "sha256": hashlib.sha256(stored_content).hexdigest(),
        "written": written,
    }
