"""Helpers for executor tasks that read and write directories directly through PyArrow."""

import os
from collections.abc import Iterator
from itertools import batched

from pyarrow import fs
from pyspark.sql import SparkSession

from fare_ledger.session import register_pickle_by_value
from fare_ledger.sources.filesystem import Folder

register_pickle_by_value(__name__)

SHARED_MOUNTS_CONF = "spark.fare_ledger.sharedMounts"


def resolve_executor_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI, checking that all executors share the location.

    On a cluster, a ``file:`` path refers to each node's local disk, so it is accepted only under
    ``spark.checkpoint.dir`` or a mount in the comma-separated ``SHARED_MOUNTS_CONF`` setting.
    """
    uri = Folder(spark, folder).uri
    if not uri.startswith("file:") or spark.sparkContext.master.startswith("local"):
        return uri
    mounts = spark.conf.get(SHARED_MOUNTS_CONF, "").split(",")
    mounts.append(spark.conf.get("spark.checkpoint.dir", ""))
    if any(
        f"{uri}/".startswith(f"{Folder(spark, mount).uri}/")
        for mount in mounts
        if mount
    ):
        return uri
    raise ValueError(
        f"{uri} is local to each machine; if all mount it, list it in {SHARED_MOUNTS_CONF}"
    )


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for a URI from :func:`resolve_executor_uri`."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)


def list_in_pages(
    filesystem: fs.FileSystem, folder: str, page_size: int
) -> Iterator[list[fs.FileInfo]]:
    """Yield directory entries in pages of up to ``page_size``, skipping any deleted meanwhile.

    Local and mounted directories are listed lazily. For other filesystems, PyArrow can only return
    the full listing, so pagination limits only the size of downstream batches.
    """
    if not isinstance(filesystem, fs.LocalFileSystem):
        yield from map(
            list, batched(filesystem.get_file_info(fs.FileSelector(folder)), page_size)
        )
        return
    with os.scandir(folder) as entries:
        for page in batched(entries, page_size):
            file_infos = filesystem.get_file_info([entry.path for entry in page])
            yield [entry for entry in file_infos if entry.type != fs.FileType.NotFound]
