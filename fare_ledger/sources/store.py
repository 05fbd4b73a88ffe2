"""Parquet tables with atomic multi-table commits.

Spark writes each change to a new version folder, and a small commit record then lists the folders
that make up each table. Readers use the latest record, so partial writes from a failed job are
never visible. Committed files are never modified or deleted. A store supports one writer at a
time; a concurrent writer fails on commit.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnull, lit
from pyspark.sql.types import IntegralType, StructType

from fare_ledger.operators.joins import (
    prune_to_batch_keys,
    present_in,
    select_skew_safe_keys,
    clear_partitioning,
)
from fare_ledger.sources.buckets import (
    estimate_bucket_count,
    read_buckets,
    write_buckets,
)
from fare_ledger.sources.filesystem import Folder
from fare_ledger.workspace import escape_glob

# Number of versions compacted into one at each compaction level. This keeps the folder count low
# for frequently updated tables. The first version, which may be huge, is never rewritten.
CHANGES_PER_MERGE = 16

# Marks tombstones, which delete earlier rows with the same key and are hidden from readers.
_TOMBSTONE_COLUMN = "only_clears_key"

_DEFAULT_TABLE_METADATA = {
    "versions": [],
    "keys": [],
    "partition_by": [],
    "buckets": 0,
    "few_updates": False,
}


class Store:
    """The tables under a root folder, and the job's ``progress``, as of the latest commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._commits = Folder(spark, f"{root}/_commits")
        self._state = {"number": 0, "progress": {}, "tables": {}}
        if commit_files := self._commits.names():
            state = json.loads(self._commits.read(commit_files[-1]))
            tables = {
                name: _with_metadata_defaults(metadata)
                for name, metadata in state["tables"].items()
            }
            self._state = state | {"tables": tables}

    @property
    def progress(self) -> dict[str, Any]:
        """Checkpoint values recorded by commits, such as the last load position."""
        return self._state["progress"]

    def __contains__(self, name: str) -> bool:
        return name in self._state["tables"]

    def read(
        self,
        name: str,
        schema: StructType | str | None = None,
        keys_of: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table's committed rows. If ``schema`` is given, a missing table reads as empty.

        ``keys_of`` filters a table written by :meth:`Change.upsert` to the keys in that DataFrame.
        If the first key is an integer and rows were written sorted by it, most other data is skipped.
        """
        if name in self:
            return _scan_table(self, name, self._state["tables"][name], keys_of)
        if schema is None:
            raise FileNotFoundError(
                f"no table {name!r} has been committed in {self.root}"
            )
        return self.spark.createDataFrame([], schema).limit(0)

    @contextmanager
    def commit(self, **progress: Any) -> Iterator["Change"]:
        """Atomically commit the block's writes and ``progress`` if it exits without error."""
        number = self._state["number"] + 1
        change = Change(
            self, number, dict(self._state["tables"]), self.progress | progress
        )
        yield change
        change.merge_small_changes()
        state = {"number": number, "progress": change.progress, "tables": change.tables}
        self._commits.publish(f"{number:010d}.json", json.dumps(state))
        self._state = state

    def snapshot(self, name: str, df: DataFrame, **progress: Any) -> DataFrame:
        """Overwrite a table with ``df`` in a single commit and return the stored rows."""
        with self.commit(**progress) as change:
            return change.replace(name, df)

    def seed(self, name: str, df: DataFrame) -> None:
        """Initialize a table from ``df`` if it does not already exist."""
        if name not in self:
            self.snapshot(name, df)


class Change:
    """A transaction with one write per table. Replace, append and upsert return the written rows."""

    def __init__(
        self, store: Store, number: int, tables: dict, progress: dict[str, Any]
    ):
        self.tables = tables
        self.progress = progress
        self._store = store
        self._number = number

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``."""
        return self._add(
            name, df, self.tables.get(name, _DEFAULT_TABLE_METADATA) | {"versions": []}
        )

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``df`` to the table. An existing table keeps its original partition columns."""
        initial_metadata = _DEFAULT_TABLE_METADATA | {"partition_by": partition_by}
        return self._add(name, df, self.tables.get(name, initial_metadata))

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        cleared: DataFrame | None = None,
        are_few: bool = False,
    ) -> DataFrame:
        """Upsert ``df``, replacing all stored rows that match on ``keys`` (null-safe).

        Keys in ``cleared`` have their stored rows deleted even if ``df`` has no replacement. Only
        new rows and tombstones are written, so cost scales with the change rather than the table.
        Set ``are_few`` if a count shows that all keys updated so far are few enough to broadcast.
        """
        if cleared is not None:
            tombstones = cleared.select(*keys, lit(True).alias(_TOMBSTONE_COLUMN))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        metadata = self.tables.get(name, _DEFAULT_TABLE_METADATA) | {
            "keys": keys,
            "few_updates": are_few,
        }
        return self._add(name, df, metadata, supersedes=True)

    def add_keys(self, name: str, keys: DataFrame) -> None:
        """Add rows without nulls to a hash-bucketed key set, which joins never need to shuffle.

        The set is rebucketed once it needs more than twice its current bucket count.
        """
        metadata = self.tables.get(name, _DEFAULT_TABLE_METADATA)
        all_keys = (
            keys.union(_scan_table(self._store, name, metadata))
            if metadata["versions"]
            else keys
        )
        if (num_buckets := estimate_bucket_count(all_keys)) > 2 * metadata["buckets"]:
            keys = all_keys
            metadata = _DEFAULT_TABLE_METADATA | {"buckets": num_buckets}
        self._write(
            name,
            select_skew_safe_keys(keys.dropna(), keys.columns, nearly_unique=True),
            metadata,
        )

    def merge_small_changes(self) -> None:
        """Compact each table's latest versions once enough share a write mode and compaction level."""
        for name, metadata in list(self.tables.items()):
            while older := metadata["versions"][:-CHANGES_PER_MERGE]:
                latest = metadata["versions"][-CHANGES_PER_MERGE:]
                (supersedes, merges), *other_groups = {
                    (v["supersedes"], v["merges"]) for v in latest
                }
                if other_groups:
                    break
                df = _scan_table(
                    self._store,
                    name,
                    metadata | {"versions": latest},
                    with_markers=True,
                )
                self._write(
                    name, df, metadata | {"versions": older}, supersedes, merges + 1
                )
                metadata = self.tables[name]

    def _add(
        self, name: str, df: DataFrame, metadata: dict, supersedes: bool = False
    ) -> DataFrame:
        self._write(name, df, metadata, supersedes)
        metadata = self.tables[name]
        return _scan_table(
            self._store, name, metadata | {"versions": metadata["versions"][-1:]}
        )

    def _write(
        self,
        name: str,
        df: DataFrame,
        metadata: dict,
        supersedes: bool = False,
        merges: int = 0,
    ) -> None:
        version = {"commit": self._number, "attempt": uuid.uuid4().hex}
        version |= {"supersedes": supersedes, "merges": merges}
        folder = f"{self._store.root}/{name}/{_get_version_folder(version)}"
        if metadata["buckets"]:
            write_buckets(df, folder, metadata["buckets"])
        else:
            df.write.partitionBy(*metadata["partition_by"]).parquet(folder)
        self.tables[name] = metadata | {
            "schema": df.drop(_TOMBSTONE_COLUMN).schema.toNullable().jsonValue(),
            "versions": [*metadata["versions"], version],
        }


def _scan_table(
    store: Store,
    name: str,
    metadata: dict,
    keys_of: DataFrame | None = None,
    with_markers: bool = False,
) -> DataFrame:
    schema = StructType.fromJson(metadata["schema"])
    keys = metadata["keys"]
    versions = metadata["versions"]
    root = f"{store.root}/{name}"
    if num_buckets := metadata["buckets"]:
        return read_buckets(
            store.spark,
            root,
            [*map(_get_version_folder, versions)],
            schema,
            num_buckets,
        )
    columns = schema.fieldNames()
    schema.add(_TOMBSTONE_COLUMN, "boolean").add("commit", "long").add(
        "attempt", "string"
    )

    def read_versions(selected: list[dict]) -> DataFrame:
        reader = store.spark.read.schema(schema).option("basePath", root)
        return reader.parquet(
            *(
                escape_glob(f"{root}/{_get_version_folder(version)}")
                for version in selected
            )
        )

    df = read_versions(versions)
    if keys_of is not None:
        if isinstance(schema[keys[0]].dataType, IntegralType):
            df = prune_to_batch_keys(df, keys_of, keys[0])
        df = present_in(df, keys_of, keys)
    if upsert_versions := [
        version for version in versions[1:] if version["supersedes"]
    ]:
        is_upsert = col("commit").isin(
            [version["commit"] for version in upsert_versions]
        )
        upserts_df = (
            read_versions(upsert_versions) if keys_of is None else df.filter(is_upsert)
        )
        latest = upserts_df.groupBy(*keys).agg(F.max("commit").alias("latest"))
        latest = (
            broadcast(latest) if metadata["few_updates"] else clear_partitioning(latest)
        )
        key_condition = " AND ".join(f"old.{key} <=> new.{key}" for key in keys)
        is_superseded = expr(f"{key_condition} AND old.commit < new.latest")
        df = (
            clear_partitioning(df)
            .alias("old")
            .join(latest.alias("new"), is_superseded, "left_anti")
        )
    if with_markers:
        return df.selectExpr(*columns, _TOMBSTONE_COLUMN)
    return (df.filter(isnull(_TOMBSTONE_COLUMN)) if keys else df).selectExpr(*columns)


def _with_metadata_defaults(metadata: dict) -> dict:
    """Fill in defaults for table metadata fields that earlier releases did not write."""
    versions = [
        {"supersedes": bool(metadata["keys"])} | version
        for version in metadata["versions"]
    ]
    return _DEFAULT_TABLE_METADATA | metadata | {"versions": versions}


def _get_version_folder(version: dict) -> str:
    return f"commit={version['commit']}/attempt={version['attempt']}"
