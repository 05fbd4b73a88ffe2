"""Parquet storage for a tokenised corpus, optimised for selective reads.

``tokens/`` has one row per document, sorted by ascending id, with token ids in a list column. Row
groups and pages are kept small, and Parquet's page indexes record each page's range of documents
and token positions. Reading a subset of documents or a range of the token stream therefore
decodes only the relevant pages, and reading the metadata decodes no tokens.
``parts/`` stores each file's offset in the stream. It is written last, so it also serves as the
completion marker.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from fare_ledger.llm.batches import sizes_to_bounds, slice_batches
from fare_ledger.llm.tokens import ID_TYPE, TEXT_BYTES_PER_CALL, Encoder
from fare_ledger.session import register_pickle_by_value
from fare_ledger.workspace import escape_glob

register_pickle_by_value(__name__)

_TOKENS_SCHEMA = (
    "doc_id long, start_in_part long, stop_in_part long, token_ids array<int>"
)
_PARTS_SCHEMA = "part int, part_start long, part_stop long"


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet layout. Use dictionary encoding for BPE ids and delta for slowly increasing ids."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 * 2**20
    page_bytes: int = 256 * 2**10
    documents_per_page: int = 128
    compression: str = "zstd"

    def options(self) -> dict[str, str | int | bool]:
        """Return the Spark Parquet writer options for this layout."""
        use_dictionary = {"dictionary": True, "delta": False}[self.encoding]
        return {
            "compression": self.compression,
            # Version 2 pages delta-encode integers that are not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": use_dictionary,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.documents_per_page,
            "parquet.page.size.row.check.min": 1,
        }


def write_token_files(
    docs: DataFrame,
    corpus_dir: str,
    encoder: Encoder,
    end_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Encode each ``text``, append ``end_id``, and write to a new directory sorted by ``doc_id``.

    A null or empty text produces only ``end_id``. Every row is written: null ids sort last, and
    ties are broken by text hash. Each text must fit in one task. Other columns are ignored, and
    empty input produces an empty corpus.
    """

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in slice_batches(batches, TEXT_BYTES_PER_CALL):
            ids, offsets = encoder.encode(batch["text"], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "start_in_part": tokens_written + offsets[:-1],
                    "stop_in_part": tokens_written + offsets[1:],
                    "token_ids": pa.ListArray.from_arrays(offsets, ids.view("<i4")),
                }
            )
            tokens_written += len(ids)

    sort_cols = [asc_nulls_last("doc_id"), xxhash64("text")]
    (
        docs.select(col("doc_id").cast("long"), "text")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(encode_batches, _TOKENS_SCHEMA)
        .withColumn("part", spark_partition_id())
        .write.options(**layout.options())
        .parquet(f"{corpus_dir}/tokens")
    )
    part_sizes = (
        _read_tokens(docs.sparkSession, corpus_dir)
        .groupBy("part")
        .agg(F.max("stop_in_part").alias("n"))
    )
    part_stop = F.sum("n").over(Window.orderBy("part"))
    parts = part_sizes.select(
        "part", (part_stop - col("n")).alias("part_start"), part_stop.alias("part_stop")
    )
    parts.write.parquet(f"{corpus_dir}/parts")


def read_token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``token_ids``.

    Supports predicate pushdown on ``doc_id`` and column pruning.
    """
    # Small enough to broadcast: one row per shuffle partition of the write job.
    parts = broadcast(_parts(spark, corpus_dir))
    return (
        _read_tokens(spark, corpus_dir)
        .join(parts, "part")
        .selectExpr(
            "doc_id",
            "part_start + start_in_part AS start",
            "stop_in_part - start_in_part AS n_tokens",
            "token_ids",
        )
    )


def read_token_range(
    spark: SparkSession, corpus_dir: str, start: int, stop: int
) -> DataFrame:
    """Read the token stream range ``[start, stop)`` as ``doc_id``, ``start`` and ``token_ids``."""
    parts = _parts(spark, corpus_dir)
    parts = parts.filter(
        (parts.part_stop > start) & (parts.part_start < stop) & lit(start < stop)
    )
    part_info = struct("part", "part_start")
    first, last = parts.agg(F.min(part_info), F.max(part_info)).first()
    part, overlaps_range = col("part"), lit(False)
    if first:
        overlaps_range = (
            part.between(first.part, last.part)
            & ((part > first.part) | (col("stop_in_part") > start - first.part_start))
            & ((part < last.part) | (col("start_in_part") < stop - last.part_start))
        )
    doc_start = col("part_start") + col("start_in_part")
    slice_start = greatest(doc_start, lit(start))
    slice_stop = least(col("part_start") + col("stop_in_part"), lit(stop))
    offset = (slice_start - doc_start).cast("int")
    length = (slice_stop - slice_start).cast("int")
    return (
        _read_tokens(spark, corpus_dir)
        .filter(overlaps_range)
        .join(broadcast(parts), "part")
        .select("doc_id", slice_start, F.slice("token_ids", offset + 1, length))
        .toDF("doc_id", "start", "token_ids")
    )


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``token_ids`` with ``ids_crc32``, their CRC-32 as little-endian 32-bit integers."""

    def compute_checksums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["token_ids"].flatten().to_numpy().view(ID_TYPE)
            offsets = sizes_to_bounds(
                batch["token_ids"].value_lengths().fill_null(0).to_numpy()
            )
            checksums = pa.array(
                [zlib.crc32(ids[a:b]) for a, b in pairwise(offsets)], pa.int64()
            )
            yield batch.drop_columns("token_ids").append_column("ids_crc32", checksums)

    fields = [*tokens.drop("token_ids").schema, StructField("ids_crc32", LongType())]
    return tokens.mapInArrow(compute_checksums, StructType(fields))


def _read_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return spark.read.schema(f"{_TOKENS_SCHEMA}, part int").parquet(
        f"{escape_glob(corpus_dir)}/tokens"
    )


def _parts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return spark.read.schema(_PARTS_SCHEMA).parquet(f"{escape_glob(corpus_dir)}/parts")
