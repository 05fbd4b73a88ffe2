"""Best-fit packing of documents into training sequences.

Only documents longer than a sequence are split; the pieces are then packed by best-fit decreasing
(Ding et al., "Fewer Truncations Improve Language Modeling", 2024). Pieces of equal length are
interchangeable, so the packing is planned from a length histogram, whose size depends only on the
sequence length. Each piece is then joined to the plan on its length and its rank within that
length. The result matches a single best-fit run over the whole corpus, regardless of partitioning.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    element_at,
    from_json,
    lit,
    sort_array,
    struct,
    when,
)

from fare_ledger.llm.batches import (
    binary_array,
    sizes_to_bounds,
    enumerate_parts,
    slice_batches,
)
from fare_ledger.llm.frames import with_shuffled_index
from fare_ledger.llm.tokens import TEXT_BYTES_PER_CALL, Encoder
from fare_ledger.operators.numbering import make_unique_column_name
from fare_ledger.session import register_pickle_by_value
from fare_ledger.workspace import materialize

register_pickle_by_value(__name__)

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_bytes binary"
_BUCKETS_PER_TASK = 16


def tokenize_and_split(
    docs: DataFrame, encoder: Encoder, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split documents longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``token_bytes``, the token
    ids as little-endian unsigned 32-bit integers. Only a document's first piece can be shorter than
    ``capacity``. A null or empty text yields just ``end_id``. Every row is encoded, even if its id
    is null or duplicated. Other columns are ignored.
    """

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, TEXT_BYTES_PER_CALL):
            token_ids, doc_bounds = encoder.encode(batch["text"], end_id)
            full_pieces, remainder = np.divmod(np.diff(doc_bounds) - 1, capacity)
            doc_index, piece_index = enumerate_parts(full_pieces + 1)
            lengths = np.where(piece_index == 0, remainder[doc_index] + 1, capacity)
            piece_bounds = sizes_to_bounds(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": piece_bounds[:-1] - doc_bounds[doc_index],
                    "length": lengths,
                    "token_bytes": binary_array(token_ids, piece_bounds),
                }
            )

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches, _PIECES_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row of ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are assigned in a
    deterministic pseudo-random order, and duplicate rows each get their own position. Existing
    ``sequence_id`` and ``offset`` columns are replaced; other columns are preserved. Empty input
    returns no rows. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    pieces = materialize(pieces)
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    rank_name = make_unique_column_name(pieces, "rank")
    step_name = make_unique_column_name(pieces, "step")
    steps = np.array(plan_best_fit(histogram, capacity), np.int64).reshape(
        -1, len(PackingStep._fields)
    )
    plan = pieces.sparkSession.createDataFrame(
        pa.table(list(steps.T), PackingStep._fields)
    )
    plan = plan.select(struct("*").alias(step_name))
    ranked = _rank_by_length(pieces, histogram, rank_name)

    step = col(step_name)
    rank_in_step = col(rank_name) - step["first_rank"]
    join_condition = (col("length") == step["length"]) & rank_in_step.between(
        0, step["pieces"] - 1
    )
    placement = {
        "sequence_id": step["first_bin"]
        + call_function("div", rank_in_step, step["per_bin"]),
        "offset": step["offset"] + rank_in_step % step["per_bin"] * col("length"),
    }
    return (
        ranked.join(broadcast(plan), join_condition)
        .withColumns(placement)
        .drop(rank_name, step_name)
    )


def _rank_by_length(
    pieces: DataFrame, histogram: Mapping[int, int], rank_name: str
) -> DataFrame:
    """Rank pieces within each length, bucketing in proportion to its frequency to avoid skew."""
    total = sum(histogram.values())
    lengths = range(1, max(histogram, default=0) + 1)
    fractions_json = json.dumps(
        [histogram.get(length, 0) / total for length in lengths]
    )
    fraction = element_at(
        from_json(lit(fractions_json), "array<double>"), col("length").cast("int")
    )
    id_columns = [col("doc_id"), col("piece")]
    return with_shuffled_index(
        pieces, col("length"), id_columns, rank_name, fraction * _BUCKETS_PER_TASK
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id`` with ``token_bytes`` and ``segments``."""
    segment = struct("offset", "length", "doc_id", "piece")
    parts = collect_list(struct(segment.alias("segment"), "token_bytes"))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sort_array(parts).alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.token_bytes", lit(b""), lambda acc, x: concat(acc, x)),
            "parts.segment",
        )
        .toDF("sequence_id", "token_bytes", "segments")
    )


class PackingStep(NamedTuple):
    """An assignment of equal-length pieces to consecutive, equally full bins, ``per_bin`` to each."""

    length: int
    first_rank: int
    pieces: int
    first_bin: int
    per_bin: int
    offset: int


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[PackingStep]:
    """Build a best-fit decreasing plan from a histogram of piece lengths.

    The best-fit bin remains the best fit until it cannot hold another piece of the same length, and
    equally full bins are interchangeable, so whole ranges of bins are filled in one step. Each
    length adds at most two ranges, and a bin holds fewer than ``sqrt(2 * capacity)`` distinct
    lengths. This bounds the plan at ``3 * capacity ** 1.5`` steps, regardless of the piece count.
    """
    open_bins = OpenBins(capacity)
    steps = []
    bins_used = 0
    for length in sorted(histogram, reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            best_fit = open_bins.take_tightest(length)
            free_space, bins = best_fit or (
                capacity,
                range(bins_used, bins_used + remaining),
            )
            per_bin = min(free_space // length, remaining)
            filled = bins[: remaining // per_bin]
            step = PackingStep(
                length,
                rank,
                len(filled) * per_bin,
                filled.start,
                per_bin,
                capacity - free_space,
            )
            steps.append(step)
            open_bins.add(free_space - per_bin * length, filled)
            if best_fit:
                open_bins.add(free_space, bins[len(filled) :])
            rank = rank + step.pieces
            bins_used = max(bins_used, filled.stop)
    return steps


class OpenBins:
    """Ranges of bins indexed by free space, with a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: dict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, bins: range) -> None:
        if free_space and bins:
            self._bins[free_space].append(bins)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fit ``(free_space, bins)`` for ``length``, or return None if no bin fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._largest[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        bins = self._bins[free_space].pop()
        self._refresh(free_space)
        return free_space, bins

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._bins[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )
