"""Substring deduplication across a corpus using a sparse suffix array.

For each window of ``min_words`` words, only the suffix at its minimiser is sampled: the start of
the half-window n-gram with the smallest hash, called the *anchor* (Grabowski and Raniszewski,
"Sampling the Suffix Array with Minimizers", 2015). Identical windows select the same anchor, so no
duplicate is missed although only about four in ``min_words`` suffixes are sampled. The steps are:

1. Count anchors and drop suffixes with a unique one, which cannot match. This removes most of them.
2. Sort the remaining suffixes by anchor and right context, and again by anchor and left context.
3. Compare adjacent suffixes in both orders to extend each anchor match in both directions and
   determine which of the suffix's windows occurred earlier.

To handle skew, frequent anchors are salted into blocks of bounded size. Windows that are not
duplicates within their block are then compared across blocks by an aggregation, so salting does
not change the result. Anchors and windows use 64-bit hashes; context words use 32-bit hashes.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fare_ledger.llm.batches import (
    binary_array,
    enumerate_parts,
    flatten_bytes,
    slice_batches,
    rebatch_by_key,
    run_bounds,
)
from fare_ledger.llm.frames import attach_column
from fare_ledger.llm.words import hash_phrases, hash_words, mix64, split_words
from fare_ledger.operators.joins import lookup_join
from fare_ledger.operators.numbering import make_unique_column_name
from fare_ledger.session import register_pickle_by_value
from fare_ledger.workspace import Scratch, materialize

register_pickle_by_value(__name__)

_MAX_LONG = 2**63 - 1
_SUFFIXES_PER_BATCH = 20_000
_SUFFIXES_SCHEMA = (
    "doc long, version long, position int, anchor long, blocks int, "
    "left int, right int, context binary"
)
_WINDOWS_SCHEMA = "doc long, version long, start int, stop int, unsettled long"
_DEDUPED_TEXT_SCHEMA = "text string, n_removed_words long, removed_spans array<struct<start: int, stop: int>>"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, suffixes_per_block: int = 512
) -> DataFrame:
    """Remove every duplicate sequence of ``min_words`` words from each ``text``.

    A sequence is a duplicate if it occurs under a smaller ``doc_id``, or earlier in the same text
    without overlap. A first occurrence is thus never removed because of a later, overlapping one.

    Words are split on ASCII whitespace and compared exactly. Texts without duplicates, including
    null and empty ones, are unchanged. Returns all rows and columns, plus ``n_removed_words`` and
    ``removed_spans`` (zero-based word ranges in the original, ``stop`` exclusive), which overwrite
    columns of those names. Null ids sort last. Rows with the same id are not deduplicated against
    each other. Each text must fit in one task. Empty input produces empty output.
    """
    if min_words < 2:
        raise ValueError("a passage has at least two words")
    texts = docs.select(_key().alias("key"), "text").select("key.*", "text")
    with Scratch(docs.sparkSession) as scratch:
        suffixes = _find_repeated_suffixes(
            texts, min_words, suffixes_per_block, scratch
        )
        salted_key = xxhash64(
            "anchor", pmod(xxhash64("doc", "version", "position"), "blocks")
        )
        windows = scratch.store(
            suffixes.withColumn("block", salted_key)
            .repartition("block")
            .sortWithinPartitions("block")
            .mapInArrow(partial(_compare_blocks, min_words=min_words), _WINDOWS_SCHEMA)
        )
        repeats = materialize(
            _resolve_repeats(windows, min_words)
            .groupBy(struct("doc", "version").alias("key"))
            .agg(sort_array(collect_set(struct("start", "stop"))).alias("repeats"))
        )

    temp_col = make_unique_column_name(docs, "repeats")
    has_repeats = col(temp_col).isNotNull()
    deduped = arrow_udf(_remove_repeats, _DEDUPED_TEXT_SCHEMA)(
        when(has_repeats, col("text")), temp_col
    )
    # The generator blocks predicate pushdown, so downstream filters do not re-evaluate the UDF.
    return (
        attach_column(docs, _key(), repeats, temp_col)
        .withColumn(temp_col, explode(array(deduped)))
        .withColumns(
            {
                "text": coalesce(f"{temp_col}.text", "text"),
                "n_removed_words": col(f"{temp_col}.n_removed_words"),
                "removed_spans": col(f"{temp_col}.removed_spans"),
            }
        )
        .drop(temp_col)
    )


def _key() -> Column:
    """Build the row key: the document's sort order, plus a text hash to distinguish equal ids."""
    doc = coalesce(col("doc_id").cast("long"), lit(_MAX_LONG))
    return struct(doc.alias("doc"), xxhash64("text").alias("version"))


def _find_repeated_suffixes(
    texts: DataFrame, min_words: int, suffixes_per_block: int, scratch: Scratch
) -> DataFrame:
    """Return the sampled suffixes with a non-unique anchor, and their left and right context."""
    texts = texts.withColumn("row", xxhash64("doc", "version"))
    anchors = scratch.store(
        texts.select("row", "text").mapInArrow(
            partial(_list_anchors, min_words=min_words), "row long, anchors array<long>"
        )
    ).select("row", explode("anchors").alias("anchor"))
    num_blocks = ceil(col("count") / suffixes_per_block).cast("int").alias("blocks")
    repeated_anchors = (
        anchors.groupBy("anchor")
        .count()
        .filter("count > 1")
        .select("anchor", num_blocks)
    )
    candidates = scratch.store(
        lookup_join(anchors, repeated_anchors, ["anchor"], "inner")
        .groupBy("row")
        .agg(collect_set(struct("anchor", "blocks")).alias("wanted"))
    )
    return lookup_join(texts, candidates, ["row"], "inner").mapInArrow(
        partial(_extract_suffixes, min_words=min_words), _SUFFIXES_SCHEMA
    )


def _resolve_repeats(windows: DataFrame, min_words: int) -> DataFrame:
    """Combine the duplicate ranges found within blocks with windows duplicated across blocks."""
    unresolved = windows.filter("unsettled IS NOT NULL").drop("stop")
    max_distance = (F.max("start") - F.min("start")).alias("reach")
    repeated_hashes = (
        unresolved.groupBy("unsettled")
        .agg(
            F.min("doc").alias("first_doc"),
            F.max("doc").alias("last_doc"),
            max_distance,
        )
        .filter(f"first_doc < last_doc OR reach >= {min_words}")
    )
    occurrences = lookup_join(unresolved, repeated_hashes, ["unsettled"], "inner")
    in_later_doc = occurrences.filter("doc > first_doc").select(
        "doc", "version", "start"
    )
    in_first_doc = (
        occurrences.filter("doc <= first_doc")
        .groupBy("unsettled", "doc", "version")
        .agg(F.min("start").alias("first_start"), collect_set("start").alias("starts"))
        .withColumn("start", explode("starts"))
        .filter(f"start >= first_start + {min_words}")
        .select("doc", "version", "start")
    )
    duplicates = in_later_doc.union(in_first_doc).withColumn(
        "stop", col("start") + min_words
    )
    return windows.filter("unsettled IS NULL").drop("unsettled").unionByName(duplicates)


class _SuffixSample(NamedTuple):
    """Sampled suffixes, whose windows extend ``left`` and ``right`` words beyond the anchor."""

    word_hashes: np.ndarray
    text: np.ndarray
    word: np.ndarray
    position: np.ndarray
    anchor: np.ndarray
    left: np.ndarray
    right: np.ndarray


def _flank_length(min_words: int) -> int:
    """Return the number of words in a window that lie outside its anchor."""
    return min_words // 2


def _sample_suffixes(texts: pa.Array, min_words: int) -> _SuffixSample:
    words = split_words(texts)
    flank = _flank_length(min_words)
    hashes = hash_words(words)
    anchor_length = min_words - flank
    starts = np.arange(len(hashes) - anchor_length + 1)
    anchors = hash_phrases(hashes, starts, starts + anchor_length)

    # Sliding-window minimum by doubling. The low 32 bits hold the index, so the leftmost wins ties.
    minima = (anchors >> 32 << 32) | starts.astype(np.uint64)
    width = 1
    while step := min(width, flank + 1 - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step

    text_idx, window_idx = enumerate_parts(
        np.maximum(np.diff(words.bounds) - min_words + 1, 0)
    )
    window_starts = words.bounds[text_idx] + window_idx
    minimiser_idx = (minima[window_starts] & 0xFFFFFFFF).astype(np.int64)
    runs = run_bounds(minimiser_idx)
    first, last = runs[:-1], runs[1:] - 1
    text_idx = text_idx[first]
    word_idx = minimiser_idx[first]
    return _SuffixSample(
        word_hashes=hashes,
        text=text_idx,
        word=word_idx,
        position=(word_idx - words.bounds[text_idx]).astype(np.int32),
        anchor=anchors[word_idx].view(np.int64),
        left=(word_idx - window_starts[first]).astype(np.int32),
        right=(flank - (word_idx - window_starts[last])).astype(np.int32),
    )


def _list_anchors(
    batches: Iterable[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        sample = _sample_suffixes(batch["text"], min_words)
        offsets = np.searchsorted(sample.text, np.arange(batch.num_rows + 1))
        anchors = pa.ListArray.from_arrays(offsets, sample.anchor)
        yield pa.record_batch({"row": batch["row"], "anchors": anchors})


def _extract_suffixes(
    batches: Iterable[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        sample = _sample_suffixes(batch["text"], min_words)
        candidates = batch["wanted"].flatten()
        num_blocks = candidates.field("blocks").take(
            pc.index_in(sample.anchor, candidates.field("anchor"))
        )
        repeated_idx = np.flatnonzero(num_blocks.is_valid())
        for indices in np.array_split(
            repeated_idx, len(repeated_idx) // _SUFFIXES_PER_BATCH + 1
        ):
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(sample.text[indices]),
                    "version": batch["version"].take(sample.text[indices]),
                    "position": sample.position[indices],
                    "anchor": sample.anchor[indices],
                    "blocks": num_blocks.take(indices),
                    "left": sample.left[indices],
                    "right": sample.right[indices],
                    "context": _build_contexts(sample, indices, min_words),
                }
            )


def _build_contexts(
    sample: _SuffixSample, indices: np.ndarray, min_words: int
) -> pa.Array:
    """Pack each anchor's left then right word hashes, nearest first, with 0 outside its windows."""
    flank = _flank_length(min_words)
    offsets = np.arange(flank)
    word_idx = sample.word[indices, None] + np.concatenate(
        [-1 - offsets, min_words - flank + offsets]
    )
    in_window = np.hstack(
        [offsets < sample.left[indices, None], offsets < sample.right[indices, None]]
    )
    hashes = (
        sample.word_hashes.take(word_idx, mode="clip").astype(np.uint32) * in_window
    )
    return binary_array(hashes.ravel(), np.arange(len(indices) + 1) * 2 * flank)


def _compare_blocks(
    batches: Iterable[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate word ranges, plus hashed windows that still need a cross-block check."""
    flank = _flank_length(min_words)
    for suffixes in rebatch_by_key(batches, "block"):
        sort_cols = ("doc", "version", "position")
        suffixes = suffixes.sort_by([(name, "ascending") for name in sort_cols])
        doc, version, position, anchor, num_blocks, left, right = (
            suffixes[name].to_numpy()
            for name in (*sort_cols, "anchor", "blocks", "left", "right")
        )
        text_idx = np.cumsum(
            np.r_[False, (doc[1:] != doc[:-1]) | (version[1:] != version[:-1])]
        )
        context = (
            flatten_bytes(suffixes["context"])[0]
            .view(np.uint32)
            .reshape(len(doc), 2, flank)
        )
        left_sorted = _SortedSuffixes(anchor, context[:, 0])
        right_sorted = _SortedSuffixes(anchor, context[:, 1])

        # All windows of a suffix overlap at its anchor, so the duplicates form one contiguous range.
        first_start, last_start = np.full((2, len(doc)), -1)
        for left_len in range(flank + 1):
            right_len = flank - left_len
            rows = np.flatnonzero((left >= left_len) & (right >= right_len))
            window_key = (
                left_sorted.classes(left_len)[rows] * len(doc)
                + right_sorted.classes(right_len)[rows]
            )
            _, first_idx, group_id = np.unique(
                window_key, return_index=True, return_inverse=True
            )
            text_window_key = group_id * len(doc) + text_idx[rows]
            _, text_first_idx, text_group_id = np.unique(
                text_window_key, return_index=True, return_inverse=True
            )
            distance = position[rows] - position[rows[text_first_idx[text_group_id]]]
            is_repeat = (doc[rows] > doc[rows[first_idx[group_id]]]) | (
                distance >= min_words
            )
            repeats = rows[is_repeat]
            unresolved = rows[~is_repeat & (num_blocks[rows] > 1)]
            first_start[repeats] = position[repeats] - left_len
            last_start[repeats] = np.maximum(last_start[repeats], first_start[repeats])
            if len(unresolved):
                words = np.hstack(
                    [
                        context[unresolved, 0, :left_len],
                        context[unresolved, 1, :right_len],
                    ]
                )
                hashes = _hash_windows(anchor[unresolved], left_len, words)
                start = position[unresolved] - left_len
                yield _word_ranges(
                    suffixes, unresolved, start, start + min_words, hashes
                )
        rows = np.flatnonzero(last_start >= 0)
        null_hashes = pa.nulls(len(rows), pa.int64())
        yield _word_ranges(
            suffixes, rows, first_start[rows], last_start[rows] + min_words, null_hashes
        )


class _SortedSuffixes:
    """Suffixes sorted by anchor and one side's context, with a longest common prefix array."""

    def __init__(self, anchor: np.ndarray, words: np.ndarray):
        keys = np.hstack([anchor.view(np.uint32).reshape(-1, 2), words])
        order = np.argsort(keys.view(f"S{keys[0].nbytes}").ravel())
        matches_previous = keys[order[1:]] == keys[order[:-1]]
        self._rank = np.argsort(order)
        self._extension = (
            np.logical_and.accumulate(matches_previous, axis=1).sum(axis=1) - 2
        )

    def classes(self, words: int) -> np.ndarray:
        """Return each suffix's group id, grouping by anchor and first ``words`` context words."""
        return np.concatenate([[0], np.cumsum(self._extension < words)])[self._rank]


def _hash_windows(anchor: np.ndarray, left_len: int, words: np.ndarray) -> np.ndarray:
    position_bits = (
        np.arange(left_len, left_len + words.shape[1], dtype=np.uint64) << 32
    )
    return (mix64(words | position_bits).sum(axis=1) + anchor.view(np.uint64)).view(
        np.int64
    )


def _word_ranges(
    suffixes: pa.RecordBatch,
    rows: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
    unresolved_hashes: np.ndarray | pa.Array,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc": suffixes["doc"].take(rows),
            "version": suffixes["version"].take(rows),
            "start": start.astype(np.int32),
            "stop": stop.astype(np.int32),
            "unsettled": unresolved_hashes,
        }
    )


def _remove_repeats(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    spans_by_row = [_merge_ranges(ranges.as_py() or []) for ranges in repeats]
    deduped_texts = (
        _remove_spans(texts[row : row + 1], spans) if spans else None
        for row, spans in enumerate(spans_by_row)
    )
    span_type = pa.struct({"start": pa.int32(), "stop": pa.int32()})
    fields = {
        "text": pa.array(deduped_texts, pa.string()),
        "n_removed_words": pa.array(
            [sum(b - a for a, b in spans) for spans in spans_by_row], pa.int64()
        ),
        "removed_spans": pa.array(spans_by_row, pa.list_(span_type)),
    }
    return pa.record_batch(fields).to_struct_array()


def _merge_ranges(ranges: list[dict]) -> list[tuple[int, int]]:
    """Merge sorted ranges that overlap or are adjacent."""
    spans = []
    for start, stop in map(dict.values, ranges):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(stop, spans[-1][1]))
        else:
            spans.append((start, stop))
    return spans


def _remove_spans(text: pa.Array, spans: list[tuple[int, int]]) -> bytes:
    """Remove each span and its trailing whitespace (leading whitespace if it ends the text)."""
    words = split_words(text)
    keep_mask = np.ones(len(words.data), bool)
    for start, stop in spans:
        if stop < len(words.starts):
            keep_mask[words.starts[start] : words.starts[stop]] = False
        else:
            keep_mask[words.stops[start - 1] if start else 0 :] = False
    return words.data[keep_mask].tobytes()
