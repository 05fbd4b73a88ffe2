"""Benchmark decontamination using a prefix-filtered containment join.

Each window of a benchmark item is a set of short shingles. The shingle that is rarest in the corpus
serves as the window's prefix filter: any text containing the window must contain it. Only that
shingle is joined to the corpus. Its offset determines the candidate window position, which must lie
inside the document, and the words there are then verified by exact comparison. A window shared by
many items, such as a preamble, is searched for only once.

Only built-in Spark functions are used. Texts are read once and never shuffled: the scan emits only
the words surrounding each match of a benchmark shingle.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    flatten,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from fare_ledger.llm.frames import normalized_words, let, row_key, exclude_keys
from fare_ledger.operators.joins import lookup_join, clear_partitioning
from fare_ledger.workspace import materialize


@dataclass(frozen=True)
class ContaminationConfig:
    """Contamination criteria. The last two settings affect only performance.

    Benchmark shingles are broadcast as 8-byte hashes, up to about ``shingles_per_pass`` at a time.
    Larger benchmarks are matched against the corpus in multiple passes.
    """

    window_words: int = 13
    min_hit_percent: int = 5
    shingle_words: int = 4
    shingles_per_pass: int = 4_000_000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Match documents (``doc_id``, ``text``) against benchmark items (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Items
    are split into sliding windows of ``window_words`` words; a shorter item is one window. Returns
    ``doc_id``, ``n_words``, ``n_hit`` (words covered by a matched window), ``item_ids`` (sorted, as
    strings), ``contaminated`` and ``hit_spans`` (zero-based word ranges, ``stop`` exclusive).

    Null and empty texts have no words and never match. An item with a null id can match but is
    omitted from ``item_ids``. Each row is evaluated on its own text, even if it is a duplicate or
    has a null id. A text must fit in one task. Other columns are ignored. Empty input yields empty
    output, and an empty benchmark leaves all documents uncontaminated.
    """
    item_windows = materialize(_windows_by_item(benchmark, criteria))
    word_counts, hits = _scan_documents(docs, item_windows, criteria)
    hits = materialize(hits.withColumn("combination", xxhash64("item_sets")))
    hits_with_ids = lookup_join(
        hits.drop("item_sets"), _collect_item_ids(hits, item_windows), ["combination"]
    )
    return (
        lookup_join(word_counts, hits_with_ids, ["key", "n_words"])
        .withColumns(
            {name: coalesce(name, array()) for name in ("covered", "item_ids")}
        )
        .select(
            "key.doc_id",
            col("n_words").cast("long"),
            size("covered").cast("long").alias("n_hit"),
            "item_ids",
            _is_contaminated(criteria).alias("contaminated"),
            let(col("covered"), _positions_to_spans).alias("hit_spans"),
        )
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, preserving all columns."""
    _, hits = _scan_documents(docs, _windows_by_item(benchmark, criteria), criteria)
    contaminated_keys = hits.filter(_is_contaminated(criteria)).select("key")
    return exclude_keys(docs, row_key("text"), materialize(contaminated_keys))


def _scan_documents(
    docs: DataFrame, item_windows: DataFrame, criteria: ContaminationConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key`` and ``n_words``, and the matched positions and item sets per key."""
    shingles = _build_shingles(materialize(_distinct_windows(item_windows)), criteria)
    scanned = _find_shingle_matches(docs, shingles, criteria)
    matches = scanned.filter("shingle IS NOT NULL")
    hits = (
        _verified_hits(
            matches, materialize(_select_rarest_shingles(shingles, matches)), criteria
        )
        .groupBy("key", "n_words")
        .agg(
            sort_array(array_distinct(flatten(collect_set("covered")))).alias(
                "covered"
            ),
            sort_array(collect_set("item_set")).alias("item_sets"),
        )
    )
    return scanned.filter("is_first").select("key", "n_words"), hits


def _is_contaminated(criteria: ContaminationConfig) -> Column:
    n_words = col("n_words").cast("long")
    n_hit = size("covered").cast("long")
    return (n_hit > 0) & (100 * n_hit >= criteria.min_hit_percent * n_words)


def _windows_by_item(benchmark: DataFrame, criteria: ContaminationConfig) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("string"), normalized_words("text").alias("words")
    )
    window = F.slice("words", col("offset") + 1, criteria.window_words)
    return (
        items.filter(size("words") > 0)
        .withColumn("offset", _explode_offsets("words", criteria.window_words))
        .select("item_id", window.alias("window"))
        .distinct()
    )


def _distinct_windows(item_windows: DataFrame) -> DataFrame:
    """Deduplicate windows and add ``item_set``, a hash of the set of items containing each one."""
    return item_windows.groupBy("window").agg(
        bit_xor(xxhash64("item_id")).alias("item_set")
    )


def _collect_item_ids(hits: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Resolve ``item_ids`` once per combination of item sets rather than once per document."""
    members = (
        lookup_join(item_windows, _distinct_windows(item_windows), ["window"])
        .drop("window")
        .distinct()
    )
    return materialize(
        hits.select("combination", explode("item_sets").alias("item_set"))
        .distinct()
        .join(members, "item_set")
        .groupBy("combination")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )


def _build_shingles(windows: DataFrame, criteria: ContaminationConfig) -> DataFrame:
    words = F.slice("window", col("offset") + 1, criteria.shingle_words)
    return windows.withColumn(
        "offset", _explode_offsets("window", criteria.shingle_words)
    ).withColumns({"shingle": xxhash64(words), "width": size(words)})


def _explode_offsets(words: str, width: int) -> Column:
    """Emit the start offset of each ``width``-word window, or just 0 if there are fewer words."""
    return explode(sequence(lit(0), greatest(size(words) - width, lit(0))))


def _find_shingle_matches(
    docs: DataFrame, shingles: DataFrame, criteria: ContaminationConfig
) -> DataFrame:
    """Return one row per occurrence of a benchmark shingle, with its surrounding words.

    Every document has exactly one ``is_first`` row, with a null ``shingle`` if none matches there.
    """
    num_shingles, widths = shingles.agg(
        count_distinct("shingle"), collect_set("width")
    ).first()
    widths = widths or [criteria.shingle_words]
    doc_positions = (
        docs.select(
            row_key("text").alias("key"), normalized_words("text").alias("words")
        )
        .withColumn("width", explode(lit(widths)))
        .withColumn("position", _explode_offsets("words", 1))
    )
    position = col("position")
    radius = criteria.window_words - 1
    # xxhash64 skips nulls, so this equals the hash of the array of the first ``width`` words.
    shingle_hash = xxhash64(
        *(
            when(col("width") > offset, get("words", position + offset))
            for offset in range(criteria.shingle_words)
        )
    )
    is_match = col("shingle").isNotNull()
    context = F.slice("words", greatest(position - radius, lit(0)) + 1, 2 * radius + 1)
    num_passes = max(math.ceil(num_shingles / criteria.shingles_per_pass), 1)

    def run_pass(pass_index: int) -> DataFrame:
        pass_shingles = shingles.select("shingle").filter(
            pmod("shingle", lit(num_passes)) == pass_index
        )
        is_first = (position == 0) & (col("width") == widths[0]) & lit(pass_index == 0)
        return materialize(
            doc_positions.join(
                broadcast(pass_shingles.distinct()),
                shingle_hash == col("shingle"),
                "left",
            )
            .filter(is_match | is_first)
            .withColumns({"n_words": size("words"), "around": when(is_match, context)})
            .select(
                "key",
                "n_words",
                "position",
                "shingle",
                "around",
                is_first.alias("is_first"),
            )
        )

    return reduce(DataFrame.unionByName, map(run_pass, range(num_passes)))


def _select_rarest_shingles(shingles: DataFrame, seen: DataFrame) -> DataFrame:
    """Select each window's rarest shingle.

    Windows with a shingle that is absent from the corpus cannot match and are dropped.
    """
    frequencies = lookup_join(
        shingles, seen.groupBy("shingle").count(), ["shingle"]
    ).fillna(0, "count")
    return (
        frequencies.groupBy("item_set", "window")
        .agg(F.min(struct("count", "shingle", "offset")).alias("rarest"))
        .filter("rarest.count > 0")
        .select("item_set", "window", "rarest.shingle", "rarest.offset")
    )


def _verified_hits(
    seen: DataFrame, prefixes: DataFrame, criteria: ContaminationConfig
) -> DataFrame:
    start = col("position") - col("offset")
    length = size("window")
    context_start = greatest(col("position") - (criteria.window_words - 1), lit(0))
    in_bounds = (start >= 0) & (start + length <= col("n_words"))
    is_exact_match = F.slice("around", start - context_start + 1, length) == col(
        "window"
    )
    return clear_partitioning(
        seen.join(prefixes, "shingle")
        .filter(when(in_bounds, is_exact_match))
        .withColumn("covered", sequence(start, start + length - 1))
        .select("key", "n_words", "item_set", "covered")
    )


def _positions_to_spans(positions: Column) -> Column:
    """Collapse sorted positions into half-open ranges of consecutive values."""

    def find_endpoints(step: int) -> Column:
        return F.filter(
            positions, lambda pos, i: ~get(positions, i + step).eqNullSafe(pos + step)
        )

    return zip_with(
        find_endpoints(-1),
        find_endpoints(1),
        lambda first, last: struct(first.alias("start"), (last + 1).alias("stop")),
    )
