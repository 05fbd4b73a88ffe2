"""Near-duplicate detection using bottom-k MinHash sketches and exact Jaccard verification.

A document's shingles are hashed with a single hash function; the k smallest hashes form its sketch.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Build a posting list for each sketch value. Similar sketches share enough values that each
   document can be omitted from the lists of its most frequent ones, which filters out boilerplate.
3. Treat documents on the same posting list as candidates if they share enough of the k smallest
   values of their merged sketches, a sample of their union. Connected candidates form clusters.
4. Verify the candidates in each cluster by the exact Jaccard similarity of their full shingle sets.

A posting list too long for one task is merged into a cluster in full, and its similarity estimates
are deferred. Sketches are too coarse to separate these oversized clusters, so an exact prefix
filter first splits them and then refines them into short posting lists. Either way, every link
passes both the estimated and the exact test. Each candidate's text is hashed once, and only the
hashes are shuffled for comparison.

There are no false positives, barring 64-bit hash collisions. The probability of missing a true link
is below ``SimilarityConfig.miss_rate``, which determines the threshold in step 3.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from fare_ledger.llm.batches import (
    sizes_to_bounds,
    enumerate_parts,
    slice_batches,
    run_bounds,
)
from fare_ledger.llm.frames import row_key, exclude_keys
from fare_ledger.llm.linking import LinkLimits, Linker, Test
from fare_ledger.llm.prefix_filter import (
    min_required_overlap,
    compute_prefixes,
    refine_posting_lists,
    build_candidate_edges,
)
from fare_ledger.llm.words import hash_phrases, hash_words, split_words
from fare_ledger.operators.graphs import connected_components
from fare_ledger.operators.joins import lookup_join
from fare_ledger.session import register_pickle_by_value
from fare_ledger.workspace import Scratch, materialize

register_pickle_by_value(__name__)

_SKETCHES_SCHEMA = (
    "key struct<doc_id: long, content_hash: long>, "
    "n_shingles long, set_digest binary, sketch array<long>"
)
_FIRST_PASS_LISTS = 3
_MISSING_HASH = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. ``min_percent`` is the Jaccard threshold for linking documents."""

    shingle_words: int = 5
    min_percent: int = 75
    sketch_size: int = 64
    miss_rate: float = 1e-8

    def values_to_share(self) -> int:
        """Return how many of its union's k smallest hashes a candidate pair must share.

        A truly similar pair falls below this threshold with probability at most ``miss_rate``.
        """
        k, p = self.sketch_size, self.min_percent / 100
        binomial_cdf = accumulate(
            math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k)
        )
        if min_overlap := sum(
            probability <= self.miss_rate for probability in binomial_cdf
        ):
            return min_overlap
        raise ValueError("the sketch is too small for this similarity and miss rate")


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    limits: LinkLimits = LinkLimits(),
) -> DataFrame:
    """Assign each (``doc_id``, ``text``) row to a connected component of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and
    ``kept`` (whether that id is the row's own). Null ids sort last.

    Text is split on ASCII whitespace, with A to Z lower-cased. A text shorter than the shingle size
    forms a single shingle; a null or blank text has no shingles and is never linked. Each row is
    evaluated on its own text, even if its id is duplicated. Each text must fit in one task. Other
    columns are ignored, and empty input produces empty output.
    """
    labeled_docs = _find_components(docs, similarity, limits)
    return labeled_docs.select("key.doc_id", "n_shingles", "component_id", "kept")


def remove_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    limits: LinkLimits = LinkLimits(),
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks ``kept``, preserving all columns."""
    duplicates = _find_components(docs, similarity, limits).filter("NOT kept")
    return exclude_keys(docs, row_key("text"), duplicates.select("key"))


def _find_components(
    docs: DataFrame, similarity: SimilarityConfig, limits: LinkLimits
) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), "text")
    texts = texts.select(row_key("text").alias("key"), "text")
    with Scratch(docs.sparkSession) as scratch:
        sketches = scratch.store(
            texts.mapInArrow(partial(_compute_sketches, similarity), _SKETCHES_SCHEMA)
        )
        unique_sets = scratch.store(
            sketches.filter("n_shingles > 0")
            .groupBy("set_digest")
            .agg(
                F.min(
                    struct(isnull("key.doc_id"), "key", "n_shingles", "sketch")
                ).alias("of")
            )
            .withColumn("node", monotonically_increasing_id())
            .select("node", "set_digest", "of.key", "of.n_shingles", "of.sketch")
        )
        estimated_tests = partial(_estimated_similarity_tests, similarity)
        clusters = _find_candidate_clusters(
            scratch.store(_select_posting_lists(unique_sets, similarity)),
            Linker(
                unique_sets.select("node", "n_shingles", "sketch"),
                estimated_tests,
                limits,
                scratch,
            ),
        )
        candidates = scratch.store(
            _with_shingle_sets(clusters, unique_sets, texts, similarity)
        )
        exact_tests = partial(_exact_similarity_tests, similarity)
        verifier = Linker(
            candidates.select("node", "shingles"), exact_tests, limits, scratch
        )
        members = _split_large_clusters(candidates, similarity, verifier)
        components = _verify_components(members, similarity, verifier)
        return materialize(
            _label_documents(sketches, unique_sets, candidates, components)
        )


def _select_posting_lists(
    unique_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Select the posting ``lists`` of each set that could have a match, using prefix filtering.

    If two sketches share n values, at least one is outside the n - 1 most frequent of each, so they
    are guaranteed to share a list. The required overlap is lower than usual only when the sketches
    contain the full sets.
    """
    postings = unique_sets.selectExpr(
        "node", "size(sketch) AS size", "explode(sketch) AS value"
    )
    min_overlap = least(
        min_required_overlap(similarity.min_percent), lit(similarity.values_to_share())
    )
    return compute_prefixes(postings, min_overlap).select(
        "node", sort_array("prefix").alias("lists")
    )


def _find_candidate_clusters(prefixes: DataFrame, linker: Linker) -> DataFrame:
    """Link most candidates on their few smallest hashes, then the rest on all posting lists."""

    def explode_members(list_keys: Column) -> DataFrame:
        return prefixes.select(
            "node", explode(list_keys).alias("group"), lit(1).alias("weight")
        )

    initial_components = linker.link_blocks(
        explode_members(F.slice("lists", 1, _FIRST_PASS_LISTS))
    )
    return linker.link_or_tie_outsiders(
        explode_members(col("lists")), initial_components
    )


def _components_to_groups(components: DataFrame) -> DataFrame:
    return components.selectExpr(
        "explode(array(node, root)) AS node", "root AS group"
    ).distinct()


def _with_shingle_sets(
    clusters: DataFrame,
    unique_sets: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    unique_sets = unique_sets.selectExpr(
        "node", "set_digest", "key", "n_shingles AS weight"
    )
    members = lookup_join(
        texts,
        unique_sets.join(_components_to_groups(clusters), "node"),
        ["key"],
        "inner",
    )
    members = members.dropDuplicates(["node"])
    schema = f"{members.drop('text').schema.toDDL()}, shingles array<long>"
    return members.mapInArrow(partial(_append_shingle_sets, similarity), schema)


def _build_postings(members: DataFrame, linker: Linker) -> DataFrame:
    """Explode each member's shingles into postings, salting the hashes by group."""
    return (
        members.join(linker.payloads, "node")
        .withColumn("shingle", explode("shingles"))
        .selectExpr("node", "weight AS size", "xxhash64(group, shingle) AS value")
    )


def _split_large_clusters(
    candidates: DataFrame, similarity: SimilarityConfig, linker: Linker
) -> DataFrame:
    """Return group members, splitting oversized clusters without separating any similar pair."""
    members = candidates.select("node", "group", "weight")
    scratch = linker.scratch
    oversized_groups = scratch.store(linker.crowded_groups(members))
    if oversized_groups.isEmpty():
        return members
    postings = _build_postings(
        lookup_join(members, oversized_groups, ["group"], "left_semi"), linker
    )
    subclusters = connected_components(
        build_candidate_edges(postings, similarity.min_percent, scratch)
    )
    regrouped = members.drop("group").join(_components_to_groups(subclusters), "node")
    return scratch.store(
        lookup_join(members, oversized_groups, ["group"], "left_anti").unionByName(
            regrouped
        )
    )


def _verify_components(
    members: DataFrame, similarity: SimilarityConfig, linker: Linker
) -> DataFrame:
    def refine(unresolved: DataFrame) -> DataFrame:
        postings = _build_postings(unresolved, linker)
        short_list_size = linker.limits.block_members
        return refine_posting_lists(
            unresolved,
            postings,
            similarity.min_percent,
            short_list_size,
            linker.scratch,
        )

    large_cluster_members = lookup_join(
        members, linker.large_groups(members), ["group"], "left_semi"
    )
    return linker.link_outsiders(
        large_cluster_members, linker.link_blocks(members), refine
    )


def _label_documents(
    sketches: DataFrame,
    unique_sets: DataFrame,
    candidates: DataFrame,
    components: DataFrame,
) -> DataFrame:
    candidate_roots = candidates.join(components, "node", "left").selectExpr(
        "set_digest", "key.doc_id", "coalesce(root, node) AS root"
    )
    min_doc_ids = candidate_roots.groupBy("root").agg(F.min("doc_id").alias("doc_id"))
    labels = (
        lookup_join(candidate_roots.drop("doc_id"), min_doc_ids, ["root"], "inner")
        .select("set_digest", "doc_id")
        .union(unique_sets.select("set_digest", "key.doc_id"))
        .groupBy("set_digest")
        .agg(F.min("doc_id").alias("label"))
    )
    return (
        lookup_join(sketches.drop("sketch"), labels, ["set_digest"])
        .select(
            "key", "n_shingles", coalesce("label", "key.doc_id").alias("component_id")
        )
        .withColumn("kept", col("component_id").eqNullSafe(col("key.doc_id")))
    )


def _shingle_sets(rows: pa.RecordBatch, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the distinct shingle hashes of each row's text, in ascending order."""
    for batch in slice_batches([rows]):
        words = split_words(pc.ascii_lower(batch["text"]))
        word_counts = np.diff(words.bounds)
        widths = np.minimum(word_counts, shingle_words)
        shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
        doc_index, shingle_index = enumerate_parts(shingle_counts)
        starts = words.bounds[doc_index] + shingle_index
        hashes = hash_phrases(
            hash_words(words), starts, starts + widths[doc_index]
        ).view(np.int64)
        for start, stop in pairwise(sizes_to_bounds(shingle_counts)):
            sorted_hashes = np.sort(hashes[start:stop])
            yield sorted_hashes[run_bounds(sorted_hashes)[:-1]]


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingle_sets = list(_shingle_sets(batch, similarity.shingle_words))
        sketches = [hashes[: similarity.sketch_size] for hashes in shingle_sets]
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_shingles": [len(hashes) for hashes in shingle_sets],
                "set_digest": [
                    xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets
                ],
                "sketch": pa.array(sketches, pa.list_(pa.int64())),
            }
        )


def _append_shingle_sets(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingle_sets = pa.array(
            _shingle_sets(batch, similarity.shingle_words), pa.list_(pa.int64())
        )
        yield batch.drop_columns("text").append_column("shingles", shingle_sets)


def _estimated_similarity_tests(
    similarity: SimilarityConfig, rows: pa.RecordBatch, tiles: np.ndarray
) -> Iterator[Test]:
    k = similarity.sketch_size
    min_percent = similarity.min_percent
    sizes = rows["n_shingles"].to_numpy()
    min_overlap = similarity.values_to_share()
    sketches = np.full((len(sizes), k), _MISSING_HASH)
    sketches[np.arange(k) < sizes[:, None]] = rows["sketch"].flatten().to_numpy()

    def compare_sketches(
        tile_start: int, probe: int, targets: np.ndarray
    ) -> np.ndarray:
        probe = tile_start + probe
        targets = tile_start + targets
        merged = np.sort(
            np.hstack(np.broadcast_arrays(sketches[probe], sketches[targets]))
        )
        is_valid = merged != _MISSING_HASH
        is_duplicate = is_valid & (merged == np.roll(merged, 1, axis=1))
        rank_in_union = np.cumsum(is_valid & ~is_duplicate, axis=1)
        overlap = (is_duplicate & (rank_in_union <= k)).sum(axis=1)
        min_size, max_size = np.sort(
            np.broadcast_arrays(sizes[probe], sizes[targets]), axis=0
        )
        may_be_similar = (overlap >= min_overlap) | (
            100 * overlap >= min_percent * rank_in_union[:, -1]
        )
        return may_be_similar & (100 * min_size >= min_percent * max_size)

    return (partial(compare_sketches, tile_start) for tile_start in tiles[:-1])


def _exact_similarity_tests(
    similarity: SimilarityConfig, rows: pa.RecordBatch, tiles: np.ndarray
) -> Iterator[Test]:
    """Yield one test per tile that filters on sketches, then verifies exact Jaccard similarity.

    Shingle sets are sorted, so each sketch is a prefix of its set.
    """
    sizes = rows["shingles"].value_lengths().cast(pa.int64())
    sketches = pc.list_slice(rows["shingles"], 0, similarity.sketch_size)
    sketch_batch = pa.record_batch({"n_shingles": sizes, "sketch": sketches})
    shingle_sets = np.split(
        rows["shingles"].flatten().to_numpy(), np.cumsum(sizes)[:-1]
    )

    def filter_and_verify(
        may_be_similar: Test, is_similar: Test, probe: int, targets: np.ndarray
    ) -> np.ndarray:
        is_match = may_be_similar(probe, targets)
        if is_match.any():
            is_match[is_match] = is_similar(probe, targets[is_match])
        return is_match

    estimated_tests = _estimated_similarity_tests(similarity, sketch_batch, tiles)
    for estimated_test, (start, stop) in zip(estimated_tests, pairwise(tiles)):
        yield partial(
            filter_and_verify,
            estimated_test,
            _jaccard_test(shingle_sets[start:stop], similarity.min_percent),
        )


def _jaccard_test(shingle_sets: list[np.ndarray], min_percent: int) -> Test:
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    vocabulary, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    encoded_sets = np.split(shingle_ids, np.cumsum(sizes[:-1]))

    def is_similar(probe: int, targets: np.ndarray) -> np.ndarray:
        is_in_probe = np.zeros(len(vocabulary), bool)
        is_in_probe[encoded_sets[probe]] = True
        is_shared = is_in_probe[
            np.concatenate([encoded_sets[target] for target in targets])
        ]
        overlap = np.add.reduceat(
            is_shared, sizes_to_bounds(sizes[targets])[:-1], dtype=np.int64
        )
        return 100 * overlap >= min_percent * (sizes[probe] + sizes[targets] - overlap)

    return is_similar
