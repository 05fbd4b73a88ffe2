"""Detect duplicate and overlapping feed files."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    lit,
    sha2,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from fare_ledger.operators.graphs import connected_components, build_membership_edges
from fare_ledger.operators.joins import count_matches, lookup_join
from fare_ledger.operators.records import parse_operations
from fare_ledger.schemas import OPERATION_COLUMNS
from fare_ledger.workspace import materialize

_FILES_PER_BUNDLE = 500


def fingerprint(value: Column | str) -> Column:
    """Aggregate a group's values, including duplicates, into an order-independent 128-bit hash.

    The hash is a sum, so it is partially aggregated before the shuffle and no task has to hold
    the whole group.
    """
    hash_sums = (
        F.sum(xxhash64(lit(seed), value).cast("decimal(19)")) for seed in (1, 2)
    )
    return concat_ws(":", *hash_sums)


def find_exact_resends(files: DataFrame) -> DataFrame:
    """Find files with the same operations as an earlier file, ignoring order and formatting."""
    operation_json = to_json(struct(*OPERATION_COLUMNS))
    fingerprints = materialize(
        parse_operations(files.withColumn("text_hash", sha2("xml_text", 256)))
        .groupBy("file_name", "received_at", "text_hash")
        .agg(
            count("*").alias("operations"), fingerprint(operation_json).alias("content")
        )
    )
    originals = fingerprints.groupBy("content").agg(
        F.min(struct("received_at", "file_name", "text_hash")).alias("original")
    )
    return (
        lookup_join(fingerprints, originals, ["content"], "inner")
        .filter("file_name != original.file_name")
        .selectExpr(
            "file_name",
            "original.file_name AS original_file",
            "operations",
            "text_hash = original.text_hash AS same_text",
        )
    )


def group_overlapping_files(files: DataFrame) -> DataFrame:
    """Assign each file to a connected component of files linked by shared documents."""
    documents = materialize(_extract_document_numbers(files))
    components = connected_components(
        build_membership_edges(documents, "file_name", "doc_no")
    )
    deduplicated_doc_counts = (
        documents.groupBy("doc_no")
        .agg(F.min("file_name").alias("file_name"))
        .groupBy("file_name")
        .agg(count("*").alias("documents"))
    )
    members = lookup_join(
        files.select("file_name"),
        components.withColumnRenamed("node", "file_name"),
        ["file_name"],
    ).selectExpr("file_name", "coalesce(root, file_name) AS group_file")
    group_stats = (
        lookup_join(members, deduplicated_doc_counts, ["file_name"])
        .groupBy("group_file")
        .agg(
            count("*").alias("group_size"),
            zeroifnull(F.sum("documents")).alias("group_documents"),
        )
    )
    return lookup_join(members, group_stats, ["group_file"], "inner")


def find_similar_files(files: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find all file pairs whose document sets have an exact Jaccard similarity >= ``threshold``.

    Files with identical sets share a ``content`` fingerprint and are compared only once. Documents
    that occur in exactly the same files are collapsed into one weighted ``block``, so a set usually
    takes only a few rows. Two sets are compared only if they share one of their rarest blocks,
    following the prefix filter of Bayardo et al., "Scaling Up All Pairs Similarity Search" (2007).
    A document that occurs in every file therefore generates no candidate pairs.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    documents = materialize(_extract_document_numbers(files).distinct())
    blocks = documents.groupBy("doc_no").agg(
        count("*").alias("holders"), fingerprint("file_name").alias("block")
    )
    file_blocks = materialize(
        lookup_join(documents, blocks, ["doc_no"], "inner")
        .groupBy("file_name", "holders", "block")
        .agg(count("*").alias("weight"))
    )
    fingerprints = materialize(
        file_blocks.groupBy("file_name").agg(
            fingerprint("block").alias("content"), F.sum("weight").alias("size")
        )
    )
    shared_blocks = materialize(
        file_blocks.filter("holders > 1")
        .join(fingerprints, "file_name")
        .drop("file_name")
        .distinct()
    )
    self_pairs = fingerprints.selectExpr(
        "content AS a", "content AS b", "1D AS similarity"
    ).distinct()
    similar_pairs = _find_similar_contents(
        shared_blocks, Fraction(threshold).limit_denominator()
    )
    return _expand_to_file_pairs(similar_pairs.unionByName(self_pairs), fingerprints)


def _extract_document_numbers(files: DataFrame) -> DataFrame:
    return (
        parse_operations(files)
        .filter("doc_no IS NOT NULL")
        .select("file_name", "doc_no")
    )


def _find_similar_contents(shared_blocks: DataFrame, threshold: Fraction) -> DataFrame:
    """Find similar pairs of distinct document sets ``a`` and ``b`` from their shared blocks."""
    numerator, denominator = threshold.as_integer_ratio()
    frequency_window = Window.partitionBy("content").orderBy(desc("holders"), "block")
    # If this is the rarest block that two sets share, `rest` is an upper bound on their overlap.
    ranked = shared_blocks.withColumn("rest", F.sum("weight").over(frequency_window))
    index_prefix = ranked.filter(
        f"rest * {numerator + denominator} >= size * {2 * numerator}"
    )
    probe_prefix = ranked.filter(f"rest * {denominator} >= size * {numerator}")
    tile_keys = ["block", "a_lane", "b_lane"]
    left = _tile_for_self_join(index_prefix, "a_lane", "b_lane").selectExpr(
        *tile_keys, "content a", "size a_size"
    )
    right = _tile_for_self_join(probe_prefix, "b_lane", "a_lane").selectExpr(
        *tile_keys, "content b", "size b_size"
    )
    # Fix the partition count, since Spark would coalesce tiles by input size, not output size.
    num_partitions = int(
        shared_blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    candidates = (
        left.repartition(num_partitions, *tile_keys)
        .join(right.repartition(num_partitions, *tile_keys), tile_keys)
        .filter("a_size < b_size OR (a_size = b_size AND a < b)")
        .filter(f"a_size * {denominator} >= b_size * {numerator}")
        .selectExpr("a", "b", "a_size + b_size AS sizes")
        .distinct()
    )
    return (
        candidates.join(
            shared_blocks.selectExpr("content AS a", "block", "weight"), "a"
        )
        .join(shared_blocks.selectExpr("content AS b", "block"), ["b", "block"])
        .groupBy("a", "b", "sizes")
        .agg(F.sum("weight").alias("common"))
        .filter(f"common * {denominator} >= (sizes - common) * {numerator}")
        .selectExpr("a", "b", "common / (sizes - common) AS similarity")
    )


def _tile_for_self_join(
    content_blocks: DataFrame, salt_column: str, other: str
) -> DataFrame:
    """Salt each block's rows into bounded buckets and replicate them for every ``other`` salt."""
    num_salts = f"(holders div {_FILES_PER_BUNDLE} + 1)"
    return content_blocks.selectExpr(
        "*",
        f"pmod(xxhash64(content), {num_salts}) AS {salt_column}",
        f"explode(sequence(0, {num_salts} - 1)) AS {other}",
    )


def _expand_to_file_pairs(pairs: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Expand pairs of content fingerprints into all the corresponding file pairs.

    Files with the same fingerprint are joined in bundles that are exploded only after the final
    shuffle, so a heavily duplicated file is spread across tasks.
    """
    bundle_id = expr(f"pmod(xxhash64(file_name), copies div {_FILES_PER_BUNDLE} + 1)")
    bundles = (
        count_matches(fingerprints, fingerprints, ["content"], "copies")
        .groupBy("content", bundle_id)
        .agg(collect_list("file_name").alias("names"))
    )
    return (
        pairs.join(bundles.selectExpr("content AS a", "names AS ones"), "a")
        .join(bundles.selectExpr("content AS b", "names AS others"), "b")
        .repartition(pairs.sparkSession.sparkContext.defaultParallelism)
        .withColumn("one", explode("ones"))
        .withColumn("other", explode("others"))
        .filter("a != b OR one < other")
        .selectExpr(
            "least(one, other) AS file_a",
            "greatest(one, other) AS file_b",
            "similarity",
        )
    )
