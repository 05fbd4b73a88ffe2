"""Queries that run each operator on a full table in a data directory, with production settings."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
)

from fare_ledger.llm.chat import rotate_perspectives
from fare_ledger.llm.decontamination import find_contamination
from fare_ledger.llm.fill_in_middle import fill_in_middle, restore_text
from fare_ledger.llm.filter_audit import audit_filter_orders, count_masks
from fare_ledger.llm.license_templates import build_default_templates
from fare_ledger.llm.licenses import scan_licenses
from fare_ledger.llm.near_duplicates import find_near_duplicates
from fare_ledger.llm.packing import tokenize_and_split, pack_pieces
from fare_ledger.llm.quality import evaluate_quality
from fare_ledger.llm.sharding import assign_shards, build_uniform_layout, shard_for_key
from fare_ledger.llm.suffix_dedup import remove_repeated_passages
from fare_ledger.llm.token_files import (
    read_token_files,
    with_checksums,
    write_token_files,
)
from fare_ledger.llm.tokens import Encoder, get_tokenizer_path
from fare_ledger.llm.url_filters import apply_url_rules, build_rule_table
from fare_ledger.llm.warc import fetch_captures, write_archive
from fare_ledger.workspace import materialize, new_temp_path, escape_glob

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024
NUM_SHARDS = 8
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
BASE_LICENSE_NAMES = ("MIT License", "Apache License", "General Public License")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{escape_glob(data_dir)}/{name}.parquet")


def build_checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit a sequence and add an ``ids_crc32`` checksum."""
    encoder = Encoder(docs.sparkSession, get_tokenizer_path(BYTE_TOKENIZER))
    pieces = tokenize_and_split(docs, encoder, SEQUENCE_TOKENS, END_ID)
    return pieces.withColumn("ids_crc32", crc32("token_bytes"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document match benchmark text, and from which items."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = build_checksummed_pieces(read_corpus_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("token_bytes"), SEQUENCE_TOKENS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words within and across documents, keeping the first."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_removed_words", "removed_spans", "text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed or blocked, and which rule matched."""
    verdicts = apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example per conversation participant, with that speaker as the assistant."""
    encoder = Encoder(spark, get_tokenizer_path(BYTE_TOKENIZER))
    return rotate_perspectives(
        read_corpus_table(spark, data_dir, "conversations"), encoder
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files, then read back each one's location and checksum."""
    tokens_dir = out_dir or new_temp_path(spark, "tokens")
    encoder = Encoder(spark, get_tokenizer_path(WORD_TOKENIZER))
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), tokens_dir, encoder, END_ID
    )
    return with_checksums(read_token_files(spark, tokens_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the copy to keep."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and its quality verdict for its language and source."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard after scaling out by one shard.

    ``size`` is the text's UTF-8 byte length plus one. A null text is treated as empty, with size 1
    and checksum 0.
    """
    content = coalesce("text", lit("")).cast("binary")
    manifest = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assigned = assign_shards(materialize(manifest), build_uniform_layout(NUM_SHARDS))
    return assigned.withColumn(
        "grown_shard",
        shard_for_key(col("doc_id"), build_uniform_layout(NUM_SHARDS + 1)),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all pages as WARC, then fetch each through the index and return its metadata."""
    archive_dir = out_dir or new_temp_path(spark, "archive")
    pages = read_corpus_table(spark, data_dir, "pages")
    write_archive(pages, archive_dir, captured_at=datetime.now(UTC))
    return fetch_captures(pages, archive_dir).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses and where it mentions any of the three most common ones."""
    scanned = scan_licenses(
        read_corpus_table(spark, data_dir, "documents"), build_default_templates(spark)
    )
    base_spans = F.filter(
        "spans", lambda span: span["template"].isin(*BASE_LICENSE_NAMES)
    )

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scanned.withColumn("base", base_spans).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels(col("base.label")).alias("base_labels"),
        format_labels(concat("base.label", "labels")).alias("labels"),
        "score",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of five filters removes per source, for every filter ordering.

    A rejects short texts, B repetitive texts, C excessive uppercase, D markup symbols and E
    duplicates after the first occurrence.
    """
    text = coalesce("text", lit(""))
    words = regexp_extract_all(text, lit(r"\S+"), 0)
    n_words = size(words).cast("long")
    reject_conditions = {
        "A": n_words < 50,
        "B": 100 * size(array_distinct(words)).cast("long") < 65 * n_words,
        "C": 20 * regexp_count(text, lit("[A-Z]")).cast("long") > length(text),
        "D": text.rlike("[#$%&*|]"),
    }
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    counts = count_masks(
        docs, list(reject_conditions.values()), coalesce("source", lit("")), labels
    )
    return audit_filter_orders(counts, [*reject_conditions, "E"])


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the output and restored text."""
    examples = fill_in_middle(read_corpus_table(spark, data_dir, "documents"))
    return examples.select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(restore_text(col("output"), col("form")), 256).alias("restored_sha256"),
    )
