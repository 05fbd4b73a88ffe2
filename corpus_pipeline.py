"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the input table directory. All but the last preserve the columns of ``docs``,
including any extra ones. No stage truncates its input text, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from fare_ledger.llm.decontamination import remove_contaminated
from fare_ledger.llm.near_duplicates import remove_near_duplicates
from fare_ledger.llm.packing import pack_pieces
from fare_ledger.llm.quality import remove_low_quality
from fare_ledger.llm.queries import (
    SEQUENCE_TOKENS,
    build_checksummed_pieces,
    read_corpus_table,
)
from fare_ledger.llm.suffix_dedup import remove_repeated_passages
from fare_ledger.workspace import Scratch, materialize, new_temp_path, temporary_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source.

    Null and empty texts count as too short. A null language or source is treated as a regular
    value, and duplicate rows are either all kept or all dropped.
    """
    return remove_low_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Ties are all kept, and null ids sort last. Documents with no words are always kept.
    """
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that already occurred in the same or an earlier document.

    Modified documents get a new ``n_chars``, or are dropped if no text remains. Others pass through
    unchanged, even if null or empty. Null ids sort last, and rows that share an id are not
    deduplicated against each other.
    """
    nested_docs = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("row")
    )
    is_modified = col("n_removed_words") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("row.n_chars"))
    return (
        remove_repeated_passages(nested_docs)
        .filter(~is_modified | (col("text") != ""))
        .withColumn("row", col("row").withField("n_chars", n_chars))
        .select("row.*", "text")
        .to(docs.schema.toNullable())
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the text overlaps the benchmark.

    Each row is evaluated independently, regardless of its id. Null and empty texts are kept.
    """
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each tokenized document piece a position in a training sequence.

    A null or empty text yields only the end token. Rows with null or duplicate ids are all packed.
    """
    packed = pack_pieces(build_checksummed_pieces(docs), SEQUENCE_TOKENS)
    return packed.select(*packed.drop("token_bytes").columns, "token_bytes")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each.

    A stage's temporary tables are deleted when it finishes. Only the final output outlives the run.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        paths = [
            *(scratch.new_path() for _ in STAGES[1:]),
            new_temp_path(spark, "pieces"),
        ]
        for (_, stage), path in zip(STAGES, paths):
            with temporary_tables(spark):
                docs = materialize(stage(spark, docs, sf_dir), path)
    return docs
