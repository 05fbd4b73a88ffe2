"""Approximate aggregations and sampling, for when an exact result would need a full shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
)

from fare_ledger.functions.times import month_start, seconds_between
from fare_ledger.operators.accounts import to_wallet_entries
from fare_ledger.operators.joins import lookup_join
from fare_ledger.operators.matching import MATCH_KEYS, to_keyed_ledger
from fare_ledger.operators.records import RECORD_KEY
from fare_ledger.workspace import materialize

# 2**14 registers give a standard error of 0.8% in a sketch of at most 16 KB.
_HLL_LOG_REGISTERS = 14

# With 64-bit words, these give a Bloom filter false positive rate of about 1 in 700.
_KEYS_PER_WORD = 3
_BITS_PER_KEY = 7


def build_daily_card_sketches(ledger: DataFrame) -> DataFrame:
    """Count active rows and build a HyperLogLog sketch of their cards for each ``value_day``."""
    return (
        ledger.filter("d = 0 AND date_of IS NOT NULL AND card_num IS NOT NULL")
        .groupBy(expr("date(date_of) AS value_day"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("card_num"), _HLL_LOG_REGISTERS).alias("sketch"),
        )
    )


def combine_card_sketches(sketches: DataFrame, *period_cols: Column) -> DataFrame:
    """Merge sketches into ``row_count`` and estimated distinct ``cards``, optionally per period."""
    return sketches.groupBy(*period_cols).agg(
        zeroifnull(F.sum("row_count")).alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("cards"),
    )


def active_cards(sketches: DataFrame) -> DataFrame:
    """Estimate daily, monthly and overall active card counts using only the daily sketches."""
    day = col("value_day")
    daily = combine_card_sketches(sketches, day.alias("period_start"))
    monthly = combine_card_sketches(sketches, month_start(day).alias("period_start"))
    overall = combine_card_sketches(sketches)
    return (
        daily.selectExpr("'day' AS level", "*")
        .unionByName(monthly.selectExpr("'month' AS level", "*"))
        .unionByName(
            overall.selectExpr("'all' AS level", "*"), allowMissingColumns=True
        )
    )


def estimate_delay_percentiles(
    operations: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles of the transaction-to-arrival delay in seconds, per transaction type.

    The relative rank error is ``1 / accuracy``.
    """
    delay = seconds_between(col("value_date"), col("received_at"))
    percentiles = (50, 90, 99)
    return (
        operations.filter("value_date IS NOT NULL")
        .groupBy("tran_type")
        .agg(
            count("*").alias("operations"),
            percentile_approx(delay, [p / 100 for p in percentiles], accuracy).alias(
                "delays"
            ),
        )
        .selectExpr(
            "tran_type",
            "operations",
            *(
                f"delays[{index}] AS p{p}_seconds"
                for index, p in enumerate(percentiles)
            ),
        )
    )


def estimate_busiest_wallets(journal: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find wallets with at least ``min_share`` of all entries, using a frequent-items sketch.

    The count error is under a tenth of that share, so wallets just below it may also be returned.
    """
    top_k = int(2 / min_share)
    max_items_tracked = int(50 / min_share)
    return (
        to_wallet_entries(journal)
        .agg(
            expr(f"approx_top_k(wallet_no, {top_k}, {max_items_tracked}) AS busiest"),
            count("*").alias("all_entries"),
        )
        .selectExpr("inline(busiest) AS (wallet_no, entries)", "all_entries")
        .filter(col("entries") >= col("all_entries") * min_share * 0.9)
    )


def bloom_filter_num_words(num_keys: int) -> int:
    """Return the number of 64-bit words a :func:`ledger_filter` needs for ``num_keys`` keys."""
    return num_keys // _KEYS_PER_WORD + 1


def ledger_filter(ledger: DataFrame, num_words: int) -> DataFrame:
    """Build a blocked Bloom filter of the ledger's match keys, with columns ``word`` and ``bits``.

    All bits for a key are in one word, so a lookup is an equi-join. The filter grows with the
    ledger, but as a DataFrame it never has to fit on one machine.
    """
    hashed_keys = _with_bloom_bits(
        to_keyed_ledger(ledger).dropna(subset=MATCH_KEYS), num_words
    )
    return hashed_keys.groupBy("word").agg(bit_or("key_bits").alias("bits"))


def find_definitely_unmatched(
    keyed: DataFrame, bloom: DataFrame, num_words: int
) -> DataFrame:
    """Return operations that have a null match key or are ruled out by a :func:`ledger_filter`."""
    joined = lookup_join(_with_bloom_bits(keyed, num_words), bloom, ["word"])
    has_null_key = " OR ".join(f"{key} IS NULL" for key in MATCH_KEYS)
    not_in_filter = "bits IS NULL OR bits & key_bits != key_bits"
    return joined.filter(f"{has_null_key} OR {not_in_filter}").select(*keyed.columns)


def _with_bloom_bits(keyed: DataFrame, num_words: int) -> DataFrame:
    keys = ", ".join(MATCH_KEYS)
    masks = (
        f"shiftleft(1L, int(shiftright(digest, {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    return keyed.withColumn("digest", expr(f"xxhash64('bits', {keys})")).selectExpr(
        "* EXCEPT (digest)",
        f"pmod(xxhash64('word', {keys}), {num_words}) AS word",
        f"{' | '.join(masks)} AS key_bits",
    )


def stratified_sample(
    operations: DataFrame, size: int = 25, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``size`` operations per arrival month and transaction type.

    Rows are ranked by a hash of the seed and record key, so the sample is reproducible. Each task
    emits only its top rows per stratum, so a large stratum is never shuffled in full.
    """
    stratum_cols = ["received_month", "tran_type"]
    population = materialize(
        operations.withColumn("received_month", month_start(col("received_at"))).select(
            *RECORD_KEY, *stratum_cols, "doc_no", "credit_value"
        )
    ).withColumn("stratum", struct(*stratum_cols))
    window = Window.partitionBy(*stratum_cols).orderBy(
        xxhash64(lit(seed), *RECORD_KEY), *RECORD_KEY
    )
    sample = population.withColumn("draw", row_number().over(window)).filter(
        col("draw") <= size
    )
    stratum_sizes = population.groupBy("stratum").agg(count("*").alias("stratum_size"))
    return lookup_join(sample, stratum_sizes, ["stratum"], "inner").drop(
        "stratum", "draw"
    )
