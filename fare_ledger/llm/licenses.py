"""Detect license names and notices in documents using n-gram matching and diagonal voting.

1. Hash every word n-gram and join it to its occurrences in the templates.
2. Count each match as a vote for a *diagonal*: its document position minus its template offset.
   All n-grams of an exact copy vote for the same diagonal.
3. Merge adjacent diagonals into *bands* wide enough for the template's maximum edit distance, since
   an inserted or deleted word shifts later matches by one diagonal. An edit breaks at most n
   n-grams, which gives a lower bound on the votes of a band that contains a copy.
4. Take each candidate band's span from its first to its last matching n-gram. Edits near either end
   break the outermost n-grams, so extend both ends as far as that reduces the edit distance.
5. Verify the span by its word-level edit distance to the template.

Only built-in Spark functions are used. Texts are read once and never shuffled: each vote carries
the few words needed to reconstruct the span.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    decode,
    desc,
    exists,
    explode,
    flatten,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    left,
    levenshtein,
    lit,
    lpad,
    max_by,
    min_by,
    monotonically_increasing_id,
    right,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from fare_ledger.llm.frames import normalized_words, let, row_key, exclude_keys
from fare_ledger.operators.joins import lookup_join
from fare_ledger.workspace import Scratch, materialize

# Start of a contiguous range of about a million valid Unicode code points.
_FIRST_SYMBOL = 0x10000


@dataclass(frozen=True)
class LicenseScanConfig:
    """Settings for template matching.

    ``gram_words`` is the n-gram size, capped at the template length. ``context_words`` is the
    number of words kept for verification after a mismatch and before the first matching n-gram;
    words outside this context count as edits. Templates are broadcast if they total at most
    ``max_broadcast_words`` words; larger collections use a shuffle join, with the same result.
    """

    gram_words: int = 3
    context_words: int = 12
    max_broadcast_words: int = 1_000_000


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    config: LicenseScanConfig = LicenseScanConfig(),
) -> DataFrame:
    """Find template matches in the full text of each (``doc_id``, ``text``) row.

    ``templates`` has the columns ``template`` (its name), ``label``, ``text`` and ``min_percent``
    (its similarity threshold). Similarity is 1 - word edit distance / template length. Words are
    sequences of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.

    Returns ``doc_id``, ``n_words``, the sorted ``labels``, ``score`` (the highest similarity, or 0)
    and the sorted ``spans``. Each span has ``start``, ``stop`` (zero-based word offsets, end
    exclusive), ``template``, ``label``, ``similarity`` and ``outranked``. Among fuzzy matches at
    the same location, only the best is reported. All matches of exact templates are reported, but
    one contained in a longer one is marked ``outranked`` and contributes no label.

    Null and empty texts have no words and match nothing. A null ``min_percent`` defaults to 100.
    Each text must fit in one task. Every row gets a result based on its own text, including
    duplicate rows and rows with a null id. Templates are deduplicated, other columns are ignored,
    and empty input produces empty output.
    """
    return _scan(docs, templates, config).select(
        "key.doc_id", "n_words", "labels", "score", "spans"
    )


def remove_licensed(
    docs: DataFrame,
    templates: DataFrame,
    blocked_labels: list[str],
    config: LicenseScanConfig = LicenseScanConfig(),
) -> DataFrame:
    """Drop rows that :func:`scan_licenses` tags with a blocked label, preserving all columns."""
    is_blocked = exists("labels", lambda label: label.isin(blocked_labels))
    blocked_docs = _scan(docs, templates, config).filter(is_blocked)
    return exclude_keys(docs, row_key("text"), blocked_docs.select("key"))


def _scan(
    docs: DataFrame, templates: DataFrame, config: LicenseScanConfig
) -> DataFrame:
    with Scratch(docs.sparkSession) as scratch:
        templates = scratch.store(_prepare_templates(templates, config))
        total_words, widths = templates.agg(
            zeroifnull(F.sum("length")), collect_set("width")
        ).first()
        join_hint = (
            "broadcast" if total_words <= config.max_broadcast_words else "merge"
        )
        ngrams = _build_ngrams(templates).hint(join_hint)
        votes = scratch.store(
            _match_ngrams(docs, ngrams, widths or [config.gram_words], config)
        )
        bands = _find_candidate_bands(
            _aggregate_diagonals(votes.filter("position >= 0"))
        )
        spans = _rank_overlapping_spans(
            _verify_bands(bands.join(templates.hint(join_hint), "number"))
        )
        return materialize(_aggregate_findings(votes.filter("position < 0"), spans))


def _prepare_templates(templates: DataFrame, config: LicenseScanConfig) -> DataFrame:
    """Tokenize and deduplicate templates, adding an id (``number``) and the maximum ``edits``."""
    min_percent = least(greatest(coalesce("min_percent", lit(100)), lit(1)), lit(100))
    length = size("words")
    return (
        templates.select(
            col("template").cast("string"),
            col("label").cast("string"),
            normalized_words("text").alias("words"),
            min_percent.alias("percent"),
        )
        .filter(length > 0)
        .distinct()
        .withColumns(
            {
                "number": monotonically_increasing_id(),
                "length": length,
                "width": least(length, lit(config.gram_words)),
                "edits": floor(length * (100 - col("percent")) / 100).cast("int"),
                "symbols": _encode_as_symbols(col("words")),
            }
        )
    )


def _build_ngrams(templates: DataFrame) -> DataFrame:
    """Explode templates into hashed n-grams with the metadata needed for voting."""
    length = col("length")
    width = col("width")
    offset = col("offset")
    return templates.withColumn(
        "offset", explode(sequence(lit(0), length - width))
    ).select(
        xxhash64("width", F.slice("words", offset + 1, width)).alias("gram"),
        "number",
        "offset",
        "edits",
        (length - width + 1 - width * col("edits")).alias("least_votes"),
        get("words", offset - 1).alias("previous_word"),
        get("words", offset + width).alias("next_word"),
    )


def _match_ngrams(
    docs: DataFrame, ngrams: DataFrame, widths: list[int], config: LicenseScanConfig
) -> DataFrame:
    """Return one row per n-gram match, plus a sentinel row per document at ``position`` -1.

    If the next n-gram also matches, ``seen`` holds only the first word, since later votes supply
    the rest. ``before`` is set only if the template has a preceding n-gram that does not match.
    """
    position = col("position")
    width = col("width")
    lookback = least(F.abs(position), lit(config.context_words))
    # xxhash64 skips nulls, so this hashes the same as an array of the first ``width`` words.
    ngram_words = (
        when(width > i, get("words", position + i)) for i in range(config.gram_words)
    )
    doc_ngrams = (
        docs.select(
            row_key("text").alias("key"), normalized_words("text").alias("words")
        )
        .withColumn("width", explode(lit(widths)))
        .withColumn("last", greatest(size("words") - width, lit(-1)))
        .withColumn("position", explode(sequence(lit(-1), "last")))
        .filter((position >= 0) | (width == widths[0]))
        .select(
            "key",
            size("words").cast("long").alias("n_words"),
            "position",
            "width",
            xxhash64(when(position >= 0, width), *ngram_words).alias("gram"),
            F.slice("words", F.abs(position) + 1 - lookback, lookback).alias("behind"),
            F.slice("words", F.abs(position) + 1, width + config.context_words).alias(
                "ahead"
            ),
        )
    )
    next_matches = get("ahead", width) == col("next_word")
    seen = when(next_matches, F.slice("ahead", 1, 1)).when(position >= 0, col("ahead"))
    follows_mismatch = try_element_at("behind", lit(-1)) != col("previous_word")
    return (
        doc_ngrams.join(ngrams, "gram", "left")
        .filter(isnotnull("number") | (position < 0))
        .withColumns({"seen": seen, "before": when(follows_mismatch, col("behind"))})
        .drop("gram", "width", "behind", "ahead", "previous_word", "next_word")
    )


def _aggregate_diagonals(votes: DataFrame) -> DataFrame:
    """Collect distinct votes per diagonal. Each set is bounded by the template's n-gram count."""
    diagonal = (col("position") - col("offset")).alias("diagonal")
    return votes.groupBy("key", "number", "edits", "least_votes", diagonal).agg(
        collect_set(struct("position", "seen")).alias("votes"),
        F.min(struct("offset", "position", "before")).alias("first"),
        F.max(struct("offset", "position", "seen")).alias("last"),
    )


def _find_candidate_bands(diagonals: DataFrame) -> DataFrame:
    """Return bands that meet the vote threshold, with their ``first`` and ``last`` n-gram matches.

    Bands overlap by half, so any ``edits + 1`` adjacent diagonals fall within a single band.
    """
    diagonal = col("diagonal")
    vote_count = size("votes")
    half_band = floor(diagonal / (col("edits") + 1))
    band_ids = when(col("edits") > 0, array(half_band, half_band + 1)).otherwise(
        array(half_band)
    )
    first_sort_key = struct("first.offset", -vote_count, -diagonal)
    last_sort_key = struct("last.offset", vote_count, -diagonal)
    return (
        diagonals.withColumn("band", explode(band_ids))
        .groupBy("key", "number", "least_votes", "band")
        .agg(
            sort_array(flatten(collect_list("votes"))).alias("votes"),
            min_by("first", first_sort_key).alias("first"),
            max_by("last", last_sort_key).alias("last"),
        )
        .filter("size(votes) >= least_votes AND first.position <= last.position")
    )


def _verify_bands(bands: DataFrame) -> DataFrame:
    """Return the distinct candidate spans within their template's maximum edit distance."""
    first_pos = col("first.position")
    last_pos = col("last.position")
    stop = last_pos + col("width")

    def reconstruct_words(votes: Column) -> Column:
        def slice_to_next_vote(vote: Column, index: Column) -> Column:
            count = coalesce(get(votes, index + 1)["position"], stop) - vote["position"]
            return F.slice(concat(vote["seen"], array_repeat(lit(""), count)), 1, count)

        return flatten(transform(votes, slice_to_next_vote))

    span_votes = F.filter(
        "votes", lambda vote: vote["position"].between(first_pos, last_pos)
    )
    span = concat(
        "head", _encode_as_symbols(let(span_votes, reconstruct_words)), "tail"
    )
    distance = levenshtein(span, "symbols")
    accepted_distances = F.filter(array(distance), lambda edits: edits <= col("edits"))
    return (
        _with_head_and_tail(bands)
        .withColumn("distance", explode(accepted_distances))
        .select(
            "key",
            (first_pos - F.length("head")).cast("long").alias("start"),
            (stop + F.length("tail")).cast("long").alias("stop"),
            "template",
            "label",
            (1 - col("distance") / col("length")).alias("similarity"),
            (col("edits") == 0).alias("is_literal"),
        )
        .distinct()
    )


def _with_head_and_tail(bands: DataFrame) -> DataFrame:
    """Add the encoded ``head`` and ``tail`` that extend each span beyond its matching n-grams."""
    words_before = coalesce("first.before", array())
    words_after = F.slice("last.seen", col("width") + 1, size("last.seen"))
    prefix = left("symbols", "first.offset")
    suffix = substr("symbols", col("last.offset") + col("width") + 1)
    return bands.withColumns(
        {
            "head": _closest_slice(words_before, right, prefix),
            "tail": _closest_slice(words_after, left, suffix),
        }
    )


def _closest_slice(
    words: Column, slice_fn: Callable[[Column, Column], Column], target: Column
) -> Column:
    """Return the shortest slice of the encoded words with minimal edit distance to ``target``."""

    def find_best_slice(symbols: Column) -> Column:
        def score_slice(length: Column) -> Column:
            return struct(
                levenshtein(slice_fn(symbols, length), target), length.alias("count")
            )

        lengths = sequence(lit(0), F.length(symbols))
        return slice_fn(symbols, array_min(transform(lengths, score_slice))["count"])

    return when(target == "", "").otherwise(
        let(_encode_as_symbols(words), find_best_slice)
    )


def _encode_as_symbols(words: Column) -> Column:
    """Encode each word as one character, based on its first position in the template.

    All words missing from the template map to the same character.
    """

    def to_hex_code_point(word: Column) -> Column:
        return lpad(F.hex(array_position("words", word) + _FIRST_SYMBOL), 8, "0")

    return decode(unhex(concat_ws("", transform(words, to_hex_code_point))), "UTF-32")


def _rank_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Rank overlapping spans, dropping outranked fuzzy matches and flagging outranked exact ones.

    A span counts as overlapping if its midpoint lies before the end of an earlier span.
    """
    partition_cols = ["key", "is_literal"]
    position_window = Window.partitionBy(*partition_cols).orderBy("start", desc("stop"))
    max_previous_stop = F.max("stop").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_group = col("start") + col("stop") >= 2 * zeroifnull("reach")
    rank_window = Window.partitionBy(*partition_cols, "place").orderBy(
        desc("similarity"), col("start") - col("stop"), "start", "template", "label"
    )
    return (
        spans.withColumn("reach", max_previous_stop)
        .withColumn("place", count_if(starts_new_group).over(position_window))
        .withColumn("outranked", row_number().over(rank_window) > 1)
        .filter("is_literal OR NOT outranked")
    )


def _aggregate_findings(docs: DataFrame, spans: DataFrame) -> DataFrame:
    span = struct("start", "stop", "template", "label", "similarity", "outranked")
    findings = spans.groupBy("key").agg(
        sort_array(collect_set(when(~col("outranked"), col("label")))).alias("labels"),
        F.max("similarity").alias("score"),
        sort_array(collect_list(span)).alias("spans"),
    )
    return (
        lookup_join(docs.select("key", "n_words"), findings, ["key"])
        .withColumns({name: coalesce(name, array()) for name in ("labels", "spans")})
        .fillna(0.0, "score")
    )
