"""Brute-force reference implementations of the text operators."""

import math
import re
from collections import Counter
from functools import cache
from itertools import combinations

from tests.llm.corpus import ascii_lower, word_ngrams, split_words


def quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = word_ngrams(words, 5)
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def quality_reasons(rows):
    """Yield the rejection reason for each (text, lang, source) row, or None if it passes."""
    min_iqrs = {"symbol_share": 0.02, "repeated_line_share": 0.07, "word_length": 0.5}

    def compute_signals(text):
        n_words, word_chars, n_symbols, _, _, base_failed = quality_counts(text)
        if base_failed:
            return None
        lines = [line.encode() for line in text.split("\n") if split_words(line)]
        line_bytes = sum(map(len, lines))
        repeated_share = (line_bytes - sum(map(len, set(lines)))) / line_bytes
        ratios = n_symbols / word_chars, repeated_share, word_chars / n_words
        return dict(zip(min_iqrs, ratios), n_words=n_words)

    doc_signals = [(compute_signals(text), tuple(group)) for text, *group in rows]

    @cache
    def get_smoothed_values(signal, group):
        """Return the group's values, rounded up by at most 2%, plus 30 parent-group quantiles."""
        group_values = [
            values[signal]
            for values, key in doc_signals
            if values and key[: len(group)] == group
        ]
        rounded = [
            1.02 ** math.ceil(math.log(max(value, 1e-4), 1.02))
            for value in group_values
        ]
        if group:
            parent_values = get_smoothed_values(signal, group[:-1])
            rounded += [
                parent_values[math.ceil(len(parent_values) * n / 60) - 1]
                for n in range(1, 60, 2)
            ]
        return sorted(rounded)

    def get_quartile(quartile, signal, group):
        values = get_smoothed_values(signal, group)
        return values[math.ceil(len(values) * quartile / 4) - 1]

    def find_outlier_signals(values, group):
        margin_scale = (
            max(get_quartile(2, "n_words", group) / values["n_words"], 1) ** 0.5
        )
        for signal, min_iqr in min_iqrs.items():
            q1 = get_quartile(1, signal, group)
            q3 = get_quartile(3, signal, group)
            margin = 3 * max(q3 - q1, min_iqr) * margin_scale
            too_low = signal == "word_length" and values[signal] < q1 - margin
            if too_low or values[signal] > q3 + margin:
                yield signal

    for (text, *_), (values, group) in zip(rows, doc_signals):
        base_reason = "short" if len(split_words(text)) < 10 else "repetitive"
        yield next(find_outlier_signals(values, group), None) if values else base_reason


def near_duplicates(rows):
    """Yield (doc_id, n_shingles, component_id, kept) for each (doc_id, text) row."""
    doc_words = [split_words(ascii_lower(text)) for _, text in rows]
    shingle_sets = [
        set(word_ngrams(words, min(5, len(words)))) if words else set()
        for words in doc_words
    ]
    components = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    for (doc_id, _), shingles, component in zip(rows, shingle_sets, components):
        component_id = min(
            {rows[member][0] for member in component} - {None}, default=None
        )
        yield doc_id, len(shingles), component_id, doc_id == component_id


def find_repeated_word_positions(rows, ngram_size):
    """Yield the word positions covered by repeated n-grams for each (doc_id, text) row.

    An n-gram is repeated if it occurs in a document with a smaller id, or has an earlier,
    non-overlapping occurrence in the same document.
    """
    ranked = [
        (float("inf") if doc_id is None else doc_id, text) for doc_id, text in rows
    ]
    min_ranks = {}
    for rank, text in ranked:
        for ngram in word_ngrams(split_words(text), ngram_size):
            min_ranks[ngram] = min(rank, min_ranks.get(ngram, rank))
    for rank, text in ranked:
        first_positions, starts = {}, []
        for pos, ngram in enumerate(word_ngrams(split_words(text), ngram_size)):
            if (
                first_positions.setdefault(ngram, pos) + ngram_size <= pos
                or min_ranks[ngram] < rank
            ):
                starts.append(pos)
        yield {start + offset for start in starts for offset in range(ngram_size)}


def compute_contamination(rows, benchmark_items):
    """Check each (doc_id, text) row for n-gram overlap with the benchmark items.

    Yield its doc_id, word count, matched positions, matched item ids and contamination flag.
    """

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_ids_by_ngram = {}
    for item_id, text in benchmark_items:
        if words := tokenize(text):
            for ngram in word_ngrams(words, min(13, len(words))):
                item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for ngram_size in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(word_ngrams(words, ngram_size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + ngram_size))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        yield doc_id, len(words), frozenset(matched_positions), tuple(
            sorted(map(str, matched_ids))
        ), is_contaminated


def pack_best_fit(lengths, capacity):
    """Return the lengths in each bin after best-fit decreasing bin packing."""
    bins = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            contents for contents in bins if sum(contents) + length <= capacity
        ]
        if candidate_bins:
            max(candidate_bins, key=sum).append(length)
        else:
            bins.append([length])
    return bins


def spans_to_positions(spans):
    return frozenset(
        pos for span in spans for pos in range(span["start"], span["stop"])
    )
