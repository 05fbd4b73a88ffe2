"""Fill-in-the-middle (FIM) examples (Bavarian et al., 2022): move a text's middle span to its end.

Texts are split only between *units*: runs of ASCII letters, or any other single character. Each
task stores a text's unit boundaries in a compressed set and selects two by randomly drawn rank. The
Python UDF returns offsets rather than text; sampling, slicing and concatenation run in Spark. There
is no shuffle, and all draws derive from the seed and document id, so task retries are deterministic.
"""

from dataclasses import dataclass
from itertools import pairwise, permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    expr,
    left,
    lit,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from fare_ledger.llm.batches import flatten_bytes
from fare_ledger.llm.boundary_sets import BoundarySet
from fare_ledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

_SPLIT_COLUMNS = ["n_units", "first", "second"]


@dataclass(frozen=True)
class FimConfig:
    """FIM settings: transform ``rate_percent`` of texts, ``spm_percent`` of those suffix-first.

    No marker may contain another or end with the start of any marker, as that would make the output
    ambiguous to parse.
    """

    seed: int = 1
    rate_percent: int = 90
    spm_percent: int = 20
    prefix_marker: str = "<P>"
    suffix_marker: str = "<S>"
    middle_marker: str = "<M>"

    def __post_init__(self) -> None:
        nested = any(marker in other for marker, other in permutations(self.markers, 2))
        overlapping = any(
            other.startswith(marker[start:])
            for marker, other in product(self.markers, repeat=2)
            for start in range(1, len(marker))
        )
        if nested or overlapping:
            raise ValueError(f"the markers {self.markers} can be confused")

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.prefix_marker, self.suffix_marker, self.middle_marker


def fill_in_middle(docs: DataFrame, config: FimConfig = FimConfig()) -> DataFrame:
    """Build one document-level FIM example from each row of ``doc_id`` and ``text``.

    Returns ``doc_id``, ``n_units``, ``form``, ``prefix_chars`` and ``middle_chars`` (lengths in
    code points), and ``output``. The formats are ``psm`` (prefix, suffix, middle, each preceded by
    its marker), ``spm`` (suffix, prefix, middle) and ``plain`` (unchanged, with null lengths). Any
    part may be empty, such as the middle when both split points coincide.

    Null text is treated as empty. Texts that are empty or contain a marker stay plain. A text must
    fit in one task. A null id is hashed as an empty string. Rows with null or duplicate ids share
    their random draws, but each is split on its own text. Other columns are ignored, and empty
    input yields empty output.
    """
    seed_key = concat(lit(f"{config.seed}:"), expr("nvl(string(doc_id), '')"))
    text = coalesce("text", lit("")).alias("text")
    draws = [
        conv(substring("digest", 8 * n + 1, 8), 16, 10).cast("long") for n in range(4)
    ]
    select_cuts_udf = arrow_udf(
        _select_cuts, ", ".join(f"{field} long" for field in _SPLIT_COLUMNS)
    )
    split_df = docs.select(
        "doc_id", text, sha2(seed_key, 256).alias("digest")
    ).withColumns(
        {
            "cuts": select_cuts_udf("text", *draws[:2]),
            "form": _choose_format(config, *draws[2:]),
        }
    )
    middle_start = col("cuts.first")
    middle_end = col("cuts.second")
    is_fim = col("form") != "plain"
    prefix = concat(lit(config.prefix_marker), left("text", middle_start))
    middle = concat(
        lit(config.middle_marker),
        substr("text", middle_start + 1, middle_end - middle_start),
    )
    suffix = concat(lit(config.suffix_marker), substr("text", middle_end + 1))
    output = (
        when(col("form") == "psm", concat(prefix, suffix, middle))
        .when(col("form") == "spm", concat(suffix, prefix, middle))
        .otherwise(col("text"))
    )
    return split_df.select(
        "doc_id",
        "cuts.n_units",
        "form",
        when(is_fim, middle_start).alias("prefix_chars"),
        when(is_fim, middle_end - middle_start).alias("middle_chars"),
        output.alias("output"),
    )


def restore_text(
    output: Column, form: Column, config: FimConfig = FimConfig()
) -> Column:
    """Reconstruct the original text from the output of :func:`fill_in_middle`."""
    prefix_marker, suffix_marker, middle_marker = config.markers

    def extract_between(start_marker: str, end_marker: str) -> Column:
        return substring_index(substring_index(output, start_marker, -1), end_marker, 1)

    def reassemble(after_prefix: str, after_suffix: str) -> Column:
        prefix = extract_between(prefix_marker, after_prefix)
        suffix = extract_between(suffix_marker, after_suffix)
        return concat(prefix, substring_index(output, middle_marker, -1), suffix)

    return (
        when(
            form == "psm",
            reassemble(after_prefix=suffix_marker, after_suffix=middle_marker),
        )
        .when(
            form == "spm",
            reassemble(after_prefix=middle_marker, after_suffix=prefix_marker),
        )
        .otherwise(output)
    )


def _choose_format(config: FimConfig, rate_draw: Column, order_draw: Column) -> Column:
    is_plain = (col("text") == "") | (rate_draw % 100 >= config.rate_percent)
    for marker in config.markers:
        is_plain |= col("text").contains(marker)
    is_spm = order_draw % 100 < config.spm_percent
    return when(is_plain, "plain").when(is_spm, "spm").otherwise("psm")


def _select_cuts(texts: pa.Array, one_draw: pa.Array, other_draw: pa.Array) -> pa.Array:
    data, bounds = flatten_bytes(texts)
    cuts = np.empty((len(_SPLIT_COLUMNS), len(texts)), np.int64)
    rows = zip(pairwise(bounds.tolist()), one_draw.to_pylist(), other_draw.to_pylist())
    for row_index, ((start, stop), *draws) in enumerate(rows):
        boundaries = _unit_boundaries(data[start:stop])
        ranks = sorted(draw % len(boundaries) for draw in draws)
        cuts[:, row_index] = len(boundaries) - 1, *map(boundaries.select, ranks)
    return pa.StructArray.from_arrays(list(cuts), _SPLIT_COLUMNS)


def _unit_boundaries(utf8: np.ndarray) -> BoundarySet:
    """Return the code point offsets of all unit boundaries, including both ends of the text."""
    lead_bytes = utf8[utf8 & 0xC0 != 0x80]
    is_letter = (lead_bytes | 0x20) - ord("a") < 26
    is_boundary = np.ones(len(lead_bytes) + 1, bool)
    is_boundary[1:-1] = ~(is_letter[1:] & is_letter[:-1])
    return BoundarySet(is_boundary)
