"""Helpers for building small synthetic text corpora."""

import re
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from fare_ledger.llm.tokens import get_tokenizer_path
from tests.support import ARROW_TYPES

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "\x00 É\u00a0é\u2028😀 \x1c\x85",
    "x" * 70_000,
]


def make_df(spark, schema, rows):
    """Create a DataFrame from a possibly empty collection of tuples."""
    types = {
        name: ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(", "))
    }
    table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    return spark.createDataFrame(table, schema)


def make_docs_df(spark, rows):
    return make_df(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df, *names):
    """Add columns whose names need quoting or may collide with an operator's internal columns."""
    extra_columns = {
        name: lit("mine") for name in ("key", "row", "count", "a.b c", *names)
    }
    return df.withColumns(extra_columns).withColumn(
        "tags", create_map(lit("a"), lit(1))
    )


def random_text(rng, n_words):
    """Return a list of ``n_words`` random words that is unlikely to contain repeated phrases."""
    return [
        "".join(rng.choices("aebcdoßin", k=rng.randint(3, 7))) for _ in range(n_words)
    ]


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def word_ngrams(words, n):
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def read_rows(data_dir, table, *columns):
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


@cache
def _tokenizer(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(name, text):
    """Return the token ids from encoding the whole text directly with the tokenizers library."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids
