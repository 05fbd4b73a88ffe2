"""Text encoding with a ``tokenizers`` file, using a cache to avoid re-encoding repeated words.

Common BPE tokenizers never merge across the start of a whitespace run or a letter-to-punctuation
boundary. Texts are split at those points, only fragments missing from the worker's cache are
encoded, and the ids are concatenated. This matches encoding the whole text at a fraction of the
cost. Tokenizers found to depend on context across these splits fall back to whole-text encoding.
"""

import os
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fare_ledger.llm.batches import binary_array, sizes_to_bounds, flatten_bytes
from fare_ledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

ID_TYPE = np.dtype("<u4")
TEXT_BYTES_PER_CALL = 2 * 2**20

_REMEMBERED_BYTES = 32 * 2**20
_FRAGMENTS_PER_CALL = 2000
_WORDS_PER_LINE = 100
_PLAIN_WORD_PATTERN = r"^[ \n]?[A-Za-zÀ-ÖØ-öø-ɏЀ-ѿ]+$"
_SEPARATOR = "0"
_PROBE_TEXT = (
    "It's a trial,  isn't it?\nYes.\n\n Él dijo: «sí» (twice), 12.50 x-ray\tда, a_b!\n"
)


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


class Encoder:
    """A tokenizer that is initialised once and reused across tasks.

    The fixed-size tokenizer file is broadcast, so executors do not need access to its path. No
    special tokens are added, and special-token strings in the input are encoded as ordinary text.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text("utf-8")}
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets. Null texts are treated as empty."""
        # Workers reuse broadcast values, so the fragment cache stored here persists across tasks.
        state = self._shared.value
        if "lexicon" not in state:
            state["lexicon"] = CachingTokenizer(state["definition"])
        ids, offsets = state["lexicon"].encode(texts)
        pa.default_memory_pool().release_unused()
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class CachingTokenizer:
    """A tokenizer with a bounded cache of encoded fragments."""

    def __init__(self, definition: str):
        # Disable parallelism by default because each task has only one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._divider = self._ask([_SEPARATOR])[0]
        self._fragments = self._ids = pa.array([], pa.binary())
        self._cuts_are_safe = len(self._divider) == 1 and self._passes_trial()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets."""
        if self._cuts_are_safe:
            return self._encode_in_fragments(texts)
        return self._ask(texts.fill_null("").to_pylist())

    def _passes_trial(self) -> bool:
        words = [" a", "b", "\nword", " é"]
        delimited_words = [*chain.from_iterable((word, _SEPARATOR) for word in words)]
        if not np.array_equal(
            self._ask(delimited_words)[0], self._ask(["".join(delimited_words)])[0]
        ):
            return False
        fragment_ids = self._encode_in_fragments(pa.array([_PROBE_TEXT]))[0]
        return np.array_equal(fragment_ids, self._ask([_PROBE_TEXT])[0])

    def _encode_in_fragments(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        split_points = _find_safe_split_points(data, text_offsets)
        fragments = binary_array(data, split_points).dictionary_encode()
        ids = self._look_up(fragments.dictionary).take(fragments.indices)
        id_bytes, byte_offsets = flatten_bytes(ids)
        offsets = (
            byte_offsets[np.searchsorted(split_points, text_offsets)]
            // ID_TYPE.itemsize
        )
        return id_bytes.view(ID_TYPE), offsets

    def _look_up(self, fragments: pa.Array) -> pa.Array:
        """Return the token ids of distinct fragments as bytes, encoding and caching any misses."""
        if self._fragments.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent fragments tend to appear early.
            half = len(self._fragments) // 2
            self._fragments, self._ids = self._fragments[:half], self._ids[:half]
        input_idx = pc.index_in(self._fragments, fragments).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_idx >= 0)
        cache_idx = np.full(len(fragments), -1)
        cache_idx[input_idx[hits]] = hits

        misses = np.flatnonzero(cache_idx < 0)
        texts = fragments.take(misses).cast(pa.string())
        is_word = pc.match_substring_regex(texts, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        misses = np.concatenate([misses[is_word], misses[~is_word]])
        cache_idx[misses] = len(self._fragments) + np.arange(len(misses))
        word_ids = binary_array(*self._ask_for_words(texts.filter(is_word).to_pylist()))
        other_ids = binary_array(*self._ask(texts.filter(~is_word).to_pylist()))
        self._fragments = pa.concat_arrays([self._fragments, fragments.take(misses)])
        self._ids = pa.concat_arrays([self._ids, word_ids, other_ids])
        return self._ids.take(cache_idx)

    def _ask_for_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words like :meth:`_ask`, batching them into digit-delimited strings."""
        starts = range(0, len(words), _WORDS_PER_LINE)
        lines = [
            _SEPARATOR.join([*words[start : start + _WORDS_PER_LINE], ""])
            for start in starts
        ]
        ids = self._ask(lines)[0]
        separator_idx = np.flatnonzero(ids == self._divider)
        return np.delete(ids, separator_idx), np.concatenate(
            [[0], separator_idx - np.arange(len(separator_idx))]
        )

    def _ask(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts without the cache, returning concatenated token ids and per-text offsets."""
        ids = [
            encoding.ids
            for start in range(0, len(texts), _FRAGMENTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _FRAGMENTS_PER_CALL], add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), sizes_to_bounds(
            [*map(len, ids)]
        )


def _byte_set(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_WHITESPACE = _byte_set(b" \t\r\n")
_PUNCTUATION = _byte_set(string.punctuation.encode())
_ALPHANUMERIC = _byte_set((string.ascii_letters + string.digits).encode())
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_PENULTIMATE = _byte_set(b"\x80\x81\x9a\xa0\xc2")
# Two-byte Latin and Cyrillic letters. Excludes İ, whose lowercase ends in a combining mark.
_TWO_BYTE_LETTER = np.isin(
    np.arange(2**16),
    [
        int.from_bytes(letter.encode())
        for letter in map(chr, [*range(0xC0, 0x250), *range(0x400, 0x480)])
        if letter.lower().isalpha()
    ],
)


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of guaranteed token boundaries within them."""
    candidates = np.flatnonzero((_WHITESPACE | _PUNCTUATION)[data[2:]]) + 2
    prev_byte = data[candidates - 1]
    prev2_byte = data[candidates - 2]
    after_space = (prev_byte <= 0x20) | (
        (prev_byte >= 0x80) & _MULTIBYTE_SPACE_PENULTIMATE[prev2_byte]
    )
    after_alnum = (
        _ALPHANUMERIC[prev_byte]
        | _TWO_BYTE_LETTER[prev2_byte.astype(np.uint16) << 8 | prev_byte]
    )
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[candidates] = after_alnum | (
        _WHITESPACE[data[candidates]] & ~after_space
    )
    is_split_point[text_offsets] = True
    return np.flatnonzero(is_split_point)
