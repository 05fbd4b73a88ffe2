"""Finding and hashing the words of many texts at once, inside a task.

A word is a run of anything but ASCII white space. Hashes are 64 bits wide and the same everywhere.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fare_ledger.llm.batches import sizes_to_bounds, enumerate_parts, flatten_bytes
from fare_ledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The multipliers of the SplitMix64 finaliser, and its odd increment as a polynomial's base.
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_HASH_BASE = 0x9E3779B97F4A7C15


class TokenizedTexts(NamedTuple):
    """Word i is ``data[starts[i]:stops[i]]``; text t has words ``bounds[t]`` to ``bounds[t+1]``."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """The words of the texts. A null text has none."""
    data, text_bounds = flatten_bytes(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    border = np.ones(len(data) + 1, bool)
    border[1:-1] = in_word[1:] != in_word[:-1]
    border[text_bounds] = True
    starts = np.flatnonzero(in_word & border[:-1])
    stops = np.flatnonzero(in_word & border[1:]) + 1
    return TokenizedTexts(data, starts, stops, np.searchsorted(starts, text_bounds))


def hash_words(words: TokenizedTexts) -> np.ndarray:
    """One hash per word, summed from its stretches of eight bytes and their places in it."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    eight_bytes_at = np.ndarray(len(words.data), "<u8", padded, strides=(1,))
    stretches = (words.stops - words.starts + 7) >> 3
    word, number = enumerate_parts(stretches)
    at = words.starts[word] + 8 * number
    bytes_left = (words.stops[word] - at).astype(np.uint64)
    own_bytes = eight_bytes_at[at] << (64 - 8 * np.minimum(bytes_left, 8))
    return np.add.reduceat(
        mix64(mix64(own_bytes) + bytes_left), sizes_to_bounds(stretches)[:-1]
    )


def hash_phrases(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """One hash for each phrase ``hashes[start:stop]``, wherever in the words it stands."""
    powers = np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(_HASH_BASE, -1, 2**64), np.uint64)
    )
    return mix64((sums[stops] - sums[starts]) * inverse_powers[starts])


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)
