"""Compressed sets of offsets that support selection by rank.

As in Roaring bitmaps (Lemire et al., 2016), offsets are split into chunks of 65,536, and each chunk
is stored in whichever container is smallest: a sorted array, a bitmap, or a list of runs.
"""

from bisect import bisect_right

import numpy as np

from fare_ledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_SIZE = 2**16


class ArrayContainer:
    """Sorted array for sparse chunks, using two bytes per member."""

    def __init__(self, mask: np.ndarray):
        self._members = np.flatnonzero(mask).astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self._members[rank])


class BitmapContainer:
    """Bitmap for dense chunks with scattered members, using one bit per offset."""

    def __init__(self, mask: np.ndarray):
        packed = np.packbits(mask, bitorder="little")
        self._words = np.pad(packed, (0, CHUNK_SIZE // 8 - len(packed))).view("<u8")

    def select(self, rank: int) -> int:
        word_index, rank = _locate_rank(np.bitwise_count(self._words), rank)
        word = int(self._words[word_index])
        for _ in range(rank):
            word &= word - 1
        return 64 * word_index + (word & -word).bit_length() - 1


class RunContainer:
    """Run-length encoding for consecutive members, using four bytes per run."""

    def __init__(self, mask: np.ndarray):
        edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        self._firsts = edges[::2].astype(np.uint16)
        self._lasts = (edges[1::2] - 1).astype(np.uint16)

    def select(self, rank: int) -> int:
        run_index, rank = _locate_rank(
            self._lasts.astype(np.int64) - self._firsts + 1, rank
        )
        return int(self._firsts[run_index]) + rank


class BoundarySet:
    """Compressed set of the offsets where a boolean mask is true. Empty chunks are not stored."""

    def __init__(self, mask: np.ndarray):
        self.containers = []
        self._bases = []
        self._cumulative = [0]
        for base in range(0, len(mask), CHUNK_SIZE):
            chunk = mask[base : base + CHUNK_SIZE]
            if cardinality := int(np.count_nonzero(chunk)):
                self.containers.append(_smallest_container(chunk, cardinality))
                self._bases.append(base)
                self._cumulative.append(self._cumulative[-1] + cardinality)

    def __len__(self) -> int:
        return self._cumulative[-1]

    def select(self, rank: int) -> int:
        """Return the member at the 0-based ``rank`` in ascending order."""
        if not 0 <= rank < len(self):
            raise IndexError(f"a set of {len(self)} has no member of rank {rank}")
        index = bisect_right(self._cumulative, rank) - 1
        return self._bases[index] + self.containers[index].select(
            rank - self._cumulative[index]
        )


def _smallest_container(
    chunk: np.ndarray, cardinality: int
) -> ArrayContainer | BitmapContainer | RunContainer:
    run_count = cardinality - np.count_nonzero(chunk[1:] & chunk[:-1])
    sizes = {
        ArrayContainer: 2 * cardinality,
        BitmapContainer: CHUNK_SIZE // 8,
        RunContainer: 2 + 4 * run_count,
    }
    return min(sizes, key=sizes.get)(chunk)


def _locate_rank(counts: np.ndarray, rank: int) -> tuple[int, int]:
    """Map a global rank to (part index, rank within the part), given member counts per part."""
    cumulative_counts = np.cumsum(counts, dtype=np.int64)
    index = int(np.searchsorted(cumulative_counts, rank, side="right"))
    return index, rank - int(cumulative_counts[index]) + int(counts[index])
