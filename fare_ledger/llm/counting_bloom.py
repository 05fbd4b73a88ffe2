"""A counting Bloom filter that identifies values that are definitely unique.

A value's hash selects one block of 64 counters and a few counters within it. Counters saturate at
two, so a block is stored as two 64-bit planes: counters incremented at least ``once`` and at least
``twice``. A duplicate saturates all its counters, so any counter below two rules out duplication.

A sketch is a DataFrame of the non-empty blocks. It grows with the data, and is built, merged and
probed on the executors without ever being collected on a single node.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, lit, pmod, xxhash64

from fare_ledger.llm.batches import run_bounds
from fare_ledger.llm.frames import attach_column
from fare_ledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

_SKETCH_SCHEMA = "block long, once long, twice long"
_COUNTERS_PER_BLOCK = 64


@dataclass(frozen=True)
class CountingBloom:
    """Counting Bloom filter parameters. Sketches built with the same parameters can be merged."""

    blocks: int
    hashes: int = 4

    @classmethod
    def sized_for(
        cls, num_values: int, counters_per_value: float = 16
    ) -> "CountingBloom":
        """Size a filter for ``num_values``. The default false positive rate is about 1 in 200."""
        return cls(int(num_values * counters_per_value / _COUNTERS_PER_BLOCK) + 1)

    def sketch(self, df: DataFrame, value: Column) -> DataFrame:
        """Build a sketch of ``value`` over all rows by merging per-partition sketches."""
        entries = df.select(
            self._block(value), self._counters(value), lit(0).cast("long")
        )
        return merge_sketches(entries.toDF("block", "once", "twice"))

    def flag_possible_repeats(
        self, df: DataFrame, value: Column, sketch: DataFrame, flag_col: str
    ) -> DataFrame:
        """Add the boolean ``flag_col``, false only if the sketch counted the value at most once."""
        saturated = sketch.filter("twice != 0").select("block", "twice")
        mask = self._counters(value)
        probed = attach_column(df, self._block(value), saturated, flag_col)
        return probed.withColumn(
            flag_col, col(flag_col).bitwiseAND(mask).eqNullSafe(mask)
        )

    def _block(self, value: Column) -> Column:
        return pmod(xxhash64(value), lit(self.blocks))

    def _counters(self, value: Column) -> Column:
        mask = lit(0).cast("long")
        for hash_index in range(self.hashes):
            bit_index = pmod(xxhash64(value, lit(hash_index)), lit(_COUNTERS_PER_BLOCK))
            bit = call_function("shiftleft", lit(1).cast("long"), bit_index.cast("int"))
            mask = mask.bitwiseOR(bit)
        return mask


def merge_sketches(blocks: DataFrame) -> DataFrame:
    """Merge a union of sketches, pre-aggregating per partition to limit the shuffle of hot keys."""
    partial_sums = blocks.sortWithinPartitions("block").mapInArrow(
        _merge_sorted_blocks, _SKETCH_SCHEMA
    )
    shuffled = partial_sums.repartition("block").sortWithinPartitions("block")
    return shuffled.mapInArrow(_merge_sorted_blocks, _SKETCH_SCHEMA)


def _merge_sorted_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum counters by block. Input is sorted, so only a batch's last block needs to carry over."""
    carry = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carry, batch])
        starts = run_bounds(rows["block"].to_numpy())[:-1]
        counters = _unpack_bit_plane(rows["once"]) + _unpack_bit_plane(rows["twice"])
        sums = np.add.reduceat(counters, starts, dtype=np.int32)
        planes = [
            np.packbits(sums >= threshold, axis=1).view(np.int64).ravel()
            for threshold in (1, 2)
        ]
        merged = pa.record_batch(
            [rows["block"].take(starts), *planes], schema=rows.schema
        )
        yield merged.slice(0, len(merged) - 1)
        carry = [merged.slice(len(merged) - 1)]
    yield from carry


def _unpack_bit_plane(plane: pa.Array) -> np.ndarray:
    return np.unpackbits(plane.to_numpy().view(np.uint8)).reshape(
        -1, _COUNTERS_PER_BLOCK
    )
