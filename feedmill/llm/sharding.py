"""Deterministically shuffle rows into shards using a keyed permutation of the row numbers.

The permutation is a Feistel network over a rectangular domain just large enough for all rows (Black and Rogaway,
2002). Out-of-range values are permuted again until they are valid row numbers (cycle walking). A row's shuffled
position can therefore be computed directly from its row number, and vice versa.
"""

from __future__ import annotations

from collections.abc import Callable
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from feedmill.llm.frames import keyed_rows, unwrap_rows
from feedmill.operators.ranking import number_rows
from feedmill.storage import Folder

_FEISTEL_ROUNDS = 8


class FeistelPermutation:
    """A pseudo-random permutation of the integers 0 to `size - 1`, implemented as column expressions."""

    def __init__(self, size: int, seed: int) -> None:
        self._size = max(size, 1)
        self._seed = lit(seed).cast("bigint")
        self._height = isqrt(self._size - 1) + 1
        self._width = -(-self._size // self._height)

    def apply(self, index: Column) -> Column:
        rounds = sequence(lit(1), lit(_FEISTEL_ROUNDS))
        return self._walk(index, lambda value: aggregate(rounds, value, self._step))

    def invert(self, index: Column) -> Column:
        rounds = sequence(lit(_FEISTEL_ROUNDS), lit(1))
        return self._walk(
            index, lambda value: aggregate(rounds, value, self._step_back)
        )

    def _step(self, value: Column, round_number: Column) -> Column:
        left = _int_div(value, self._width)
        right = value % self._width
        return (
            right * self._height
            + (left + self._noise(right, round_number)) % self._height
        )

    def _step_back(self, value: Column, round_number: Column) -> Column:
        right = _int_div(value, self._height)
        return (
            pmod(value - self._noise(right, round_number), self._height) * self._width
            + right
        )

    def _noise(self, half: Column, round_number: Column) -> Column:
        return pmod(xxhash64(self._seed, round_number, half), self._height)

    def _walk(self, index: Column, cipher: Callable[[Column], Column]) -> Column:
        """Cycle-walk into range. Fewer than sqrt(size) values are out of range, and each is visited at most once."""
        retries = array_repeat(lit(0), self._height * self._width - self._size)
        initial = cipher(index.cast("bigint"))
        walked = aggregate(
            retries,
            initial,
            lambda value, _: when(value < self._size, value).otherwise(cipher(value)),
        )
        return when(initial < self._size, initial).otherwise(walked)


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add each document's `shard` and `slot`, both consecutive from 0. Shard sizes differ by at most one row.

    Rows are numbered by `doc_id`, nulls first, with a content hash as tiebreaker, so the result depends on
    the rows and the seed but not on input partitioning. Every row gets its own slot, including duplicates
    and rows with null or empty text. Empty input returns no rows. Other columns pass through;
    an existing `shard` or `slot` column is overwritten.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    metadata = struct(*(col("row")[name] for name in docs.columns if name != "text"))
    # Identical rows are interchangeable. Sorting by source partition lets large groups be split to avoid skew.
    with_sort_keys = keyed_rows(docs).withColumns(
        {"details": xxhash64(to_json(metadata)), "part": spark_partition_id()}
    )
    numbered = number_rows(
        with_sort_keys, ["doc_id", "version", "details", "part"], "number"
    )
    position = FeistelPermutation(numbered.count(), seed).apply(col("number") - 1)
    return unwrap_rows(
        numbered.select("row", position.alias("place")),
        shard=(col("place") % n_shards).cast("int"),
        slot=_int_div(col("place"), n_shards),
    )


def write_shards(sharded_docs: DataFrame, folder: Folder) -> None:
    """Publish `assign_shards` output as Parquet under `shard=N`. Reading files in name order preserves slot order."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    folder.publish(sorted_docs.write.partitionBy("shard").parquet)


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
