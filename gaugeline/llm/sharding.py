"""Deterministic shuffling into equal-sized shards, using a Feistel permutation of global row numbers.

A Feistel network permutes all integers of a given even bit width. Reapplying it until the result is below the
row count ("cycle walking", Black and Rogaway, 2002) restricts it to valid row numbers. The mapping between a row
number and its shard and slot can be computed in both directions, so no lookup table is needed.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.arrays import seeded_hash
from gaugeline.llm.tables import lean_writes, task_count
from gaugeline.operators.ordering import with_global_row_number
from gaugeline.sources.tables import table_writer

FEISTEL_ROUNDS = 8
MAX_ROWS_PER_FILE = 100_000


@dataclass(frozen=True)
class ShardPermutation:
    """A seeded permutation of `rows` rows, distributed round-robin across `shards` shards."""

    rows: int
    shards: int
    seed: int = 0

    def __post_init__(self):
        if self.shards < 1:
            raise ValueError("There must be at least one shard.")

    @property
    def _half_bits(self) -> int:
        return max(1, ((self.rows - 1).bit_length() + 1) // 2)

    def _scrambled(self, half: np.ndarray, round_index: int) -> np.ndarray:
        return seeded_hash(half, seeded_hash(np.array([round_index]), self.seed)) >> (
            64 - self._half_bits
        )

    def _network(self, rounds: range) -> Callable[[np.ndarray], np.ndarray]:
        """Build a Feistel network that applies `rounds` in order. Reversing the order gives its inverse."""

        def permute(numbers: np.ndarray) -> np.ndarray:
            left, right = np.divmod(numbers, np.uint64(1 << self._half_bits))
            for round_index in rounds:
                left, right = right, left ^ self._scrambled(right, round_index)
            return right << self._half_bits | left

        return permute

    def _walk(self, numbers: np.ndarray, rounds: range) -> np.ndarray:
        if ((numbers < 0) | (numbers >= self.rows)).any():
            raise IndexError(f"There are only {self.rows} rows.")
        network = self._network(rounds)
        permuted = numbers.astype(np.uint64)
        pending = np.arange(len(numbers))
        while len(pending):
            permuted[pending] = network(permuted[pending])
            pending = pending[permuted[pending] >= self.rows]
        return permuted.astype(np.int64)

    def place_of(self, row_numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard and slot for each zero-based row number."""
        slots, shards = np.divmod(
            self._walk(row_numbers, range(FEISTEL_ROUNDS)), self.shards
        )
        return shards.astype(np.int32), slots

    def row_at(self, shards: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Return the row number for each shard and slot. This is the inverse of `place_of`."""
        return self._walk(slots * self.shards + shards, range(FEISTEL_ROUNDS)[::-1])


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add or replace the `shard` and `slot` columns. Slots are contiguous and shard sizes differ by at most one row.

    Rows are numbered by `doc_id` and then by a hash of `text`, so the result does not depend on how the input is
    ordered or partitioned. Every row gets its own slot, including duplicates and rows with nulls. Nulls sort first.
    """
    keyed = docs.selectExpr(
        "doc_id", "xxhash64(text) AS text_hash", "struct(*) AS whole"
    )
    with lean_writes(docs.sparkSession):
        numbered = with_global_row_number(
            keyed, ["doc_id", "text_hash"], "row_number", first=0
        )
    permutation = ShardPermutation(numbered.count(), num_shards, seed)

    @F.arrow_udf("shard int, slot bigint")
    def compute_shard_and_slot(row_numbers: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            permutation.place_of(row_numbers.to_numpy()), ["shard", "slot"]
        )

    assigned = numbered.select(
        "whole", compute_shard_and_slot("row_number").alias("place")
    )
    updated = (
        F.col("whole")
        .withField("shard", F.col("place.shard"))
        .withField("slot", F.col("place.slot"))
    )
    return assigned.select(updated.alias("whole")).select("whole.*")


def write_shards(
    docs: DataFrame, folder: str, num_shards: int, seed: int = 0
) -> DataFrame:
    """Write the `assign_shards` output to a new folder as Parquet partitioned by shard, then read it back.

    Each file holds a contiguous, sorted range of slots, so multiple tasks can write a large shard in parallel.
    """
    spark = docs.sparkSession
    sharded = assign_shards(docs, num_shards, seed)
    num_rows = docs.count()
    rows_per_file = max(1, min(MAX_ROWS_PER_FILE, num_rows // task_count(spark)))
    num_files = num_shards * (num_rows // num_shards // rows_per_file + 1)
    repartitioned = sharded.repartitionById(
        num_files, F.expr(f"int(slot div {rows_per_file} * {num_shards} + shard)")
    )
    with lean_writes(spark):
        table_writer(repartitioned.sortWithinPartitions("shard", "slot")).partitionBy(
            "shard"
        ).parquet(folder)
    return spark.read.schema(sharded.schema).parquet(folder)
