import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from gaugeline.llm.queries import shuffled_shards
from gaugeline.llm.sharding import ShardPermutation, write_shards
from tests.llm.corpus import documents
from tests.support.tables import rows_of


@pytest.mark.parametrize("rows", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_fills_all_slots_and_is_invertible(rows):
    permutation = ShardPermutation(rows, shards=7, seed=rows)
    shards, slots = permutation.place_of(np.arange(rows))
    assert sorted(slots * 7 + shards) == list(range(rows))
    assert permutation.row_at(shards, slots).tolist() == list(range(rows))
    with pytest.raises(IndexError):
        permutation.place_of(np.array([rows]))


def test_permutes_a_trillion_rows_without_lookup_table():
    permutation = ShardPermutation(10**12, shards=4096)
    row_indices = np.arange(0, 10**12, 10**9 + 7)
    assert np.array_equal(
        permutation.row_at(*permutation.place_of(row_indices)), row_indices
    )


def test_slots_are_uncorrelated_across_rows_and_seeds():
    row_indices = np.arange(20_000)
    slots_a, slots_b = (
        ShardPermutation(len(row_indices), 1, seed).place_of(row_indices)[1]
        for seed in (0, 1)
    )
    for left, right in [
        (row_indices, slots_a),
        (slots_a[1:], slots_a[:-1]),
        (slots_a, slots_b),
    ]:
        assert abs(np.corrcoef(left, right)[0, 1]) < 0.03


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        documents(spark, [str(n) for n in range(101)]), str(tmp_path / "out"), 2
    )
    for shard, size in enumerate([51, 50]):
        files = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        assert len(files) > 1
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(size))


def test_empty_input_produces_empty_shards(spark, tmp_path):
    assert (
        write_shards(documents(spark, []), str(tmp_path / "out"), 2)
        .select("shard", "slot")
        .isEmpty()
    )
