import numpy as np
import pyarrow.parquet as pq
import pytest

from starload.llm.sharding import Permutation, assign_shards, write_shards
from tests.builders import collect_multiset
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1_025, 50_000])
def test_permutation_covers_all_positions_and_is_invertible(size):
    permutation = Permutation(size, seed=-1)
    indices = np.arange(size)
    assert (np.sort(permutation.positions(indices)) == indices).all()
    assert (permutation.numbers(permutation.positions(indices)) == indices).all()
    with pytest.raises(ValueError):
        permutation.positions([size])


def test_permutation_is_uncorrelated_with_input_and_across_seeds():
    indices = np.arange(20_000)
    permutations = [Permutation(10**15, seed).positions(indices) for seed in (0, 1)]
    assert np.abs(np.corrcoef([indices, *permutations]) - np.eye(3)).max() < 0.03


@pytest.mark.parametrize("partitions", [1, 7])
def test_shard_and_slot_are_determined_by_id_rank(spark, partitions):
    ids = [i**3 - 999 for i in range(500)]
    docs = documents(spark, [(doc_id, "same") for doc_id in reversed(ids)], partitions)
    positions = Permutation(500, seed=5).positions(np.arange(500))
    expected = zip(ids, positions % 24, positions // 24)
    assert collect_multiset(
        assign_shards(docs, 24, seed=5), "doc_id", "shard", "slot"
    ) == collect_multiset(expected)


def test_edge_case_rows_get_unique_slots_and_are_written_in_order(spark, tmp_path):
    sharded_df = assign_shards(make_edge_case_documents(spark), 5)
    assert collect_multiset(sharded_df, "slot", "shard") == collect_multiset(
        divmod(i, 5) for i in range(len(EDGE_CASE_ROWS))
    )
    assert_columns_preserved(sharded_df, "shard", "slot")
    write_shards(sharded_df, f"{tmp_path}/shards")
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/shards"), "doc_id", "text"
    ) == collect_multiset(EDGE_CASE_ROWS)
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        assert pq.read_table(file)["slot"].to_pylist() in ([0, 1], [0, 1, 2])


def test_empty_input_returns_no_shard_assignments(spark):
    assert assign_shards(documents(spark, []), 24).collect() == []
