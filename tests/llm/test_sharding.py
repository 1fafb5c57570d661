"""Test sharding against sequential best-fit decreasing bin packing."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagetide.llm import bins, sharding
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_words,
)
from tests.support import collect_sorted_rows

ROWS = [
    (n, " ".join(generate_words(n, n % 70))) for n in range(1500)
] + make_edge_case_rows()


def pack_sequentially(sizes, capacity):
    packed_bins = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [
            bin_items for bin_items in packed_bins if sum(bin_items) + size <= capacity
        ]
        if not candidate_bins:
            packed_bins.append([])
        max(candidate_bins or packed_bins[-1:], key=sum).append(size)
    return packed_bins


def document_size_bytes(text):
    return len((text or "").encode()) + 16


def assign_shards(spark, rows, **shard_options):
    size_col = sharding.document_size(F.col("text"))
    return sharding.assign_shards(
        create_documents_df(spark, rows), F.col("text"), size_col, **shard_options
    )


def validate_and_get_shard_sizes(sharded_df, rows):
    """Assert rows are preserved, groups unsplit and slots contiguous; return bytes per shard."""
    assignments = collect_sorted_rows(sharded_df, "shard", "slot", "doc_id", "text")
    assert Counter(row[2:] for row in assignments) == Counter(rows)
    assert len({(shard, text) for shard, _, _, text in assignments}) == len(
        {text for _, text in rows}
    )
    sizes_by_shard = defaultdict(list)
    for shard, slot, _, text in assignments:
        assert slot == len(sizes_by_shard[shard])
        sizes_by_shard[shard].append(document_size_bytes(text))
    return [sum(sizes_by_shard[shard]) for shard in range(len(sizes_by_shard))]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 60), max_size=120), st.integers(1, 100))
def test_histogram_packing_matches_best_fit_decreasing(sizes, capacity):
    sizes_by_bin = defaultdict(list)
    for run in bins.best_fit_decreasing(Counter(sizes).items(), capacity):
        sizes_by_bin[run.bin] += [run.size] * run.count
    assert list(sizes_by_bin.values()) == pack_sequentially(sizes, capacity)


def test_tree_stays_balanced_after_inserts_and_removals():
    tree = None
    for free_space in range(1023):
        tree = bins._insert(tree, (free_space, 0))
    for free_space in range(0, 1023, 2):
        tree = bins._remove(tree, (free_space, 0))
    assert tree.height <= 10
    assert bins._ceiling(tree, (500, 0)) == (501, 0)


def test_sharding_by_capacity_matches_best_fit_decreasing(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_RANKS_PER_KEY", 4)
    rows = ROWS + [(n, f"{n:040}") for n in range(2000, 3500)]
    group_sizes = Counter()
    for _, text in rows:
        group_sizes[text] += document_size_bytes(text)
    sharded_df = assign_shards(spark, rows, capacity=5000)
    assert validate_and_get_shard_sizes(sharded_df, rows) == list(
        map(sum, pack_sequentially(group_sizes.values(), 5000))
    )
    assert_extra_columns_preserved(sharded_df)


def test_sharding_by_count_isolates_skewed_group_and_balances_other_shards(
    spark, tmp_path
):
    rows = ROWS + [(7, "the same row again and again")] * 2000
    sharded_df = assign_shards(spark, rows, shards=12)
    skewed_size, *other_sizes = validate_and_get_shard_sizes(sharded_df, rows)
    assert skewed_size == 2000 * 44
    assert len(other_sizes) == 11
    assert max(other_sizes) < 1.01 * min(other_sizes)
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=0").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(2000))


def test_fewer_groups_than_shards(spark):
    rows = [(1, "aa"), (2, "b"), (3, None)]
    assert validate_and_get_shard_sizes(
        assign_shards(spark, rows, shards=40), rows
    ) == [18, 17, 16]
    with pytest.raises(ValueError, match="either"):
        assign_shards(spark, rows, shards=2, capacity=10)
