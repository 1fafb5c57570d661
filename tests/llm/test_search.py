"""Test M-tree search against brute-force pairwise scoring."""

from math import floor

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagetide.llm import mtree, search
from tests.support import create_df, collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(query_id, query_vector, rows, k):
    candidates = [
        (-sum(a * b for a, b in zip(query_vector, vector, strict=False)), vec_id)
        for vec_id, vector in rows
        if vec_id != query_id
    ]
    return [(vec_id, -neg_score) for neg_score, vec_id in sorted(candidates)[:k]]


def search_and_compare(vectors, page_size, k):
    ids = np.random.default_rng(0).permutation(len(vectors))
    hits = mtree.search(
        *mtree.build_tree(ids, vectors, page_size), ids[:5], vectors[:5], k
    )
    rows = list(zip(ids.tolist(), vectors.tolist(), strict=True))
    expected = [
        (n, *hit)
        for n, row in enumerate(rows[:5])
        for hit in brute_force_top_k(*row, rows, k)
    ]
    assert list(zip(hits.queries, hits.vec_ids, hits.scores, strict=True)) == expected
    return hits


@settings(max_examples=200, deadline=None)
@given(
    st.integers(1, 200),
    st.integers(0, 5),
    st.sampled_from([1, 3, 10**3, 10**8]),
    st.integers(2, 9),
)
def test_tree_search_matches_brute_force_with_ties_and_unequal_norms(
    num_vectors, dim, max_abs, page_size
):
    vectors = np.random.default_rng(num_vectors).integers(
        -max_abs, max_abs, (num_vectors, dim)
    )
    search_and_compare(vectors, page_size, 4)


def test_stored_bounds_prune_most_comparisons_on_clustered_vectors():
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(40, 16))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = (
        centroids[rng.integers(0, 40, 6000)] + rng.normal(0, 15, (6000, 16))
    ).astype(int)
    assert search_and_compare(vectors, 32, 10).computed < 0.15 * 5 * len(vectors)


def test_multi_tree_index_handles_edge_case_rows(spark):
    valid_rows = list(
        enumerate(np.random.default_rng(3).normal(size=(300, 6)).tolist())
    )
    valid_rows += [(n, valid_rows[0][1]) for n in range(300, 450)]
    valid_rows += [
        valid_rows[50],
        valid_rows[50],
        (500, []),
        (550, [9.0]),
        (-50, [1.0] * 9),
    ]
    invalid_vectors = [None, [1.0, None], [float("nan")], [float("-inf")], [1e30]]
    rows = [
        *valid_rows,
        *((1000 + 50 * n, vector) for n, vector in enumerate(invalid_vectors)),
        (None, [1.0]),
    ]
    vectors_df = search.quantize(
        create_df(spark, EMBEDDINGS_SCHEMA, rows).withColumn("scaled", F.lit(0))
    )
    index = search.build_index(vectors_df, tree_rows=100, page_size=4)
    hits_df = search.top_k(
        index, vectors_df.filter("vec_id % 50 = 0"), 10, block_queries=4
    )
    quantized_rows = [
        (n, tuple(floor(1024 * x) for x in vector)) for n, vector in valid_rows
    ]
    expected = [
        (query_id, rank, *hit)
        for query_id, query_vector in set(quantized_rows)
        if query_id % 50 == 0
        for rank, hit in enumerate(
            brute_force_top_k(query_id, query_vector, quantized_rows, 10), 1
        )
    ]
    assert collect_sorted_rows(hits_df) == sorted(expected)


def test_top_k_handles_fewer_than_k_candidates(spark):
    vectors_df = search.quantize(
        create_df(spark, EMBEDDINGS_SCHEMA, [(1, [-0.0001]), (2, [1.0])])
    )
    hits_df = search.top_k(search.build_index(vectors_df), vectors_df, 10)
    assert collect_sorted_rows(hits_df) == [(1, 1, 2, -1024), (2, 1, 1, -1024)]
