"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pagetide.llm import jaccard, tiles
from pagetide.llm.arrays import mix64
from pagetide.llm.partenum import PartEnum
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_words,
    split_words,
)
from tests.support import collect_sorted_rows


def shingles(text, width):
    words = split_words(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def all_links(rows, threshold_pct, width):
    shingle_sets = [
        (doc_id, shingles(text, width)) for doc_id, text in rows if doc_id is not None
    ]
    return {
        (min(a, b), max(a, b))
        for (a, set_a), (b, set_b) in combinations(shingle_sets, 2)
        if set_a and 100 * len(set_a & set_b) >= threshold_pct * len(set_a | set_b)
    }


def expected_groups(rows, threshold_pct, width):
    root = {doc_id: doc_id for doc_id, _ in rows}
    edges = all_links(rows, threshold_pct, width)
    while any(root[a] != root[b] for a, b in edges):
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    return sort_rows(
        [(doc_id, len(shingles(text, width)), root[doc_id]) for doc_id, text in rows]
    )


def generate_near_duplicates(num_clusters, cluster_size, vocabulary=5000):
    """Generate clusters of texts a few edits apart, so that many pairs are near the threshold."""
    rng, texts = random.Random(0), []
    for cluster_id in range(num_clusters):
        members = [
            generate_words(
                cluster_id, rng.choice([3, 6, 9, 14, 30, 60, 110, 200]), vocabulary
            )
        ]
        while len(members) < cluster_size:
            words = list(rng.choice(members[: rng.choice([1, cluster_size])]))
            for _ in range(rng.randrange(4)):
                pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
                words[pos : pos + rng.randrange(2)] = generate_words(
                    rng.random(), rng.randrange(3), 4
                )
            members.append(words)
        texts += members
    rng.shuffle(texts)
    return [(n, " ".join(words)) for n, words in enumerate(texts)]


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 400),
    st.sampled_from([0.3, 0.5, 0.8, 0.95, 1.0]),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_share_a_required_signature(overlap, threshold, seed):
    scheme = PartEnum(threshold)
    rng = np.random.default_rng(seed)
    union_size = overlap * scheme.denominator // scheme.numerator
    features = rng.integers(0, 2**64, union_size, np.uint64)
    split = rng.integers(0, union_size - overlap + 1)

    def get_required_signatures(subset):
        reach = int(
            scheme.reach(len(subset), rng.integers(0, len(subset) - overlap + 1))
        )
        signatures = scheme.signatures(subset, reach)
        order = np.argsort(mix64(signatures))
        return set(signatures[order][scheme.needed(len(subset), reach, order)])

    assert get_required_signatures(
        features[: split + overlap]
    ) & get_required_signatures(features[split:])


def test_groups_with_small_tiles_and_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_SHINGLES", 400)
    long_text = generate_words(7, 50_000)
    boundary_text = generate_words(8, 14)
    rows = generate_near_duplicates(12, 40) + make_edge_case_rows()
    rows += [(700, " ".join(long_text)), (701, " ".join(long_text[9000:]).upper())]
    rows += [
        (702, " ".join(boundary_text)),
        (703, " ".join(boundary_text[:12])),
        (-5, "ONE"),
        (704, "É"),
        (705, "é"),
    ]
    rows += [(706, " ".join(boundary_text)), (706, "two words")]
    groups_df = jaccard.assign_similarity_groups(create_documents_df(spark, rows))
    assert collect_sorted_rows(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == expected_groups(rows, 80, 5)
    assert_extra_columns_preserved(groups_df)


def test_pairs_expanded_to_members_match_brute_force(spark):
    rows = generate_near_duplicates(8, 25, vocabulary=30)
    pairs_df, members_df = jaccard.find_similar_pairs(
        create_documents_df(spark, rows), 0.6, 2
    )
    pairs = set(collect_sorted_rows(pairs_df, "doc_id", "other_id"))
    assert pairs_df.count() == len(pairs)
    expanded_pairs = {
        (a, b)
        for (a, group_a), (b, group_b) in combinations(
            collect_sorted_rows(members_df), 2
        )
        if group_a == group_b or (min(group_a, group_b), max(group_a, group_b)) in pairs
    }
    assert expanded_pairs == all_links(rows, 60, 2)


def test_deduplication_keeps_one_document_per_group(spark):
    text = " ".join(generate_words(1, 100))
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (5, ""),
        (6, ""),
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(None,), (2,), (5,), (6,)]
