"""Test substring deduplication against a brute-force index of all word n-grams."""

import random

import pytest

from pagetide.llm import substrings
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_words,
    split_words,
)
from tests.support import create_df, collect_sorted_rows


def brute_force_dedup(rows, window):
    def enumerate_ngrams(words):
        return enumerate(
            zip(*(words[offset:] for offset in range(window)), strict=False)
        )

    min_doc_id_by_ngram = {}
    for doc_id, text in rows:
        for _, ngram in (
            enumerate_ngrams(split_words(text)) if doc_id is not None else ()
        ):
            min_doc_id_by_ngram[ngram] = min(
                doc_id, min_doc_id_by_ngram.get(ngram, doc_id)
            )
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate_ngrams(words) if doc_id is not None else ():
            if min_doc_id_by_ngram[ngram] < doc_id:
                removed_positions.update(range(start, start + window))
        yield doc_id, len(words), len(removed_positions), [
            w for i, w in enumerate(words) if i not in removed_positions
        ]


def assert_matches_brute_force(spark, rows, window):
    result_df = substrings.remove_duplicate_substrings(
        create_documents_df(spark, rows), window
    )
    actual = collect_sorted_rows(result_df, "doc_id", "n_words", "n_removed", "text")
    actual = [(*fields, split_words(text)) for *fields, text in actual]
    assert sort_rows(actual) == sort_rows(list(brute_force_dedup(rows, window)))
    return result_df


def test_dedup_handles_duplicates_shared_passages_and_edge_case_rows(spark):
    passage = generate_words(1, 70)
    long_text = generate_words(2, 60_000)
    texts = [
        generate_words(3, 20) + passage + generate_words(4, 5),
        passage[:49] + ["stop"] + passage[20:],
        passage[5:55],
        passage[5:54],
        generate_words(5, 60) * 2,
        ["la"] * 300,
        ["x"] + ["la"] * 80 + ["y"],
        long_text,
        long_text[:30_000] + ["edit"] + long_text[30_001:],
        *([f"own{n}", *passage] for n in range(100)),
    ]
    rows = [(n - 3, " ".join(words)) for n, words in enumerate(texts)]
    duplicate_id_rows = [
        (500, " ".join(generate_words(6, 60))),
        (500, " ".join(generate_words(6, 70))),
    ]
    rows += [
        rows[2],
        *duplicate_id_rows,
        (None, "\n".join(passage)),
        (2**62, "\t".join(passage)),
        *make_edge_case_rows(),
    ]
    assert_extra_columns_preserved(assert_matches_brute_force(spark, rows, 50))


@pytest.mark.parametrize(("window", "vocabulary"), [(2, 9), (5, 3), (9, 2)])
def test_dedup_handles_graph_with_branches_and_cycles(spark, window, vocabulary):
    rng = random.Random(window)
    rows = [
        (n, " ".join(generate_words(n, rng.randrange(40), vocabulary)))
        for n in range(40)
    ]
    assert_matches_brute_force(spark, rows, window)


def test_spans_reference_source_and_dedup_preserves_whitespace(spark):
    docs_df = create_documents_df(
        spark, [(1, "p a b c d q"), (2, "b c d"), (3, "x\ny a b\nc d\nz"), (4, None)]
    )
    spans_df = substrings.find_duplicate_spans(docs_df, 3).drop("text_hash")
    assert collect_sorted_rows(spans_df) == [(2, 0, 3, 1, 2), (3, 2, 4, 1, 1)]
    texts = collect_sorted_rows(
        substrings.remove_duplicate_substrings(docs_df, 3), "doc_id", "text"
    )
    assert texts == [(1, "p a b c d q"), (2, ""), (3, "x\ny \nz"), (4, None)]


def test_verification_rejects_span_that_differs_from_source(spark):
    segments_df = create_df(
        spark,
        "doc_id long, text_hash long, first long, words array<string>, stretch long",
        [
            (1, 0, 5, list("abc"), 10),
            (2, 0, 0, list("abd"), 20),
            (3, 0, 7, list("abc"), 30),
        ],
    )
    spans_df = create_df(
        spark,
        "stretch long, start long, length long, source_stretch long, source_start long",
        [(20, 0, 3, 10, 5), (30, 7, 3, 10, 5)],
    )
    assert collect_sorted_rows(
        substrings._verify_spans(spans_df, segments_df), "doc_id"
    ) == [(3,)]
