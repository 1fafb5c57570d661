"""Test the segment scan against brute force, and the model on synthetic and held-out labels."""

import os
from itertools import accumulate, combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagetide.llm import queries, toxicity
from pagetide.llm.corpus import read_corpus_table
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_words,
)
from tests.support import create_df, collect_sorted_rows

# Made-up words that stand in for insults.
INSULTS = ["zorp", "Quaxel", "wrümf"]
LABELS_SCHEMA = "doc_id long, toxic int"


def best_segments(scores, start, end):
    """Find maximal segments by taking the shortest top-scoring one and recursing on both sides."""
    spans = [
        (-sum(scores[a:b]), b - a, a, b)
        for a, b in combinations(range(start, end + 1), 2)
    ]
    neg_score, _, a, b = min(spans, default=(0, 0, 0, 0))
    if neg_score >= 0:
        return []
    return [
        *best_segments(scores, start, a),
        (a, b - 1, -neg_score),
        *best_segments(scores, b, end),
    ]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(-6, 5), max_size=25))
def test_finds_all_maximal_segments(scores):
    scores_with_totals = enumerate(zip(scores, accumulate(scores), strict=True))
    positive_steps = [
        (n, total - score, total)
        for n, (score, total) in scores_with_totals
        if score > 0
    ]
    assert toxicity.find_maximal_segments(positive_steps) == best_segments(
        scores, 0, len(scores)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, " ".join(generate_words(n, 80, 300) + INSULTS * (n % 6 == 0)))
        for n in range(300)
    ]
    labels = [(n, int(n % 6 == 0)) for n in range(300)] + [
        (9000, 0),
        (9001, None),
        (None, 1),
    ]
    return toxicity.fit_toxicity(
        create_documents_df(spark, rows + make_edge_case_rows()),
        create_df(spark, LABELS_SCHEMA, labels),
    )


def test_locates_short_toxic_passages_in_long_text(spark, model):
    clean_text = "é " + " ".join(generate_words(1, 40_000, 300))
    toxic_text = f"{clean_text} ZORP, a quaxel wrümf. {clean_text} wrümf zorp quaxel"
    docs_df = create_documents_df(
        spark, [(1, toxic_text), (2, clean_text), *make_edge_case_rows()]
    )
    scored_df = toxicity.score_toxicity(docs_df, model)
    assert collect_sorted_rows(scored_df.filter("predicted = 1"), "doc_id") == [(1,)]
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == docs_df.count()
    passages = scored_df.filter("doc_id = 1").first().passages
    passage_texts = [
        toxic_text[passage.start : passage.start + passage.length]
        for passage in passages
    ]
    assert passage_texts == ["ZORP, a quaxel wrümf", "wrümf zorp quaxel"]
    assert_extra_columns_preserved(scored_df)


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_predicts_non_toxic_without_positive_training_examples(spark, labels):
    docs_df = create_documents_df(spark, [(1, "zorp " * 60), *make_edge_case_rows()])
    model_without_positives = toxicity.fit_toxicity(
        docs_df, create_df(spark, LABELS_SCHEMA, labels)
    )
    assert collect_sorted_rows(
        toxicity.score_toxicity(docs_df, model_without_positives)
        .select("predicted")
        .distinct()
    ) == [(0,)]


def test_held_out_accuracy(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scored_df.join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
    positive_rates = dict(
        labelled_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rates[1] > 0.8
    assert positive_rates[0] < 0.02
