"""Test base statistics against a Python reference and quality filtering against held-out labels."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagetide.llm import quality
from pagetide.llm.corpus import sample_labelled_documents, read_corpus_table
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_words,
    split_words,
)
from tests.support import create_df, collect_sorted_rows


def expected_quality_stats(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    duplicate_line_count = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        duplicate_line_count,
        len(repeated_positions),
        base_failed,
    )


def test_statistics_and_base_rules_match_reference(spark):
    texts = [
        "a b\na b\n \n \na b \n#*$%&|<>é\na b",
        " ".join(generate_words(1, 49)),
        " ".join(generate_words(1, 50)),
        " ".join(generate_words(2, 25) * 2 + generate_words(3, 50)),
        " ".join(generate_words(2, 25) * 2 + generate_words(3, 49)),
        "\n".join(generate_words(4, 700_000, 90)),
        *(" ".join(generate_words(n, 60, 6)) for n in range(20)),
    ]
    rows = list(enumerate(texts)) + make_edge_case_rows()
    docs_df = create_documents_df(spark, rows).withColumn("kept", F.lit("replaced"))
    scored_df = quality.score_quality(docs_df, docs_df.limit(0))
    expected = [
        (n, *expected_quality_stats(text), not expected_quality_stats(text)[-1], 0.0)
        for n, text in rows
    ]
    columns = "doc_id", *quality.STATISTICS, "base_failed", "kept", "log_ratio"
    assert collect_sorted_rows(scored_df, *columns) == sort_rows(expected)
    assert_extra_columns_preserved(scored_df)


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    docs_df = create_documents_df(spark, [(1, "good"), (2, "bad!"), (3, "good")])
    scores = collect_sorted_rows(
        quality.score_quality(docs_df, docs_df.filter("doc_id = 1")),
        "doc_id",
        "log_ratio",
    )
    good_score = np.log(3 / (2 + 2 / 5))
    bad_score = np.log(2 / (2 + 1 / 5))
    assert [score for _, score in scores] == pytest.approx(
        [good_score, bad_score, good_score]
    )


def test_quality_filter_agrees_with_held_out_labels(spark, sample_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    trusted_df = quality.sample_trusted_texts(
        docs_df, labels_df.filter("doc_id % 2 = 0")
    )
    scored_df = quality.score_quality(docs_df, trusted_df).filter(
        "doc_id % 2 = 1 AND NOT base_failed"
    )
    by_label = scored_df.join(labels_df, "doc_id").groupBy("quality")
    pass_rates = dict(by_label.agg(F.expr("avg(int(kept))")).collect())
    assert pass_rates[1] > 0.98
    assert pass_rates[0] < 0.1


def test_labelled_sample_respects_limit_and_ignores_invalid_labels(spark):
    docs_df = create_documents_df(
        spark, [(n, str(n)) for n in range(20)] + [(None, "x")]
    )
    labels = [(1, 0), (1, 1), (1, 1), (2, None), (None, 1), (3, 0), (4, 0)]
    labels = create_df(spark, "doc_id long, toxic int", labels)
    sample_df = sample_labelled_documents(docs_df, labels, "toxic", 10)
    assert collect_sorted_rows(sample_df) == [("1", True), ("3", False), ("4", False)]
    assert sample_labelled_documents(docs_df, labels, "toxic", 2).count() == 2
