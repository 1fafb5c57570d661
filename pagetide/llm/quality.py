"""Score document quality by the n-gram likelihood ratio between trusted text and the corpus.

Unigrams and bigrams of terms and punctuation are hashed into a fixed number of buckets. One
multinomial over the buckets is fitted on trusted texts and one on the whole corpus, as in Xie et
al., "Data Selection for Language Models via Importance Resampling" (NeurIPS 2023). A document's
score is its log-likelihood ratio per n-gram. Documents are selected by threshold, not resampled.

Tasks aggregate counts into fixed-size arrays, so no text is shuffled and no n-gram is a hot key.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.arrays import (
    Batches,
    range_coverage_mask,
    pair_hashes,
    row_sums,
    window_starts,
)
from pagetide.llm.corpus import sample_labelled_documents, with_derived_columns
from pagetide.llm.text import Spans, TextBuffer, make_text_udf, split_text_batches

BUCKETS = 1 << 16
MAX_TRUSTED = 500_000
# Text resembling the trusted set scores about 0, or down to -0.3 if its language is rare there.
# This threshold accepts text whose n-grams are on average 60% as likely there as in the corpus.
MIN_SCORE = -0.5
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Additive smoothing for each bucket's trusted and expected counts, so rare n-grams stay neutral.
_PRIOR_COUNT = 2.0
_REPEAT_WORDS = 3
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_STATISTICS_FIELDS = ", ".join(f"{name} long" for name in STATISTICS)


def score_quality(
    docs_df: DataFrame,
    trusted_df: DataFrame,
    min_score: float = MIN_SCORE,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Add the `STATISTICS`, `base_failed`, `kept` and `log_ratio` columns.

    `trusted_df` needs only a `text` column. `kept` is true if a row passes the base rules and its
    `log_ratio` is at least `min_score`. Null and empty texts have zero counts, score 0 and fail the
    base rules. Without trusted text, every score is 0. Identical texts get identical results
    regardless of id. Texts are never truncated, other columns are preserved, and empty input
    produces empty output.
    """
    weights_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        log_ratios(count_ngrams(trusted_df, buckets), count_ngrams(docs_df, buckets))
    )

    def compute_metrics(texts: TextBuffer) -> dict:
        return {
            **_compute_statistics(texts),
            "log_ratio": _mean_weight(texts, weights_broadcast.value),
        }

    return with_derived_columns(
        docs_df,
        make_text_udf(compute_metrics, f"{_STATISTICS_FIELDS}, log_ratio double")(
            "text"
        ),
        lambda metrics: {
            **{name: metrics[name] for name in STATISTICS},
            "base_failed": fails_base_rules(metrics),
            "kept": ~fails_base_rules(metrics) & (metrics.log_ratio >= min_score),
            "log_ratio": metrics.log_ratio,
        },
    )


def sample_trusted_texts(
    docs_df: DataFrame, labels_df: DataFrame, limit: int = MAX_TRUSTED
) -> DataFrame:
    """Sample the texts of up to `limit` document ids whose `quality` label is 1."""
    return sample_labelled_documents(
        docs_df, labels_df.filter("quality = 1"), "quality", limit
    )


def text_statistics(text: Column) -> Column:
    """Return a struct column with the `STATISTICS` fields.

    In order, these count words, code points in words, characters in `#*$%&|<>`, non-blank lines
    that duplicate an earlier line, and words covered by a repeated word trigram.
    """
    return make_text_udf(_compute_statistics, _STATISTICS_FIELDS)(text)


def fails_base_rules(statistics: Column) -> Column:
    """Return whether a text is too short or too repetitive to be worth scoring."""
    is_repetitive = (
        100 * statistics.n_repeat_words > MAX_REPEATED_PERCENT * statistics.n_words
    )
    return (statistics.n_words < MIN_WORDS) | is_repetitive


def count_ngrams(docs_df: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Count the n-grams in each hash bucket across all documents."""
    totals = (
        docs_df.select("text")
        .mapInArrow(partial(_count_partition, buckets=buckets), "bucket long, n long")
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def log_ratios(trusted_counts: np.ndarray, corpus_counts: np.ndarray) -> np.ndarray:
    """Return each bucket's smoothed log ratio of trusted probability to corpus probability."""
    expected_counts = corpus_counts * (
        trusted_counts.sum() / max(corpus_counts.sum(), 1)
    )
    return np.log((trusted_counts + _PRIOR_COUNT) / (expected_counts + _PRIOR_COUNT))


def _hash_ngrams(texts: TextBuffer, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and row index of every unigram and bigram."""
    tokens = texts.terms_and_marks()
    hashes = tokens.hashes()
    row_indices = tokens.owners()
    bigram_starts = window_starts(tokens.bounds, 2)
    ngrams = np.concatenate(
        [hashes, pair_hashes(hashes[bigram_starts], hashes[bigram_starts + 1])]
    )
    return (ngrams % np.uint64(buckets)).view(np.int64), np.concatenate(
        [row_indices, row_indices[bigram_starts]]
    )


def _count_partition(batches: Batches, buckets: int) -> Batches:
    counts = np.zeros(buckets, np.int64)
    for batch in split_text_batches(batches):
        counts += np.bincount(
            _hash_ngrams(TextBuffer(batch["text"]), buckets)[0], minlength=buckets
        )
    nonempty_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": nonempty_buckets, "n": counts[nonempty_buckets]})


def _mean_weight(texts: TextBuffer, weights: np.ndarray) -> np.ndarray:
    bucket_ids, row_indices = _hash_ngrams(texts, len(weights))
    num_rows = len(texts.bounds) - 1
    return np.bincount(row_indices, weights[bucket_ids], num_rows) / np.maximum(
        np.bincount(row_indices, None, num_rows), 1
    )


def _compute_statistics(texts: TextBuffer) -> dict:
    words = texts.words()

    def count_matching_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), texts.bounds))

    continuation_bytes = count_matching_bytes(texts.data & 0xC0 == 0x80)
    return {
        "n_words": words.counts(),
        "word_chars": row_sums(words.ends - words.starts, words.bounds)
        - continuation_bytes,
        "n_symbols": count_matching_bytes(_IS_SYMBOL[texts.data]),
        "n_dup_lines": _count_duplicate_lines(texts.lines(), words),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(lines: Spans, words: Spans) -> np.ndarray:
    is_duplicate = words.starts.searchsorted(lines.starts) < words.starts.searchsorted(
        lines.ends
    )
    _, first_indices = np.unique(
        lines.owners() << 32 | _codes(lines.strings()), return_index=True
    )
    is_duplicate[first_indices] = False
    return row_sums(is_duplicate, lines.bounds)


def _count_repeated_words(words: Spans) -> np.ndarray:
    codes = _codes(words.strings())
    starts = window_starts(words.bounds, _REPEAT_WORDS)
    prefix_codes = words.owners()[starts]
    # An n-gram can repeat only if its prefix does, so each additional word prunes the candidates.
    for offset in range(_REPEAT_WORDS):
        prefix_codes = _codes(pa.array(prefix_codes << 32 | codes[starts + offset]))
        is_repeated = np.bincount(prefix_codes)[prefix_codes] > 1
        starts = starts[is_repeated]
        prefix_codes = prefix_codes[is_repeated]
    return row_sums(
        range_coverage_mask(len(codes), starts, starts + _REPEAT_WORDS), words.bounds
    )


def _codes(values: pa.Array) -> np.ndarray:
    """Dictionary-encode `values` and return the integer codes."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)
