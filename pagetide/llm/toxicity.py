"""Detect toxic passages as the maximal-scoring segments of a text.

Each term is scored by its log-odds of coming from a toxic rather than a clean document, under a
Dirichlet prior centred on the term's stem. Terms without significant evidence get a small negative
score. A single scan then finds every maximal segment with a positive score (Ruzzo and Tompa, ISMB
1999), so that a short passage is not diluted by a long document.

In clean text, high segment scores are rare and have an exponential tail, so the maximum follows an
extreme-value distribution whose location grows with text length (Karlin and Altschul, PNAS 1990 and
1993). This null distribution is fitted on clean training documents. It gives each segment an
E-value, the number of such segments expected by chance. A document's evidence is the sum of -log E
over its significant segments, which logistic regression calibrates to a probability.
"""

from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.arrays import (
    Batches,
    lengths_to_offsets,
    to_list_array,
    pair_hashes,
    sliding_reduce,
    window_starts,
)
from pagetide.llm.corpus import sample_labelled_documents, steps, with_derived_columns
from pagetide.llm.text import (
    Spans,
    TextBuffer,
    hash_strings,
    make_text_udf,
    split_text_batches,
)

MAX_LABELLED = 200_000
BUCKETS = 1 << 20
STEM_CHARACTERS = 5
MAX_E_VALUE = 0.05

_PRIOR_COUNT = 1.0
# Minimum likelihood-ratio statistic for a significant term. One in 25,000 reaches it by chance.
_SIGNIFICANCE_THRESHOLD = 15.5
_NEUTRAL_SCORE = -0.1
_UNICODE_PUNCTUATION = "“”‘’«»„…–—¿¡"
_SEGMENT_TYPE = pa.struct(
    {"start": pa.int64(), "length": pa.int64(), "score": pa.float64()}
)
_SCAN_SCHEMA = (
    "n_terms long, segments array<struct<start long, length long, score double>>"
)


class ToxicityModel(NamedTuple):
    """Parameters fitted by `fit_toxicity`. The model size is independent of the training data.

    `counts[kind, label, bucket]` is the document frequency of a term (kind 0), or its sum over all
    terms with the same stem (kind 1). Clean text has `rate * exp(-decay * s)` segments per term
    that score above s.
    """

    counts: np.ndarray
    rate: float
    decay: float
    slope: float
    intercept: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED
) -> ToxicityModel:
    """Fit a model on the documents of at most `limit` ids with `toxic` 0 or 1 in `labels`."""
    sc = docs.sparkSession.sparkContext
    with steps(docs.sparkSession) as store:
        # Deduplicate by minimum shingle hash, which near-duplicates usually share. Otherwise every
        # word in a heavily duplicated toxic document would look toxic.
        min_hash = make_text_udf(_min_shingle_hash, "hash long")("text").hash
        examples = store(
            sample_labelled_documents(docs, labels, "toxic", limit)
            .groupBy(min_hash.alias("family"), "label")
            .agg(F.min("text").alias("text"))
        )
        counts = _count_terms(examples)
        broadcast_counts = sc.broadcast(counts)
        # Use leave-one-out counts so that each training document is scored as unseen data.
        scan_udf = make_text_udf(
            lambda texts, label: _scan_segments(texts, broadcast_counts.value, label),
            _SCAN_SCHEMA,
        )
        scanned = store(
            examples.select("label", scan_udf("text", "label").alias("scan"))
        )
        rate, decay = _fit_null_distribution(
            scanned.filter("NOT label").select("scan.*")
        )
        evidence = F.round(
            _aggregate_surprisal(_with_e_values(F.col("scan"), rate, decay)), 2
        )
        evidence_counts = scanned.groupBy(evidence, "label").count().collect()
    return ToxicityModel(counts, rate, decay, *_fit_logistic(sorted(evidence_counts)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` between 0 and 1, `predicted` (1 if score >= 0.5) and the toxic `passages`.

    Each passage has a zero-based `start` and a `length` in characters, a `score` and an `e_value`.
    Only `text` is read. Null and empty texts score the same as texts with no toxic terms, and a
    model trained without toxic documents always predicts 0. Identical texts get identical scores,
    texts are never truncated, other columns are preserved, and empty input produces empty output.
    """
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(model.counts)
    scan_udf = make_text_udf(
        lambda texts: _scan_segments(texts, broadcast_counts.value), _SCAN_SCHEMA
    )

    def build_output_columns(scan_result: Column) -> dict[str, Column]:
        segments = _with_e_values(scan_result, model.rate, model.decay)
        score = 1 / (
            1 + F.exp(-model.slope * _aggregate_surprisal(segments) - model.intercept)
        )
        return {
            "score": score,
            "predicted": (score >= 0.5).cast("int"),
            "passages": F.filter(
                segments, lambda segment: segment.e_value <= MAX_E_VALUE
            ),
        }

    return with_derived_columns(docs, scan_udf("text"), build_output_columns)


def find_maximal_segments(
    positive_steps: Iterable[tuple[int, float, float]],
) -> list[tuple[int, int, float]]:
    """Return (first, last, score) for every maximal-scoring segment, in linear time.

    `positive_steps` holds each positive score's position and the running total before and after it.
    """
    # Each entry also points to the nearest earlier one that starts from a lower total.
    stack: list[tuple[int, int, float, float, int]] = []
    for position, low, high in positive_steps:
        first, prev_idx = position, len(stack) - 1
        while True:
            while prev_idx >= 0 and stack[prev_idx][2] >= low:
                prev_idx = stack[prev_idx][4]
            if prev_idx < 0 or stack[prev_idx][3] >= high:
                break
            prev_segment = stack[prev_idx]
            del stack[prev_idx:]
            first, _, low, _, prev_idx = prev_segment
        stack.append((first, position, low, high, prev_idx))
    return [(first, last, high - low) for first, last, low, high, _ in stack]


def _min_shingle_hash(texts: TextBuffer) -> dict:
    words = texts.words()
    hashes = words.hashes()
    row_idx = words.owners()
    positions = window_starts(words.bounds, 5)
    min_hashes = np.full(len(words.bounds) - 1, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(
        min_hashes,
        row_idx[positions],
        sliding_reduce(hashes, 5, pair_hashes)[positions],
    )
    in_short_text = words.counts()[row_idx] < 5
    np.add.at(min_hashes, row_idx[in_short_text], hashes[in_short_text])
    return {"hash": min_hashes.view(np.int64)}


def _count_terms(examples: DataFrame) -> np.ndarray:
    totals = (
        examples.mapInArrow(_count_partition, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(4 * BUCKETS, np.int32)
    counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts.reshape(2, 2, BUCKETS)


def _count_partition(batches: Batches) -> Batches:
    counts = np.zeros((2, 2, BUCKETS), np.int64)
    for batch in split_text_batches(batches):
        terms = TextBuffer(batch["text"]).terms()
        _, row_idx, buckets = _deduplicate_terms_per_text(
            terms, *_build_vocabulary(terms)
        )
        label = batch["label"].cast(pa.int8()).to_numpy()[row_idx]
        for kind, bucket in enumerate(buckets):
            np.add.at(counts[kind], (label, bucket), 1)
    nonzero_idx = np.flatnonzero(counts)
    yield pa.record_batch({"cell": nonzero_idx, "n": counts.ravel()[nonzero_idx]})


def _build_vocabulary(terms: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's vocabulary index and each vocabulary entry's term and stem buckets."""
    encoded = terms.strings().dictionary_encode()
    decoded_terms = [
        term.decode(errors="replace") for term in encoded.dictionary.to_numpy(False)
    ]
    words = pc.utf8_trim(
        pc.utf8_lower(pa.array(decoded_terms, pa.string())), _UNICODE_PUNCTUATION
    )
    stems = pc.utf8_slice_codeunits(words, 0, STEM_CHARACTERS)
    buckets = np.stack([hash_strings(words), hash_strings(stems)]) % np.uint64(BUCKETS)
    return encoded.indices.to_numpy(), buckets.view(np.int64)


def _deduplicate_terms_per_text(
    terms: Spans, codes: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the inverse index, row indices and buckets of the distinct (text, term) pairs."""
    row_idx = terms.owners()
    _, first_idx, inverse_idx = np.unique(
        row_idx * BUCKETS + buckets[0, codes], True, True
    )
    return inverse_idx, row_idx[first_idx], buckets[:, codes[first_idx]]


def _score_terms(
    terms: Spans, counts: np.ndarray, training_labels: pa.Array | None
) -> np.ndarray:
    """Score each term, excluding each text's own counts if `training_labels` is given."""
    codes, buckets = _build_vocabulary(terms)
    if training_labels is not None:
        codes, row_idx, buckets = _deduplicate_terms_per_text(terms, codes, buckets)
    term_counts = np.take_along_axis(counts, buckets[:, None], axis=2)
    if training_labels is not None:
        label = training_labels.cast(pa.int8()).to_numpy()[row_idx]
        for kind, bucket in enumerate(buckets):
            _, inverse_idx, own_counts = np.unique(
                row_idx * BUCKETS + bucket, False, True, True
            )
            term_counts[kind, label, np.arange(len(row_idx))] -= own_counts[inverse_idx]
    return _log_odds(term_counts, counts.sum(axis=2)[0] + 1)[codes]


def _log_odds(term_counts: np.ndarray, class_totals: np.ndarray) -> np.ndarray:
    """Compute log-odds scores from per-class term and stem counts and the class totals."""
    toxic_rate = base_rate = class_totals[1] / class_totals.sum()
    is_significant = False
    for clean, toxic in reversed(term_counts):
        posterior = (toxic + _PRIOR_COUNT * toxic_rate) / (clean + toxic + _PRIOR_COUNT)
        is_significant = is_significant | (
            _likelihood_ratio_statistic(toxic, clean, base_rate)
            >= _SIGNIFICANCE_THRESHOLD
        )
        toxic_rate = np.where(is_significant, posterior, base_rate)
    return np.where(
        is_significant,
        np.log(toxic_rate / (1 - toxic_rate) * (1 - base_rate) / base_rate),
        _NEUTRAL_SCORE,
    )


def _likelihood_ratio_statistic(
    toxic: np.ndarray, clean: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the likelihood-ratio statistic where the toxic rate exceeds `base_rate`, else 0."""
    statistic = np.zeros(len(toxic))
    above_base_idx = np.flatnonzero(toxic > base_rate * (toxic + clean))
    toxic, clean, total = (
        toxic[above_base_idx],
        clean[above_base_idx],
        (toxic + clean)[above_base_idx],
    )
    for observed, expected in (
        (toxic, total * base_rate),
        (clean, total * (1 - base_rate)),
    ):
        statistic[above_base_idx] += (
            2 * observed * np.log(np.maximum(observed, 1) / expected)
        )
    return statistic


def _scan_segments(
    texts: TextBuffer, counts: np.ndarray, training_labels: pa.Array | None = None
) -> dict:
    terms = texts.terms()
    # Multiples of 1/1024 sum exactly in floating point, so scores do not depend on batching.
    scores = np.round(_score_terms(terms, counts, training_labels) * 1024) / 1024
    prefix_sums = np.cumsum(scores)
    positive_idx = np.flatnonzero(scores > 0)
    positive_steps = list(
        zip(
            positive_idx.tolist(),
            (prefix_sums - scores)[positive_idx],
            prefix_sums[positive_idx],
            strict=True,
        )
    )
    segments_by_text = [
        find_maximal_segments(positive_steps[a:b])
        for a, b in pairwise(positive_idx.searchsorted(terms.bounds))
    ]
    offsets = lengths_to_offsets([len(segments) for segments in segments_by_text])
    first, last, score = np.reshape(
        [segment for segments in segments_by_text for segment in segments], (-1, 3)
    ).T
    continuation_idx = np.flatnonzero(texts.data & 0xC0 == 0x80)
    text_start, start, end = (
        byte_offsets - continuation_idx.searchsorted(byte_offsets)
        for byte_offsets in (
            np.repeat(texts.bounds[:-1], np.diff(offsets)),
            terms.starts[first.astype(int)],
            terms.ends[last.astype(int)],
        )
    )
    segments = pa.StructArray.from_arrays(
        [start - text_start, end - start, score], type=_SEGMENT_TYPE
    )
    return {"n_terms": terms.counts(), "segments": to_list_array(segments, offsets)}


def _fit_null_distribution(clean_scans: DataFrame) -> tuple[float, float]:
    """Fit the null distribution's rate and decay, smoothed with one pseudo-segment of score 1."""
    n_terms, n_segments, total_score = clean_scans.agg(
        F.expr("zeroifnull(sum(n_terms))"),
        F.expr("zeroifnull(sum(size(segments)))"),
        F.expr(
            "zeroifnull(sum(aggregate(segments.score, 0D, (sum, score) -> sum + score)))"
        ),
    ).first()
    return (n_segments + 1) / (n_terms + 1), (n_segments + 1) / (total_score + 1)


def _with_e_values(scan_result: Column, rate: float, decay: float) -> Column:
    def add_e_value(segment: Column) -> Column:
        surprisal = decay * segment.score - F.log(rate * scan_result.n_terms)
        return segment.withField("e_value", F.exp(-F.least(surprisal, F.lit(700.0))))

    return F.transform(scan_result.segments, add_e_value)


def _aggregate_surprisal(segments: Column) -> Column:
    """Return log1p of the significant segments' total surprisal, or else of the best segment's."""
    significant_e_values = F.filter(
        segments.e_value, lambda e_value: e_value <= MAX_E_VALUE
    )
    total_surprisal = F.aggregate(
        significant_e_values, F.lit(0.0), lambda acc, e_value: acc - F.log(e_value)
    )
    return F.log1p(F.greatest(total_surprisal, -F.log(F.array_min(segments.e_value))))


def _fit_logistic(
    evidence_counts: list[tuple[float, bool, int]],
) -> tuple[float, float]:
    """Fit slope and intercept by Newton's method, with a weak prior favouring the clean class."""
    evidence, labels, counts = np.reshape(np.array(evidence_counts, float), (-1, 3)).T
    features = np.column_stack([evidence, np.ones(len(counts))])
    prior, precision = np.array([1.0, -2.0]), 0.1
    weights = np.zeros(2)
    for _ in range(50):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (counts * (labels - probs)) - precision * (
            weights - prior
        )
        hessian = (features.T * counts * probs * (1 - probs)) @ features
        weights += np.linalg.solve(hessian + precision * np.eye(2), gradient)
    return float(weights[0]), float(weights[1])
