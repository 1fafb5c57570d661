"""Remove duplicate substrings across documents using a compacted De Bruijn graph.

Each k-word window is an edge from the node for its first k - 1 words to the node for its last
k - 1 words, so a document is a walk through the graph. A node is a junction if it has multiple
incoming or outgoing edges, or is an endpoint of a walk. The non-branching path between two
junctions is compacted into one row, a unitig, whose source is its first occurrence in the corpus.
Unitigs that are adjacent in both the document and the source are merged into spans, and each span
is verified against the source text before it is removed.

Only candidate duplicate segments are added to the graph. Identical windows share a minimizer (the
minimum hash of their short n-grams), so a window whose minimizer is in no other document is unique.

To tolerate skew, even a passage shared by a third of the corpus is only aggregated with `min` and
`max` or joined to a single row. Window partitions and collected lists are limited to one document.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.llm.arrays import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    range_coverage_mask,
    to_list_array,
    owners,
    pair_hashes,
    slice_by_size,
    concat_ranges,
    row_sums,
    find_run_offsets,
    sliding_reduce,
    from_list_array,
    window_starts,
)
from pagetide.llm.corpus import ROW_KEY, select_keyed_texts, steps, with_joined_results
from pagetide.llm.text import (
    Spans,
    TextBuffer,
    hash_strings,
    make_text_udf,
    split_text_batches,
)
from pagetide.storage import Materialize, materialize

WINDOW_WORDS = 50

_WALK_WORDS = 300_000
_RUNS_SCHEMA = "minimizer long, doc_id long, text_hash long, start long, length long"
_SEGMENTS_SCHEMA = "doc_id long, text_hash long, first long, words array<string>"
_VISITS_SCHEMA = "node long, turn int, step int, stretch long, doc_id long, start long"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs under a smaller `doc_id`.

    Returns every row with its deduplicated `text`, plus `n_words` and `n_removed` counted on the
    input. Whitespace outside the removed spans is preserved. Null text stays null and has zero
    words. Rows with the same id are not deduplicated against each other, and rows with a null id
    are excluded from matching. Texts are never truncated, other columns are preserved, and empty
    input produces empty output.
    """
    spans = (
        find_duplicate_spans(docs, window)
        .groupBy(ROW_KEY)
        .agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    )
    remove_spans_udf = make_text_udf(
        _remove_spans, "text string, n_words long, n_removed long"
    )
    return with_joined_results(
        docs,
        spans,
        lambda matches: remove_spans_udf("text", matches.spans),
        lambda result: {
            "text": F.when(F.col("text").isNotNull(), result.text),
            "n_words": result.n_words,
            "n_removed": result.n_removed,
        },
    )


def find_duplicate_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Find verified spans that duplicate an earlier document. A document's spans may overlap.

    Returns `doc_id`, `text_hash`, `start`, `length`, `source_doc_id` and `source_start`. Positions
    are zero-based word offsets.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    texts = select_keyed_texts(docs).filter("doc_id IS NOT NULL")
    with steps(docs.sparkSession) as store:
        segments = store(_find_candidate_segments(texts, window, store))
        visits = segments.mapInArrow(
            partial(_emit_node_visits, window=window), _VISITS_SCHEMA
        )
        unitigs = store(_compact_to_unitigs(visits, store(_find_junctions(visits))))
        duplicates = unitigs.join(
            store(_find_first_occurrences(unitigs)), "unitig"
        ).filter("source.doc_id < doc_id")
        return materialize(
            _verify_spans(_merge_adjacent_unitigs(duplicates, window), segments)
        )


def _find_candidate_segments(
    texts: DataFrame, window: int, store: Materialize
) -> DataFrame:
    """Return the words of each maximal run of windows whose minimizers occur in other documents."""
    runs = store(
        texts.mapInArrow(partial(_extract_minimizer_runs, window=window), _RUNS_SCHEMA)
    )
    shared_minimizers = store(
        runs.groupBy("minimizer")
        .agg(F.expr("min(doc_id) < max(doc_id) AS shared"))
        .filter("shared")
        .select("minimizer")
    )
    candidate_runs = (
        runs.join(shared_minimizers, "minimizer")
        .groupBy(ROW_KEY)
        .agg(F.collect_set(F.struct("start", "length")).alias("runs"))
    )
    return (
        texts.dropDuplicates(ROW_KEY)
        .join(candidate_runs, ROW_KEY)
        .mapInArrow(partial(_extract_segments, window=window), _SEGMENTS_SCHEMA)
        .withColumn("stretch", F.monotonically_increasing_id())
    )


def _find_junctions(visits: DataFrame) -> DataFrame:
    is_junction = F.expr("min(turn) < max(turn) OR max(turn) = 0 AS branching")
    return visits.groupBy("node").agg(is_junction).filter("branching").select("node")


def _compact_to_unitigs(visits: DataFrame, junctions: DataFrame) -> DataFrame:
    """Compact each segment's walk into unitigs between consecutive junctions."""
    segment_window = Window.partitionBy("stretch").orderBy("start")
    end_node = F.lead("node").over(segment_window)
    edge_count = F.lead("start").over(segment_window) - F.col("start")
    return (
        visits.join(junctions, "node")
        .withColumns({"tail": end_node, "edges": edge_count})
        .filter("edges IS NOT NULL")
        .selectExpr(
            "struct(node, step, tail, edges) AS unitig", "doc_id", "start", "stretch"
        )
    )


def _find_first_occurrences(unitigs: DataFrame) -> DataFrame:
    """Return the first occurrence of each unitig that appears in multiple documents."""
    return (
        unitigs.groupBy("unitig")
        .agg(
            F.expr("min(struct(doc_id, start, stretch)) AS source"),
            F.expr("max(doc_id) AS last"),
        )
        .filter("source.doc_id < last")
        .drop("last")
    )


def _merge_adjacent_unitigs(unitigs: DataFrame, window: int) -> DataFrame:
    """Merge unitigs that are adjacent in both their segment and their source."""
    segment_window = Window.partitionBy("stretch").orderBy("start")

    def shift_positions(offset: Column) -> Column:
        return F.array(
            "source.stretch", F.col("source.start") + offset, F.col("start") + offset
        )

    is_contiguous = shift_positions(F.lit(0)).eqNullSafe(
        F.lag(shift_positions(F.col("unitig.edges"))).over(segment_window)
    )
    return (
        unitigs.withColumn("opens", (~is_contiguous).cast("int"))
        .withColumn("span", F.sum("opens").over(segment_window))
        .groupBy("stretch", "span", F.col("source.stretch").alias("source_stretch"))
        .agg(
            F.min("start").alias("start"),
            F.min("source.start").alias("source_start"),
            (F.sum("unitig.edges") + window - 1).alias("length"),
        )
    )


def _verify_spans(spans: DataFrame, segments: DataFrame) -> DataFrame:
    """Keep spans whose words match their source, so hash collisions do not remove text."""

    def hash_span(start_col: str) -> Column:
        words_sql = f"slice(words, int({start_col} - first + 1), int(length))"
        return F.expr(f"unhex(sha2(array_join({words_sql}, ' '), 256))")

    sources = segments.selectExpr(
        "stretch AS source_stretch", "doc_id AS source_doc_id", "first", "words"
    )
    return (
        spans.join(sources, "source_stretch")
        .select(
            *spans.columns, "source_doc_id", hash_span("source_start").alias("expected")
        )
        .join(segments, "stretch")
        .filter(hash_span("start") == F.col("expected"))
        .select(*ROW_KEY, "start", "length", "source_doc_id", "source_start")
    )


def _extract_minimizer_runs(batches: Batches, window: int) -> Batches:
    """Emit one row per run of consecutive windows with the same minimizer."""
    ngram_size = max(1, window // 4)
    for batch in split_text_batches(batches):
        words = TextBuffer(batch["text"]).words()
        ngram_hashes = sliding_reduce(words.hashes(), ngram_size, pair_hashes)
        positions = window_starts(words.bounds, window)
        minimizers, row_idx = (
            sliding_reduce(ngram_hashes, window - ngram_size + 1, np.minimum)[
                positions
            ],
            words.owners()[positions],
        )
        run_offsets = find_run_offsets(row_idx, minimizers)
        run_starts = run_offsets[:-1]
        yield pa.record_batch(
            {
                "minimizer": minimizers[run_starts].view(np.int64),
                **{name: batch[name].take(row_idx[run_starts]) for name in ROW_KEY},
                "start": positions[run_starts] - words.bounds[row_idx[run_starts]],
                "length": np.diff(run_offsets),
            }
        )


def _extract_segments(batches: Batches, window: int) -> Batches:
    for batch in split_text_batches(batches):
        words = TextBuffer(batch["text"]).words()
        positions = np.flatnonzero(
            range_coverage_mask(len(words.starts), *_word_ranges(words, batch["runs"]))
        )
        run_offsets = find_run_offsets(positions - np.arange(len(positions)))
        starts = positions[run_offsets[:-1]]
        lengths = np.diff(run_offsets) + window - 1
        row_idx = words.owners()[starts]
        segment_words = (
            words.strings().take(concat_ranges(starts, lengths)).view(pa.string())
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_idx) for name in ROW_KEY},
                "first": starts - words.bounds[row_idx],
                "words": to_list_array(segment_words, lengths_to_offsets(lengths)),
            }
        )


def _emit_node_visits(batches: Batches, window: int) -> Batches:
    """Emit one row per node visit in each segment.

    `step` is a hash of the word following the node. `turn` is a hash of the words before and after
    the node, or 0 at either end of the segment.
    """
    for input_batch in batches:
        for row_slice in slice_by_size(
            input_batch["words"].value_lengths().to_numpy(), _WALK_WORDS
        ):
            batch = input_batch[row_slice]
            words, offsets = from_list_array(batch["words"])
            hashes = hash_strings(words)
            positions = window_starts(offsets, window - 1)
            row_idx = owners(offsets)[positions]
            prev_hashes, next_hashes = (
                hashes.take(positions + shift, mode="clip")
                for shift in (-1, window - 1)
            )
            is_interior = (positions > offsets[row_idx]) & (
                positions + window - 1 < offsets[row_idx + 1]
            )
            yield pa.record_batch(
                {
                    "node": sliding_reduce(hashes, window - 1, pair_hashes)[
                        positions
                    ].view(np.int64),
                    "turn": (pair_hashes(prev_hashes, next_hashes).astype(np.int32) | 1)
                    * is_interior,
                    "step": next_hashes.astype(np.int32),
                    "stretch": batch["stretch"].take(row_idx),
                    "doc_id": batch["doc_id"].take(row_idx),
                    "start": batch["first"].to_numpy()[row_idx]
                    + positions
                    - offsets[row_idx],
                }
            )


def _remove_spans(texts: TextBuffer, spans: pa.Array) -> dict:
    words = texts.words()
    starts, ends = _word_ranges(words, spans)
    keep_mask = ~range_coverage_mask(
        len(texts.data), words.starts[starts], words.ends[ends - 1]
    )
    cleaned_texts = to_binary_array(
        texts.data[keep_mask], lengths_to_offsets(row_sums(keep_mask, texts.bounds))
    )
    return {
        "text": cleaned_texts.view(pa.string()),
        "n_words": words.counts(),
        "n_removed": row_sums(
            range_coverage_mask(len(words.starts), starts, ends), words.bounds
        ),
    }


def _word_ranges(words: Spans, span_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-text (start, length) lists to start and end word offsets within the batch."""
    spans, offsets = from_list_array(span_lists)
    starts = spans.field("start").to_numpy() + words.bounds[owners(offsets)]
    return starts, starts + spans.field("length").to_numpy()
