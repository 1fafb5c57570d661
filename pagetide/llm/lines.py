"""Remove boilerplate lines, including those with varying dates, names or counts.

Lines are routed through a fixed-depth parse tree, as in He et al., "Drain: An Online Log Parsing
Approach with Fixed Depth Tree" (ICWS 2017): first by word count, then by leading words. Words that
look like variables, such as numbers and addresses, are masked beforehand. The words after the
leading ones form the line's fields; in a long line, each field spans several consecutive words.

Within a leaf, templates are inferred from field frequencies instead of by merging lines in arrival
order. This keeps the result independent of partitioning, and large leaves need only count
aggregations. A field becomes a wildcard if its value is much rarer in the leaf than the line's
other fields. The remaining fields form the line's template, and lines whose template recurs across
documents are dropped.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.llm.arrays import (
    Batches,
    lengths_to_offsets,
    to_list_array,
    owners,
    pair_hashes,
    row_sums,
    find_run_offsets,
    from_list_array,
)
from pagetide.llm.corpus import ROW_KEY, select_keyed_texts, steps, with_joined_results
from pagetide.llm.text import Spans, TextBuffer, make_text_udf, split_text_batches
from pagetide.storage import Materialize, materialize

_IS_VARIABLE_MARKER = np.isin(np.arange(256), list(b"0123456789@/"))
_LINES_SCHEMA = "doc_id long, text_hash long, line long, leaf long, fields array<int>"


class TemplateRules(NamedTuple):
    """Settings for detecting recurring line templates.

    A template must occur in at least `min_documents` distinct texts. The first `depth` words select
    the leaf, and the rest form at most `max_fields` fields. Of a line's leading words and fields,
    at least `min_constants` and at least `constant_percent` percent must not be wildcards.
    """

    min_documents: int = 10
    depth: int = 2
    max_fields: int = 16
    min_constants: int = 4
    constant_percent: int = 70


DEFAULT_RULES = TemplateRules()


def drop_template_lines(
    docs: DataFrame, rules: TemplateRules = DEFAULT_RULES, keep_first: bool = False
) -> DataFrame:
    """Remove lines matching recurring templates from `text`, and add `n_lines` and `removed_lines`.

    With `keep_first`, each template's lines are retained in its lowest `doc_id`, so one copy of a
    near-duplicate group's content is preserved. Identical texts and duplicate rows count as one
    text. Lines without words are always retained. A null text stays null and has zero lines. Rows
    with a null id are processed normally but never count as the first occurrence.

    Texts and lines are parsed without truncation, other columns are preserved, and empty input
    returns an empty result.
    """
    template_lines = find_template_lines(docs, rules)
    if keep_first:
        template_lines = template_lines.filter(
            "doc_id IS NULL OR doc_id > first_doc_id"
        )
    removed = template_lines.groupBy(ROW_KEY).agg(
        F.sort_array(F.collect_set("line")).alias("lines")
    )
    remove_lines_udf = make_text_udf(
        _remove_lines, "text string, n_lines long, removed_lines array<long>"
    )
    has_text = F.col("text").isNotNull()
    return with_joined_results(
        docs,
        removed,
        lambda matches: remove_lines_udf("text", matches.lines),
        lambda cleaned: {
            "text": F.when(has_text, cleaned.text),
            "n_lines": F.when(has_text, cleaned.n_lines).otherwise(0),
            "removed_lines": cleaned.removed_lines,
        },
    )


def find_template_lines(
    docs: DataFrame, rules: TemplateRules = DEFAULT_RULES
) -> DataFrame:
    """Find all lines that match a recurring template.

    Returns `doc_id`, `text_hash`, the zero-based `line` number, the `template` hash, and that
    template's `n_documents` and `first_doc_id`.
    """
    if min(rules) < 1:
        raise ValueError(f"every setting must be at least 1: {rules}")
    with steps(docs.sparkSession) as store:
        lines = store(
            select_keyed_texts(docs).mapInArrow(
                partial(_parse_lines, rules=rules), _LINES_SCHEMA
            )
        )
        frequent_leaves = store(
            lines.groupBy("leaf").count().filter(F.col("count") >= rules.min_documents)
        )
        shape_hash = F.xxhash64("leaf", "fields")
        candidates = store(
            lines.join(frequent_leaves, "leaf", "left_semi").withColumn(
                "shape", shape_hash
            )
        )
        templates = store(_infer_templates(candidates, rules, store))
        occurrences = store(
            candidates.join(templates, "shape").select(*ROW_KEY, "line", "template")
        )
        recurring_templates = store(
            occurrences.groupBy("template")
            .agg(
                F.count_distinct("text_hash").alias("n_documents"),
                F.min("doc_id").alias("first_doc_id"),
            )
            .filter(F.col("n_documents") >= rules.min_documents)
        )
        return materialize(occurrences.join(recurring_templates, "template"))


def _infer_templates(
    lines: DataFrame, rules: TemplateRules, store: Materialize
) -> DataFrame:
    """Infer a `template` for each `shape` (distinct masked line) with enough frequent fields."""
    # The first field covers all the leading words.
    n_tokens = F.size("fields") - 1 + rules.depth
    n_required = F.greatest(
        F.ceil(n_tokens * rules.constant_percent / 100), F.lit(rules.min_constants)
    )
    min_constant_fields = F.greatest(
        F.size("fields") - F.greatest(n_tokens - n_required, F.lit(0)), F.lit(1)
    )
    shape_counts = store(lines.groupBy("shape", "leaf", "fields").count())
    fields = shape_counts.select(
        "shape",
        "leaf",
        "count",
        min_constant_fields.cast("int").alias("constants"),
        F.posexplode("fields").alias("place", "value"),
    )
    field_key = ["leaf", "place", "value"]
    field_counts = store(
        fields.groupBy(field_key)
        .agg(F.sum("count").alias("votes"))
        .filter(F.col("votes") >= rules.min_documents)
    )
    # The top `constants` fields by frequency are constant, as is any field more than half as
    # frequent as the rarest of them.
    constant_fields_expr = "transform(filter(frequent, f -> 2 * f.votes > bar), f -> struct(f.place, f.value))"
    return (
        fields.join(field_counts, field_key)
        .groupBy("shape", "leaf", "constants")
        .agg(
            F.expr("sort_array(collect_list(struct(place, value, votes))) AS frequent")
        )
        .filter("size(frequent) >= constants")
        .withColumn(
            "bar", F.expr("element_at(sort_array(frequent.votes, false), constants)")
        )
        .selectExpr("shape", f"xxhash64(leaf, {constant_fields_expr}) AS template")
    )


def _parse_lines(batches: Batches, rules: TemplateRules) -> Batches:
    """Yield the leaf and hashed fields of each line that contains at least one word."""
    for batch in split_text_batches(batches):
        texts = TextBuffer(batch["text"])
        words, lines = texts.words(), texts.lines()
        word_counts = np.diff(np.searchsorted(words.starts, lines.ends), prepend=0)
        line_indices = np.flatnonzero(word_counts)
        word_counts, row_indices = (
            word_counts[line_indices],
            lines.owners()[line_indices],
        )
        line_offsets = lengths_to_offsets(word_counts)
        word_to_line = owners(line_offsets)
        positions = np.arange(line_offsets[-1]) - line_offsets[word_to_line]
        n_trailing = np.maximum(word_counts - rules.depth, rules.max_fields)[
            word_to_line
        ]
        word_to_field = np.maximum(
            (positions - rules.depth) * rules.max_fields // n_trailing + 1, 0
        )
        run_offsets = find_run_offsets(word_to_line, word_to_field)
        field_hashes = row_sums(
            pair_hashes(_mask_variable_words(words, line_offsets), positions),
            run_offsets,
            np.uint64,
        )
        field_offsets = np.searchsorted(run_offsets, line_offsets)
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_indices) for name in ROW_KEY},
                "line": line_indices - lines.bounds[row_indices],
                "leaf": pair_hashes(field_hashes[field_offsets[:-1]], word_counts).view(
                    np.int64
                ),
                "fields": to_list_array(field_hashes.astype(np.int32), field_offsets),
            }
        )


def _mask_variable_words(words: Spans, line_offsets: np.ndarray) -> np.ndarray:
    """Return word hashes with variable words masked to 0.

    Lines that are mostly variables, such as table rows, are treated as data and left unmasked.
    """
    marker_positions = np.flatnonzero(_IS_VARIABLE_MARKER[words.data])
    is_variable = np.zeros(len(words.starts), bool)
    is_variable[np.searchsorted(words.starts, marker_positions, "right") - 1] = True
    is_text_line = 2 * row_sums(is_variable, line_offsets) <= np.diff(line_offsets)
    return words.hashes() * ~(is_variable & is_text_line[owners(line_offsets)])


def _remove_lines(texts: TextBuffer, removed: pa.Array) -> dict:
    lines = texts.lines()
    line_numbers, offsets = from_list_array(removed)
    keep_mask = np.ones(len(lines.starts), bool)
    keep_mask[line_numbers.to_numpy() + lines.bounds[owners(offsets)]] = False
    cleaned = pc.binary_join(
        to_list_array(lines.strings().filter(keep_mask), lines.bounds - offsets), b"\n"
    )
    return {
        "text": cleaned.view(pa.string()),
        "n_lines": lines.counts(),
        "removed_lines": to_list_array(line_numbers, offsets),
    }
