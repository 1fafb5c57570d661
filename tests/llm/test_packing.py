"""Test sequence packing against the tokenizers library and a sequential deficit round-robin."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagetide.llm import packing
from pagetide.llm.pretokens import get_vocabulary_path
from pagetide.llm.queries import TOKENIZER_FILE
from tests.llm.support import create_documents_df, make_edge_case_rows, generate_words
from tests.support import collect_sorted_rows

SEQUENCE_LENGTH = 64


def create_corpus_df(spark, rows, source_expr):
    return create_documents_df(spark, rows).withColumn("source", F.expr(source_expr))


def pack(docs_df, weights=None, name=TOKENIZER_FILE):
    return packing.pack_documents(
        docs_df, get_vocabulary_path(name), weights, SEQUENCE_LENGTH
    )


def assert_packing_complete(pieces_df, rows, name=TOKENIZER_FILE):
    """Assert that each token is in exactly one piece and pieces fill the sequences contiguously."""
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    expected = Counter()
    actual = Counter()
    position = 0
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, len(token_ids), *token) for token in enumerate(token_ids)
        )
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        token_ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert (piece.sequence_id, piece.offset) == divmod(position, SEQUENCE_LENGTH)
        assert 0 < len(token_ids) == piece.length <= SEQUENCE_LENGTH - piece.offset
        tokens = enumerate(token_ids, piece.start)
        actual.update((piece.doc_id, piece.doc_tokens, *token) for token in tokens)
        position += piece.length
    assert actual == expected


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 60), st.floats(0.01, 1)), min_size=1, max_size=6)
)
def test_schedule_matches_sequential_deficit_round_robin(queues):
    totals, weights = zip(*queues, strict=True)
    schedule = packing.Schedule.of(totals, weights, 8)
    remaining, deficits, expected_order = list(totals), [0] * len(totals), []
    while any(remaining):
        for queue, quantum in enumerate(schedule.quanta):
            quota, deficits[queue] = divmod(
                deficits[queue] + quantum, 1 << packing._FRACTION_BITS
            )
            expected_order += [queue] * min(quota, remaining[queue])
            remaining[queue] -= min(quota, remaining[queue])
    for queue, total in enumerate(totals):
        bounds = np.unique([0, total // 3, total])
        output_ranges = packing._map_to_output_ranges(
            schedule, np.full(len(bounds) - 1, queue), bounds[:-1], bounds[1:]
        )
        positions = [
            start + n
            for start, length in zip(*output_ranges, strict=True)
            for n in range(length)
        ]
        assert positions == [
            position
            for position, source_queue in enumerate(expected_order)
            if source_queue == queue
        ]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_packs_edge_case_rows_with_more_sources_than_queues(spark, name):
    rows = [(n, " ".join(generate_words(n, n % 40))) for n in range(1500)]
    rows += [(5000, " ".join(generate_words(0, 30_000))), *make_edge_case_rows()]
    source_expr = "CASE WHEN doc_id < 1200 THEN 'hot' WHEN doc_id < 9000 THEN string(doc_id % 100) END"
    assert_packing_complete(
        pack(create_corpus_df(spark, rows, source_expr), name=name), rows, name
    )


def test_sequences_match_target_mixture_until_source_is_exhausted(spark):
    rows = [(n, " ".join(generate_words(n, 30))) for n in range(300)]
    docs_df = create_corpus_df(spark, rows, "nullif(string(doc_id % 3), '2')")
    pieces_df = pack(docs_df, {"0": 0.6, None: 0.1})
    assert_packing_complete(pieces_df, rows)
    mixtures = defaultdict(Counter)
    for sequence_id, source, length in collect_sorted_rows(
        pieces_df, "sequence_id", "source", "length"
    ):
        mixtures[sequence_id][source] += length
    num_mixed_sequences = (
        max(sequence_id for sequence_id, mixture in mixtures.items() if mixture["0"])
        - 1
    )
    assert num_mixed_sequences > 100
    for source, weight in {"0": 0.6, "1": 0.3, None: 0.1}.items():
        token_counts = [
            mixtures[sequence_id][source] for sequence_id in range(num_mixed_sequences)
        ]
        assert np.abs(np.array(token_counts) - weight * SEQUENCE_LENGTH).max() <= 3
        assert (
            abs(sum(token_counts) - weight * SEQUENCE_LENGTH * num_mixed_sequences) <= 3
        )
    assert collect_sorted_rows(
        pack(docs_df.repartition(7), {"0": 0.6, None: 0.1})
    ) == collect_sorted_rows(pieces_df)


def test_zero_weight_sources_are_packed_last_and_sequences_are_padded(spark):
    rows = [(1, " ".join(generate_words(1, 40))), (2, " ".join(generate_words(2, 40)))]
    pieces_df = pack(create_corpus_df(spark, rows, "string(doc_id)"), {"2": 1.0})
    assert_packing_complete(pieces_df, rows)
    sorted_pieces = pieces_df.orderBy("sequence_id", "offset").collect()
    assert [piece.doc_id for piece in sorted_pieces] == sorted(
        (p.doc_id for p in sorted_pieces), reverse=True
    )
    sequences = collect_sorted_rows(
        packing.assemble_sequences(pieces_df, SEQUENCE_LENGTH, 7), "sequence_id", "ids"
    )
    token_bytes = b"".join(piece.ids for piece in sorted_pieces)
    padding = (7).to_bytes(4, "little") * (-len(token_bytes) // 4 % SEQUENCE_LENGTH)
    assert b"".join(ids for _, ids in sequences) == token_bytes + padding
