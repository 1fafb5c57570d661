"""Tests for byte-level BPE encoding and decoding, using tiktoken as the reference."""

from hashlib import sha256

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagetide.llm import bpe
from pagetide.llm.pretokens import PATTERN, pretokenize, get_vocabulary_path
from pagetide.llm.queries import RANKS_FILE
from tests.llm.support import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_words,
)
from tests.support import create_df, collect_sorted_rows

EDGE_CASE_TEXT_STRATEGY = st.text(
    " \n\t\r'stla1é日😀.\u00a0\u0085\u1680\u2003\u2028\u3000\x1c“あ"
)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(get_vocabulary_path(RANKS_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=2000, deadline=None)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
def test_pretokenize_and_merge_match_tiktoken(ranks, library, texts):
    words, indices, offsets = pretokenize([pa.array(texts), pa.array(texts)])
    for row, text in enumerate(texts * 2):
        pretokens = words.take(indices[offsets[row] : offsets[row + 1]]).to_pylist()
        assert pretokens == regex.findall(PATTERN, text)
        ids = [
            token_id
            for word in pretokens
            for token_id in bpe.merge_bytes(word.encode(), ranks)
        ]
        assert ids == library.encode_ordinary(text)


def test_pretokenize_fast_path_matches_regex():
    templates = ["a{0}", " {0}b.", 'a{0}?!") b', "{0}", "x.{0}", " {0}{0},\n"]
    texts = [
        template.format(chr(code)) for code in range(0x300) for template in templates
    ]
    words, indices, offsets = pretokenize([pa.array(texts)])
    pretokens = pa.ListArray.from_arrays(offsets, words.take(indices)).to_pylist()
    assert pretokens == [regex.findall(PATTERN, text) for text in texts]


@pytest.mark.parametrize("block_bytes", [1, bpe.BLOCK_BYTES])
def test_round_trip(spark, ranks, library, block_bytes):
    rows = [
        (1, " ".join(generate_words(1, 150_000, 10**6))),
        (2, "ab" * 3000),
        *make_edge_case_rows(),
    ]
    encoded_df = bpe.encode(create_documents_df(spark, rows), ranks, block_bytes)
    assert collect_sorted_rows(encoded_df) == sort_rows(
        [(n, library.encode_ordinary(t or "")) for n, t in rows]
    )
    decoded_df = bpe.decode(
        encoded_df.withColumns({"bytes": F.lit(1), "row": F.lit(2)}), ranks
    )
    assert collect_sorted_rows(decoded_df) == sort_rows(
        [(n, 1, 2, (text or "").encode()) for n, text in rows]
    )


def test_encodes_empty_text_and_invalid_utf8(spark, ranks, library):
    blank_df = create_documents_df(spark, [(1, None), (2, "")])
    assert collect_sorted_rows(bpe.encode(blank_df, ranks)) == [(1, []), (2, [])]
    # The text is intentionally invalid UTF-8.
    corrupt_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    assert collect_sorted_rows(bpe.encode(corrupt_df, ranks)) == [
        (1, library.encode_ordinary("a\ufffd"))
    ]


def test_round_trip_reports_token_count_digest_and_decoded_bytes(spark, ranks, library):
    expected = []
    for doc_id, text in make_edge_case_rows():
        ids = library.encode_ordinary(text or "")
        digest = sha256(" ".join(map(str, ids)).encode()).hexdigest()
        expected.append((doc_id, len(ids), digest, (text or "").encode()))
    assert collect_sorted_rows(
        bpe.round_trip(create_documents_df(spark, make_edge_case_rows()), ranks)
    ) == sort_rows(expected)


def test_unknown_ids_decode_to_the_replacement_character(spark, ranks):
    ids_df = create_df(
        spark, "id long, ids array<int>", [(1, None), (2, [ranks[b"a"], None, -7])]
    )
    assert collect_sorted_rows(bpe.decode(ids_df, ranks)) == [
        (1, b""),
        (2, "a\ufffd\ufffd".encode()),
    ]
