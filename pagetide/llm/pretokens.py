"""Split texts into the pre-tokens that a byte-level BPE encodes independently."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from pagetide.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    to_list_array,
    owners,
    from_list_array,
)
from pagetide.llm.text import TextBuffer

# The split pattern that the byte-level vocabularies were trained with.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_WHITESPACE_BYTES = list(b" \t\n\v\f\r")
# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_IS_NON_WHITESPACE_BYTE = ~np.isin(
    np.arange(256), _WHITESPACE_BYTES + _WHITESPACE_LEAD_BYTES
)
# Fast path: a word of Latin letters is one match, and its trailing punctuation is another.
_LATIN_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏ]+\z"
_PUNCTUATION = '.,;:!?)"'
_CHUNKS_PER_BATCH = 50_000


def get_vocabulary_path(filename: str) -> str:
    """Return the path of `filename` under the directory set in the TOKENIZER_DIR env variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def pretokenize(
    columns: list[pa.Array],
) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Return the distinct pre-tokens, each occurrence's dictionary index, and per-text offsets.

    The regex runs only on distinct chunks. Chunking does not affect the matches, because a space
    or newline followed by a non-whitespace character always starts a new match.
    """
    chunks, chunks_per_text = zip(
        *(_split_into_chunks(TextBuffer(column)) for column in columns), strict=True
    )
    encoded_chunks = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
    matches, match_offsets = _pretokenize_chunks(encoded_chunks.dictionary)
    del chunks
    pa.default_memory_pool().release_unused()
    pretokens = matches.dictionary_encode()
    pretoken_indices = to_list_array(pretokens.indices, match_offsets).take(
        encoded_chunks.indices
    )
    text_offsets = pretoken_indices.offsets.to_numpy()[
        lengths_to_offsets(np.concatenate(chunks_per_text))
    ]
    return (
        pretokens.dictionary,
        pretoken_indices.values.to_numpy(),
        text_offsets.astype(np.int64),
    )


def _split_into_chunks(texts: TextBuffer) -> tuple[pa.StringArray, np.ndarray]:
    data = texts.data
    separators = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[texts.bounds] = True
    is_boundary[
        separators[
            _IS_NON_WHITESPACE_BYTE[data[separators + 1]] & ~is_boundary[separators + 1]
        ]
    ] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, chunk_offsets).view(pa.string()), np.diff(
        chunk_offsets.searchsorted(texts.bounds)
    )


def _pretokenize_chunks(chunks: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Return the flattened matches and per-chunk offsets. Plain Latin words bypass `PATTERN`."""
    data, chunk_offsets = from_binary_array(chunks)
    trimmed = pc.ascii_rtrim(chunks, _PUNCTUATION)
    is_latin_word = pc.match_substring_regex(trimmed, _LATIN_WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[chunk_offsets] = True
    is_boundary[
        (chunk_offsets[:-1] + pc.binary_length(trimmed).to_numpy())[is_latin_word]
    ] = True
    fallback_indices = np.flatnonzero(~is_latin_word)
    for start in range(0, len(fallback_indices), _CHUNKS_PER_BATCH):
        batch_indices = fallback_indices[start : start + _CHUNKS_PER_BATCH]
        is_boundary[
            _find_match_starts(chunks.take(batch_indices), chunk_offsets[batch_indices])
        ] = True
    match_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, match_offsets).view(
        pa.string()
    ), match_offsets.searchsorted(chunk_offsets)


def _find_match_starts(chunks: pa.StringArray, chunk_starts: np.ndarray) -> np.ndarray:
    """Return each match's byte offset, given `chunk_starts`. Relies on matches being contiguous."""
    matches_per_chunk = map(
        regex.compile(PATTERN).findall, chunks.to_numpy(zero_copy_only=False)
    )
    matches, list_offsets = from_list_array(
        pa.array(matches_per_chunk, pa.list_(pa.string()))
    )
    byte_offsets = lengths_to_offsets(pc.binary_length(matches).to_numpy())
    return (
        byte_offsets[:-1]
        + (chunk_starts - byte_offsets[list_offsets[:-1]])[owners(list_offsets)]
    )
