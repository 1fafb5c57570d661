"""Vectorized word and line tokenization over the UTF-8 bytes of a batch of texts.

A word is a maximal run of characters other than space and U+0009 to U+000D. Null text is treated
as an empty string.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from pagetide.llm.arrays import (
    Batches,
    to_binary_array,
    from_binary_array,
    owners,
    slice_by_size,
)

# Limit on the text processed at once, independent of the session's Arrow batch size.
MAX_BATCH_BYTES = 1 << 20

_WHITESPACE_BYTES = b" \t\n\v\f\r"
_IS_WORD_BYTE = np.array(
    [byte not in _WHITESPACE_BYTES for byte in range(256)], np.uint8
)
# Treat non-ASCII bytes as letters to avoid splitting multibyte characters.
_IS_TERM_BYTE = np.array(
    [byte > 127 or chr(byte).isalnum() for byte in range(256)], np.uint8
)


class Spans(NamedTuple):
    """Byte ranges of `data` in ascending order. `bounds[i:i + 2]` delimits the spans of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of spans in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each span."""
        return owners(self.bounds)

    def strings(self) -> pa.BinaryArray:
        """Return the content of each span."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return to_binary_array(self.data, offsets).take(
            np.arange(0, len(offsets) - 1, 2)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's content."""
        return hash_strings(self.strings())


class TextBuffer:
    """A text column in a contiguous buffer, where text i is `data[bounds[i]:bounds[i + 1]]`."""

    def __init__(self, column: pa.Array):
        self.data, self.bounds = from_binary_array(column)

    def words(self) -> Spans:
        """Split each text on whitespace."""
        return self._runs(_IS_WORD_BYTE)

    def terms(self) -> Spans:
        """Return runs of letters and digits."""
        return self._runs(_IS_TERM_BYTE)

    def terms_and_marks(self) -> Spans:
        """Return alphanumeric runs and punctuation runs as separate spans."""
        return self._runs(_IS_WORD_BYTE + _IS_TERM_BYTE)

    def lines(self) -> Spans:
        """Split each text on line feeds. An empty text produces one empty line."""
        newlines = np.flatnonzero(self.data == ord("\n"))
        starts = np.sort(np.concatenate([self.bounds[:-1], newlines + 1]))
        ends = np.sort(np.concatenate([newlines, self.bounds[1:]]))
        offsets = np.searchsorted(newlines, self.bounds) + np.arange(len(self.bounds))
        return Spans(self.data, starts, ends, offsets)

    def _runs(self, class_lookup: np.ndarray) -> Spans:
        """Return maximal runs of bytes with the same nonzero class."""
        classes = np.frombuffer(
            self.data.tobytes().translate(class_lookup.tobytes()), np.uint8
        )
        is_boundary = np.zeros(len(classes) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[self.bounds] = True
        run_offsets = np.flatnonzero(is_boundary)
        token_runs = np.flatnonzero(classes[run_offsets[:-1]] != 0)
        starts = run_offsets[token_runs]
        return Spans(
            self.data,
            starts,
            run_offsets[token_runs + 1],
            np.searchsorted(starts, self.bounds),
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, hashing each distinct value only once."""
    encoded = strings.cast(pa.binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[encoded.indices.to_numpy()]


def split_text_batches(batches: Batches, max_bytes: int = MAX_BATCH_BYTES) -> Batches:
    """Split batches so that each holds at most roughly `max_bytes` of the `text` column."""
    for batch in batches:
        for row_slice in _slice_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()


def make_text_udf(func: Callable[..., dict], schema: str) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct with the given `schema`.

    `func` receives the first argument as a `TextBuffer` and any others as Arrow arrays, and returns
    an array for each field.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        results = []
        for row_slice in _slice_by_bytes(columns[0], MAX_BATCH_BYTES):
            text, *other_columns = (column[row_slice] for column in columns)
            results.append(
                pa.record_batch(
                    func(TextBuffer(text), *other_columns)
                ).to_struct_array()
            )
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    return F.arrow_udf(apply, schema)


def _slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)
