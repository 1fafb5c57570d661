"""Byte-level BPE tokenization that encodes each distinct word in a corpus only once.

Documents are split into pre-tokens ("words") in blocks of bounded size. Each block is dictionary
encoded: it lists its distinct words, and `layout` holds the dictionary index (`slot`) at each
position. The dictionaries are exploded and shuffled by word, so even the most frequent word is
shuffled only once per block. Each distinct word is encoded, its token ids are joined back, and
each block reassembles its documents by position.

Decoding is a broadcast join of the token ids with the token bytes table. It is vectorized within
each task, because exploding to one row per token costs several times as much as everything else.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from functools import reduce
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.llm.arrays import (
    Batches,
    lengths_to_offsets,
    to_list_array,
    slice_by_size,
    from_list_array,
)
from pagetide.llm.corpus import steps
from pagetide.llm.pretokens import pretokenize
from pagetide.llm.text import split_text_batches
from pagetide.storage import materialize

Ranks = Mapping[bytes, int]

# Limits the broadcast size of the ranks and the token table.
MAX_VOCABULARY = 1_000_000
BLOCK_BYTES = 36 << 20
# Words are split into this many hash buckets, joined sequentially to reduce peak scratch disk use.
WORD_SLICES = 3

_WORDS_PER_BATCH = 250_000
_IDS_PER_BATCH = 1_000_000
_PACKED_DTYPES = [np.dtype("<u1"), np.dtype("<u2"), np.dtype("<u4")]
_BLOCKS_SCHEMA = "doc_ids array<long>, n_words array<long>, layout array<binary>, words array<string>"
_WORD_ENCODINGS_SCHEMA = (
    "block long, slots array<binary>, lengths array<binary>, ids array<binary>"
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a BPE rank file with one base64-encoded token and its rank per line."""
    with open(path, "rb") as rank_file:
        fields = (line.split() for line in rank_file if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in fields}


def encode(docs: DataFrame, ranks: Ranks, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Tokenize each row and return its `doc_id` and token `ids`, without special tokens.

    Null text produces no ids, and invalid UTF-8 is replaced with U+FFFD. Duplicate rows and rows
    with a null id are encoded normally. Text is never truncated, other columns are ignored, and
    empty input produces an empty result.
    """
    blocks = _encode_blocks(docs, ranks, block_bytes)
    return blocks.mapInArrow(_reassemble_documents, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode token ids to bytes, replacing the `ids` column with `decoded`.

    Null or empty arrays decode to empty bytes. Null or out-of-vocabulary ids decode to U+FFFD.
    """
    token_table = encoded.sparkSession.sparkContext.broadcast(_build_token_table(ranks))

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        chunks = slice_by_size(
            id_lists.value_lengths().fill_null(0).to_numpy(), _IDS_PER_BATCH
        )
        return pa.concat_arrays(
            [_join_bytes(id_lists[chunk], token_table.value) for chunk in chunks]
        )

    return encoded.withColumn("decoded", decode_ids("ids")).drop("ids")


def round_trip(
    docs: DataFrame, ranks: Ranks, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Encode and decode within one task to audit a tokenization without persisting it.

    Returns `doc_id`, `n_tokens`, `ids_sha256` (of the space-separated decimal ids) and `decoded`.
    """
    token_table = docs.sparkSession.sparkContext.broadcast(_build_token_table(ranks))

    def audit_blocks(blocks: Batches) -> Batches:
        for encoded in _reassemble_documents(blocks):
            id_strings = pc.binary_join(encoded["ids"].cast(pa.list_(pa.string())), " ")
            yield pa.record_batch(
                {
                    "doc_id": encoded["doc_id"],
                    "n_tokens": encoded["ids"].value_lengths().cast(pa.int64()),
                    "ids_sha256": [
                        sha256(text.as_buffer()).hexdigest() for text in id_strings
                    ],
                    "decoded": _join_bytes(encoded["ids"], token_table.value),
                }
            )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded binary"
    return _encode_blocks(docs, ranks, block_bytes).mapInArrow(audit_blocks, schema)


def merge_bytes(word: bytes, ranks: Ranks) -> list[int]:
    """Encode one word by repeatedly merging the lowest-ranked adjacent pair, leftmost first."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # Tokens form a doubly linked list indexed by start byte. `next_start` is -1 for removed nodes.
    prev_start = list(range(-1, size))
    next_start = list(range(1, size + 2))
    pairs = (
        (get_rank(word[pos : pos + 2]), pos, pos + 1, pos + 2)
        for pos in range(size - 1)
    )
    merge_heap = [pair for pair in pairs if pair[0] is not None]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, middle, end = heapq.heappop(merge_heap)
        if next_start[start] != middle or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, -1, start
        if start and (rank := get_rank(word[prev_start[start] : end])) is not None:
            heapq.heappush(merge_heap, (rank, prev_start[start], start, end))
        if end < size and (rank := get_rank(word[start : next_start[end]])) is not None:
            heapq.heappush(merge_heap, (rank, start, end, next_start[end]))
    return [
        ranks[word[pos:end]] for pos, end in enumerate(next_start[:size]) if end > 0
    ]


def _encode_blocks(docs: DataFrame, ranks: Ranks, block_bytes: int) -> DataFrame:
    """Return each block's layout with the packed token ids of its words in `spellings`."""
    _validate_ranks(ranks)
    spark = docs.sparkSession
    broadcast_ranks = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def encode_words(words: pa.Array) -> pa.Array:
        rank_lookup, words = broadcast_ranks.value, words.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        return pa.array(
            [merge_bytes(word, rank_lookup) for word in words], pa.list_(pa.int32())
        )

    def encode_bucket(bucket_words: DataFrame) -> DataFrame:
        vocabulary = (
            bucket_words.select("word")
            .distinct()
            .withColumn("ids", encode_words("word"))
        )
        return (
            bucket_words.join(checkpoint(vocabulary), "word")
            .select("block", "slot", "ids")
            .repartition("block")
            .sortWithinPartitions("block")
            .mapInArrow(_pack_word_encodings, _WORD_ENCODINGS_SCHEMA)
        )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    with steps(spark) as checkpoint:
        pretokenized = texts.mapInArrow(
            lambda batches: _pretokenize_blocks(batches, block_bytes), _BLOCKS_SCHEMA
        )
        blocks = checkpoint(
            pretokenized.withColumn("block", F.monotonically_increasing_id())
        )
        block_words = blocks.select(
            "block", F.posexplode("words").alias("slot", "word")
        )
        bucket_id = F.pmod(F.xxhash64("word"), F.lit(WORD_SLICES))
        buckets = [
            materialize(encode_bucket(block_words.filter(bucket_id == n)))
            for n in range(WORD_SLICES)
        ]
        # The word lists are no longer needed and are deleted with the other checkpoints on exit.
        layouts = materialize(blocks.drop("words"))
    word_encodings = (
        reduce(DataFrame.union, buckets)
        .groupBy("block")
        .agg(F.collect_list(F.struct("slots", "lengths", "ids")).alias("spellings"))
    )
    return layouts.join(word_encodings.hint("merge"), "block", "left")


def _validate_ranks(ranks: Ranks) -> None:
    if len(ranks) > MAX_VOCABULARY:
        raise ValueError(f"the vocabulary has more than {MAX_VOCABULARY} tokens")
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary must hold every single byte")


def _pretokenize_blocks(batches: Batches, block_bytes: int) -> Batches:
    for block in _iter_blocks(batches, block_bytes):
        words, slots, offsets = pretokenize([batch["text"] for batch in block])
        pa.default_memory_pool().release_unused()
        # Assign the lowest slots to the most frequent words so that they pack into a single byte.
        counts = sum(
            np.bincount(chunk, minlength=len(words))
            for chunk in np.array_split(slots, 8)
        )
        frequency_order = np.argsort(-counts, kind="stable")
        layout = _compress_ints(np.argsort(frequency_order).astype(np.uint32)[slots])
        doc_ids = pa.concat_arrays([batch["doc_id"] for batch in block])
        yield pa.record_batch(
            {
                "doc_ids": to_list_array(doc_ids, [0, len(doc_ids)]),
                "n_words": to_list_array(np.diff(offsets), [0, len(doc_ids)]),
                "layout": [layout],
                "words": to_list_array(words.take(frequency_order), [0, len(words)]),
            }
        )


def _iter_blocks(batches: Batches, block_bytes: int) -> Iterator[list[pa.RecordBatch]]:
    block, size = [], 0
    for batch in split_text_batches(batches):
        block.append(batch)
        size += batch.nbytes
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def _pack_word_encodings(batches: Batches) -> Batches:
    """Pack the word encodings in each batch into one compressed row per block."""
    for batch in batches:
        batch = batch.sort_by([("block", "ascending"), ("slot", "ascending")])
        _, block_starts = np.unique(batch["block"].to_numpy(), return_index=True)
        for start, end in pairwise([*block_starts, len(batch)]):
            ids, offsets = from_list_array(batch["ids"][start:end])
            yield pa.record_batch(
                {
                    "block": batch["block"][start : start + 1],
                    "slots": [
                        _compress_ints(
                            np.diff(batch["slot"][start:end].to_numpy(), prepend=0)
                        )
                    ],
                    "lengths": [_compress_ints(np.diff(offsets))],
                    "ids": [_compress_ints(ids.to_numpy())],
                }
            )


def _reassemble_documents(batches: Batches) -> Batches:
    for batch in batches:
        for row in range(len(batch)):
            doc_ids = batch["doc_ids"][row].values
            n_words = batch["n_words"][row].values.to_numpy()
            ids_by_slot = _unpack_ids_by_slot(batch["spellings"][row].as_py() or [])
            slots = _decompress_ints(batch["layout"][row].as_py())
            doc_offsets = lengths_to_offsets(n_words)
            for chunk in slice_by_size(n_words, _WORDS_PER_BATCH):
                chunk_slots = slots[doc_offsets[chunk.start] : doc_offsets[chunk.stop]]
                ids, word_offsets = from_list_array(ids_by_slot.take(chunk_slots))
                ids_by_doc = to_list_array(
                    ids, word_offsets[lengths_to_offsets(n_words[chunk])]
                )
                yield pa.record_batch({"doc_id": doc_ids[chunk], "ids": ids_by_doc})


def _unpack_ids_by_slot(word_encodings: list[dict]) -> pa.ListArray:
    if not word_encodings:
        return pa.array([], pa.list_(pa.int32()))
    slots = np.concatenate(
        [np.cumsum(_decompress_ints(chunk["slots"])) for chunk in word_encodings]
    )
    lengths = np.concatenate(
        [_decompress_ints(chunk["lengths"]) for chunk in word_encodings]
    )
    ids = np.concatenate([_decompress_ints(chunk["ids"]) for chunk in word_encodings])
    return to_list_array(ids, lengths_to_offsets(lengths)).take(np.argsort(slots))


def _build_token_table(ranks: Ranks) -> pa.RecordBatch:
    _validate_ranks(ranks)
    return pa.record_batch(
        {"id": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
    )


def _join_bytes(id_lists: pa.Array, token_table: pa.RecordBatch) -> pa.BinaryArray:
    ids, offsets = from_list_array(id_lists)
    token_bytes = (
        token_table["bytes"]
        .take(pc.index_in(ids, token_table["id"]))
        .fill_null("\ufffd".encode())
    )
    return pc.binary_join(to_list_array(token_bytes, offsets), b"")


def _compress_ints(values: np.ndarray) -> list[bytes]:
    """Compress mostly small integers into one stream per integer width.

    Each wider stream holds the overflow from the previous one. Bytes are grouped by significance
    (byte shuffling), since each byte plane has its own distribution.
    """
    streams = []
    for dtype in _PACKED_DTYPES:
        max_value = np.uint32(np.iinfo(dtype).max)
        raw_bytes = np.minimum(values, max_value).astype(dtype).view(np.uint8)
        streams.append(
            zstandard.compress(raw_bytes.reshape(-1, dtype.itemsize).T.tobytes(), 1)
        )
        values = values[values >= max_value] - max_value
    return streams


def _decompress_ints(streams: list[bytes]) -> np.ndarray:
    overflow = np.zeros(0, np.int32)
    for dtype, stream in zip(reversed(_PACKED_DTYPES), reversed(streams), strict=True):
        byte_planes = np.frombuffer(zstandard.decompress(stream), np.uint8).reshape(
            dtype.itemsize, -1
        )
        values = byte_planes.T.ravel().view(dtype).astype(np.int32)
        values[values == np.iinfo(dtype).max] += overflow
        overflow = values
    return overflow
