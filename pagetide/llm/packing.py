"""Pack documents into training sequences with a consistent source mixture.

Each source is a token queue, and the queues are scheduled by deficit round-robin (Shreedhar and
Varghese, SIGCOMM 1995). In each round, a queue is credited its share of one sequence, emits as
many whole tokens as its credit covers, and carries the remainder over as its deficit. The output
stream is split into sequences, so only the final sequence needs padding.

The number of tokens a queue has emitted before any round can be derived from its quantum. Each
task therefore computes the deficits for its part of the schedule independently of other tasks.
"""

import json
import os
from collections.abc import Mapping
from functools import partial
from math import ceil
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagetide.llm.arrays import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    owners,
    slice_by_size,
    concat_ranges,
    from_list_array,
)
from pagetide.llm.corpus import steps
from pagetide.llm.pretokens import pretokenize
from pagetide.llm.text import split_text_batches
from pagetide.operators.skew import Slicing
from pagetide.storage import materialize

SEQUENCE_TOKENS = 1024
END_ID = 0
MAX_QUEUES = 64

_FRACTION_BITS = 24
_SLICE_DOCUMENTS = 500
_TEXT_BYTES_PER_BATCH = 8 << 20
_TOKENS_PER_BATCH = 500_000
_WORDS_PER_BATCH = 5_000
_MAX_CACHE_BYTES = 64 << 20
_TOKENIZED_SCHEMA = "doc_id long, source string, draw long, doc_tokens long, ids binary"
_PIECES_SCHEMA = (
    "doc_id long, source string, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)


class Schedule(NamedTuple):
    """Each queue's total token count and quantum (credit per round, in fixed-point tokens)."""

    totals: np.ndarray
    quanta: np.ndarray

    @classmethod
    def of(
        cls, totals: list[int], weights: list[float], tokens_per_round: int
    ) -> "Schedule":
        """Build a schedule that allocates each round's tokens in proportion to `weights`."""
        scale = (tokens_per_round << _FRACTION_BITS) / (sum(weights) or 1)
        # Every queue must drain before its credit calculation overflows 64-bit arithmetic.
        min_quanta = (np.array(totals) >> (62 - 2 * _FRACTION_BITS)) + 1
        return cls(
            np.array(totals),
            np.maximum([ceil(weight * scale) for weight in weights], min_quanta),
        )

    def sent(self, queues: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has emitted before the given round."""
        integer_part, fractional_part = np.divmod(
            self.quanta[queues], 1 << _FRACTION_BITS
        )
        credit = rounds * integer_part + (rounds * fractional_part >> _FRACTION_BITS)
        return np.minimum(credit, self.totals[queues])

    def round_of(self, queues: np.ndarray, token_indices: np.ndarray) -> np.ndarray:
        """Return the round in which each queue emits the token at the given index."""
        credit = ((token_indices.astype(object) + 1) << _FRACTION_BITS) - 1
        return (credit // self.quanta[queues].astype(object)).astype(np.int64)

    def turn_start(self, queues: np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """Return the output token offset at which each queue's turn starts in the given round."""
        return sum(
            self.sent(queue, rounds + (queue < queues))
            for queue in range(len(self.totals))
        )


def pack_documents(
    docs_df: DataFrame,
    tokenizer_file: str,
    weights: Mapping[str | None, float] | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the ids into sequence pieces.

    Each piece has its document's `doc_id`, `source` and `doc_tokens`, its `start` in the document,
    its `length`, its `sequence_id` and `offset` in that sequence, and its `ids` as little-endian
    32-bit integers.

    By default, sources are mixed in corpus proportions so that all are exhausted together.
    `weights` sets a target share between 0 and 1 for specific sources, and the remainder is split
    among the others by size. Once a source is exhausted, the others take over its share. Beyond
    `MAX_QUEUES`, the smallest sources share one queue.

    A null source is treated as a distinct source and null text as empty. Duplicate rows and rows
    with a null id are packed normally. The result is independent of partitioning. Long documents
    span multiple sequences, extra columns are ignored, and empty input produces empty output.
    """
    weights = dict(weights or {})
    if sequence_tokens < 1:
        raise ValueError("a sequence must hold at least one token")
    if (
        any(weight <= 0 for weight in weights.values())
        or sum(weights.values()) > 1 + 1e-9
    ):
        raise ValueError("target shares must be positive and add up to at most 1")
    with steps(docs_df.sparkSession):
        tokenized_df, id_type = _tokenize(docs_df, tokenizer_file, end_id)
        sources, schedule = _plan_queues(tokenized_df, weights, sequence_tokens)
        source_matches = F.array(*map(F.col("source").eqNullSafe, sources), F.lit(True))
        queued_df = tokenized_df.withColumn(
            "queue", F.array_position(source_matches, True) - 1
        )
        slicing = Slicing(queued_df, ["queue"], ["draw", "row"], _SLICE_DOCUMENTS)
    cumulative_df = slicing.running(queued_df, sums={"queue_end": "doc_tokens"})
    split_batches = partial(
        _split_into_pieces,
        schedule=schedule,
        sequence_tokens=sequence_tokens,
        id_type=id_type,
    )
    return cumulative_df.mapInArrow(split_batches, _PIECES_SCHEMA)


def assemble_sequences(
    pieces_df: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = END_ID
) -> DataFrame:
    """Aggregate pieces into sequences with `n_tokens`, piece start `offsets` and padded `ids`."""
    padding = F.lit(pad_id.to_bytes(4, "little"))
    ids = F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)")
    return pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list("offset")).alias("offsets"),
        F.call_function("rpad", ids, F.lit(4 * sequence_tokens), padding).alias("ids"),
    )


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per word for plain byte-level tokenizers."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(json.loads(definition))
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the per-text offsets into them."""
        if not self._by_word:
            ids, text_offsets = from_list_array(self._encode_each(texts, 1))
            return ids.to_numpy(), text_offsets
        words, word_indices, text_offsets = pretokenize([texts])
        ids, word_offsets = from_list_array(self._word_ids(words).take(word_indices))
        return ids.to_numpy(), word_offsets[text_offsets]

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be cached first.
            midpoint = len(self._words) // 2
            self._words, self._ids = self._words[:midpoint], self._ids[:midpoint]
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._words) + np.arange(len(miss_indices))
        new_words = words.take(miss_indices)
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_each(new_words, _WORDS_PER_BATCH)]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)

    def _encode_each(self, texts: pa.Array, batch_size: int) -> pa.ListArray:
        id_arrays = [self._ids[:0]]
        for start in range(0, len(texts), batch_size):
            batch = (
                texts[start : start + batch_size]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        return pa.concat_arrays(id_arrays)


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _tokenize(
    docs_df: DataFrame, tokenizer_file: str, end_id: int
) -> tuple[DataFrame, str]:
    """Return the materialized token ids of each row and the narrowest dtype that fits them."""
    definition = Path(tokenizer_file).read_text("utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    id_type = "<u2" if max_token_id < 1 << 16 else "<u4"
    tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.xxhash64("doc_id", "source", "text").alias("draw"),
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
    )
    encode = partial(
        _encode_batches, shared=tokenizer_broadcast, end_id=end_id, id_type=id_type
    )
    tokenized_df = texts_df.mapInArrow(encode, _TOKENIZED_SCHEMA)
    return (
        materialize(tokenized_df.withColumn("row", F.monotonically_increasing_id())),
        id_type,
    )


def _encode_batches(
    batches: Batches, shared: Broadcast, end_id: int, id_type: str
) -> Batches:
    for batch in split_text_batches(batches, _TEXT_BYTES_PER_BATCH):
        # Workers reuse broadcast values across tasks, which also preserves the encoder's cache.
        if "encoder" not in shared.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            shared.value["encoder"] = _CachingEncoder(shared.value["definition"])
        ids, offsets = shared.value["encoder"].encode(batch["text"])
        ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
        lengths = np.diff(offsets) + 1
        yield (
            batch.drop_columns("text")
            .append_column("doc_tokens", pa.array(lengths))
            .append_column("ids", to_binary_array(ids, lengths_to_offsets(lengths)))
        )


def _plan_queues(
    tokenized_df: DataFrame, weights: dict[str | None, float], tokens_per_round: int
) -> tuple[list[str | None], Schedule]:
    """Return the sources with dedicated queues and the schedule. The rest share the last queue."""
    has_weight = F.coalesce(
        F.col("source").isin(list(weights.keys() - {None})), F.lit(None in weights)
    )
    source_sizes_df = tokenized_df.groupBy("source").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    dedicated_sizes = dict(
        source_sizes_df.orderBy(~has_weight, F.desc("tokens"), "source").take(
            len(weights) + MAX_QUEUES
        )
    )
    total_tokens = tokenized_df.agg(F.sum("doc_tokens")).first()[0] or 0
    shared_tokens = total_tokens - sum(dedicated_sizes.values())
    unweighted_tokens = total_tokens - sum(
        dedicated_sizes.get(source, 0) for source in weights
    )
    share_per_token = max(1 - sum(weights.values()), 0) / max(unweighted_tokens, 1)
    shares = [
        weights.get(source, tokens * share_per_token)
        for source, tokens in dedicated_sizes.items()
    ]
    schedule = Schedule.of(
        [*dedicated_sizes.values(), shared_tokens],
        [*shares, shared_tokens * share_per_token],
        tokens_per_round,
    )
    return list(dedicated_sizes), schedule


def _split_into_pieces(
    batches: Batches, schedule: Schedule, sequence_tokens: int, id_type: str
) -> Batches:
    for input_batch in batches:
        for row_slice in slice_by_size(
            input_batch["doc_tokens"].to_numpy(), _TOKENS_PER_BATCH
        ):
            batch = input_batch[row_slice]
            ids, doc_offsets = from_binary_array(batch["ids"], id_type)
            ends = batch["queue_end"].to_numpy()
            output_ranges = _map_to_output_ranges(
                schedule, batch["queue"].to_numpy(), ends - np.diff(doc_offsets), ends
            )
            positions, lengths = _split_at_multiples(*output_ranges, sequence_tokens)
            piece_offsets = lengths_to_offsets(lengths)
            row_indices = np.searchsorted(doc_offsets, piece_offsets[:-1], "right") - 1
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "source": batch["source"].take(row_indices),
                    "start": piece_offsets[:-1] - doc_offsets[row_indices],
                    "length": lengths,
                    "doc_tokens": batch["doc_tokens"].take(row_indices),
                    "sequence_id": positions // sequence_tokens,
                    "offset": positions % sequence_tokens,
                    "ids": to_binary_array(ids.astype("<u4"), piece_offsets),
                }
            )


def _map_to_output_ranges(
    schedule: Schedule, queues: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split queue token ranges by round and return each segment's output offset and length."""
    first_rounds = schedule.round_of(queues, starts)
    last_rounds = schedule.round_of(queues, ends - 1)
    counts = np.minimum(last_rounds - first_rounds + 1, ends - starts)
    row_indices = owners(lengths_to_offsets(counts))
    segment_queues = queues[row_indices]
    rounds = concat_ranges(first_rounds, counts)
    # A queue with a quantum below one token skips rounds, so look up its rounds per token.
    low_rate_indices = np.flatnonzero(
        schedule.quanta[segment_queues] < 1 << _FRACTION_BITS
    )
    rounds[low_rate_indices] = schedule.round_of(
        segment_queues[low_rate_indices],
        concat_ranges(starts, counts)[low_rate_indices],
    )
    tokens_sent = schedule.sent(segment_queues, rounds)
    segment_starts = np.maximum(tokens_sent, starts[row_indices])
    segment_ends = np.minimum(
        schedule.sent(segment_queues, rounds + 1), ends[row_indices]
    )
    return (
        schedule.turn_start(segment_queues, rounds) + segment_starts - tokens_sent,
        segment_ends - segment_starts,
    )


def _split_at_multiples(
    starts: np.ndarray, lengths: np.ndarray, step: int
) -> tuple[np.ndarray, np.ndarray]:
    ends = starts + lengths
    counts = (ends - 1) // step - starts // step + 1
    block_indices = concat_ranges(starts // step, counts)
    range_indices = owners(lengths_to_offsets(counts))
    piece_starts = np.maximum(starts[range_indices], block_indices * step)
    return (
        piece_starts,
        np.minimum(ends[range_indices], (block_indices + 1) * step) - piece_starts,
    )
