"""Exact Jaccard self-join on word shingles, using PartEnum signatures to generate candidates.

1. Deduplicate identical sets, and prune sets with too many singleton shingles (those found in no
   other set) to reach the similarity threshold.
2. Bucket the remaining sets by their rarest signatures. Similar sets share at least one bucket.
3. Compare each set with one hub, the set with the highest `typical` score in its buckets. This
   connects most of a near-duplicate group, however large, with one comparison per member.
4. Skip buckets whose members are already connected. In the others, compare members outside the
   largest component with the rest, in tiles of bounded size. Candidate pairs exist only within a
   tile's task, which emits only verified edges.

Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.llm.arrays import (
    Batches,
    lengths_to_offsets,
    to_list_array,
    pair_hashes,
    slice_by_size,
    row_sums,
    sliding_reduce,
    from_list_array,
)
from pagetide.llm.corpus import (
    ROW_KEY,
    unique_column_name,
    select_keyed_texts,
    steps,
    with_joined_results,
)
from pagetide.llm.partenum import PartEnum
from pagetide.llm.text import TextBuffer, split_text_batches
from pagetide.llm.tiles import compare_buckets
from pagetide.operators.components import find_connected_components
from pagetide.storage import Materialize, materialize, scratch

SHINGLE_WORDS = 5
THRESHOLD = 0.8

_SHINGLES_PER_BATCH = 500_000
_EDGES_PER_TASK = 1_000_000
_SAMPLED_SHINGLES_SCHEMA = "doc_id long, text_hash long, shingles array<long>"
_PROFILES_SCHEMA = (
    "doc_id long, text_hash long, size long, digest binary, shingles array<long>"
)
_SIGNATURES_SCHEMA = (
    "set_id long, doc_id long, size long, reach long, signatures array<long>"
)


def assign_similarity_groups(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the minimum `doc_id` in the row's connected component.

    Documents are connected if their Jaccard similarity is at least `threshold`. Words are
    ASCII-lowercased before comparison. A text shorter than `shingle_words` forms a single shingle.
    A null or blank text has no shingles and matches nothing. Rows sharing a `doc_id` are treated as
    one document with the edges of all its texts, and a null id gets a null `component_id`.

    Texts are never truncated, other columns are preserved, and empty input returns an empty result.
    """
    return with_joined_results(
        docs,
        _compute_row_components(docs, PartEnum(threshold), shingle_words),
        lambda result: result,
        lambda result: {"n_shingles": result["size"], "component_id": result.component},
    )


def find_similar_pairs(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the member documents of those sets.

    Each set is represented by its minimum `doc_id`. Pairs have `doc_id` <= `other_id` and their
    `jaccard` similarity. Members map `doc_id` to `representative_id`. A group of n near-duplicates
    can produce O(n^2) pairs, so prefer `assign_similarity_groups` if only the groups are needed.
    """
    scheme = PartEnum(threshold)
    with steps(docs.sparkSession) as store:
        profiles, sets, bucketed_sets = _bucket_shingle_sets(
            docs, scheme, shingle_words, store
        )
        singleton_components = bucketed_sets.withColumn("component", F.col("set_id"))
        edges = compare_buckets(
            singleton_components, sets, scheme, store, every_link=True
        )
        return materialize(edges.distinct()), materialize(
            _map_to_representatives(profiles, sets).distinct()
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the document with the minimum `doc_id` in each group, plus all rows with a null id.

    Rows with the same non-null id and text are deduplicated.
    """
    hash_col = unique_column_name(docs, "text_hash")
    components = _compute_row_components(docs, PartEnum(threshold), shingle_words)
    representatives = components.filter("doc_id = component").select(
        "doc_id", F.col("text_hash").alias(hash_col)
    )
    deduplicated = (
        docs.withColumn(hash_col, F.xxhash64("text"))
        .dropDuplicates(["doc_id", hash_col])
        .join(representatives, ["doc_id", hash_col], "left_semi")
    )
    return docs.filter("doc_id IS NULL").unionByName(deduplicated.drop(hash_col))


def _compute_row_components(docs: DataFrame, scheme: PartEnum, width: int) -> DataFrame:
    """Compute the shingle set `size` and connected `component` for each `ROW_KEY`."""
    with steps(docs.sparkSession) as store:
        profiles, sets, bucketed_sets = _bucket_shingle_sets(docs, scheme, width, store)
        initial_edges = _map_to_representatives(profiles, sets).union(
            _find_hub_edges(bucketed_sets, sets, scheme, store)
        )
        roots = _find_connected_components(initial_edges, store)
        labelled_sets = store(_with_component(bucketed_sets, roots))
        remaining_edges = compare_buckets(
            labelled_sets, sets, scheme, store, every_link=False
        )
        roots = _find_connected_components(
            roots.union(remaining_edges.select("doc_id", "other_id")), store
        )
        return materialize(
            _with_component(profiles.select(*ROW_KEY, "size").distinct(), roots)
        )


def _bucket_shingle_sets(
    docs: DataFrame, scheme: PartEnum, width: int, store: Materialize
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row profiles, the distinct candidate shingle sets, and their bucket signatures."""
    with scratch(docs.sparkSession) as store_temp:
        profiles = store_temp(
            _build_profiles(select_keyed_texts(docs), scheme, width, store_temp)
        )
        sets = store(
            profiles.filter("digest IS NOT NULL")
            .groupBy("digest", "size")
            .agg(F.min("doc_id").alias("doc_id"), F.first("shingles").alias("shingles"))
            .withColumn("set_id", F.monotonically_increasing_id())
        )
        profiles = store(profiles.drop("shingles"))
    with scratch(docs.sparkSession) as store_temp:
        return (
            profiles,
            sets,
            store(_select_rarest_signatures(sets, scheme, store_temp)),
        )


def _build_profiles(
    texts: DataFrame, scheme: PartEnum, width: int, store: Materialize
) -> DataFrame:
    # A sample of a text's shingles can be enough to rule out any match. Texts that pass this
    # prefilter have all their shingles counted before signatures are computed.
    share = 1.25 * (1 - scheme.numerator / scheme.denominator)
    sampled = texts.mapInArrow(
        partial(_sample_shingles_by_hash, width=width, share=share),
        _SAMPLED_SHINGLES_SCHEMA,
    )
    return (
        texts.join(store(_count_singleton_shingles(sampled, ROW_KEY)), ROW_KEY, "left")
        .fillna({"private": 0})
        .mapInArrow(
            partial(_profile_batches, width=width, scheme=scheme), _PROFILES_SCHEMA
        )
    )


def _count_singleton_shingles(sets: DataFrame, key_cols: list[str]) -> DataFrame:
    """Count each row's shingles that occur in no other row. Rows with none are omitted."""
    return (
        sets.select(*key_cols, F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            *(F.max(name).alias(name) for name in key_cols),
        )
        .filter("holders = 1")
        .groupBy(key_cols)
        .agg(F.count("*").alias("private"))
    )


def _select_rarest_signatures(
    sets: DataFrame, scheme: PartEnum, store: Materialize
) -> DataFrame:
    """Return each set's required signatures and a `typical` score based on their frequency."""
    n_shared = F.col("size") - F.col("private")
    with scratch(sets.sparkSession) as store_temp:
        set_signatures = store_temp(
            sets.join(
                store_temp(_count_singleton_shingles(sets, ["set_id"])),
                "set_id",
                "left",
            )
            .fillna({"private": 0})
            .filter(scheme.similar(n_shared, F.col("size"), n_shared))
            .mapInArrow(partial(_compute_signatures, scheme=scheme), _SIGNATURES_SCHEMA)
        )
        postings = set_signatures.select(
            "set_id", F.posexplode("signatures").alias("place", "signature")
        )
        counts = store_temp(postings.groupBy("signature").count().filter("count > 1"))
        shared_postings = store(postings.join(counts, "signature"))
        set_sizes = store(set_signatures.drop("signatures"))
    return (
        shared_postings.groupBy("set_id")
        .agg(F.collect_list(F.struct("count", "signature", "place")).alias("shared"))
        .join(set_sizes, "set_id")
        .mapInArrow(
            partial(_prune_signatures, scheme=scheme),
            f"{_SIGNATURES_SCHEMA}, typical double",
        )
    )


def _find_hub_edges(
    bucketed_sets: DataFrame, sets: DataFrame, scheme: PartEnum, store: Materialize
) -> DataFrame:
    """Return an edge from each set to the top-scoring hub in its buckets, if they are similar."""
    members = bucketed_sets.select(
        "set_id", "typical", F.explode("signatures").alias("signature")
    )
    hubs = store(
        members.groupBy("signature").agg(
            F.max_by("set_id", "typical").alias("hub"), F.max("typical").alias("rank")
        )
    )
    hub_assignments = (
        members.join(hubs, "signature")
        .filter("set_id != hub")
        .groupBy("set_id")
        .agg(F.max_by("hub", "rank").alias("hub"))
    )
    hub_sets = sets.selectExpr(
        "set_id AS hub", "doc_id AS other_id", "shingles AS others"
    )
    overlap = F.size(F.array_intersect("shingles", "others")).cast("long")
    return (
        hub_assignments.join(hub_sets, "hub")
        .join(sets, "set_id")
        .filter(scheme.similar(overlap, F.col("size"), F.size("others")))
        .select("doc_id", "other_id")
    )


def _map_to_representatives(profiles: DataFrame, sets: DataFrame) -> DataFrame:
    representatives = sets.selectExpr("digest", "doc_id AS representative_id")
    return profiles.join(representatives, "digest").select(
        "doc_id", "representative_id"
    )


def _find_connected_components(edges: DataFrame, store: Materialize) -> DataFrame:
    """Map each `node` to its `root`, first contracting edges per partition to cut global passes."""
    edges = store(edges.toDF("node", "root").filter("node != root"))
    n_partitions = edges.count() // _EDGES_PER_TASK + 1
    return find_connected_components(
        edges.repartition(n_partitions).mapInArrow(
            _contract_edges, "node long, root long"
        )
    )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.select(*df.columns, F.coalesce("root", "doc_id").alias("component"))


def _iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingle hashes in ascending order."""
    words = TextBuffer(pc.ascii_lower(texts)).words()
    hashes = words.hashes()
    shingles = sliding_reduce(hashes, width, pair_hashes)
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < width:
            yield sliding_reduce(hashes[start:end], end - start, pair_hashes)
        else:
            ordered = np.sort(shingles[start : end - width + 1])
            yield np.append(ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]])


def _sample_shingles_by_hash(batches: Batches, width: int, share: float) -> Batches:
    """Sample each text's shingles, keeping those in the lowest `share` of the hash range."""
    for batch in split_text_batches(batches):
        samples = [
            hashes[hashes < share * 2.0**64]
            for hashes in _iter_shingle_sets(batch["text"], width)
        ]
        yield batch.select(ROW_KEY).append_column(
            "shingles", _to_hash_list_array(samples)
        )


def _profile_batches(batches: Batches, width: int, scheme: PartEnum) -> Batches:
    """Yield each text's shingle count, plus its shingles and digest if it could have a match."""
    for batch in split_text_batches(batches):
        sets = list(_iter_shingle_sets(batch["text"], width))
        sizes = np.array([len(shingles) for shingles in sets])
        n_shared = sizes - batch["private"].to_numpy()
        has_id = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        is_candidate = has_id & scheme.similar(n_shared, sizes, n_shared)
        sets = [
            shingles if keep else shingles[:0]
            for shingles, keep in zip(sets, is_candidate, strict=True)
        ]
        digests = [
            blake2b(shingles, digest_size=16).digest() if len(shingles) else None
            for shingles in sets
        ]
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ROW_KEY},
                "size": sizes,
                "digest": pa.array(digests, pa.binary()),
                "shingles": _to_hash_list_array(sets),
            }
        )


def _split_set_batches(batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in slice_by_size(batch["size"].to_numpy(), _SHINGLES_PER_BATCH):
            yield batch[row_slice]
        pa.default_memory_pool().release_unused()


def _compute_signatures(batches: Batches, scheme: PartEnum) -> Batches:
    for batch in _split_set_batches(batches):
        reaches = scheme.reach(batch["size"].to_numpy(), batch["private"].to_numpy())
        signatures = [
            scheme.signatures(shingles.values.to_numpy().view(np.uint64), reach)
            for shingles, reach in zip(batch["shingles"], reaches.tolist(), strict=True)
        ]
        yield (
            batch.select(["set_id", "doc_id", "size"])
            .append_column("reach", pa.array(reaches))
            .append_column("signatures", _to_hash_list_array(signatures))
        )


def _prune_signatures(batches: Batches, scheme: PartEnum) -> Batches:
    for batch in _split_set_batches(batches):
        shared_postings, offsets = from_list_array(batch["shared"])
        counts, signatures, positions = (
            field.to_numpy() for field in shared_postings.flatten()
        )
        is_required = np.zeros(len(shared_postings), bool)
        sizes = batch["size"].to_pylist()
        reaches = batch["reach"].to_pylist()
        for size, reach, (start, end) in zip(
            sizes, reaches, pairwise(offsets), strict=True
        ):
            order = start + np.lexsort([signatures[start:end], counts[start:end]])
            is_required[order] = scheme.needed(size, reach, positions[order])
        lengths = row_sums(is_required, offsets)
        # Break ties by hashed id so that all buckets in a group select the same hub.
        tie_break = pair_hashes(batch["doc_id"].to_numpy(), lengths) / 2.0**90
        hub_scores = (
            row_sums(np.log(counts) * is_required, offsets, np.float64) / sizes
            + tie_break
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("set_id", "doc_id", "size", "reach")},
                "signatures": to_list_array(
                    signatures[is_required], lengths_to_offsets(lengths)
                ),
                "typical": hub_scores,
            }
        ).filter(lengths > 0)


def _contract_edges(batches: Batches) -> Batches:
    """Replace a partition's edges with one edge from each node to its component's minimum node."""
    edges = [
        np.column_stack([column.to_numpy() for column in batch.columns])
        for batch in batches
    ]
    if not edges:
        return
    nodes, endpoints = np.unique(np.concatenate(edges).ravel(), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    root = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    yield pa.record_batch({"node": nodes, "root": nodes[root]})


def _to_hash_list_array(rows: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        np.concatenate(rows).view(np.int64),
        lengths_to_offsets([len(row) for row in rows]),
    )
