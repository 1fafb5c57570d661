"""Compare sets that share a signature without shuffling candidate pairs.

Each bucket is assigned to a candidate group (`arena`), keyed by the component with the most members
in the bucket. The buckets of a near-duplicate cluster therefore share a group, and a set is
shuffled once per group rather than once per signature. Sets in the dominant component need not be
compared with each other. The remaining sets (the probes) are split into blocks, as is the group as
a whole. A tile pairs one probe block with one member block.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pagetide.llm.arrays import (
    lengths_to_offsets,
    owners,
    concat_ranges,
    row_sums,
    from_list_array,
)
from pagetide.llm.partenum import PartEnum
from pagetide.storage import Materialize

# Limit shingles per block to bound memory use, and sets per block to bound runtime.
BLOCK_SHINGLES = 250_000
BLOCK_SETS = 100

_EDGES_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "other_id": pa.int64(), "jaccard": pa.float64()}
)


def compare_buckets(
    set_signatures: DataFrame,
    sets: DataFrame,
    scheme: PartEnum,
    store: Materialize,
    every_link: bool,
) -> DataFrame:
    """Return edges between similar sets in different components that share a signature.

    Unless `every_link` is set, a tile skips edges between components it has already connected.
    """
    candidates = store(_build_candidate_groups(set_signatures, store))
    is_probe = F.col("component") != F.col("arena")
    block_fraction = F.greatest(F.col("size") / BLOCK_SHINGLES, F.lit(1 / BLOCK_SETS))
    grid_sizes = store(
        candidates.groupBy("arena").agg(
            F.ceil(F.sum(F.when(is_probe, block_fraction))).alias("rows"),
            F.ceil(F.sum(block_fraction)).alias("columns"),
        )
    )
    candidate_sets = store(
        candidates.join(grid_sizes, "arena").join(
            sets.select("set_id", "shingles"), "set_id"
        )
    )

    def hash_to_block(block_count_col: str) -> Column:
        return F.pmod(F.xxhash64("set_id"), F.col(block_count_col))

    def explode_blocks(block_count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(block_count_col) - 1))

    def group_by_tile(df: DataFrame, row: Column, column: Column) -> GroupedData:
        tiled = df.select("*", row.alias("row"), column.alias("column"))
        return tiled.toDF(*tiled.columns).groupBy("arena", "row", "column")

    def compare(probes: pa.Table, members: pa.Table) -> pa.Table:
        return _compare_tile(probes, members, scheme, every_link)

    probes = group_by_tile(
        candidate_sets.where(is_probe), hash_to_block("rows"), explode_blocks("columns")
    )
    members = group_by_tile(
        candidate_sets, explode_blocks("rows"), hash_to_block("columns")
    )
    return probes.cogroup(members).applyInArrow(
        compare, from_arrow_schema(_EDGES_SCHEMA)
    )


def _build_candidate_groups(set_signatures: DataFrame, store: Materialize) -> DataFrame:
    """Return one row per set and group, with its signatures that span multiple components."""
    members = set_signatures.withColumn("signature", F.explode("signatures"))
    bucket_groups = store(
        members.groupBy("signature", "component")
        .agg(F.sum(F.col("typical") + 1).alias("weight"))
        .groupBy("signature")
        .agg(
            F.max_by("component", "weight").alias("arena"),
            F.count("*").alias("components"),
        )
        .where("components > 1")
    )
    return (
        members.select("set_id", "signature")
        .join(bucket_groups, "signature")
        .groupBy("set_id", "arena")
        .agg(F.collect_list("signature").alias("signatures"))
        .join(set_signatures.drop("signatures", "typical"), "set_id")
    )


def _compare_tile(
    probes: pa.Table, members: pa.Table, scheme: PartEnum, every_link: bool
) -> pa.Table:
    edges = [_EDGES_SCHEMA.empty_table()]
    if not len(probes) or not len(members):
        return edges[0]
    sets = pa.concat_tables([members, probes.cast(members.schema)])
    set_id, doc_id, size, max_match_size, dominant_component = (
        sets[name].to_numpy() for name in ("set_id", "doc_id", "size", "reach", "arena")
    )
    component = sets["component"].to_numpy().copy()
    is_dominant = component == dominant_component
    index = _SignatureIndex(members["signatures"])
    shingles = _ShingleSets(sets["shingles"])
    for probe, signatures in enumerate(probes["signatures"], len(members)):
        candidates = index.holders(signatures.values.to_numpy())
        # A pair of probes occurs in both orders, so use set_id to compare it only once.
        should_compare = (
            is_dominant[candidates] | (set_id[candidates] < set_id[probe])
        ) & (component[candidates] != component[probe])
        candidates = candidates[
            should_compare
            & (size[candidates] <= max_match_size[probe])
            & (size[probe] <= max_match_size[candidates])
        ]
        overlap = shingles.overlaps(probe, candidates)
        match_idx = np.flatnonzero(
            scheme.similar(overlap, size[candidates], size[probe])
        )
        if not len(match_idx):
            continue
        if not every_link:
            matched_components, first_idx = np.unique(
                component[candidates[match_idx]], return_index=True
            )
            component[np.isin(component, matched_components)] = component[probe]
            match_idx = match_idx[first_idx]
        candidates = candidates[match_idx]
        overlap = overlap[match_idx]
        endpoints = np.minimum(doc_id[candidates], doc_id[probe]), np.maximum(
            doc_id[candidates], doc_id[probe]
        )
        jaccard = overlap / (size[candidates] + size[probe] - overlap)
        edges.append(pa.table([*endpoints, jaccard], schema=_EDGES_SCHEMA))
    return pa.concat_tables(edges).combine_chunks()


class _SignatureIndex:
    def __init__(self, signature_lists: pa.ChunkedArray):
        signatures, offsets = from_list_array(signature_lists)
        order = np.argsort(signatures.to_numpy())
        self._signatures = signatures.to_numpy()[order]
        self._rows = owners(offsets)[order]

    def holders(self, signatures: np.ndarray) -> np.ndarray:
        """Return the indices of rows containing any of the given signatures."""
        starts, ends = (
            self._signatures.searchsorted(signatures, side)
            for side in ("left", "right")
        )
        return np.flatnonzero(
            np.bincount(self._rows[concat_ranges(starts, ends - starts)])
        )


class _ShingleSets:
    def __init__(self, shingle_lists: pa.ChunkedArray):
        shingles, self._bounds = from_list_array(shingle_lists)
        self._codes = shingles.dictionary_encode().indices.to_numpy()

    def overlaps(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Count the shingles that `row` shares with each of `other_rows`."""
        shingle_mask = np.zeros(len(self._codes), bool)
        shingle_mask[self._codes[self._bounds[row] : self._bounds[row + 1]]] = True
        sizes = self._bounds[other_rows + 1] - self._bounds[other_rows]
        return row_sums(
            shingle_mask[self._codes[concat_ranges(self._bounds[other_rows], sizes)]],
            lengths_to_offsets(sizes),
        )
