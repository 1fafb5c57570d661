"""Generate PartEnum signatures. Any two sufficiently similar sets share at least one.

Based on Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (VLDB 2006). Similar sets
fall in the same or adjacent size bands and have a bounded Hamming distance. For each band, the
feature domain is split into partitions, and each partition into `CELLS` cells. Each leave-one-out
subset of a partition's cells yields a signature: the hash of the set's features in those cells.
A single differing feature leaves one of a partition's signatures unchanged, so changing all of them
takes at least two. Each band has enough partitions that similar sets must match in one.

The extra partitions allow prefix filtering, which drops a set's most frequent signatures (those
from empty cells and boilerplate). With signatures in ascending frequency order, a set needs only a
prefix long enough to guarantee a match with every similar set.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from pagetide.llm.arrays import pair_hashes, concat_ranges

CELLS = 3


class PartEnum:
    """Signature scheme for a Jaccard threshold. A band is identified by its maximum set size."""

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self.numerator, self.denominator = (
            Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
        )

    def similar(self, overlap, size, other_size):
        """Return whether two sets meet the threshold. Accepts scalars, arrays or Columns."""
        return (
            overlap * self.denominator >= (size + other_size - overlap) * self.numerator
        )

    def reach(self, size: np.ndarray, num_exclusive: np.ndarray) -> np.ndarray:
        """Return the maximum size of a similar set, given the count of features in no other set."""
        return (size - num_exclusive) * (
            self.numerator + self.denominator
        ) // self.numerator - size

    def signatures(self, features: np.ndarray, max_match_size: int) -> np.ndarray:
        """Return a set's signatures, ordered by band, partition and omitted cell."""
        signatures = []
        for band in self._bands(len(features), max_match_size):
            cell_sums = np.zeros(self._partitions(band) * CELLS, np.uint64)
            np.add.at(
                cell_sums,
                (features % np.uint64(len(cell_sums))).view(np.int64),
                features,
            )
            subset_sums = (
                np.repeat(cell_sums.reshape(-1, CELLS).sum(axis=1), CELLS) - cell_sums
            )
            signatures.append(
                pair_hashes(subset_sums, (band << 32) + np.arange(len(cell_sums)))
            )
        return np.concatenate(signatures)

    def needed(self, size: int, max_match_size: int, shared: np.ndarray) -> np.ndarray:
        """Return a mask of the shared signatures required for candidate generation.

        `shared` holds indices into `signatures`, sorted in a global order common to all sets. This
        guarantees that two similar sets both retain the rarest signature they share.
        """
        is_required = np.zeros(len(shared), bool)
        band_offset = 0
        for band in self._bands(size, max_match_size):
            num_partitions = self._partitions(band)
            band_indices = np.flatnonzero(
                (shared >= band_offset)
                & (shared < band_offset + num_partitions * CELLS)
            )
            partition_ids = (shared[band_indices] - band_offset) // CELLS
            counts = np.bincount(partition_ids, minlength=num_partitions)
            # Changing a partition's first signature costs one difference; the last costs another.
            ranks = np.empty(len(band_indices), np.int64)
            ranks[np.argsort(partition_ids, kind="stable")] = concat_ranges(
                CELLS - counts, counts
            )
            cost = (ranks == 0) | (ranks == CELLS - 1)
            unshared_cost = np.count_nonzero(counts < CELLS) + np.count_nonzero(
                counts == 0
            )
            prefix_cost = unshared_cost + np.cumsum(cost) - cost
            is_required[band_indices] = prefix_cost <= self._differences(
                size, min(max_match_size, band)
            )
            band_offset += num_partitions * CELLS
        return is_required

    def _bands(self, size: int, max_match_size: int) -> Iterator[int]:
        """Yield the set's band, and the next if it may hold a match. Pairs join in the higher."""
        band_min = 1
        while band_min <= max(size, max_match_size):
            band_max = max(
                band_min * self.denominator // self.numerator, band_min * 9 // 8
            )
            if band_max >= size:
                yield band_max
            band_min = band_max + 1

    def _differences(self, size: int, other_size: int) -> int:
        """Return the maximum Hamming distance between two similar sets of the given sizes."""
        slack = self.denominator - self.numerator
        return (size + other_size) * slack // (self.denominator + self.numerator)

    def _partitions(self, band: int) -> int:
        """Return the partition count: 25% more than can fully differ, plus a few for small sets."""
        return self._differences(band, band) * 5 // 8 + 3
