"""Partition filter for exact set-similarity joins (Deng, Li, Wen and Feng, 2015).

Sets of similar size hash-partition the token universe into the same segments. Two sets that meet the
threshold differ in at most d tokens. If a set allocates a budget of 0, 1 or 2 to each segment,
d + 1 in total, then by the pigeonhole principle some segment differs in fewer tokens than its
budget. In that segment, the two subsets are either equal or differ by one deleted token. Each set
allocates its budget to the segments that produce the fewest candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from hoopline.llm.batches import sizes_to_offsets, concat_ranges
from hoopline.llm.shingles import ShingleSets, mix64
from hoopline.session import register_module_by_value

register_module_by_value(__name__)

# With wider bands, fewer sets belong to two bands, but small sets get more segments than they need.
BAND_RATIO = Fraction(3, 2)
# Extra segments beyond what the threshold requires let a set skip those containing boilerplate.
SLACK_FRACTION = 0.25
INITIAL_VERIFY_BATCH_SIZE = 4


class Segments(NamedTuple):
    """Segment signatures for a batch of sets. Set ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    signatures: np.ndarray
    bounds: np.ndarray
    of_token: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


class SizeBands:
    """Size bands for a Jaccard threshold. A pair is matched in the band of its smaller set.

    Each set therefore belongs to the band for its size, and possibly also to the band below.
    """

    def __init__(self, threshold: float) -> None:
        exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
        if not 0.5 <= exact_threshold <= 1:
            raise ValueError(f"expected a threshold from 0.5 to 1, not {threshold}")
        self._least, self._whole = exact_threshold.as_integer_ratio()
        upper_bounds = [0]
        while upper_bounds[-1] < 1 << 32:
            upper_bounds.append(
                int(upper_bounds[-1] * max(BAND_RATIO, 1 / exact_threshold)) + 1
            )
        self._tops = np.array(upper_bounds)
        max_distances = self.max_distance(self._tops, np.arange(len(upper_bounds)))
        self.segment_counts = ((max_distances + 1) * (1 + SLACK_FRACTION)).astype(
            np.int64
        )

    def similar(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return self._whole * overlap >= self._least * (size_sum - overlap)

    def memberships(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the set index and band of each membership. Empty sets are in band 0."""
        primary_bands = np.searchsorted(self._tops, sizes)
        lowest_bands = np.searchsorted(
            self._tops, -(-sizes * self._least // self._whole)
        )
        replicated = np.flatnonzero(lowest_bands < primary_bands)
        return np.append(np.arange(len(sizes)), replicated), np.append(
            primary_bands, lowest_bands[replicated]
        )

    def max_distance(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between each set and a match in the given band."""
        upper_bounds = self._tops[bands]
        max_match_sizes = np.where(
            sizes > upper_bounds, upper_bounds, sizes * self._whole // self._least
        )
        return (
            (sizes + max_match_sizes)
            * (self._whole - self._least)
            // (self._whole + self._least)
        )

    def segments(self, sets: ShingleSets, bands: np.ndarray) -> Segments:
        """Compute segment signatures. Each is a sum, so deleting a token takes one subtraction."""
        counts = self.segment_counts[bands]
        sizes = sets.sizes
        bounds = sizes_to_offsets(counts)
        local_segment_ids = (sets.tokens >> 33).view(np.int64) * np.repeat(
            counts, sizes
        ) >> 31
        token_segment_ids = np.repeat(bounds[:-1], sizes) + local_segment_ids
        signatures = mix64(concat_ranges(bands << 32, counts))
        np.add.at(signatures, token_segment_ids, sets.tokens)
        return Segments(signatures, bounds, token_segment_ids)


def merge_component_labels(
    sets: ShingleSets, labels: np.ndarray, bands: SizeBands
) -> np.ndarray:
    """Assign each set the minimum label in its connected component.

    Sets are connected if they are similar or share a label. Candidates are verified on their full
    sets only while their labels differ, so near-duplicates need about one comparison each.
    """
    labels = labels.copy()
    verifier = _Verifier(sets, bands)
    members, member_bands = bands.memberships(sets.sizes)
    for band in np.unique(member_bands[member_bands > 0]):
        band_members = members[member_bands == band]
        for probe, candidates in _generate_candidates(
            sets.take(band_members), band, bands
        ):
            probe_id = band_members[probe]
            batch_size = INITIAL_VERIFY_BATCH_SIZE
            candidate_ids = verifier.possible(probe_id, band_members[candidates])
            while len(
                candidate_ids := candidate_ids[
                    labels[candidate_ids] != labels[probe_id]
                ]
            ):
                for match_id in verifier.similar(probe_id, candidate_ids[:batch_size]):
                    min_label, max_label = sorted((labels[probe_id], labels[match_id]))
                    if min_label != max_label:
                        labels[labels == max_label] = min_label
                candidate_ids = candidate_ids[batch_size:]
                batch_size = 4 * batch_size
    return labels


class _InvertedIndex:
    """An inverted index from signatures to the sets that have them."""

    def __init__(self, signatures: np.ndarray, owners: np.ndarray) -> None:
        self.order = np.argsort(signatures)
        self.signatures, self.owners = signatures[self.order], owners[self.order]

    def find(self, probes: _InvertedIndex) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each probe's posting list, in the original probe order."""
        starts, stops = np.empty((2, len(probes.order)), np.int64)
        starts[probes.order] = np.searchsorted(self.signatures, probes.signatures)
        stops[probes.order] = np.searchsorted(
            self.signatures, probes.signatures, "right"
        )
        return starts, stops - starts


def _generate_candidates(
    sets: ShingleSets, band: int, bands: SizeBands
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(probe, candidates)`` for each set in a band with candidates among earlier sets."""
    band_ids = np.full(len(sets.sizes), band)
    segments = bands.segments(sets, band_ids)
    owners = segments.owners
    segment_ids = np.arange(len(segments.signatures))
    subset_index = _InvertedIndex(segments.signatures, owners)
    deletion_signatures = segments.signatures[segments.of_token] - sets.tokens
    deletion_index = _InvertedIndex(deletion_signatures, owners[segments.of_token])

    # A budget of 1 looks up the exact subset. A budget of 2 also allows one insertion or deletion.
    equal = subset_index.find(subset_index)
    longer = deletion_index.find(subset_index)
    shorter = subset_index.find(deletion_index)
    starts = np.concatenate([equal[0], longer[0] + len(owners), shorter[0]])
    lengths = np.concatenate(
        [np.where(equal[1] > 1, equal[1], 0), longer[1], shorter[1]]
    )
    lookup_segments = np.concatenate([segment_ids, segment_ids, segments.of_token])
    needs_second_unit = np.arange(len(lookup_segments)) >= len(segment_ids)

    costs = np.bincount(2 * lookup_segments + needs_second_unit, lengths).reshape(
        len(band_ids), -1, 2
    )
    allocation = _allocate(costs, bands.max_distance(sets.sizes, band_ids) + 1)
    selected = np.flatnonzero(
        (lengths > 0) & (allocation.ravel()[lookup_segments] > needs_second_unit)
    )
    selected = selected[np.argsort(lookup_segments[selected])]
    probes, probe_offsets = np.unique(
        owners[lookup_segments[selected]], return_index=True
    )
    postings = np.concatenate([subset_index.owners, deletion_index.owners])
    for probe, lookups in zip(probes, np.split(selected, probe_offsets[1:])):
        is_candidate = np.zeros(len(band_ids), bool)
        is_candidate[postings[concat_ranges(starts[lookups], lengths[lookups])]] = True
        if is_candidate[:probe].any():
            yield probe, np.flatnonzero(is_candidate[:probe])


def _allocate(costs: np.ndarray, budgets: np.ndarray) -> np.ndarray:
    """Allocate each set's budget greedily by cost. A segment's second unit requires its first."""
    unit_costs = np.maximum.accumulate(costs, axis=2).reshape(len(costs), -1)
    is_allocated = np.zeros(unit_costs.shape, bool)
    cost_order = np.argsort(unit_costs, axis=1, kind="stable")
    np.put_along_axis(
        is_allocated,
        cost_order,
        np.arange(unit_costs.shape[1]) < budgets[:, None],
        axis=1,
    )
    return is_allocated.reshape(costs.shape).sum(axis=2)


class _Verifier:
    def __init__(self, sets: ShingleSets, bands: SizeBands) -> None:
        _, token_ids, counts = np.unique(
            sets.tokens, return_inverse=True, return_counts=True
        )
        self._sets = ShingleSets(token_ids, sets.bounds)
        self._sizes = sets.sizes
        self._bands = bands
        self._shared = np.diff(sizes_to_offsets(counts[token_ids] > 1)[sets.bounds])
        self._marked = np.zeros(len(counts), bool)

    def possible(self, probe_id: int, candidate_ids: np.ndarray) -> np.ndarray:
        """Prune candidates, using each set's non-unique token count as an overlap upper bound."""
        max_overlap = np.minimum(self._shared[probe_id], self._shared[candidate_ids])
        return candidate_ids[
            self._bands.similar(
                max_overlap, self._sizes[probe_id] + self._sizes[candidate_ids]
            )
        ]

    def similar(self, probe_id: int, candidate_ids: np.ndarray) -> np.ndarray:
        probe_tokens = self._sets.tokens[
            self._sets.bounds[probe_id] : self._sets.bounds[probe_id + 1]
        ]
        candidate_sets = self._sets.take(candidate_ids)
        self._marked[probe_tokens] = True
        overlap = np.add.reduceat(
            self._marked[candidate_sets.tokens],
            candidate_sets.bounds[:-1],
            dtype=np.int64,
        )
        self._marked[probe_tokens] = False
        return candidate_ids[
            self._bands.similar(overlap, len(probe_tokens) + self._sizes[candidate_ids])
        ]
