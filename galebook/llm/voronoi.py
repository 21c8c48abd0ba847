"""One step of the metric-space similarity join: partition a region of sets into the Voronoi cells of a few pivots.

Jaccard distance is a metric, and two sets are linked if it is at most ``radius``. A region contains *residents*
(members assigned to it) and *replicas*, and is responsible for every link that involves a resident. Each
resident is assigned to the cell of its nearest pivot. By the triangle inequality, any set linked to it is at
most ``2 * radius`` further from that pivot than from its own nearest one, so the members inside this window
are replicated into the cell (Jacox and Samet, 2008; Silva and Reed, 2012).

When only connected components are needed, links within a known component are skipped. Residents in their
pivot's component get separate cells, which only receive replicas from other components. A large cluster of
near-duplicates thus costs a few distance computations per member rather than one per pair.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np

from galebook.llm.arrays import RaggedArray, mix64, lengths_to_offsets

PIVOTS = 8
# Links are tested in integer arithmetic. Windows use floats, so they are widened to absorb rounding error.
_EPSILON = 1e-9


@dataclass(frozen=True)
class LinkRule:
    """The minimum ``similarity`` for a link. Unless ``every_link`` is set, only connectivity must be preserved."""

    similarity: Fraction
    every_link: bool = False


@dataclass(frozen=True)
class Region:
    """A partition of ``nodes`` and their shingle ``sets``. ``groups`` labels the known connected components."""

    nodes: np.ndarray
    sets: list[np.ndarray]
    resident: np.ndarray
    groups: np.ndarray

    def is_settled(self) -> bool:
        """Return whether nothing is left to connect: the region has no residents or only one component."""
        return not self.resident.any() or bool((self.groups == self.groups[0]).all())

    def knowing(self, links: np.ndarray) -> Region:
        """Return a copy of the region, merging the components connected by ``links`` between its nodes."""
        node_to_index = {node: index for index, node in enumerate(self.nodes.tolist())}
        groups = self.groups.copy()
        for a, b in links.tolist():
            groups[groups == groups[node_to_index[b]]] = groups[node_to_index[a]]
        return replace(self, groups=groups)


@dataclass(frozen=True)
class RegionSplit:
    """The ``links`` found for the pivots, one node pair per row, and the ``cells`` to search for the rest."""

    links: np.ndarray
    cells: list[Region]


def join_region(region: Region, rule: LinkRule) -> np.ndarray:
    """Return the region's links, one node pair per row, by splitting it until no residents are left to process."""
    pending = [region]
    links = [np.empty((0, 2), np.int64)]
    while pending:
        region = pending.pop()
        if not region.is_settled():
            residents = np.flatnonzero(region.resident)
            pivots = residents[
                mix64(region.nodes[residents].astype(np.uint64)).argsort()[:PIVOTS]
            ]
            split = split_region(region, pivots, rule)
            pending += split.cells
            links.append(split.links)
    return np.concatenate(links)


def split_region(region: Region, pivots: np.ndarray, rule: LinkRule) -> RegionSplit:
    """Compare all members with those at the ``pivots`` indexes, then partition the non-pivot members into cells.

    Each pivot gets three cells, in pivot order: one for the residents linked to it, one for the other
    residents in its component, and one for the rest.
    """
    intersection, union = _intersection_and_union_sizes(region.sets, pivots)
    linked = (
        intersection * rule.similarity.denominator >= union * rule.similarity.numerator
    )
    links, groups = (_list_links if rule.every_link else _merge_linked_groups)(
        region, pivots, linked
    )
    remaining = np.ones(len(groups), bool)
    remaining[pivots] = False
    if not remaining.any():
        return RegionSplit(links, [])

    distances = 1 - intersection / union
    window = 2 * float(1 - rule.similarity) + _EPSILON
    nearest_pivot = distances.argmin(axis=0)
    min_distance = distances.min(axis=0)
    cells = []
    for index, pivot in enumerate(pivots):
        is_assigned = region.resident & (nearest_pivot == index)
        in_window = distances[index] <= min_distance + window
        in_other_group = groups != groups[pivot]
        labels = np.where(in_other_group, groups, region.nodes[pivot])
        for is_resident, is_replica in (
            (
                is_assigned & linked[index],
                in_other_group & (distances[index] <= window),
            ),
            (
                is_assigned & ~linked[index] & ~in_other_group,
                in_other_group & in_window,
            ),
            (is_assigned & ~linked[index] & in_other_group, in_window),
        ):
            members = np.flatnonzero(remaining & (is_resident | is_replica))
            sets = [region.sets[member] for member in members]
            cells.append(
                Region(
                    region.nodes[members], sets, is_resident[members], labels[members]
                )
            )
    return RegionSplit(links, cells)


def _intersection_and_union_sizes(
    sets: list[np.ndarray], pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes, with one row per pivot and one column per non-empty set."""
    all_sets = RaggedArray(
        np.concatenate(sets), lengths_to_offsets([len(shingles) for shingles in sets])
    )
    intersection = np.empty((len(pivots), len(sets)), np.int64)
    for row, pivot in zip(intersection, pivots):
        candidates = sets[pivot].take(
            sets[pivot].searchsorted(all_sets.values), mode="clip"
        )
        row[:] = all_sets.sums(candidates == all_sets.values)
    return (
        intersection,
        all_sets.lengths + all_sets.lengths[pivots, None] - intersection,
    )


def _list_links(
    region: Region, pivots: np.ndarray, linked: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all links of the pivots. Components are left unmerged so that no later link is skipped."""
    rows, members = np.nonzero(linked & (region.nodes[pivots, None] != region.nodes))
    return (
        np.stack([region.nodes[pivots[rows]], region.nodes[members]], axis=1),
        region.groups,
    )


def _merge_linked_groups(
    region: Region, pivots: np.ndarray, linked: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one link from each pivot to each adjacent component, and the merged component labels."""
    groups, links = region.groups, []
    for pivot, is_neighbour in zip(pivots, linked):
        external_neighbours = np.flatnonzero(is_neighbour & (groups != groups[pivot]))
        if len(external_neighbours):
            adjacent_groups, first_indices = np.unique(
                groups[external_neighbours], return_index=True
            )
            links += [
                (region.nodes[pivot], node)
                for node in region.nodes[external_neighbours[first_indices]]
            ]
            groups = np.where(np.isin(groups, adjacent_groups), groups[pivot], groups)
    return np.array(links, np.int64).reshape(-1, 2), groups
