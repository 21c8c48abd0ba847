"""Minimum bin slack packing over a length histogram (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Each bin is seeded with the longest remaining item. A subset-sum bitset, with one bit per reachable
total, then finds the multiset of lengths that minimises slack. That pattern is repeated while enough
items remain, so the running time and plan size depend on the bin capacity, not on the corpus size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """The placement of ``count`` items of one ``length``, starting at rank ``first`` among items of that length.

    Positions are token offsets into the concatenation of all bins. Items are placed from ``position``
    in groups of ``per_group`` adjacent items, with one group every ``stride`` tokens.
    """

    length: int
    first: int
    count: int
    position: int
    per_group: int
    stride: int


def find_min_slack_fill(histogram: Mapping[int, int], capacity: int) -> Counter[int]:
    """Choose item counts from ``histogram`` that fill ``capacity`` with minimum slack, preferring longer items."""
    reachable, capacity_mask = 1, (2 << capacity) - 1
    steps = []
    for length in sorted(
        (length for length in histogram if length <= capacity), reverse=True
    ):
        steps.append((length, reachable))
        # Binary splitting: batches of 1, 2, 4, ... items can sum to any available count.
        remaining = min(histogram[length], capacity // length)
        batch_size = 1
        while remaining:
            batch_size = min(batch_size, remaining)
            reachable |= (reachable << batch_size * length) & capacity_mask
            remaining = remaining - batch_size
            batch_size = 2 * batch_size
        if reachable >> capacity:
            break

    total = reachable.bit_length() - 1
    selected: Counter[int] = Counter()
    for length, prev_reachable in reversed(steps):
        while not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def plan_bin_packing(
    histogram: Mapping[int, int], capacity: int, max_slack: int
) -> list[Placement]:
    """Plan placements for all items in ``histogram``, which maps lengths from 1 to ``capacity`` to counts.

    Items whose best bin would have more than ``max_slack`` unused tokens are placed contiguously after
    all other bins. Only these overflow items can cross a bin boundary.
    """
    remaining = +Counter(histogram)
    placements: list[Placement] = []
    overflow: dict[int, int] = {}
    end = 0
    while remaining:
        longest = max(remaining)
        pattern = find_min_slack_fill(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        )
        pattern[longest] += 1
        if capacity - sum(pattern.elements()) > max_slack:
            overflow[longest] = remaining.pop(longest)
            continue
        num_bins = min(remaining[length] // count for length, count in pattern.items())
        position = end
        for length, count in sorted(pattern.items(), reverse=True):
            first_rank = histogram[length] - remaining[length]
            placements.append(
                Placement(
                    length, first_rank, count * num_bins, position, count, capacity
                )
            )
            remaining[length] -= count * num_bins
            position += count * length
        remaining = +remaining
        end += num_bins * capacity

    for length, count in overflow.items():
        placements.append(
            Placement(length, histogram[length] - count, count, end, 1, length)
        )
        end += count * length
    return placements
