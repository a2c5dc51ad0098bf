"""Sequence packing plans built from a length histogram, splitting items only where that saves significant padding.

Some histograms pack poorly without splitting: items of 1,100 tokens leave sequences of 2,048 almost half empty.
Such items are split so that one more fits per sequence, here into 1,024 and 76, and the patterns are recomputed.
"""

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from earshot.llm.cutting_stock import merge_lengths, plan_patterns


class Plan(NamedTuple):
    """A packing plan: distinct ``lengths``, their size classes (``rooms``), ``demand`` per class, and the patterns."""

    lengths: np.ndarray
    rooms: np.ndarray
    demand: np.ndarray
    patterns: list[tuple[np.ndarray, int]]

    @classmethod
    def of(
        cls, histogram: Mapping[int, int], capacity: int, max_classes: int
    ) -> "Plan":
        """Build a plan from a mapping of length to item count."""
        lengths, counts = np.array(sorted(histogram.items()), np.int64).reshape(-1, 2).T
        size_classes, demand = merge_lengths(lengths, counts, max_classes)
        return cls(
            lengths, size_classes, demand, plan_patterns(size_classes, demand, capacity)
        )

    def classes(self) -> list[tuple[int, int]]:
        """Pair each length with the size class it is rounded up to."""
        return list(
            zip(
                self.lengths.tolist(),
                self.rooms[self.rooms.searchsorted(self.lengths)].tolist(),
            )
        )

    def runs(self) -> list[tuple[int, ...]]:
        """Return the range of item ranks assigned to each size class of each pattern."""
        runs = []
        next_rank = np.cumsum(self.demand) - self.demand
        next_sequence = 0
        for pattern, n_sequences in self.patterns:
            for idx in np.flatnonzero(pattern):
                last_rank = next_rank[idx] + n_sequences * pattern[idx] - 1
                runs.append(
                    tuple(
                        map(
                            int,
                            (
                                self.rooms[idx],
                                next_rank[idx],
                                last_rank,
                                next_sequence,
                                pattern[idx],
                            ),
                        )
                    )
                )
            next_rank = next_rank + n_sequences * pattern
            next_sequence = next_sequence + n_sequences
        return runs

    def awkward_lengths(self, capacity: int, max_padding: float) -> set[int]:
        """Return the lengths in the emptiest patterns that push padding over ``max_padding`` plus one sequence."""
        fills = sorted(
            ((pattern @ self.rooms, bins, pattern) for pattern, bins in self.patterns),
            key=lambda p: p[0],
        )
        excess, to_split = (
            sum(bins * ((1 - max_padding) * capacity - fill) for fill, bins, _ in fills)
            - capacity,
            set(),
        )
        for fill, bins, pattern in fills:
            if excess <= 0:
                break
            wasteful = {
                size
                for size in self.rooms[pattern > 0].tolist()
                if capacity % size > max_padding * capacity
            }
            excess, to_split = (
                excess - bool(wasteful) * bins * (capacity - fill),
                to_split | wasteful,
            )
        return {
            length for length, size in self.classes() if size in to_split and length > 1
        }


def plan_with_cuts(
    histogram: Mapping[int, int], capacity: int, max_classes: int, max_padding: float
) -> tuple[Plan, dict[int, list[int]]]:
    """Return a plan with a padding ratio of roughly ``max_padding`` or less, and the parts of each split length."""

    def split_length(length: int) -> list[int]:
        head_length = capacity // (capacity // length + 1)
        return [head_length, length - head_length]

    parts_by_length = {length: [length] for length in histogram}
    while True:
        counts = Counter()
        for length, parts in parts_by_length.items():
            for part in parts:
                counts[part] += histogram[length]
        plan = Plan.of(counts, capacity, max_classes)
        if not (to_split := plan.awkward_lengths(capacity, max_padding)):
            return plan, {
                length: parts
                for length, parts in parts_by_length.items()
                if len(parts) > 1
            }
        for parts in parts_by_length.values():
            parts[:] = [
                subpart
                for part in parts
                for subpart in (split_length(part) if part in to_split else [part])
            ]
