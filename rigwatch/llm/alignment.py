"""Pairwise sequence alignment: patience diff for lines and Smith-Waterman for words."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise

import numpy as np

MATCH = 2
MISMATCH = -1
GAP = -1

Pair = tuple[int, int]


def patience_diff(new: Sequence[Hashable], old: Sequence[Hashable]) -> list[Pair]:
    """Return the ``(new, old)`` index pairs of matching lines, increasing in both indices.

    Common prefixes and suffixes are matched first. Lines that are unique on each side then act as anchors:
    their longest increasing subsequence is matched, and the process repeats on the gaps between those anchors.
    """
    matches: list[Pair] = []
    gaps = [((-1, -1), (len(new), len(old)))]
    while gaps:
        (i, j), (end_i, end_j) = gaps.pop()
        while i + 1 < end_i and j + 1 < end_j and new[i + 1] == old[j + 1]:
            i, j = i + 1, j + 1
            matches.append((i, j))
        while i + 1 < end_i and j + 1 < end_j and new[end_i - 1] == old[end_j - 1]:
            end_i, end_j = end_i - 1, end_j - 1
            matches.append((end_i, end_j))
        if anchors := [
            (i + 1 + a, j + 1 + b)
            for a, b in _longest_increasing_subsequence(
                _find_anchors(new[i + 1 : end_i], old[j + 1 : end_j])
            )
        ]:
            matches += anchors
            bounds = pairwise([(i, j), *anchors, (end_i, end_j)])
            gaps += [
                (low, high)
                for low, high in bounds
                if low[0] + 1 < high[0] and low[1] + 1 < high[1]
            ]
    return sorted(matches)


def _find_anchors(new: Sequence[Hashable], old: Sequence[Hashable]) -> list[Pair]:
    new_counts = Counter(new)
    old_counts = Counter(old)
    old_indices = {line: j for j, line in enumerate(old) if old_counts[line] == 1}
    return [
        (i, old_indices[line])
        for i, line in enumerate(new)
        if new_counts[line] == 1 and line in old_indices
    ]


def _longest_increasing_subsequence(pairs: list[Pair]) -> list[Pair]:
    """Find the longest subsequence of pairs with an increasing second index, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: list[int | None] = []
    for index, (_, j) in enumerate(pairs):
        pile = bisect_left(pile_tops, j, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [index]
    subsequence = []
    current = pile_tops[-1] if pile_tops else None
    while current is not None:
        subsequence.append(pairs[current])
        current = predecessors[current]
    return subsequence[::-1]


def smith_waterman(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score, and its start and exclusive end offsets in the passage."""
    score, query_end, end = _find_best_alignment_end(query, passage)
    _, _, length = _find_best_alignment_end(
        query[:query_end][::-1], passage[:end][::-1]
    )
    return score, end - length, end


def _find_best_alignment_end(
    query: np.ndarray, passage: np.ndarray
) -> tuple[int, int, int]:
    """Fill the score matrix row by row. With a linear gap penalty, horizontal gaps reduce to a running maximum."""
    gap_penalties = -GAP * np.arange(len(passage) + 1)
    row = np.zeros_like(gap_penalties)
    best = (0, 0, 0)
    for query_end, word in enumerate(query, 1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
        )
        row = np.maximum.accumulate(np.maximum(row, 0) + gap_penalties) - gap_penalties
        if row[end := int(row.argmax())] > best[0]:
            best = (int(row[end]), query_end, end)
    return best
