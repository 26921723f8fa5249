"""Linear-time, non-recursive suffix array construction by grouping (GSACA; Baier, 2016).

A suffix's Lyndon prefix extends to the next smaller suffix. Suffixes with different Lyndon prefixes are ordered by
those prefixes, and suffixes with the same prefix are ordered by what follows it. It is therefore enough to sort the
groups of equal prefixes, then induce the order within each group from the suffixes that are already sorted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain


def build_suffix_array(text: Sequence[int]) -> list[int]:
    """Return suffix start offsets in lexicographic order. Symbols are small non-negative integers, such as bytes."""
    group, prev_smaller, prefix_end, descending_groups = _lyndon_groups(text)
    buckets: dict[int, list[int]] = {
        group_id: [] for group_id in reversed(descending_groups)
    }
    # Starting from the empty suffix, each sorted suffix induces those whose Lyndon prefix ends immediately before it.
    for suffix in chain([len(text)], chain.from_iterable(buckets.values())):
        start = suffix - 1
        while prefix_end[start] == suffix:
            buckets[group[start]].append(start)
            start = prev_smaller[start]
    return list(chain.from_iterable(buckets.values()))


def _lyndon_groups(
    text: Sequence[int],
) -> tuple[list[int], list[int], list[int], list[int]]:
    """Return each suffix's group, previous smaller suffix and prefix end, plus the groups in descending order.

    Suffixes are initially grouped by first symbol. The highest unprocessed group is final: each member's prefix is
    appended to that of its previous smaller suffix, which moves to a new group just above its old one. Index -1, the
    extra last entry of each list, is a sentinel for a suffix that precedes the text and is smaller than all others.
    """
    alphabet_size = max(text, default=0) + 1
    group = [*text, alphabet_size]
    prev_smaller = list(range(-1, len(text)))
    prefix_end = list(range(1, len(text) + 2))
    members: list[list[int]] = [[] for _ in range(alphabet_size + 1)]
    for start, symbol in enumerate(text):
        members[symbol].append(start)
    subgroups: dict[int, list[int]] = {}
    descending_groups = []
    for current_group in _iter_groups_descending(
        sorted(set(text), reverse=True), subgroups
    ):
        old_to_new: dict[int, int] = {}
        for start in members[current_group]:
            if group[start] == current_group:
                smaller = prev_smaller[start]
                prefix_end[smaller] = stop = prefix_end[start]
                prev_smaller[stop] = smaller
                old_group = group[smaller]
                if old_group in old_to_new:
                    group[smaller] = new_group = old_to_new[old_group]
                    members[new_group].append(smaller)
                else:
                    group[smaller] = old_to_new[old_group] = new_group = len(members)
                    members.append([smaller])
                    subgroups.setdefault(old_group, []).append(new_group)
        if old_to_new:
            descending_groups.append(current_group)
    prefix_end[-1] = -1
    return group, prev_smaller, prefix_end, descending_groups


def _iter_groups_descending(
    initial_groups: list[int], subgroups: dict[int, list[int]]
) -> Iterator[int]:
    """Yield groups in descending order as they split. Subgroups rank above their parent, the earliest highest."""
    for root in initial_groups:
        stack = [(root, iter(subgroups.get(root, ())))]
        while stack:
            for child in stack[-1][1]:
                if child in subgroups:
                    stack.append((child, iter(subgroups[child])))
                    break
                yield child
            else:
                yield stack.pop()[0]
