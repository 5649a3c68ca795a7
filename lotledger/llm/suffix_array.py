"""Non-recursive, linear-time suffix array construction (Baier, "Linear-time Suffix Sorting", 2016).

Phase one sorts suffixes into groups by their longest Lyndon prefix, which extends to the next smaller
suffix. Phase two induces the order within each group from the suffixes that follow those prefixes.
"""

from __future__ import annotations

import numpy as np

from lotledger.llm.arrays import lengths_to_offsets


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of the byte array ``data``, in lexicographic order."""
    size = len(data)
    group_ids, groups_desc, prev_smaller = _build_lyndon_groups(data)
    next_slot = np.bincount(group_ids, minlength=max(groups_desc, default=0) + 1)
    next_slot[groups_desc] = size + 1 - lengths_to_offsets(next_slot[groups_desc])[1:]
    next_slot = next_slot.tolist()

    # Each suffix whose Lyndon prefix ends where a sorted suffix begins is the smallest unsorted one in its group.
    # These suffixes are found by starting at the preceding position and following the previous-smaller pointers.
    sorted_suffixes = [size] * (size + 1)
    group_ids[-1] = None
    for suffix_start in sorted_suffixes:
        position = suffix_start - 1
        while (group := group_ids[position]) is not None:
            sorted_suffixes[next_slot[group]] = position
            next_slot[group] += 1
            group_ids[position] = None
            position = prev_smaller[position]
    return np.array(sorted_suffixes[1:], np.int64)


def _build_lyndon_groups(data: np.ndarray) -> tuple[list[int], list[int], list[int]]:
    """Return each suffix's group ID, the groups in descending order, and each suffix's previous smaller suffix.

    Suffixes are initially grouped by their first byte. The highest unprocessed group is final; processing it
    appends its prefix to that of each member's previous smaller suffix, which moves to a new group just above
    its old one. ``prev_smaller`` always points to the nearest preceding unprocessed position, so no pointer
    search is needed. Position -1 is the empty suffix, a sentinel that is the only member of the lowest group.
    """
    _, byte_ranks, counts = np.unique(data, return_inverse=True, return_counts=True)
    sorted_positions = np.argsort(data, kind="stable").tolist()
    offsets = lengths_to_offsets(counts).tolist()
    group_ids = [*(byte_ranks + 1).tolist(), 0]
    members = [
        [-1],
        *(sorted_positions[start:end] for start, end in zip(offsets, offsets[1:])),
    ]
    prefix_lengths = [1] * len(members)
    prev_group = list(range(-1, len(members) - 1))
    next_group = list(range(1, len(members) + 1))
    prev_smaller = list(range(-1, len(data)))

    groups_desc = []
    group = len(members) - 1
    while group != group_ids[-1]:
        length = prefix_lengths[group]
        successors = {}
        for position in members[group]:
            if group_ids[position] != group:
                continue
            prev_smaller[position + length] = parent = prev_smaller[position]
            old_group = group_ids[parent]
            if old_group in successors:
                group_ids[parent] = new_group = successors[old_group]
                members[new_group].append(parent)
            else:
                group_ids[parent] = successors[old_group] = new_group = len(members)
                members.append([parent])
                prefix_lengths.append(prefix_lengths[old_group] + length)
                prev_group.append(old_group)
                next_group.append(next_group[old_group])
                prev_group[next_group[old_group]] = new_group
                next_group[old_group] = new_group
        groups_desc.append(group)
        group = prev_group[group]
    return group_ids, groups_desc, prev_smaller
