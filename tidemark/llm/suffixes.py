"""Suffix array of a text by grouping suffixes, in linear time.

Suffixes are grouped by their Lyndon prefixes: the groups are taken from the
greatest to the smallest, and each passes its rank on to the nearest smaller
suffixes before it, which form finer groups.  The finished groups then give the
order directly, without sorting renamed texts again.
"""

from __future__ import annotations


def suffix_array(text: bytes) -> list[int]:
    """Start of every suffix of ``text``, in ascending order of the suffixes."""
    n = len(text) + 1  # the empty suffix is the smallest
    members: dict[int, set[int]] = {0: {n - 1}}
    end = {0: 1}  # of the group that starts at a place of the array, and back
    begin = {1: 0}
    by_byte: dict[int, list[int]] = {}
    for i, byte in enumerate(text):
        by_byte.setdefault(byte, []).append(i)
    group = [0] * n  # place where each suffix's group starts
    place = 1
    for byte in sorted(by_byte):
        own = by_byte[byte]
        members[place], end[place], begin[place + len(own)] = set(own), place + len(own), place
        for i in own:
            group[i] = place
        place += len(own)

    smaller = [-1] * n  # nearest earlier suffix of a smaller group
    while place:
        place = begin[place]
        pointing: dict[int, int] = {}
        for i in sorted(members.pop(place)):
            j = i - 1
            while j >= 0 and group[j] >= place:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                pointing[j] = pointing.get(j, 0) + 1
        # Those that more of the group point to are greater within their own group.
        finer: dict[tuple[int, int], list[int]] = {}
        for j, times in pointing.items():
            finer.setdefault((-times, group[j]), []).append(j)
        for (_, old), moved in sorted(finer.items()):
            rest = members[old]
            if len(moved) == len(rest):
                continue
            rest.difference_update(moved)
            last = end[old]
            new = last - len(moved)
            members[new], end[new], begin[last] = set(moved), last, new
            end[old], begin[new] = new, old
            for j in moved:
                group[j] = new

    order = [-1] * n
    order[0] = n - 1
    free = list(range(n))  # next open place of each group
    open_ = [True] * n
    open_[n - 1] = False
    for i in range(n):
        j = order[i] - 1
        while j >= 0 and open_[j]:
            order[free[group[j]]] = j
            free[group[j]] += 1
            open_[j] = False
            j = smaller[j]
    return order[1:]
