"""Suffix sorting in linear time by grouping suffixes under their Lyndon prefixes.

The first phase starts from groups of suffixes with the same first symbol and takes the groups
in descending order. Every suffix of the group points back at the nearest suffix of a lower
group (its previous smaller one). The suffixes pointed at form new groups right behind what is
left of their own, the more pointers the higher. At the end each group holds the suffixes that
share their longest Lyndon prefix, and groups are in order. The second phase fills each group in
its final order by one walk over the result. Nothing is renamed and nothing recurses.
"""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(symbols: Sequence[int]) -> list[int]:
    """Start positions of all suffixes of ``symbols`` (integers) in lexicographic order."""
    n = len(symbols)
    order = sorted(range(n), key=symbols.__getitem__)
    place = [0] * n  # of each suffix in order
    group = [0] * n  # place where the suffix's group begins
    size = [0] * n  # by that place
    begin = 0
    for at, i in enumerate(order):
        if symbols[i] != symbols[order[begin]]:
            begin = at
        place[i], group[i] = at, begin
        size[begin] += 1
    before = [-1] * n
    end = n
    while end > 0:
        begin = group[order[end - 1]]
        members = order[begin:end]
        members.sort()
        pointers: dict[int, int] = {}
        for i in members:
            p = i - 1
            while p >= 0 and group[p] >= begin:
                p = before[p]
            before[i] = p
            if p >= 0:
                pointers[p] = pointers.get(p, 0) + 1
        end = begin
        if not pointers:
            continue
        by_count: dict[int, list[int]] = {}
        for p, count in pointers.items():
            by_count.setdefault(count, []).append(p)
        for count in sorted(by_count, reverse=True):
            moved: dict[int, int] = {}
            chosen = by_count[count]
            for p in chosen:  # to the back of what is left of the group
                g = group[p]
                back = g + size[g] - 1
                other, at = order[back], place[p]
                order[at], order[back] = other, p
                place[other], place[p] = at, back
                size[g] -= 1
                moved[g] = moved.get(g, 0) + 1
            begins = {g: g + size[g] for g in moved}
            for g, count in moved.items():
                size[begins[g]] = count
            for p in chosen:
                group[p] = begins[group[p]]
    result, filled = [-1] * n, [0] * n
    placed = bytearray(n)

    def put(s: int) -> None:
        while s >= 0 and not placed[s]:
            g = group[s]
            result[g + filled[g]] = s
            filled[g] += 1
            placed[s] = 1
            s = before[s]

    put(n - 1)  # the suffixes after which nothing smaller follows: the chain from the last one
    for at in range(n):
        put(result[at] - 1)
    return result
