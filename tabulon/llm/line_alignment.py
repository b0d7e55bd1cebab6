"""Longest common subsequence of two lists, with bit vectors."""

from __future__ import annotations

from math import isqrt


def common_lines(left: list, right: list) -> list[int]:
    """Positions in ``left`` of a longest common subsequence with ``right``.

    A bit vector holds a row of the usual table. Only every k-th row is kept and those between are computed again on the way
    back, so that memory grows with the square root of a list's length, times the other's.
    """
    same = 0
    while same < min(len(left), len(right)) and left[same] == right[same]:
        same += 1
    known = set(left[same:]) & set(right[same:])
    a, b = ([i for i in range(same, len(side)) if side[i] in known] for side in (left, right))
    masks = {}
    for column, i in enumerate(a):
        masks[left[i]] = masks.get(left[i], 0) | 1 << column
    full, step = (1 << len(a)) - 1, isqrt(len(b)) + 1

    def rows(row: int, first: int, last: int):
        yield row
        for i in b[first:last]:
            match = row & masks[right[i]]
            row = (row + match | row - match) & full
            yield row

    saved = [row for n, row in enumerate(rows(full, 0, len(b))) if n % step == 0]
    found, column, at = [], len(a) - 1, len(b)
    while column >= 0 and at > 0:
        first = (at - 1) // step * step
        part = list(rows(saved[first // step], first, at))
        while column >= 0 and at > first:
            if part[at - first] >> column & 1:
                column -= 1
            else:
                at -= 1
                if part[at - first] >> column & 1:
                    found.append(a[column])
                    column -= 1
    return [*range(same), *reversed(found)]
