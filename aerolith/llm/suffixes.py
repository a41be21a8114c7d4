"""Suffix arrays in numpy: sorting by prefix doubling, and common prefixes of neighbours."""

from __future__ import annotations

import numpy as np


def suffix_array(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order; equal ones by place.

    ``data`` holds several texts one after another, and ``ends[i]`` is where the text of byte i ends;
    a suffix ends with its text. Refines as Larsson and Sadakane do: suffixes are sorted by their
    first bytes, then each group of equals is sorted by the ranks of what follows, which doubles the
    sorted length. Groups of one are done and left out of further rounds.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    at = np.arange(n)
    left = ends - at
    head = np.zeros(n, np.uint64)  # seven bytes, then how many of them there are
    for i in range(7):
        shifted = np.zeros(n, np.uint64)
        shifted[: n - i] = data[i:]
        head = (head << np.uint64(8)) | np.where(left > i, shifted, 0).astype(np.uint64)
    head = (head << np.uint64(8)) | np.minimum(left, 7).astype(np.uint64)
    order = np.argsort(head, kind="stable")
    new = np.ones(n, bool)
    new[1:] = head[order[1:]] != head[order[:-1]]
    del head
    # A rank is the place of the first suffix of a group.
    first = np.maximum.accumulate(np.where(new, at, 0))
    rank = np.empty(n, np.int64)
    rank[order] = first
    length, longest = 7, left.max()
    while length < longest:
        alone = new & np.append(new[1:], True)
        open_ = np.flatnonzero(~alone)
        if not len(open_):
            break
        starts = order[open_]
        follows = starts + length
        key = np.where(follows < ends[starts], rank[np.minimum(follows, n - 1)] + 1, 0)
        sorted_ = np.argsort(first[open_] * (n + 1) + key, kind="stable")
        starts, key = starts[sorted_], key[sorted_]
        order[open_] = starts
        split = np.ones(len(open_), bool)
        split[1:] = (key[1:] != key[:-1]) | (first[open_[1:]] != first[open_[:-1]])
        new[open_] = split
        first = np.maximum.accumulate(np.where(new, at, 0))
        rank[starts] = first[open_]
        length *= 2
    return order


def common_prefixes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each place in ``order``, how many bytes its suffix shares with the one before, up to ``most``.

    Kasai's method walks through a text and keeps all but one of the shared bytes from one suffix to
    the next. Here all texts are walked at once, each in its own lane; ``begins`` are their starts.
    """
    shared = np.zeros(len(order), np.int64)
    if len(order) < 2:
        return shared
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    lanes = begins[begins < np.append(begins[1:], len(data))]  # empty texts have no suffix
    now, kept = lanes.copy(), np.zeros(len(lanes), np.int64)
    while len(now):
        where = place[now]
        before = order[np.maximum(where - 1, 0)]
        room = np.minimum(np.minimum(ends[now] - now, ends[before] - before), most)
        room[where == 0] = 0
        kept = np.minimum(kept, room)
        going = np.flatnonzero(kept < room)
        while len(going):
            same = data[now[going] + kept[going]] == data[before[going] + kept[going]]
            going = going[same]
            kept[going] += 1
            going = going[kept[going] < room[going]]
        shared[where] = kept
        now, kept = now + 1, np.maximum(kept - 1, 0)
        inside = now < ends[now - 1]
        now, kept = now[inside], kept[inside]
    return shared
