"""Two-stage suffix sorting of short passages, and the repeated windows it reveals."""

from __future__ import annotations

import numpy as np


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """For every suffix, whether it is smaller than the one that starts a byte later."""
    n = len(text)
    differs = np.flatnonzero(text[:-1] != text[1:])
    rises = np.zeros(n, bool)
    if len(differs):
        # a run of equal bytes takes its kind from where it ends
        end = np.searchsorted(differs, np.arange(n))
        inside = end < len(differs)
        at = differs[end[inside]]
        rises[inside] = text[at] < text[at + 1]
    return rises


def _sort_directly(words: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Positions sorted by the ``depth`` bytes that begin there, eight bytes at a time.

    Only positions that are still tied are looked at again.
    """
    order = at[np.argsort(words[at], kind="stable")]
    first = words[order]
    open_ = np.ones(len(order), bool)
    group = np.cumsum(np.concatenate(([0], first[1:] != first[:-1]))) if len(order) else np.empty(0, np.int64)
    for level in range(8, depth, 8):
        same = np.zeros(len(order), bool)
        same[1:] = group[1:] == group[:-1]
        open_ = same.copy()
        open_[:-1] |= same[1:]
        tied = np.flatnonzero(open_)
        if not len(tied):
            break
        key = words[np.minimum(order[tied] + level, len(words) - 1)]
        moved = np.lexsort((key, group[tied]))
        order[tied], key = order[tied[moved]], key[moved]
        new = np.zeros(len(order), np.int64)
        new[tied[1:]] = (key[1:] != key[:-1]) & same[tied[1:]]
        group = group + np.cumsum(new)
    return order


def sorted_suffixes(text: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The wanted positions in the order of their suffixes, exact to ``depth`` bytes.

    Stage one sorts only suffixes that are smaller than their successors. Stage two scans the buckets
    of first bytes in ascending order; each suffix puts its predecessor, if that one is larger, next
    into the predecessor's bucket.
    """
    n = len(text)
    rises = _smaller_than_next(text)
    # a larger suffix is induced by its successor, which must be sorted too, up to the next rise
    ends = np.flatnonzero(rises | (np.arange(n) == n - 1))
    reach = np.zeros(n + 1, np.int64)
    np.add.at(reach, np.flatnonzero(wanted), 1)
    np.add.at(reach, ends[np.searchsorted(ends, np.flatnonzero(wanted))] + 1, -1)
    needed = np.cumsum(reach)[:n] > 0
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    words = np.zeros(n, np.uint64)
    for k in range(8):
        words = (words << np.uint64(8)) | padded[k : k + n]
    seeds = needed & rises
    direct = _sort_directly(words, np.flatnonzero(seeds), depth)
    bounds = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[n - 1]].append(np.array([n - 1]))  # the end of the text is smaller than any byte
    sorted_: list[np.ndarray] = []

    def induce(found: np.ndarray) -> None:
        before = found[found > 0] - 1
        before = before[needed[before] & ~seeds[before]]
        byte = text[before]
        order = np.argsort(byte, kind="stable")
        before, byte = before[order], byte[order]
        cuts = np.flatnonzero(byte[1:] != byte[:-1]) + 1
        for part in np.split(before, cuts) if len(before) else ():
            waiting[text[part[0]]].append(part)

    for byte in range(256):
        while waiting[byte]:  # a run of one byte fills its own bucket step by step
            found = np.concatenate(waiting[byte])
            waiting[byte] = []
            sorted_.append(found)
            induce(found)
        own = direct[bounds[byte] : bounds[byte + 1]]
        if len(own):
            sorted_.append(own)
            induce(own)
    order = np.concatenate(sorted_) if sorted_ else np.empty(0, np.int64)
    return order[wanted[order]]


def repeated_windows(text: np.ndarray, wanted: np.ndarray, size: int) -> np.ndarray:
    """Wanted positions whose next ``size`` bytes also begin at an earlier wanted position."""
    order = sorted_suffixes(text, wanted, size)
    if not len(order):
        return order
    a, b = order[:-1], order[1:]
    same = np.arange(len(a))
    for k in range(size):  # common prefixes of neighbours; most differ within a few bytes
        same = same[text[a[same] + k] == text[b[same] + k]]
        if not len(same):
            break
    new = np.ones(len(order), bool)
    new[same + 1] = False
    begin = np.flatnonzero(new)
    least = np.minimum.reduceat(order, begin)
    return np.sort(order[order != np.repeat(least, np.diff(np.append(begin, len(order))))])
