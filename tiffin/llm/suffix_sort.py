"""Sorting the suffixes of many texts by hashes of their prefixes.

Prefix sums of a polynomial give the hash of any stretch of bytes at once. The common
extension of two suffixes is found by binary search over such hashes, so a comparison takes
a number of steps that grows with the logarithm of their length, and a mergesort orders the
suffixes. Neighbours that seem equal are compared byte by byte, in case their hashes collide.
"""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(20250211)
_BASE = int(_random.integers(1 << 62, 1 << 63)) | 5
_SYMBOL = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_VERIFIED_AT_ONCE = 1 << 14


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


class PrefixHashes:
    """Hashes of any stretch of ``data``; equal bytes have equal hashes wherever they lie."""

    def __init__(self, data: np.ndarray):
        self.data = data
        if len(data) > len(PrefixHashes._rising):
            PrefixHashes._rising = _powers(_BASE, 2 * len(data))
            PrefixHashes._falling = _powers(pow(_BASE, -1, 1 << 64), 2 * len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_SYMBOL[data] * self._rising[:len(data)], out=self.sums[1:])

    _rising = _falling = np.ones(1, np.uint64)

    def of(self, starts: np.ndarray, lengths) -> np.ndarray:
        return (self.sums[starts + lengths] - self.sums[starts]) * self._falling[starts]

    def of_all(self, length: int) -> np.ndarray:
        """The hash of every stretch of ``length`` bytes, by where it starts."""
        count = max(0, len(self.data) - length + 1)
        return (self.sums[length:length + count] - self.sums[:count]) * self._falling[:count]

    def common_extension(self, one: np.ndarray, other: np.ndarray, most: int) -> np.ndarray:
        """How many bytes from ``one`` and ``other`` on are equal, up to ``most``."""
        found = np.full(len(one), most)
        rest = np.flatnonzero(self.of(one, most) != self.of(other, most))
        a, b = one[rest], other[rest]
        same = np.zeros(len(rest), np.int64)
        for step in (1 << i for i in reversed(range(most.bit_length()))):
            longer = np.minimum(same + step, most - 1)
            same = np.where(self.of(a, longer) == self.of(b, longer), longer, same)
        found[rest] = same
        return found

    def before(self, one: np.ndarray, other: np.ndarray, most: int, or_equal: bool) -> np.ndarray:
        """Whether the ``most`` bytes from ``one`` sort before those from ``other``."""
        same = self.common_extension(one, other, most)
        at = np.minimum(same, most - 1)
        return np.where(same == most, or_equal, self.data[one + at] < self.data[other + at])


def merge_sort(hashes: PrefixHashes, starts: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """The order of suffixes by group and then by their first ``length`` bytes.

    All merges of one level run together. Groups never mix, so only the one that lies across
    the border of two sorted halves has anything to merge.
    """
    order = np.argsort(groups, kind="stable")
    grouped = groups[order]
    first, last = np.searchsorted(grouped, grouped, "left"), np.searchsorted(grouped, grouped, "right")
    n, half = len(order), 1
    while half < n:
        border = np.arange(half, n, 2 * half)
        border = border[grouped[border - 1] == grouped[border]]
        low = np.maximum(border - half, first[border])
        high = np.minimum(border + half, last[border])
        sizes = high - low
        pair = np.repeat(np.arange(len(border)), sizes)
        place = np.arange(len(pair)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[pair]
        left = place < border[pair]
        mine = starts[order[place]]
        # How many of the other half go before each suffix: those smaller, and equal ones from the left half.
        start = np.where(left, border[pair], low[pair])
        a, b = start.copy(), np.where(left, high[pair], border[pair])
        open_ = np.flatnonzero(a < b)
        while len(open_):
            middle = (a[open_] + b[open_]) // 2
            other, is_left = starts[order[middle]], left[open_]
            goes_first = np.empty(len(open_), bool)
            goes_first[is_left] = hashes.before(other[is_left], mine[open_][is_left], length, False)
            goes_first[~is_left] = hashes.before(other[~is_left], mine[open_][~is_left], length, True)
            a[open_] = np.where(goes_first, middle + 1, a[open_])
            b[open_] = np.where(goes_first, b[open_], middle)
            open_ = open_[a[open_] < b[open_]]
        target = np.where(left, place, place - border[pair] + low[pair]) + a - start
        order[target] = order[place]
        half *= 2
    return order


def repeated(data: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes share their first ``length`` bytes with another one of the same group."""
    found = np.zeros(len(starts), bool)
    if len(starts) < 2:
        return found
    hashes = PrefixHashes(data)
    order = merge_sort(hashes, starts, groups, length)
    one, other = order[:-1], order[1:]
    close = groups[one] == groups[other]
    one, other = one[close], other[close]
    same = hashes.common_extension(starts[one], starts[other], length) == length
    one, other = one[same], other[same]
    windows = np.lib.stride_tricks.sliding_window_view(data, length)
    for at in range(0, len(one), _VERIFIED_AT_ONCE):
        a, b = one[at:at + _VERIFIED_AT_ONCE], other[at:at + _VERIFIED_AT_ONCE]
        equal = (windows[starts[a]] == windows[starts[b]]).all(axis=1)
        found[a[equal]] = found[b[equal]] = True
    return found
