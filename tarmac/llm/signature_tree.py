"""Similar pairs among some sets, found with a tree of signatures.

A set's signature is a bitmap with the bits its tokens hash to. Nodes of the
tree combine up to ``FAN`` children: the OR of their bitmaps, the range of
their set sizes, and the largest number of tokens lost to shared bits. Two
nodes can hold a similar pair only if their common bits, plus the tokens that
may share them, reach the overlap that their smallest sets need. The traversal
follows pairs of nodes from the root down and compares the sets that remain.
"""

from __future__ import annotations

import numpy as np

FAN = 16
#: Node pairs handled at once.
PAIRS = 1 << 16


class _Level:
    def __init__(self, bits, low, high, lost, first, last):
        self.bits, self.low, self.high, self.lost, self.first, self.last = bits, low, high, lost, first, last

    def above(self) -> "_Level":
        at = np.arange(0, len(self.low), FAN)
        return _Level(
            np.bitwise_or.reduceat(self.bits, at, axis=0), np.minimum.reduceat(self.low, at), np.maximum.reduceat(self.high, at),
            np.maximum.reduceat(self.lost, at), self.first[at], np.maximum.reduceat(self.last, at),
        )


class SetForest:
    """Sets joined by the links found so far."""

    def __init__(self, n: int):
        self.root, self.links = np.arange(n), []

    def join(self, i: int, j: int) -> None:
        a, b = self.root[i], self.root[j]
        if a != b:
            self.root[self.root == max(a, b)] = min(a, b)
            self.links.append((i, j))


def _signatures(sets: list[np.ndarray]) -> _Level:
    sizes = np.array([len(s) for s in sets])
    width = max(64, 1 << int(4 * sizes.max() - 1).bit_length())
    bits = np.zeros((len(sets), width // 64), np.uint64)
    lost = np.zeros(len(sets), np.int64)
    for i, s in enumerate(sets):
        marks = np.zeros(width, bool)
        marks[(s >> np.uint64(20)).astype(np.int64) & (width - 1)] = True
        bits[i] = np.packbits(marks).view(np.uint64)
        lost[i] = len(s) - np.count_nonzero(marks)
    n = np.arange(len(sets))
    return _Level(bits, sizes, sizes, lost, n, n)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` hundredths of their union."""
    short, long = (a, b) if len(a) <= len(b) else (b, a)
    if 100 * len(short) < percent * len(long):
        return False
    at = np.minimum(np.searchsorted(long, short), len(long) - 1)
    common = int(np.count_nonzero(long[at] == short))
    return 100 * common >= percent * (len(a) + len(b) - common)


def link_sets(sets: list[np.ndarray], percent: int, sides: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that join the sets as all similar pairs would, without naming every pair.

    ``sides`` (0 or 1 per set) limits the search to pairs across the sides.
    Pairs already joined through others are not compared. Sets are sorted
    arrays of distinct hashes, none empty.
    """
    # Similar sets tend to share their smallest hash, so they are neighbours in this order.
    order = sorted(range(len(sets)), key=lambda i: (int(sets[i][0]), len(sets[i])))
    sets = [sets[i] for i in order]
    side = None if sides is None else sides[order]
    forest = SetForest(len(sets))
    for i in range(1, len(sets)):
        if (side is None or side[i] != side[i - 1]) and similar(sets[i - 1], sets[i], percent):
            forest.join(i - 1, i)
    levels = [_signatures(sets)]
    while len(levels[-1].low) > 1:
        levels.append(levels[-1].above())
    todo = [(len(levels) - 1, np.zeros((1, 2), np.int64))]
    while todo:
        depth, pairs = todo.pop()
        level, (i, j) = levels[depth], pairs.T
        need = percent * (level.low[i] + level.low[j]) / (100 + percent)
        fits = (100 * level.high[i] >= percent * level.low[j]) & (100 * level.high[j] >= percent * level.low[i])
        i, j, need = i[fits], j[fits], need[fits]
        common = np.bitwise_count(level.bits[i] & level.bits[j]).sum(axis=1, dtype=np.int64) + np.minimum(level.lost[i], level.lost[j])
        i, j = i[common >= need - 1e-9], j[common >= need - 1e-9]
        if depth == 0:
            for a, b in zip(i.tolist(), j.tolist()):
                if a < b and forest.root[a] != forest.root[b] and (side is None or side[a] != side[b]) and similar(sets[a], sets[b], percent):
                    forest.join(a, b)
            continue
        # Nodes whose sets are all joined already have nothing left to find.
        at = np.arange(0, len(sets), FAN**depth)
        low, high = np.minimum.reduceat(forest.root, at), np.maximum.reduceat(forest.root, at)
        open_ = (low[i] != high[i]) | (low[j] != high[j]) | (low[i] != low[j])
        i, j = i[open_], j[open_]
        below, step = len(levels[depth - 1].low), np.arange(FAN)
        a = np.broadcast_to((i[:, None] * FAN + step)[:, :, None], (len(i), FAN, FAN)).reshape(-1)
        b = np.broadcast_to((j[:, None] * FAN + step)[:, None, :], (len(i), FAN, FAN)).reshape(-1)
        keep = (a <= b) & (b < below) & (a < below)
        children = np.column_stack([a[keep], b[keep]])
        todo += [(depth - 1, children[k : k + PAIRS // levels[0].bits.shape[1] + 1]) for k in range(0, len(children), PAIRS // levels[0].bits.shape[1] + 1)]
    return [(order[a], order[b]) for a, b in forest.links]
