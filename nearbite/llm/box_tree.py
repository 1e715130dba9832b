"""A packed R-tree over whole-number vectors, searched by inner product.

Rows are tiled by one coordinate after the other (sort-tile-recursive packing),
so a leaf's rows lie close together.  Every node has a bounding box.  A box and
a query give an interval of inner products, coordinate by coordinate, that
holds the scores of all rows inside.
"""

from __future__ import annotations

from heapq import heappop, heappush
from math import ceil, inf

import numpy as np

# Rows of a leaf and children of an inner node.
LEAF, FAN = 64, 8


def tiled(vectors: np.ndarray, rows: np.ndarray, leaf: int, axis: int = 0) -> list[np.ndarray]:
    """``rows`` in tiles of at most ``leaf`` rows, cut along ``axis`` and those after it."""
    leaves, axes = ceil(len(rows) / leaf), vectors.shape[1] - axis
    if leaves <= 1 or not axes:
        return [rows[at:at + leaf] for at in range(0, len(rows), leaf)]
    slabs = ceil(leaves ** (1 / axes))
    rows = rows[np.argsort(vectors[rows, axis], kind="stable")]
    size = ceil(leaves / slabs) * leaf
    return [tile for at in range(0, len(rows), size) for tile in tiled(vectors, rows[at:at + size], leaf, axis + 1)]


class BoxTree:
    """Rows of (id, label, vector); a leaf holds one label only."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, leaf: int = LEAF, fan: int = FAN):
        tiles = [tile for label in np.unique(labels)
                 for tile in tiled(vectors, np.flatnonzero(labels == label), leaf)]
        order = np.concatenate(tiles)
        self.ids, self.vectors = ids[order], vectors[order]
        ends = np.cumsum([len(tile) for tile in tiles])
        self.first, self.last = [0, *ends[:-1].tolist()], ends.tolist()
        boxes = [(vectors[t].min(axis=0), vectors[t].max(axis=0), labels[t[0]], labels[t[0]]) for t in tiles]
        self.leaves = done = len(tiles)
        at = 0
        while done - at > 1:
            for first in range(at, done, fan):
                last = min(first + fan, done)
                low, high, label_low, label_high = zip(*boxes[first:last])
                boxes.append((np.min(low, axis=0), np.max(high, axis=0), min(label_low), max(label_high)))
                self.first.append(first)
                self.last.append(last)
            at, done = done, len(boxes)
        self.low, self.high, self.label_low, self.label_high = (np.array(part) for part in zip(*boxes))

    def intervals(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The smallest and largest score that each query can have in each node."""
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T

    def search(self, query: np.ndarray, bounds: tuple[np.ndarray, np.ndarray], own_id: int, label: int, same: bool,
               windows: list[tuple[float, float]], k: int) -> list[list[tuple[int, int]]]:
        """For each window of scores, its ``k`` best rows as (-score, id), ties by the smaller id.

        ``bounds`` are the query's intervals.  Only rows of the same label
        count, or only those of other labels; the row ``own_id`` never does.
        Nodes come in the order of their largest possible score.  A node is
        left out if its scores lie outside all windows or strictly below the
        k-th best row so far.
        """
        low, high = min(w[0] for w in windows), max(w[1] for w in windows)
        if same:
            usable = (self.label_low <= label) & (self.label_high >= label)
        else:
            usable = (self.label_low != label) | (self.label_high != label)
        usable = (usable & (bounds[1] >= low) & (bounds[0] <= high)).tolist()
        most = bounds[1].tolist()
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        root = len(most) - 1
        waiting = [(-most[root], root)] if usable[root] else []
        while waiting:
            bound, node = heappop(waiting)
            if -bound < low:
                break
            first, last = self.first[node], self.last[node]
            if node >= self.leaves:
                for child in range(first, last):
                    if usable[child] and most[child] >= low:
                        heappush(waiting, (-most[child], child))
                continue
            scores = self.vectors[first:last] @ query
            at = np.flatnonzero((scores >= low) & (scores <= high))
            if not len(at):
                continue
            rows = [(-s, i) for s, i in zip(scores[at].tolist(), self.ids[first + at].tolist()) if i != own_id]
            for own, (least, greatest) in zip(found, windows):
                own += [row for row in rows if least <= -row[0] <= greatest]
                own.sort()
                del own[k:]
            # What every window would turn away need not be looked at.
            low = min(-own[-1][0] if len(own) == k else w[0] for own, w in zip(found, windows))
        return found


EVERY_SCORE = (-inf, inf)
