"""K-d trees over the letter counts of words, for finding words one edit apart.

An edit adds a letter, removes one or does both, so it moves a word by at most two in the sum of
the differences of its counts. Every node of a tree splits its words by the count of one letter. A search
goes into a side's box only if the word can get there with the letters that it may still gain and lose.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Letters whose codes end in the same five bits share a coordinate, which can only bring words closer.
COORDINATES = 32


def letters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    return codes.reshape(len(words), -1)


def letter_counts(rows: np.ndarray) -> np.ndarray:
    """How often each coordinate's letters occur in each row of code points; more than 255 count as 255."""
    places = np.arange(len(rows))[:, None] * COORDINATES + (rows & np.uint32(COORDINATES - 1)).astype(np.int64)
    counts = np.bincount(places.ravel(), minlength=len(rows) * COORDINATES).reshape(-1, COORDINATES)
    return np.minimum(counts, 255).astype(np.int16)


@dataclass
class LetterTree:
    """``letter`` of each node is -1 in a leaf; a word goes to ``left`` if its count is at most ``limit``, else to the node after it."""

    letter: np.ndarray
    limit: np.ndarray
    left: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, leaf: int) -> LetterTree:
        """Split until a leaf has at most ``leaf`` words or only words with the same letters."""
        nodes, waiting = [[-1, 0, 0]], [(0, np.arange(len(counts)))]
        while waiting:
            node, rows = waiting.pop()
            if len(rows) <= leaf:
                continue
            own = counts[rows]
            letter = int(own.var(axis=0).argmax())
            values = own[:, letter]
            limit = int(np.median(values))
            limit -= limit == values.max()
            low = values <= limit
            if low.all() or not low.any():
                continue
            nodes[node] = [letter, limit, len(nodes)]
            waiting += [(len(nodes), rows[low]), (len(nodes) + 1, rows[~low])]
            nodes += [[-1, 0, 0], [-1, 0, 0]]
        return cls(*np.array(nodes).T)

    def reach(self, counts: np.ndarray, gain: int, lose: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (leaf, rows of ``counts``) for all leaves that rows reach by gaining and losing so many letters."""
        rows = np.arange(len(counts))
        waiting = [(0, rows, np.full(len(rows), gain), np.full(len(rows), lose))]
        while waiting:
            node, rows, gains, losses = waiting.pop()
            if self.letter[node] < 0:
                yield node, rows
                continue
            over = counts[rows, self.letter[node]] - self.limit[node]
            # To the left a word must lose what it has over the limit, to the right gain what it lacks.
            for side, lost, gained in ((0, np.maximum(over, 0), 0), (1, 0, np.maximum(1 - over, 0))):
                inside = (lost <= losses) & (gained <= gains)
                if inside.any():
                    waiting.append((self.left[node] + side, rows[inside], (gains - gained)[inside], (losses - lost)[inside]))


def one_edit(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether two rows of code points, whose lengths differ by at most one, differ by exactly one letter in order."""
    if left.shape[1] == right.shape[1]:
        return (left != right).sum(axis=1) == 1
    if left.shape[1] > right.shape[1]:
        left, right = right, left
    whole = np.ones((len(left), 1), bool)
    before = np.hstack([whole, np.logical_and.accumulate(left == right[:, :-1], axis=1)])
    after = np.hstack([np.logical_and.accumulate((left == right[:, 1:])[:, ::-1], axis=1)[:, ::-1], whole])
    return (before & after).any(axis=1)


#: Letters compared at once.
_AT_ONCE = 1 << 22


def near_pairs(queries: np.ndarray, points: np.ndarray, leaf: int = 32) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query, point) rows one edit apart, both given as code points of one length each."""
    longer = points.shape[1] - queries.shape[1]
    gain, lose = int(longer >= 0), int(longer <= 0)
    own, asked = letter_counts(points), letter_counts(queries)
    tree = LetterTree.fit(own, leaf)
    members = dict(tree.reach(own, 0, 0))
    for node, rows in tree.reach(asked, gain, lose):
        held = members.get(node, rows[:0])
        step = max(1, _AT_ONCE // max(1, len(held) * max(COORDINATES, points.shape[1])))
        for first in range(0, len(rows) if len(held) else 0, step):
            part = rows[first : first + step]
            apart = np.abs(asked[part][:, None] - own[held][None]).sum(axis=2)
            query, point = np.nonzero(apart <= gain + lose)
            query, point = part[query], held[point]
            fits = one_edit(queries[query], points[point])
            yield query[fits], point[fits]
