"""Keeps the best rows of many groups while a task's rows go by."""

from __future__ import annotations

import numpy as np

ROOM = 1 << 18


class Combiner:
    """The ``k`` best rows of each group: highest score first, then smallest other numbers.

    Rows are whole numbers: group, score and what breaks ties.  What cannot be among a
    group's best is dropped on arrival, the rest is cut back whenever ``ROOM`` rows wait.
    """

    def __init__(self, groups: int, k: int, others: int = 1):
        self.k = k
        self.floor = np.full(groups, np.iinfo(np.int64).min)
        self.waiting, self.new = [np.zeros((2 + others, 0), np.int64)], 0

    def add(self, group: np.ndarray, score: np.ndarray, *others: np.ndarray) -> None:
        keep = score >= self.floor[group]
        self.waiting.append(np.stack([group, score, *others])[:, keep])
        self.new += int(keep.sum())
        if self.new > ROOM:
            self.best()

    def best(self) -> np.ndarray:
        """The best rows so far, one array per column, in order."""
        rows = np.concatenate(self.waiting, axis=1)
        # ~x falls as x rises and cannot overflow.
        rows = rows[:, np.lexsort((*rows[:1:-1], ~rows[1], rows[0]))]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        last = rows[:, place == self.k - 1]
        self.floor[last[0]] = last[1]
        self.waiting, self.new = [rows[:, place < self.k]], 0
        return self.waiting[0]
