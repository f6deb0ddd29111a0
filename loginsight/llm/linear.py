"""Sparse rows and the online learner that the text classifiers share."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Rows:
    """Rows of a sparse matrix: ``index`` and ``value`` of row k lie in ``begin[k]:begin[k + 1]``."""

    begin: np.ndarray
    index: np.ndarray
    value: np.ndarray

    def __len__(self) -> int:
        return len(self.begin) - 1

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row number (from 0), index and value of every entry of the chosen rows."""
        size = self.begin[rows + 1] - self.begin[rows]
        owner = np.repeat(np.arange(len(rows)), size)
        at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(self.begin[rows], size)
        return owner, self.index[at], self.value[at]

    @staticmethod
    def of(indexes: list[np.ndarray], values: list[np.ndarray]) -> Rows:
        begin = np.concatenate(([0], np.cumsum([len(x) for x in indexes]))).astype(np.int64)
        empty = [np.zeros(0, np.int64)]
        return Rows(begin, np.concatenate(indexes or empty).astype(np.int64), np.concatenate(values or empty).astype(np.float64))


class Ftrl:
    """Follow the regularised leader, each weight with its own step and an elastic-net penalty."""

    def __init__(self, shape: tuple[int, ...], rate: float, l1: float, l2: float):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.lead, self.squares, self.weights = np.zeros(shape), np.zeros(shape), np.zeros(shape)

    def step(self, gradient: np.ndarray) -> None:
        squares = self.squares + gradient * gradient
        self.lead += gradient - (np.sqrt(squares) - np.sqrt(self.squares)) / self.rate * self.weights
        self.squares = squares
        shrunk = np.sign(self.lead) * self.l1 - self.lead
        self.weights = np.where(np.abs(self.lead) <= self.l1, 0.0, shrunk / ((1 + np.sqrt(squares)) / self.rate + self.l2))
