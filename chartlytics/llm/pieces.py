"""Token ids of text pieces, each distinct piece encoded once per task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

#: Distinct pieces that are remembered before those that the current texts lack are forgotten.
REMEMBERED = 250_000


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all runs (start, length), one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - ends + lengths, lengths) + np.arange(total)


class PieceCodes:
    """Looks up the ids of pieces and encodes unknown ones with ``encode_all``."""

    def __init__(self, encode_all: Callable[[list], Sequence[Sequence[int]]], most: int = REMEMBERED) -> None:
        self.most = most
        self.encode_all = encode_all
        self.rows: dict = {}
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def keep_only(self, pieces: list) -> None:
        """Forget all but these pieces, which are known."""
        rows = np.fromiter(map(self.rows.__getitem__, pieces), np.int64, len(pieces))
        self.ids = self.ids[spread(self.starts[rows], self.lengths[rows])]
        self.lengths = self.lengths[rows]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.rows = dict(zip(pieces, range(len(pieces)), strict=True))

    def __call__(self, pieces: list) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and the number of ids of each piece."""
        if len(self.rows) > self.most:
            self.keep_only([p for p in dict.fromkeys(pieces) if p in self.rows])
        new = [p for p in dict.fromkeys(pieces) if p not in self.rows]
        if new:
            codes = self.encode_all(new)
            lengths = np.fromiter(map(len, codes), np.int64, len(codes))
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new)), strict=True))
            self.starts = np.append(self.starts, len(self.ids) + np.cumsum(lengths) - lengths)
            self.lengths = np.append(self.lengths, lengths)
            self.ids = np.concatenate([self.ids, *(np.asarray(c, np.uint32) for c in codes)])
        rows = np.fromiter(map(self.rows.__getitem__, pieces), np.int64, len(pieces))
        lengths = self.lengths[rows]
        return self.ids[spread(self.starts[rows], lengths)], lengths
