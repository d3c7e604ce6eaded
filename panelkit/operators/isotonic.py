"""Closest nondecreasing series (isotonic regression, equal weights).

The pool-adjacent-violators pass runs on one series at a time inside an
Arrow-batched ``mapInPandas`` task.  A series is one wide panel row, so the
work is spread by the panel's own partitions with no shuffle, and each
series is bounded by the calendar.
"""

from __future__ import annotations

import numpy as np


def nondecreasing_fit(y: np.ndarray) -> np.ndarray:
    """Least-squares nondecreasing fit of ``y`` (pool adjacent violators)."""
    y = np.asarray(y, dtype=float)
    if (y[1:] >= y[:-1]).all():  # most series never fall
        return y.copy()
    sums: list[float] = []
    counts: list[int] = []
    for v in y.tolist():
        s, c = v, 1
        # Pool while the previous block's mean exceeds this block's mean.
        while sums and sums[-1] * c > s * counts[-1]:
            s += sums.pop()
            c += counts.pop()
        sums.append(s)
        counts.append(c)
    return np.repeat(np.array(sums) / np.array(counts), counts)
