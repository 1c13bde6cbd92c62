"""Python work on groups of rows that Spark has sorted together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def whole_groups(batches: Iterator[pd.DataFrame], key: str, rows: int = 20_000) -> Iterator[pd.DataFrame]:
    """Frames of about ``rows`` rows that never cut a group, from batches in
    which the rows of each ``key`` follow each other."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) < rows:
            continue
        frame = pd.concat(held, ignore_index=True)
        keys = frame[key].to_numpy()
        last = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        if last:
            yield frame.iloc[:last]
        held = [frame.iloc[last:]]
    if held:
        yield pd.concat(held, ignore_index=True)


def pairs_within(keys: np.ndarray, most: int = 200_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions ``(left, right)`` of all pairs of rows with the same key, in
    portions of about ``most`` pairs; equal keys follow each other."""
    ends = np.flatnonzero(np.r_[keys[1:] != keys[:-1], True]) + 1
    end_of = np.repeat(ends, np.diff(np.r_[0, ends]))
    following = end_of - np.arange(len(keys)) - 1
    total = np.cumsum(following)
    start = 0
    while start < len(keys):
        done = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, done + most, side="right")))
        counts = following[start:stop]
        left = np.repeat(np.arange(start, stop), counts)
        first = np.repeat(np.cumsum(counts) - counts, counts)
        yield left, left + 1 + np.arange(len(left)) - first
        start = stop


def linked_to(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the first row it is connected to by the links."""
    label = np.arange(n)
    while True:
        smallest = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, smallest)
        np.minimum.at(new, right, smallest)
        new = np.minimum(new, new[new])
        if np.array_equal(new, label):
            return label
        label = new
