"""Whole groups from a stream of record batches sorted by a key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that end where a group ends, with the offsets at which their groups begin and end.

    Rows of equal ``key``, which may not be null, must follow one another. A group that goes
    on in the next batch waits for it.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        last = len(keys) - int(np.argmax(keys[::-1] != keys[-1])) if keys[0] != keys[-1] else 0
        if waiting and (last or waiting[-1][key][-1].as_py() != keys[0]):
            if last:
                waiting.append(batch.slice(0, last))
            yield _table(waiting, key)
            waiting = [batch.slice(last)]
        elif last:
            yield _table([batch.slice(0, last)], key)
            waiting = [batch.slice(last)]
        else:
            waiting.append(batch)
    if waiting:
        yield _table(waiting, key)


def _table(batches: list[pa.RecordBatch], key: str) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    keys = table[key].to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def least_reachable(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """For each row the smallest id among the rows it is linked with, directly or not.

    ``linked`` is a boolean matrix over the rows; a link in either direction counts.
    """
    found = ids.copy()
    linked = linked | linked.T
    left = linked.any(axis=1)
    while left.any():
        reached = np.zeros(len(ids), bool)
        edge = np.array([np.argmax(left)])
        reached[edge] = True
        while len(edge):
            near = linked[edge].any(axis=0) & ~reached
            reached |= near
            edge = np.flatnonzero(near)
        found[reached] = ids[reached].min()
        left &= ~reached
    return found
