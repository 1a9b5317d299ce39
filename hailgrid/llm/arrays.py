"""NumPy and Arrow idioms for ragged data, used inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... for each of the runs of these lengths, one after another."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, each with the sum of its counts. Fastest on sorted runs."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = find_run_starts(keys)
    return keys[starts], np.add.reduceat(counts[order], starts, dtype=np.int64)


def to_list_array(values: np.ndarray | pa.Array, lengths) -> pa.ListArray:
    """`values`, cut into consecutive lists of these lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy()
