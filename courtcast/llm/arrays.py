"""NumPy and Arrow helpers for code that runs inside tasks."""

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in batches of about this size to bound a task's temporary arrays.
PORTION_BYTES = 1 << 20

_WHITESPACE_PATTERN = re.compile(rb"\s")
# The multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def slice_by_bytes(texts: pa.Array, size: int | None = None) -> list[slice]:
    """Split a text column into consecutive slices of about `size` bytes (default `PORTION_BYTES`)."""
    starts = find_run_starts(
        np.cumsum(pc.binary_length(texts).to_numpy()) // (size or PORTION_BYTES)
    )
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    ]


def release_memory() -> None:
    """Release unused memory to the OS. Reused workers would otherwise retain each allocator's peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_word_batches(text: bytes) -> Iterator[list[bytes]]:
    """Split `text` on ASCII whitespace and yield the words in batches."""
    start = 0
    while start < len(text):
        separator = _WHITESPACE_PATTERN.search(text, start + PORTION_BYTES)
        stop = separator.end() if separator else len(text)
        yield text[start:stop].split()
        start = stop


def sliding_uint64(text: bytes, byte_order: str = "<") -> np.ndarray:
    """Return the 8-byte window at each offset of `text` as a uint64, zero-padded past the end."""
    return np.ndarray(len(text), f"{byte_order}u8", text + bytes(8), strides=1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + count)` into one array."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
