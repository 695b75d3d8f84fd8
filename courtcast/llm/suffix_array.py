"""Two-stage suffix sorting of one shard of text (Itoh and Tanaka, 1999), to a fixed depth."""

import numpy as np

from courtcast.llm.arrays import sliding_uint64, concat_ranges, find_run_starts

# Number of suffixes whose prefixes are copied per batch.
_BLOCK = 1 << 13


def build_suffix_array(text: bytes, depth: int) -> np.ndarray:
    """Build the suffix array of a non-empty text, comparing the first `depth` bytes of each zero-padded suffix.

    Only S-type suffixes (those smaller than their successors) are sorted directly. They fill the tail of the bucket
    for their first byte. Each L-type suffix is then induced at the head of its bucket when a left-to-right scan
    of the buckets reaches its successor.
    """
    data = np.frombuffer(text, np.uint8)
    run_starts = find_run_starts(data)
    run_lengths = np.diff(run_starts, append=len(data))
    is_s_type = np.repeat(
        np.append(data[run_starts[:-1]] < data[run_starts[1:]], False), run_lengths
    )
    offset_in_run = np.arange(len(data)) - np.repeat(run_starts, run_lengths)

    bucket_sizes = np.bincount(data, minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)
    bucket_starts = bucket_ends - bucket_sizes
    suffix_array = np.empty(len(data), np.int64)
    s_counts = np.bincount(data[is_s_type], minlength=256)
    suffix_array[concat_ranges(bucket_ends - s_counts, s_counts)] = _sort_directly(
        text, np.flatnonzero(is_s_type), depth
    )

    bucket_heads = bucket_starts.copy()
    suffix_array[bucket_heads[data[-1]]] = len(data) - 1
    bucket_heads[data[-1]] += 1
    for byte in np.flatnonzero(bucket_sizes):
        # Induce the suffixes inside each run of this byte from the run's last suffix, nearest first.
        run_ends = suffix_array[bucket_starts[byte] : bucket_heads[byte]]
        num_preceding = offset_in_run[run_ends]
        steps = concat_ranges(np.ones_like(num_preceding), num_preceding)
        induced = (np.repeat(run_ends, num_preceding) - steps)[
            np.argsort(steps, kind="stable")
        ]
        suffix_array[bucket_heads[byte] : bucket_heads[byte] + len(induced)] = induced

        predecessors = suffix_array[bucket_starts[byte] : bucket_ends[byte]] - 1
        predecessors = predecessors[(predecessors >= 0) & (data[predecessors] > byte)]
        insert_counts = np.bincount(data[predecessors], minlength=256)
        suffix_array[concat_ranges(bucket_heads, insert_counts)] = predecessors[
            np.argsort(data[predecessors], kind="stable")
        ]
        bucket_heads += insert_counts
    return suffix_array


def compute_lcp_array(text: bytes, suffix_array: np.ndarray, depth: int) -> np.ndarray:
    """Compute the longest common prefix (LCP) length of each suffix and the previous entry, capped at `depth` bytes."""
    prefixes = _build_prefix_view(text, depth)
    lcp = np.zeros(len(suffix_array), np.int64)
    for start in range(1, len(suffix_array), _BLOCK):
        rows = (
            prefixes[suffix_array[start - 1 : start + _BLOCK]]
            .view(np.uint8)
            .reshape(-1, depth)
        )
        is_mismatch = rows[1:] != rows[:-1]
        first_mismatch = is_mismatch.argmax(axis=1)
        lcp[start : start + _BLOCK] = np.where(
            (first_mismatch > 0) | is_mismatch[:, 0], first_mismatch, depth
        )
    return lcp


def _sort_directly(text: bytes, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by an 8-byte integer key, then break ties by full prefix in blocks that keep equal keys together."""
    keys = sliding_uint64(text, ">")[suffixes].astype(np.uint64)
    sort_order = np.argsort(keys)
    suffixes = suffixes[sort_order]
    keys = keys[sort_order]
    prefixes = _build_prefix_view(text, depth)
    for block in np.split(suffixes, np.searchsorted(keys, keys[_BLOCK::_BLOCK])):
        block[:] = block[np.argsort(prefixes[block], kind="stable")]
    return suffixes


def _build_prefix_view(text: bytes, depth: int) -> np.ndarray:
    return np.ndarray(len(text), f"S{depth}", text + bytes(depth), strides=1)
