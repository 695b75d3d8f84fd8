"""Anchor fingerprints for text windows. Identical windows always share an anchor, and adjacent windows usually do."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from courtcast.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    slice_by_bytes,
    find_run_starts,
    mix64,
)

ANCHOR_SCHEMA = "anchor bigint, first int, windows int, copies int, piece bigint"
# Number of windows per chunk when scanning a text and salting its anchors.
SCAN_CHUNK_SIZE = 1 << 16

_POSITION_MASK = np.uint64(2**32 - 1)


def find_anchors(
    batches: Iterator[pa.RecordBatch], length: int, whole: bool, seed: int
) -> Iterator[pa.RecordBatch]:
    """Group the sliding windows of each `piece` into runs that share an anchor.

    Each `content` must have at least `length` bytes. A run records its start offset (`first`), its window count
    (`windows`) and the number of anchor occurrences (`copies`). With `whole`, the anchor covers the entire window.
    """
    for batch in batches:
        for row_slice in slice_by_bytes(batch["content"]):
            runs = []
            for piece, content in zip(
                batch["piece"][row_slice].to_pylist(),
                batch["content"][row_slice].to_pylist(),
            ):
                for start in range(0, len(content) - length + 1, SCAN_CHUNK_SIZE):
                    chunk = content[start : start + SCAN_CHUNK_SIZE + length - 1]
                    anchors, run_starts, window_counts, occurrence_counts = (
                        _find_anchor_runs(chunk, length, whole, seed)
                    )
                    runs.append(
                        (
                            anchors,
                            start + run_starts,
                            window_counts,
                            occurrence_counts,
                            np.full(len(run_starts), piece),
                        )
                    )
            anchors, *int_columns, piece = map(np.concatenate, zip(*runs))
            columns = [
                anchors.view(np.int64),
                *[values.astype(np.int32) for values in int_columns],
                piece,
            ]
            yield pa.record_batch(
                columns, names=["anchor", "first", "windows", "copies", "piece"]
            )


def _find_anchor_runs(
    text: bytes, length: int, whole: bool, seed: int
) -> tuple[np.ndarray, ...]:
    byte_ngrams = sliding_uint64(text)
    num_windows = len(text) - length + 1
    anchor_starts, anchor_size = (
        (np.arange(num_windows), length)
        if whole
        else _find_minimizers(byte_ngrams, num_windows, length)
    )
    position_changes = find_run_starts(anchor_starts)
    offsets = np.append(np.arange(0, anchor_size - 8, 8), anchor_size - 8)
    salts = (offsets + seed * length).astype(np.uint64) * GOLDEN_GAMMA
    fingerprints = mix64(
        byte_ngrams[anchor_starts[position_changes, None] + offsets] + salts
    ).sum(axis=1)

    fingerprint_changes = np.append(find_run_starts(fingerprints), len(fingerprints))
    run_bounds = np.append(position_changes, num_windows)[fingerprint_changes]
    return (
        fingerprints[fingerprint_changes[:-1]],
        run_bounds[:-1],
        np.diff(run_bounds),
        np.diff(fingerprint_changes),
    )


def _find_minimizers(
    byte_ngrams: np.ndarray, num_windows: int, length: int
) -> tuple[np.ndarray, int]:
    """Return each window's anchor offset and the anchor size, which is slightly over half a window.

    The anchor starts with the window's minimum-hash 8-byte n-gram, or ends with it if that n-gram lies in the
    window's second half (Groot Koerkamp and Pibiri, "The mod-minimizer", 2024).
    """
    half_span = (length - 7) // 2
    positions = np.arange(num_windows + 2 * half_span - 1)
    min_hashes = (
        byte_ngrams[: len(positions)] * GOLDEN_GAMMA & ~_POSITION_MASK
    ) | positions.view(np.uint64)
    span = 1
    while span < 2 * half_span:
        step = min(span, 2 * half_span - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
    min_positions = (min_hashes & _POSITION_MASK).view(np.int64)
    return (
        min_positions
        - half_span * (min_positions - positions[:num_windows] >= half_span),
        half_span + 8,
    )
