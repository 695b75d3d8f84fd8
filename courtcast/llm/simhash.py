"""Detect near-duplicate documents with SimHash and an exact, tiled Hamming distance search.

The difference between two fingerprints' popcounts is a lower bound on their Hamming distance, as is the sum of
the popcount differences of their halves, quarters and so on. Distinct fingerprints are sorted by these popcounts
and split into tiles. Tile pairs whose lower bound exceeds the radius are pruned; the rest are compared
exhaustively with XOR and popcount. Larger corpora produce tighter tile bounds, so more pairs are pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    collect_list,
    greatest,
    least,
    lit,
    struct,
    zip_with,
)

from courtcast.llm.arrays import iter_word_batches
from courtcast.llm.components import union_components, with_connected_components
from courtcast.llm.corpus import (
    IDENTITY_COLUMNS,
    apply_text_kernel,
    build_identity_columns,
    select_documents,
    workspace,
)
from courtcast.llm.prefix_sums import with_rank
from courtcast.llm.tiles import compare_tiles, find_candidate_tile_pairs
from courtcast.operators.skew import skew_join
from courtcast.sources.scratch import materialize

HASH_SEED = 42

# SQL expressions for the popcounts of a fingerprint's segments, from all 64 bits down to nibbles.
_POPCOUNT_EXPRS = [
    [
        f"bit_count(shiftrightunsigned(shiftleft(node, {shift}), {64 - width}))"
        for shift in range(0, 64, width)
    ]
    for width in (64, 32, 16, 8, 4)
]
# Number of tile rows compared against the other tile at a time, so that the XOR results fit in the CPU cache.
_STRIP_ROWS = 16
# Two bundles of full tiles total 4 MB and take at most a few minutes to compare.
_MAX_BUNDLE_TILES = 64


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash parameters: `shingle_words` is the shingle size and `radius` the maximum Hamming distance for a match."""

    shingle_words: int = 4
    radius: int = 4
    tile_size: int = 4096


def find_simhash_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a signed 64-bit integer) and `component_id` for every row.

    The component id is the smallest id in the connected component, and is null only if all its ids are null.
    Texts without words, including nulls, have fingerprint 0 and are matched like any other. Duplicate rows get
    the same result. Long texts are hashed in batches without truncation. Empty input returns an empty result.
    """
    fingerprints = _compute_fingerprints(docs, settings)
    with workspace(docs.sparkSession) as persist:
        clusters = persist(
            _cluster_fingerprints(fingerprints, settings).selectExpr(
                "node", "leader.doc_id AS component_id"
            )
        )
    return skew_join(fingerprints, clusters, ["node"]).selectExpr(
        "doc_id", "node AS fingerprint", "component_id"
    )


def deduplicate_simhash(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one full row per `find_simhash_duplicates` component: the one with the smallest id."""
    fingerprints = _compute_fingerprints(docs, settings)
    with workspace(docs.sparkSession) as persist:
        representatives = persist(
            _cluster_fingerprints(fingerprints, settings)
            .filter("member = leader")
            .select("leader.*")
        )
    return select_documents(
        docs, fingerprints, representatives.selectExpr(*IDENTITY_COLUMNS, "1 AS copies")
    )


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash as the bitwise majority of the XXH64 hashes of its lowercased word shingles."""
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingle_batches(text.lower(), shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def _iter_shingle_batches(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield a text's shingles in batches. A text with some words but fewer than `shingle_words` yields one shingle."""
    tail, num_words = [], 0
    for words in iter_word_batches(text):
        num_words += len(words)
        words = tail + words
        yield map(b" ".join, zip(*[words[offset:] for offset in range(shingle_words)]))
        tail = words[max(0, len(words) - shingle_words + 1) :]
    if 0 < num_words < shingle_words:
        yield iter([b" ".join(tail)])


def _compute_fingerprints(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    def hash_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [compute_simhash(text, settings.shingle_words) for text in texts],
            pa.int64(),
        )

    return materialize(
        docs.select(
            "doc_id",
            *build_identity_columns(),
            apply_text_kernel(hash_batch, "bigint").alias("node"),
        )
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return each distinct fingerprint with its first document (`member`) and its component's first (`leader`)."""
    nodes = materialize(
        fingerprints.groupBy("node").agg(
            F.min(struct(*IDENTITY_COLUMNS, "doc_id")).alias("member")
        )
    )
    tiles = _build_tiles(nodes, settings.tile_size)
    pairs = find_candidate_tile_pairs(
        tiles, _merge_bounds, partial(_bounds_may_match, radius=settings.radius)
    )
    find_edges = partial(_find_spanning_edges, radius=settings.radius)
    edges = compare_tiles(
        tiles, pairs, _MAX_BUNDLE_TILES, find_edges, "node bigint, other bigint"
    )
    return with_connected_components(nodes, edges)


def _build_tiles(nodes: DataFrame, tile_size: int) -> DataFrame:
    """Group fingerprints into tiles, each bounded by the minimum and maximum of every popcount."""
    sort_key = (
        f"array({', '.join(expr for level in _POPCOUNT_EXPRS for expr in level)})"
    )
    ranked = with_rank(
        nodes.selectExpr("node", f"CAST({sort_key} AS array<byte>) AS key"),
        ["key", "node"],
    )
    bounds = [
        [F.expr(f"struct(min({expr}) AS low, max({expr}) AS high)") for expr in level]
        for level in _POPCOUNT_EXPRS
    ]
    tiles = ranked.groupBy(F.expr(f"rank DIV {int(tile_size)} AS tile")).agg(
        array(*map(array, bounds)).alias("bound"), collect_list("node").alias("content")
    )
    return materialize(tiles.withColumn("family", lit(0)))


def _merge_bounds(bounds: Column) -> Column:
    def merge_ranges(a: Column, b: Column) -> Column:
        return struct(
            least(a.low, b.low).alias("low"), greatest(a.high, b.high).alias("high")
        )

    return aggregate(
        bounds,
        bounds[0],
        lambda a, b: zip_with(a, b, lambda x, y: zip_with(x, y, merge_ranges)),
    )


def _bounds_may_match(first: Column, second: Column, radius: int) -> Column:
    def compute_lower_bound(left_ranges: Column, right_ranges: Column) -> Column:
        gaps = zip_with(
            left_ranges,
            right_ranges,
            lambda a, b: greatest(a.low - b.high, b.low - a.high, lit(0)),
        )
        return aggregate(gaps, lit(0), lambda acc, gap: acc + gap)

    return array_max(zip_with(first, second, compute_lower_bound)) <= radius


def _find_spanning_edges(
    tiles: pa.ChunkedArray, pairs: list[tuple[int, int]], radius: int
) -> pa.Table:
    """Return a spanning forest, at most one edge per fingerprint, connecting the tile pairs' matches within `radius`."""
    tile_arrays = [tile.values.to_numpy() for tile in tiles]
    nodes = np.concatenate(tile_arrays)
    offsets = np.cumsum([0, *map(len, tile_arrays)])
    roots = np.arange(len(nodes))
    for left, right in pairs:
        indices = np.r_[
            offsets[left] : offsets[left + 1], offsets[right] : offsets[right + 1]
        ]
        union_components(
            roots,
            indices,
            indices[
                _find_roots_within_radius(tile_arrays[left], tile_arrays[right], radius)
            ],
        )
    return pa.table({"node": nodes, "other": nodes[roots]}).filter(
        nodes != nodes[roots]
    )


def _find_roots_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> np.ndarray:
    """Return each fingerprint's root: the smallest index in the concatenated tiles reachable via cross-tile edges.

    Each row batch's edges are merged before the next is compared, so tiles of near-duplicates need no extra memory.
    """
    roots = np.arange(len(left) + len(right))
    for start in range(0, len(left), _STRIP_ROWS):
        distances = np.bitwise_count(
            (left[start : start + _STRIP_ROWS, None] ^ right).view(np.uint64)
        )
        if distances.min() <= radius:
            rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
            union_components(roots, start + rows, len(left) + columns)
    return roots
