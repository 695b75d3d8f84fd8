"""Find and compare candidate tile pairs for a similarity search, using tile bounds to avoid a full cross join."""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, expr, sort_array, struct

from courtcast import settings
from courtcast.sources.scratch import materialize

FAN_OUT = 32
# Bundles are kept small enough to give each partition about this many bundle pairs, which balances the load.
BUNDLE_PAIRS_PER_PARTITION = 4

# Takes the tile contents and the pairs to compare, given as indices into those contents.
TileComparator = Callable[[pa.ChunkedArray, list[tuple[int, int]]], pa.Table]

_BUNDLE_PAIR_KEY = ["family", "left_bundle", "right_bundle"]


def find_candidate_tile_pairs(
    tiles: DataFrame,
    merge_bounds: Callable[[Column], Column],
    may_match: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return `family`, `left_tile` and `right_tile` for pairs whose bounds satisfy `may_match`, self-pairs included.

    `tiles` has a `family`, a zero-based `tile` index within it, a `bound` and a `content`. Tiles are paired only
    within a family, each pair once. Consecutive tiles are grouped `FAN_OUT` at a time into a tree, with
    `merge_bounds` reducing an array of child bounds to the parent's bound. The tree is traversed top-down, so
    a single comparison prunes all pairs between two distant subtrees.
    """
    levels, nodes = [], tiles
    max_tile = tiles.agg(F.max("tile")).first()[0] or 0
    while max_tile or not levels:
        children = sort_array(collect_list(struct("tile", "bound"))).alias("content")
        parents = nodes.groupBy("family", expr(f"tile DIV {FAN_OUT} AS tile")).agg(
            children
        )
        levels.append(parents)
        nodes = parents.withColumn("bound", merge_bounds(col("content.bound")))
        max_tile = max_tile // FAN_OUT

    pairs = levels.pop().selectExpr("family", "content AS left", "content AS right")
    for level in reversed(levels):
        pairs = _join_tile_content(
            _join_tile_content(_expand_child_pairs(pairs, may_match), level, "left"),
            level,
            "right",
        )
    return _expand_child_pairs(pairs, may_match)


def compare_tiles(
    tiles: DataFrame,
    pairs: DataFrame,
    max_bundle_size: int,
    compare: TileComparator,
    schema: str,
) -> DataFrame:
    """Apply `compare` to all pairs from `find_candidate_tile_pairs` and return the resulting rows.

    Up to `max_bundle_size` consecutive tiles form a bundle, and one call handles all pairs between two bundles. A tile
    is therefore shuffled once per paired bundle rather than once per paired tile, and no call holds more than two
    bundles. Bundle size only affects performance: every pair is compared exactly once.
    """
    pairs = materialize(pairs)
    num_partitions = settings.shuffle_partitions(tiles.sparkSession)
    bundle_size = min(
        max_bundle_size,
        1 + math.isqrt(pairs.count() // (BUNDLE_PAIRS_PER_PARTITION * num_partitions)),
    )
    assignments = pairs.selectExpr(
        "family",
        *[
            f"{side}_tile DIV {bundle_size} AS {side}_bundle"
            for side in ("left", "right")
        ],
        "stack(2, left_tile, right_tile, right_tile, NULL) AS (tile, partner)",
    )
    adjacency = assignments.groupBy(*_BUNDLE_PAIR_KEY, "tile").agg(
        collect_list("partner").alias("partners")
    )

    def compare_bundle_pair(group: pa.Table) -> pa.Table:
        tile_index = {
            tile: index for index, tile in enumerate(group["tile"].to_pylist())
        }
        candidates = enumerate(group["partners"].to_pylist())
        return compare(
            group["content"],
            [
                (left, tile_index[right])
                for left, neighbors in candidates
                for right in neighbors
            ],
        )

    # Comparing a bundle pair is CPU-heavy relative to its data size, so Spark must not coalesce these partitions.
    partitioned = adjacency.join(tiles.drop("bound"), ["family", "tile"]).repartition(
        num_partitions, *_BUNDLE_PAIR_KEY
    )
    return partitioned.groupBy(*_BUNDLE_PAIR_KEY).applyInArrow(
        compare_bundle_pair, schema
    )


def _expand_child_pairs(
    pairs: DataFrame, may_match: Callable[[Column, Column], Column]
) -> DataFrame:
    child = col("child")
    candidates = F.filter(
        "right",
        lambda other: (child.tile <= other.tile) & may_match(child.bound, other.bound),
    )
    return pairs.select("family", explode("left").alias("child"), "right").select(
        "family",
        child.tile.alias("left_tile"),
        explode(candidates.tile).alias("right_tile"),
    )


def _join_tile_content(pairs: DataFrame, level: DataFrame, side: str) -> DataFrame:
    contents = level.selectExpr("family", f"tile AS {side}_tile", f"content AS {side}")
    return pairs.join(contents, ["family", f"{side}_tile"])
