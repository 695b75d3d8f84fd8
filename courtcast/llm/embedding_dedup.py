"""Find near-duplicate embeddings with an exact similarity join based on dual-tree traversal of cover trees.

Duplicate vectors collapse into one weighted point. A cover tree of sampled landmarks orders each label's points
so that clusters stay together. The sorted points are split into tiles, each indexed by its own cover tree. Spark
pairs tiles whose bounding balls are close enough to match, and a task traverses two trees at a time. It emits a
match count and one edge per point rather than every matching pair. Landmarks affect performance, never the result.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    arrow_udf,
    count,
    exists,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from courtcast.llm.components import union_components, with_connected_components
from courtcast.llm.corpus import workspace
from courtcast.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    cosine_to_euclidean,
    find_similar_node_pairs,
)
from courtcast.llm.prefix_sums import with_rank
from courtcast.llm.tiles import compare_tiles, find_candidate_tile_pairs
from courtcast.operators.skew import skew_join
from courtcast.sources.scratch import materialize

MAX_LANDMARKS = 2048
_NUM_HYPERPLANES = 32
# Maximum number of tree nodes whose bounding balls make up a tile's bound.
_MAX_BOUNDING_BALLS = 32
# With 64 dimensions, two bundles of full tiles use 32 MB per task.
_MAX_BUNDLE_TILES = 16
_POINT_KEY = ["label", "digest"]
_TILE_SCHEMA = """family {family}, tile bigint, bound array<struct<centre array<double>, radius double>>,
           content struct<nodes array<bigint>, copies array<bigint>, points {vector}, start array<bigint>,
                          size array<bigint>, radius array<double>, child array<bigint>, fan array<bigint>>"""
_MATCH_SCHEMA = "node bigint, other bigint, within_reach bigint"


def find_embedding_duplicates(
    embeddings: DataFrame, threshold: float = 0.93, tile_size: int = 2048
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for every row of `vec_id`, `embedding` and `label`.

    Two rows match if they have the same label and dimension, and their double-precision cosine similarity is at
    least `threshold`. The component id is the smallest id in the connected component; null ids sort last. A row
    has no matches if its label is null, or its vector is null, empty, zero or contains a null or non-finite value.
    Duplicate rows match each other and get the same result. Other columns are ignored, and empty input
    gives an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(
            f"a cosine threshold lies between -1 and 1, unlike {threshold}"
        )
    vectors = _with_direction_keys(embeddings)
    with workspace(embeddings.sparkSession) as persist_result:
        row_keys = materialize(vectors.drop("vector"))
        points = materialize(
            row_keys.dropna(subset=_POINT_KEY)
            .groupBy(*_POINT_KEY, "width")
            .agg(
                count("*").alias("copies"),
                F.min("vec_id").alias("first_id"),
                F.min("cell").alias("cell"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        tiles = _build_tiles(points, vectors, tile_size)
        pairs = find_candidate_tile_pairs(
            tiles, _merge_bounds, partial(_bounds_may_match, threshold=threshold)
        )
        matches = materialize(
            compare_tiles(
                tiles,
                pairs,
                _MAX_BUNDLE_TILES,
                partial(_find_tile_matches, threshold=threshold),
                _MATCH_SCHEMA,
            )
        )

        nodes = points.selectExpr(
            "node",
            *_POINT_KEY,
            "struct(isnull(first_id) AS lacks_id, first_id) AS member",
        )
        link_counts = matches.groupBy("node").agg(
            expr("sum(within_reach) - 1 AS n_links")
        )
        components = with_connected_components(nodes.join(link_counts, "node"), matches)
        joined = skew_join(
            row_keys.select("vec_id", *_POINT_KEY), components, _POINT_KEY, "left"
        )
        component_expr = "coalesce(leader.first_id, vec_id) AS component_id"
        result = joined.selectExpr(
            "vec_id", "coalesce(n_links, 0) AS n_links", component_expr
        )
        return persist_result(result.selectExpr("*", "vec_id <=> component_id AS kept"))


def _with_direction_keys(embeddings: DataFrame) -> DataFrame:
    """Derive each row's `vector`, `width`, `digest` and `cell`. Single precision is preserved to halve data transfer."""
    precision = (
        "float" if dict(embeddings.dtypes)["embedding"] == "array<float>" else "double"
    )
    df = embeddings.selectExpr(
        "vec_id", "label", f"CAST(embedding AS array<{precision}>) AS vector"
    )
    landmarks = _select_landmarks(df)

    def compute_keys(vectors: pa.Array) -> pa.Array:
        return _compute_direction_keys(vectors, landmarks)

    keyed_vectors = df.withColumn(
        "direction", arrow_udf(compute_keys, "digest binary, cell bigint")("vector")
    )
    return keyed_vectors.selectExpr(
        *df.columns, "array_size(vector) AS width", "direction.*"
    )


def _select_landmarks(df: DataFrame) -> dict[int, np.ndarray]:
    """Sample up to `MAX_LANDMARKS` vectors, keyed by dimension and in the depth-first order of their cover tree."""
    sampled_rows = df.filter(
        xxhash64("vec_id", "vector") % (1 + df.count() // MAX_LANDMARKS) == 0
    ).limit(MAX_LANDMARKS)
    sample = sampled_rows.select("vector").toArrow()["vector"].combine_chunks()
    return {
        unit_vectors.shape[1]: np.float32(CoverTree.build(unit_vectors)[0].points)
        for _, unit_vectors in _iter_valid_vectors(sample)
    }


def _compute_direction_keys(
    vectors: pa.Array, landmarks: dict[int, np.ndarray]
) -> pa.Array:
    """Hash each valid vector's direction, and derive its cell from its nearest landmark and a random-hyperplane hash."""
    digests = np.full(len(vectors), None)
    cells = np.zeros(len(vectors), np.int64)
    for indices, unit_vectors in _iter_valid_vectors(vectors):
        sign_bits = (
            unit_vectors
            @ np.random.default_rng(0).standard_normal(
                (unit_vectors.shape[1], _NUM_HYPERPLANES)
            )
            > 0
        )
        cells[indices] = sign_bits @ 2 ** np.arange(_NUM_HYPERPLANES)
        if (landmark_vectors := landmarks.get(unit_vectors.shape[1])) is not None:
            batches = np.array_split(
                np.float32(unit_vectors), 1 + len(unit_vectors) // MAX_LANDMARKS
            )
            cells[indices] += (
                np.concatenate(
                    [(batch @ landmark_vectors.T).argmax(axis=1) for batch in batches]
                )
                << _NUM_HYPERPLANES
            )
        for index, unit_vector in zip(indices, unit_vectors):
            digests[index] = hashlib.sha256(unit_vector).digest()
    return pa.StructArray.from_arrays(
        [pa.array(digests, pa.binary()), cells], ["digest", "cell"]
    )


def _iter_valid_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield `(indices, unit_vectors)` for the finite, non-zero vectors, grouped by dimension."""
    dims = pc.list_value_length(vectors).fill_null(0).to_numpy()
    for dim in np.unique(dims[dims > 0]):
        indices = np.flatnonzero(dims == dim)
        matrix = (
            vectors.take(indices)
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, dim)
        )
        if (is_valid := np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)).any():
            yield indices[is_valid], _l2_normalize(matrix[is_valid])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize in double precision. Scaling by the largest component first avoids overflow and underflow."""
    scaled = vectors.astype(float) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _build_tiles(points: DataFrame, vectors: DataFrame, tile_size: int) -> DataFrame:
    """Sort points into tiles using only their keys, then join the vectors and build one cover tree per tile."""
    points = points.selectExpr(
        "struct(label, width) AS family", *_POINT_KEY, "cell", "node", "copies"
    )
    tiled = with_rank(points, ["cell", "node"], within=["family"])
    tiled = tiled.withColumn("tile", expr(f"rank DIV {int(tile_size)}"))
    tiled_vectors = tiled.join(
        vectors.select(*_POINT_KEY, "vector").dropDuplicates(_POINT_KEY), _POINT_KEY
    ).drop(*_POINT_KEY)
    schema = _TILE_SCHEMA.format_map(dict(tiled_vectors.dtypes))
    return materialize(
        tiled_vectors.groupBy("family", "tile").applyInArrow(_build_tile_tree, schema)
    )


def _build_tile_tree(tile: pa.Table) -> pa.Table:
    vectors = pc.list_flatten(tile["vector"]).to_numpy().reshape(len(tile), -1)
    tree, order = CoverTree.build(_l2_normalize(vectors))
    content = {
        "nodes": tile["node"].to_numpy()[order],
        "copies": tile["copies"].to_numpy()[order],
    }
    content |= vars(tree) | {"points": vectors[order].ravel()}
    bounding_nodes = tree.outline(_MAX_BOUNDING_BALLS)
    bound = pa.array(
        [
            [
                {"centre": tree.centres(node), "radius": tree.radius[node]}
                for node in bounding_nodes
            ]
        ]
    )
    key = tile.select(["family", "tile"])[:1]
    return key.append_column("bound", bound).append_column(
        "content", _to_single_struct_array(content)
    )


def _to_single_struct_array(fields: dict) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array([value]) for value in fields.values()], list(fields)
    )


def _deserialize_tile(
    content: pa.StructScalar,
) -> tuple[np.ndarray, np.ndarray, CoverTree]:
    nodes, copies, vectors, *tree_fields = (
        field.values.to_numpy() for field in content.values()
    )
    return (
        nodes,
        copies,
        CoverTree(_l2_normalize(vectors.reshape(len(nodes), -1)), *tree_fields),
    )


def _find_tile_matches(
    tiles: pa.ChunkedArray, pairs: list[tuple[int, int]], threshold: float
) -> pa.Table:
    """Return each matched point's local component root and its number of matching rows in the paired tiles."""
    nodes, copies, trees = zip(*map(_deserialize_tile, tiles))
    offsets = np.cumsum([0, *map(len, nodes)])
    roots = np.arange(offsets[-1])
    match_counts = [np.zeros(len(tile_nodes), np.int64) for tile_nodes in nodes]
    for left, right in pairs:
        left_tree, right_tree = trees[left], trees[right]
        left_nodes, right_nodes = np.hstack(
            list(find_similar_node_pairs(left_tree, right_tree, threshold))
        )
        match_counts[left] += left_tree.hand_down(
            left_nodes, right_tree.totals(copies[right])[right_nodes]
        )
        if left != right:
            match_counts[right] += right_tree.hand_down(
                right_nodes, left_tree.totals(copies[left])[left_nodes]
            )
        centre_edges = np.stack(
            [
                offsets[left] + left_tree.start[left_nodes],
                offsets[right] + right_tree.start[right_nodes],
            ]
        )
        union_components(
            roots,
            *np.hstack(
                [
                    centre_edges,
                    offsets[left] + left_tree.spokes(left_nodes),
                    offsets[right] + right_tree.spokes(right_nodes),
                ]
            ),
        )
    nodes, counts = np.concatenate(nodes), np.concatenate(match_counts)
    return pa.table(
        {"node": nodes, "other": nodes[roots], "within_reach": counts}
    ).filter(counts > 0)


def _centre_distance(first: Column, second: Column) -> Column:
    squared_diffs = zip_with(
        first.centre, second.centre, lambda a, b: (a - b) * (a - b)
    )
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _merge_bounds(bounds: Column) -> Column:
    first = bounds[0][0]
    radius = array_max(
        transform(
            flatten(bounds), lambda ball: _centre_distance(first, ball) + ball.radius
        )
    )
    return array(struct(first.centre.alias("centre"), radius.alias("radius")))


def _bounds_may_match(first: Column, second: Column, threshold: float) -> Column:
    max_distance = float(cosine_to_euclidean(threshold)) + DISTANCE_TOLERANCE
    return exists(
        first,
        lambda a: exists(
            second,
            lambda b: _centre_distance(a, b) - a.radius - b.radius <= max_distance,
        ),
    )
