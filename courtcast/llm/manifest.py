"""Build a Merkle manifest of a dataset: a single root for all rows and an inclusion proof (`witness`) for each row.

Rows are hashed in their input partitions, so no text is shuffled. The leaves of each section are ranked and split
into aligned blocks, which tasks stream through a `MerkleAccumulator`. The block roots are merged recursively in
the same way, followed by the section subroots. The proof of each block root is then appended to the in-block
proofs of its leaves to complete them.
"""

from collections.abc import Callable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    coalesce,
    concat,
    expr,
    lit,
    octet_length,
    sha2,
    shiftright,
    struct,
    substr,
    transform,
    when,
)

from courtcast.llm.merkle import LEFT, MerkleAccumulator
from courtcast.llm.prefix_sums import with_rank
from courtcast.sources.scratch import materialize

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Each task holds one block of up to 2 ** BLOCK_HEIGHT nodes in memory at a time.
BLOCK_HEIGHT = 12

_NODE_SCHEMA = "tree string, rank bigint, total bigint, digest string"


def leaf_digest(fields: Sequence[str | Column] = DOCUMENT_FIELDS) -> Column:
    """Return a row's SHA-256 digest, encoding each field as `<byte length>:<text>`, or as `-` if it is null."""
    string_cols = [
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    length_prefixed = [
        concat(octet_length(col).cast("string"), lit(":"), col) for col in string_cols
    ]
    return sha2(concat(*[coalesce(field, lit("-")) for field in length_prefixed]), 256)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    section_col: str = "lang",
    carry: Sequence[Column] = (),
    block_height: int = BLOCK_HEIGHT,
) -> DataFrame:
    """Return `doc_id`, the `carry` passthrough columns, `leaf`, `subroot`, `root` and `witness` for every row.

    Within a section, leaves are sorted by ascending id, with nulls last and ties broken by digest. Sections are
    sorted by name in byte order, with null first. Null and empty fields hash differently. Duplicate rows each get
    their own leaf, and text of any length adds only one digest. Empty input produces an empty result. The result
    does not depend on the input's partitioning or order, or on `block_height`.
    """
    if block_height < 1:
        raise ValueError(f"a block needs a height of 1 or more, not {block_height}")
    tree_key = coalesce(concat(lit("="), F.col(section_col).cast("string")), lit(""))
    row = struct("doc_id", *carry)
    leaves = materialize(
        docs.select(
            tree_key.alias("tree"),
            leaf_digest(fields).alias("digest"),
            row.alias("row"),
        )
    )
    ranked = with_rank(leaves, [asc_nulls_last("row.doc_id"), "digest"], ["tree"])
    with_proofs = _with_merkle_proofs(
        ranked, block_height, partial(_merge_section_roots, block_height=block_height)
    )
    return with_proofs.selectExpr(
        "row.*", "digest AS leaf", "tops[0] AS subroot", "tops[1] AS root", "witness"
    )


def compute_merkle_root(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest's root only if the row is unchanged."""

    def hash_with_sibling(node: Column, step: Column) -> Column:
        sibling = _get_sibling_digest(step)
        return sha2(
            when(step.startswith(LEFT), concat(sibling, node)).otherwise(
                concat(node, sibling)
            ),
            256,
        )

    return aggregate(proof, leaf, hash_with_sibling)


def get_sibling_digests(proof: Column) -> Column:
    """Return a proof's sibling digests from leaf to root, with an empty string for levels that have no sibling."""
    return transform(proof, _get_sibling_digest)


def verify_proofs(manifest: DataFrame, candidate_leaf: Column) -> DataFrame:
    """Add `folded_root`, recomputed from `candidate_leaf` and the row's proof, and `verified` (it matches `root`)."""
    recomputed = manifest.withColumn(
        "folded_root", compute_merkle_root(candidate_leaf, F.col("witness"))
    )
    return recomputed.withColumn(
        "verified", F.col("folded_root").eqNullSafe(F.col("root"))
    )


def audit_copy(
    docs: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
) -> DataFrame:
    """Compare a dataset copy against its manifest and a trusted `root`.

    Return `doc_id`, `leaf` and `finding` for each discrepancy. A row is 'missing' if it occurs fewer times in the
    copy than in the manifest and 'unlisted' if it occurs more times, so a modified row produces one of each. An
    entry whose proof does not verify against `root` is 'forged'. An exact copy produces no rows.
    """
    is_forged = ~compute_merkle_root(F.col("leaf"), F.col("witness")).eqNullSafe(root)
    expected = manifest.select(
        "doc_id", "leaf", lit(-1).alias("surplus"), is_forged.alias("forged")
    )
    actual = docs.select("doc_id", leaf_digest(fields), lit(1), lit(False))
    finding_sql = """CASE WHEN bool_or(forged) THEN 'forged'
                      WHEN sum(surplus) < 0 THEN 'missing'
                      WHEN sum(surplus) > 0 THEN 'unlisted' END AS finding"""
    return (
        expected.union(actual)
        .groupBy("doc_id", "leaf")
        .agg(expr(finding_sql))
        .filter("finding IS NOT NULL")
    )


def _get_sibling_digest(step: Column) -> Column:
    return substr(step, lit(2))


def _with_merkle_proofs(
    nodes: DataFrame,
    block_height: int,
    add_root_proofs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add `witness` (the inclusion proof) and `tops` (the tree roots along its path) to ranked nodes.

    `add_root_proofs` supplies the same two columns for the root of each tree.
    """

    def hash_block(block: pa.Table, proofs: Sequence) -> str:
        accumulator = MerkleAccumulator()
        for digest, proof in zip(block["digest"].to_pylist(), proofs):
            accumulator.append(digest, proof)
        # Extend a tree's final partial block to the same height as its other blocks.
        return accumulator.close(
            min(block_height, (block["total"][0].as_py() - 1).bit_length())
        )

    def compute_block_root(block: pa.Table) -> pa.Table:
        num_blocks = -(-block["total"][0].as_py() >> block_height)
        digest = hash_block(block.sort_by("rank"), [None] * len(block))
        return pa.table(
            {
                "tree": block["tree"][:1],
                "rank": block["block"][:1],
                "total": [num_blocks],
                "digest": [digest],
            }
        )

    def build_proofs(block: pa.Table, parent: pa.Table) -> pa.Table:
        block, proofs = block.sort_by("rank").drop_columns("block"), [
            [] for _ in range(len(block))
        ]
        hash_block(block, proofs)
        suffix = parent["witness"][0].as_py()
        block = block.append_column(
            "witness",
            pa.array([proof + suffix for proof in proofs], parent["witness"].type),
        )
        return block.append_column("tops", parent["tops"].take([0] * len(block)))

    blocks = nodes.withColumn("block", shiftright("rank", block_height))
    digests = blocks.select("tree", "block", "rank", "total", "digest")
    roots = materialize(
        digests.groupBy("tree", "block").applyInArrow(compute_block_root, _NODE_SCHEMA)
    )
    parents = (
        add_root_proofs(roots)
        if roots.filter("total > 1").isEmpty()
        else _with_merkle_proofs(roots, block_height, add_root_proofs)
    )
    parents = parents.selectExpr("tree", "rank AS block", "witness", "tops")
    schema = f"{nodes.schema.toNullable().toDDL()}, witness array<string>, tops array<string>"
    return (
        blocks.groupBy("tree", "block")
        .cogroup(parents.groupBy("tree", "block"))
        .applyInArrow(build_proofs, schema)
    )


def _merge_section_roots(subroots: DataFrame, block_height: int) -> DataFrame:
    """Build the top-level tree from the section roots and return their proofs. Its own root needs no proof."""

    def add_empty_proof(root: DataFrame) -> DataFrame:
        return root.selectExpr(
            "*", "CAST(array() AS array<string>) AS witness", "array(digest) AS tops"
        )

    leaves = with_rank(
        subroots.selectExpr("'' AS tree", "digest", "tree AS section"),
        ["section"],
        ["tree"],
    )
    with_proofs = _with_merkle_proofs(leaves, block_height, add_empty_proof)
    return with_proofs.selectExpr(
        "section AS tree",
        "0L AS rank",
        "witness",
        "array_prepend(tops, digest) AS tops",
    )
