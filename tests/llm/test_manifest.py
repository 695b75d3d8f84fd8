"""Tests for the Merkle manifest, compared with a reference tree built level by level."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, nullif

from courtcast.llm.corpus import read_corpus
from courtcast.llm.manifest import (
    DOCUMENT_FIELDS,
    audit_copy,
    build_manifest,
    leaf_digest,
    get_sibling_digests,
    verify_proofs,
)
from courtcast.llm.merkle import MerkleAccumulator
from courtcast.sources.scratch import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, id_order
from tests.support import assert_same_rows, rows_of

EDGE_CASE_FIELDS = ("doc_id", "text", "source")


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(row: tuple) -> str:
    return digest(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        ]
    )


def reference_merkle_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Return the Merkle root and the inclusion proof of each input node."""
    proofs, level = [[] for _ in nodes], 0
    while len(nodes) > 1:
        for index, proof in enumerate(proofs):
            sibling = (index >> level) ^ 1
            proof.append("LR"[sibling % 2] + "".join(nodes[sibling : sibling + 1]))
        nodes, level = [
            digest(*nodes[start : start + 2]) for start in range(0, len(nodes), 2)
        ], level + 1
    return nodes[0], proofs


def reference_manifest(rows: list[tuple], section: int) -> list[tuple]:
    """Return (doc_id, leaf, subroot, root, proof) for each row. The first field of a row must be its ID."""
    sections = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (id_order(row[0]), reference_leaf_hash(row))
    ):
        sections[row[section]].append((row[0], reference_leaf_hash(row)))
    names = sorted(sections, key=lambda name: (name is not None, (name or "").encode()))
    trees = [
        reference_merkle_tree([leaf for _, leaf in sections[name]]) for name in names
    ]
    root, subroot_proofs = reference_merkle_tree([subroot for subroot, _ in trees])
    return [
        (doc_id, leaf, subroot, root, proof + subroot_proof)
        for name, (subroot, proofs), subroot_proof in zip(names, trees, subroot_proofs)
        for (doc_id, leaf), proof in zip(sections[name], proofs)
    ]


@pytest.mark.parametrize("count", [1, 2, 3, 5, 8, 9, 22, 33])
def test_accumulator_proofs_are_append_only(count):
    leaves = [digest(str(i)) for i in range(count)]
    root, expected = reference_merkle_tree(leaves)
    accumulator, proofs = MerkleAccumulator(), []
    for num_leaves, leaf in enumerate(leaves, start=1):
        proofs.append([])
        accumulator.append(leaf, proofs[-1])
        assert len(proofs[0]) == num_leaves.bit_length() - 1
        assert all(
            final[: len(partial)] == partial for partial, final in zip(proofs, expected)
        )
    assert (accumulator.close(), proofs) == (root, expected)


def test_manifest_matches_reference_on_sample_corpus(spark, sample_dir):
    docs = read_corpus(spark, sample_dir)
    assert_same_rows(
        build_manifest(docs),
        reference_manifest(rows_of(docs.select(*DOCUMENT_FIELDS)), section=2),
    )


def test_edge_case_rows(odd_docs):
    assert_same_rows(
        build_manifest(odd_docs, EDGE_CASE_FIELDS, "source"),
        reference_manifest(EDGE_CASE_ROWS, section=2),
    )


def test_small_block_height_produces_same_tree(spark, many_tasks):
    section_sizes = {None: 1, "": 4, "Z": 5, "a": 16, "￿": 17, "🏀": 2, "é": 39}
    rows = [
        (-i, str(name), name)
        for name, size in section_sizes.items()
        for i in range(size)
    ]
    manifest = build_manifest(
        make_documents(spark, rows), EDGE_CASE_FIELDS, "source", block_height=2
    )
    assert_same_rows(manifest, reference_manifest(rows, section=2))


def test_single_leaf_is_root_and_empty_input_yields_empty_manifest(spark, no_docs):
    leaf = reference_leaf_hash((1, "x", "a"))
    manifest = build_manifest(
        make_documents(spark, [(1, "x")]), EDGE_CASE_FIELDS, "source"
    )
    assert rows_of(verify_proofs(manifest, col("leaf"))) == [
        (1, leaf, leaf, leaf, [], leaf, True)
    ]
    assert rows_of(build_manifest(no_docs, EDGE_CASE_FIELDS, "source")) == []


def test_only_unchanged_rows_pass_proof_verification(odd_docs):
    trimmed = leaf_digest(["doc_id", nullif("text", lit("")), "source"]).alias(
        "trimmed"
    )
    result = verify_proofs(
        build_manifest(odd_docs, EDGE_CASE_FIELDS, "source", carry=[trimmed]),
        col("trimmed"),
    )
    rows = rows_of(
        result.select(
            "doc_id", "verified", "witness", get_sibling_digests(col("witness"))
        )
    )
    assert len(rows) == len(EDGE_CASE_ROWS) and [
        doc_id for doc_id, verified, *_ in rows if not verified
    ] == [2]
    assert all(siblings == [step[1:] for step in proof] for *_, proof, siblings in rows)


def test_audit_detects_modified_missing_added_and_forged_rows(spark):
    rows = [
        (doc_id, f"text {doc_id}", "ab"[doc_id % 2]) for doc_id in (1, 2, 3, 4, 4, 5)
    ]
    manifest = materialize(
        build_manifest(make_documents(spark, rows), EDGE_CASE_FIELDS, "source")
    )
    root = manifest.first().root
    assert audit_copy(
        make_documents(spark, rows), manifest, root, EDGE_CASE_FIELDS
    ).isEmpty()

    tampered_rows = [
        (1, "edited", "b"),
        (3, "edited", "b"),
        rows[3],
        rows[5],
        (None, None, None),
    ]
    tampered_manifest = manifest.replace(
        reference_leaf_hash(rows[2]), reference_leaf_hash(tampered_rows[1]), "leaf"
    )
    findings = audit_copy(
        make_documents(spark, tampered_rows), tampered_manifest, root, EDGE_CASE_FIELDS
    ).drop("leaf")
    expected = [
        (1, "missing"),
        (1, "unlisted"),
        (2, "missing"),
        (3, "forged"),
        (4, "missing"),
        (None, "unlisted"),
    ]
    assert_same_rows(findings, expected)
