"""Tests for SimHash fingerprints and near-duplicate groups, compared with an all-pairs reference."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from courtcast.llm import arrays, simhash, tiles
from courtcast.llm.queries import simhash_duplicates
from courtcast.llm.simhash import (
    SimHashSettings,
    deduplicate_simhash,
    compute_simhash,
    find_simhash_duplicates,
)
from tests.llm.corpora import EDGE_CASE_ROWS, component_ids, make_documents, random_text
from tests.support import assert_same_rows, rows_of


def reference_fingerprint(text: str | None, width: int = 4) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(rows: list[tuple], radius: int = 4) -> list[tuple]:
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    edges = [
        (a, b)
        for a in range(len(rows))
        for b in range(a)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return list(zip(ids, fingerprints, component_ids(ids, edges)))


def to_unsigned_rows(groups) -> list[tuple]:
    return [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in rows_of(groups)
    ]


@pytest.mark.parametrize("width", [1, 4])
def test_shingles_span_chunk_boundaries(monkeypatch, width):
    monkeypatch.setattr(arrays, "PORTION_BYTES", 5)
    for text in [
        "",
        "One",
        "a  b\x0bc         ",
        "a b c d",
        "x\x1cy\xa0z",
        random_text(1, 200),
    ]:
        assert compute_simhash(text.encode(), width) % 2**64 == reference_fingerprint(
            text, width
        )


def test_simhash_duplicates_match_reference(spark, sample_dir):
    rows = rows_of(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in reference_groups(rows)
    ]
    assert_same_rows(simhash_duplicates(spark, sample_dir), expected)


def test_groups_transitive_near_duplicates_and_edge_case_rows_across_small_tiles(
    spark, many_tasks
):
    rng = random.Random(2)
    words = random_text(9, 300).split()
    texts = []
    for step in range(120):
        words[rng.randrange(len(words))] = f"edit{step}"
        texts.append(" ".join(words))
    texts += texts[:1] * 80
    rows = [*EDGE_CASE_ROWS, *zip(rng.sample(range(100, 999), len(texts)), texts)]
    result = find_simhash_duplicates(
        make_documents(spark, rows), SimHashSettings(tile_size=3)
    )
    assert_same_rows(to_unsigned_rows(result), reference_groups(rows))


def test_tile_pairs_with_distant_popcounts_are_pruned(spark):
    nodes = spark.range(1, 41).selectExpr("shiftleft(1L, int(id)) - 1 AS node")
    pairs = tiles.find_candidate_tile_pairs(
        simhash._build_tiles(nodes, 4),
        simhash._merge_bounds,
        lambda a, b: simhash._bounds_may_match(a, b, 4),
    )
    assert pairs.count() == 10 + 9


def test_spanning_edges_for_full_tile_of_near_duplicates_use_bounded_memory():
    near_duplicates = pa.chunked_array([pa.array([np.arange(4096)])])
    tracemalloc.start()
    try:
        edges = simhash._find_spanning_edges(near_duplicates, [(0, 0)], radius=4)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows_of(edges) == [(node, 0) for node in range(1, 4096)]
    assert peak_bytes < 8 << 20


def test_deduplicate_keeps_one_full_row_per_group(odd_docs):
    deduplicated = deduplicate_simhash(odd_docs)
    assert deduplicated.dtypes == odd_docs.dtypes
    assert_same_rows(
        deduplicated.select("doc_id"),
        [(doc_id,) for doc_id in (1, None, 4, 5, 6, 6, -(2**63), 7, 8)],
    )


def test_empty_input(no_docs):
    assert rows_of(find_simhash_duplicates(no_docs)) == []
