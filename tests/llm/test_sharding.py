"""Tests for sharding, compared with a dynamic programming search over all contiguous splits."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from courtcast.frames import create_local_df
from courtcast.llm import minimax, queries
from courtcast.llm.corpus import read_corpus
from courtcast.llm.sharding import plan_shards, write_shards
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, random_text
from tests.support import assert_same_rows, rows_of


def min_shard_capacity(sizes: list[int], num_shards: int) -> int:
    prefix_sums = np.cumsum([0, *sizes])
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = np.array(
            [
                np.maximum(best[: stop + 1], end - prefix_sums[: stop + 1]).min()
                for stop, end in enumerate(prefix_sums)
            ]
        )
    return int(best[-1])


def validate_shards(plan, rows: list[tuple]) -> list[list[int]]:
    """Validate rows and slots, assert that no duplicate group spans shards, and return each shard's group sizes."""
    plan_rows = rows_of(plan.select("doc_id", "size", "text_crc32", "shard", "slot"))
    encoded = [(row[0], (row[1] or "").encode()) for row in rows]
    assert_same_rows(
        [row[:3] for row in plan_rows],
        [(doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded],
    )
    shards = defaultdict(Counter)
    slots = defaultdict(list)
    for _, size, checksum, shard, slot in sorted(plan_rows, key=lambda row: row[3:]):
        shards[shard][checksum] += size
        slots[shard].append(slot)
    assert list(shards) == list(range(len(shards))) and all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots.values()
    )
    assert sum(map(len, shards.values())) == len({text for _, text in encoded})
    return [list(groups.values()) for groups in shards.values()]


@pytest.mark.parametrize(
    ("sizes", "parts"),
    [
        ([7] * 101, 10),
        ([5, 9], 4),
        ([3, 1, 4], 1),
        ([1, 1, 50, 1, 1, 1], 4),
        ([random.Random(n).randint(1, 40) for n in range(3000)], 5),
        ([int(random.Random(n).paretovariate(1.2) * 10**9) for n in range(1500)], 6),
    ],
    ids=["ties", "too few", "one part", "one giant", "many small", "heavy tail"],
)
def test_minimax_splits_are_optimal_when_few_boundaries_are_fetched(
    spark, monkeypatch, sizes, parts
):
    monkeypatch.setattr(minimax, "SCAN_BITS", 7)
    *starts, end = accumulate(sizes, initial=1000)
    intervals = create_local_df(
        spark, [(start,) for start in [0, *starts]], "start bigint"
    )
    splits = minimax.find_minimax_splits(intervals, 1000, end, parts)
    shard_sizes = [stop - start for start, stop in pairwise([1000, *splits])]
    assert (
        len(splits) == parts
        and splits[-1] == end
        and set(splits) <= {*starts, end}
        and min(shard_sizes) >= 0
    )
    assert max(shard_sizes) == min_shard_capacity(sizes, parts)
    if len(set(sizes)) == 1:
        assert max(shard_sizes) - min(shard_sizes) == sizes[0]


def test_sample_corpus_shards_are_optimally_balanced_for_row_order(spark, sample_dir):
    plan = queries.shard_assignment(spark, sample_dir)
    assert plan.columns == [
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
    ]
    assert [dtype for _, dtype in plan.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
        "int",
        "bigint",
        "int",
    ]
    shards = validate_shards(
        plan, rows_of(read_corpus(spark, sample_dir).select("doc_id", "text"))
    )
    assert len(shards) == 40
    while len(shards[0]) == 1:
        shards.pop(0)
    assert max(map(sum, shards)) == min_shard_capacity(
        [size for groups in shards for size in groups], len(shards)
    )


def test_hot_key_gets_dedicated_shard_and_other_shards_are_balanced(spark, many_tasks):
    rows = [
        (
            doc_id,
            "hot " * 40 if doc_id % 3 == 1 else random_text(doc_id, 5 + doc_id % 20),
        )
        for doc_id in range(300)
    ]
    hot_shard, *other_shards = validate_shards(
        plan_shards(make_documents(spark, rows), 8), rows
    )
    sizes = [len(text.encode()) + 16 for doc_id, text in rows if doc_id % 3 != 1]
    assert (
        hot_shard == [100 * 176]
        and [size for groups in other_shards for size in groups] == sizes
    )
    assert max(map(sum, other_shards)) == min_shard_capacity(sizes, 7)


@pytest.mark.parametrize(("shards", "used"), [(1, 1), (4, 4), (40, 11)])
def test_edge_case_rows(odd_docs, shards, used):
    assert len(validate_shards(plan_shards(odd_docs, shards), EDGE_CASE_ROWS)) == used


def test_empty_input_yields_empty_plan_and_zero_shards_raises(no_docs):
    assert rows_of(plan_shards(no_docs, 40)) == []
    with pytest.raises(ValueError, match="at least one shard"):
        plan_shards(no_docs, 0)


def test_write_shards_preserves_columns_and_planned_order(
    odd_docs, tmp_path, many_tasks
):
    write_shards(odd_docs, str(tmp_path / "shards"), 3)
    part_files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    tables = [
        (int(path.parent.name[-1]), pq.read_table(path, partitioning=None))
        for path in part_files
    ]
    assert all(table.column_names == odd_docs.columns for _, table in tables)
    written = [
        (shard, doc_id)
        for shard, table in tables
        for doc_id in table["doc_id"].to_pylist()
    ]
    assert written == rows_of(
        plan_shards(odd_docs, 3).orderBy("shard", "slot").select("shard", "doc_id")
    )
