"""Tests for suffix arrays and substring deduplication, compared with naive reference implementations."""

import hashlib
import os
import random
import re

import pyarrow.parquet as pq
import pytest

from courtcast.llm import suffix_array as suffix_sorting
from courtcast.llm.queries import repeated_passages
from courtcast.llm.substring_dedup import SubstringSettings, deduplicate_substrings
from courtcast.llm.suffix_array import compute_lcp_array, build_suffix_array
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, id_order, random_text
from tests.support import assert_same_rows, rows_of


def reference_substring_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Return each row's ID, size, removed spans and retained bytes, using a set of previously seen windows."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: id_order(row[0])
    ):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", duplicate_mask)
        ]
        results[doc_id, text] = (
            len(data),
            spans,
            bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            ),
        )
    return [(row[0], *results[row[:2]]) for row in rows]


@pytest.mark.parametrize(
    "alphabet", [b"a", b"ab", b"\0\1\xff", b"aaaaaab", bytes(range(256))], ids=len
)
def test_suffix_array_is_sorted_and_lcp_array_matches_reference(alphabet, monkeypatch):
    monkeypatch.setattr(suffix_sorting, "_BLOCK", 7)
    rng = random.Random(0)
    for size in (1, 2, 3, 17, 150, 400):
        text = bytes(rng.choices(alphabet, k=size)) * rng.randint(1, 3)
        suffix_array = build_suffix_array(text, 20)
        prefixes = [text[start : start + 20].ljust(20, b"\0") for start in suffix_array]
        assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
            prefixes
        )
        expected = [0] + [
            len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
        ]
        assert compute_lcp_array(text, suffix_array, 20).tolist() == expected


def test_repeated_passages_match_reference(spark, small_dir):
    rows = rows_of(
        pq.read_table(f"{small_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_substring_dedup(rows, 100)
    ]
    assert_same_rows(repeated_passages(spark, small_dir), expected)


def test_edge_case_rows_document_boundaries_and_periodic_texts(spark):
    ascii_text = random_text(20, 100).replace("é", "e")
    rows = [
        *EDGE_CASE_ROWS,
        (10, ascii_text[:300]),
        (11, f"#{ascii_text[:99]}#{ascii_text[150:250]}#"),
        (12, ascii_text[300:360]),
        (13, ascii_text[360:420]),
        (14, ascii_text[300:420]),
        (15, "a" * 150_000),
        (16, "abc" * 90 + "a" * 100),
        (17, EDGE_CASE_ROWS[-1][1][60_000:70_000]),
    ]
    assert_same_rows(
        deduplicate_substrings(make_documents(spark, rows)).drop("text"),
        reference_substring_dedup(rows, 100),
    )


def test_salting_hot_passages_does_not_miss_duplicates(spark, many_tasks):
    rng = random.Random(5)
    passages = [random_text(seed, 12) for seed in range(3)]
    texts = [
        "".join(rng.choices([*passages, "x", "yz", random_text(seed, 3)], k=6))
        for seed in range(10, 50)
    ]
    rows = list(zip(rng.sample(range(999), 60), texts + texts[:1] * 20))
    result = deduplicate_substrings(
        make_documents(spark, rows),
        SubstringSettings(min_length=24, shard_bytes=500, max_copies=12),
    )
    assert_same_rows(result.drop("text"), reference_substring_dedup(rows, 24))


def test_splitting_multibyte_character_yields_valid_utf8(spark):
    shared_prefix = random_text(1, 30)
    cleaned = deduplicate_substrings(
        make_documents(spark, [(1, f"{shared_prefix}é"), (2, f"{shared_prefix}è!")])
    ).select("doc_id", "text")
    assert_same_rows(
        cleaned, [(1, f"{shared_prefix}é"), (2, "\N{REPLACEMENT CHARACTER}!")]
    )


def test_empty_input(no_docs):
    assert rows_of(deduplicate_substrings(no_docs)) == []
