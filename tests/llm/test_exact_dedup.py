"""Tests for exact deduplication, comparing the tree merge of digests with a simple group-by on text."""

import duckdb
import pyarrow.parquet as pq
import pytest

from courtcast.llm import exact_dedup
from courtcast.llm.exact_dedup import deduplicate_exact, find_exact_duplicates
from courtcast.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.llm.corpora import make_documents
from tests.support import assert_same_rows, rows_of


def run_reference_sql(table):
    with duckdb.connect() as connection:
        connection.register("documents", table)
        return connection.sql(EXACT_DUPLICATES_SQL).to_arrow_table()


def test_exact_duplicates_match_reference_sql(spark, sample_dir):
    assert_same_rows(
        exact_duplicates(spark, sample_dir),
        run_reference_sql(pq.read_table(f"{sample_dir}/documents.parquet")),
    )


def test_edge_case_rows(odd_docs):
    assert_same_rows(
        find_exact_duplicates(odd_docs, "largest"),
        run_reference_sql(odd_docs.select("doc_id", "text").toArrow()),
    )


def test_handles_hot_key_across_four_binomial_merge_rounds(spark, many_tasks):
    ids = spark.range(0, 900, numPartitions=11)
    docs = ids.selectExpr("id AS doc_id", "string(if(id % 3 = 0, 0, id % 200)) AS text")
    assert_same_rows(
        find_exact_duplicates(docs, "largest", fan_in=2),
        run_reference_sql(docs.toArrow()),
    )


def test_each_merge_round_yields_sorted_partitions_with_min_ids(
    spark, many_tasks, monkeypatch
):
    rounds, merge_round = [], exact_dedup._merge_round
    monkeypatch.setattr(
        exact_dedup,
        "_merge_round",
        lambda *args: rounds.append(merge_round(*args)) or rounds[-1],
    )
    docs = spark.range(0, 700, numPartitions=7).selectExpr(
        "id AS doc_id", "string(id * id % 331) AS text"
    )
    exact_dedup._merge_runs(exact_dedup._materialize_signatures(docs), "smallest", 3)
    for rows_per_run, merged in zip((300, 900), rounds, strict=True):
        partition_digests = rows_of(merged.selectExpr("spark_partition_id()", "digest"))
        assert (
            partition_digests == sorted(partition_digests)
            and partition_digests[0][0] < partition_digests[-1][0]
        )
        groups = docs.toPandas().groupby(
            [lambda row_index: row_index // rows_per_run, "text"]
        )["doc_id"]
        expected = [(run, int(ids.min()), len(ids)) for (run, _), ids in groups]
        assert sorted(
            rows_of(merged.select("run", "best.doc_id", "group_size"))
        ) == sorted(expected)


def test_deduplicate_keeps_one_full_row_per_text(odd_docs):
    deduplicated = deduplicate_exact(odd_docs)
    assert deduplicated.dtypes == odd_docs.dtypes
    expected_ids = [1, 3, None, 4, 5, 6, 6, -(2**63), 2**63 - 1, 7, 8]
    assert_same_rows(
        deduplicated.select("doc_id", "row", "copies"),
        [(doc_id, "row", "copies") for doc_id in expected_ids],
    )


def test_digest_collisions_do_not_merge_different_texts(spark, monkeypatch):
    docs = make_documents(spark, [(1, "ab"), (2, "cd"), (3, "ab")])
    monkeypatch.setitem(exact_dedup.SIGNATURE_EXPRS, "digest", "X'00'")
    assert_same_rows(
        find_exact_duplicates(docs).select("doc_id", "keep_id"),
        [(1, 1), (2, 2), (3, 1)],
    )
    monkeypatch.setitem(exact_dedup.SIGNATURE_EXPRS, "checksum", "0")
    with pytest.raises(ArithmeticError, match="different texts"):
        find_exact_duplicates(docs)


def test_empty_input(no_docs):
    assert rows_of(find_exact_duplicates(no_docs)) == []
