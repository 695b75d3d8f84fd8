"""Schema conventions and helpers shared by all operators on document tables.

A document has an integer `doc_id` and a string `text`; null text is treated as empty. Ids should be unique, but
no operator relies on it: a document is identified by its id together with a hash of its text. Null ids sort
last. Operators keep their working columns separate, so other input columns may have any names.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    isnull,
    lit,
    mode,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from courtcast.llm.arrays import slice_by_bytes, release_memory
from courtcast.operators.membership import KeyFilter
from courtcast.session import session_conf
from courtcast.sources.inputs import parquet_path
from courtcast.sources.scratch import materialize, scratch_scope

TEXT = "coalesce(text, '')"
TEXT_BYTES = f"binary({TEXT})"
ID_ORDER = f"coalesce(bigint(doc_id), {2**63 - 1}L) AS id_order"
IDENTITY_COLUMNS = ["id_order", "row_key"]

_WORKSPACE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The JVM and the Python worker each hold several off-heap copies of the largest batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def read_corpus(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    """Read `<table>.parquet` from `folder`."""
    return spark.read.parquet(parquet_path(folder, table))


def build_identity_columns(*extra_columns: str) -> list[Column]:
    """Build the non-null `IDENTITY_COLUMNS`, which sort documents by id. `extra_columns` are included in the hash."""
    return [
        expr(ID_ORDER),
        xxhash64(
            isnull("doc_id"), col("doc_id").cast("bigint"), expr(TEXT), *extra_columns
        ).alias("row_key"),
    ]


def select_documents(
    docs: DataFrame, identities: DataFrame, selected: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the documents that match `selected` on `IDENTITY_COLUMNS`, each repeated by the sum of its `copies`.

    `identities` holds the `IDENTITY_COLUMNS` of every row. Most rows share the same copy count and need no
    shuffle; a Bloom filter finds the exceptions, and only those are shuffled. Rows with the same identity are
    deduplicated first, with the other columns as a tie-breaker so that the result is deterministic.
    """
    counts = identities.selectExpr(*IDENTITY_COLUMNS, "0 AS copies", "1 AS rows")
    counts = counts.union(
        selected.selectExpr(*IDENTITY_COLUMNS, "copies", "0")
    ).groupBy(*IDENTITY_COLUMNS)
    copy_counts = materialize(
        counts.agg(expr("int(sum(copies)) AS copies"), F.sum("rows").alias("rows"))
    )
    default_copies = copy_counts.agg(mode("copies", deterministic=True)).first()[0] or 0
    overrides = copy_counts.filter(f"copies <> {default_copies} OR rows > 1").drop(
        "rows"
    )
    key_filter = KeyFilter.of(overrides, IDENTITY_COLUMNS)

    keyed_docs = docs.select(
        *build_identity_columns(*extra_columns), struct("*").alias("row")
    )
    dedup_window = Window.partitionBy(*IDENTITY_COLUMNS).orderBy(
        to_json(col("row").withField("text", isnull("row.text")))
    )
    deduplicated = (
        key_filter.passing(keyed_docs, IDENTITY_COLUMNS)
        .withColumn("nth", row_number().over(dedup_window))
        .filter("nth = 1")
    )
    joined = deduplicated.join(overrides, IDENTITY_COLUMNS, "left").selectExpr(
        "row", f"coalesce(copies, {default_copies}) AS copies"
    )
    combined = joined.union(
        key_filter.failing(keyed_docs, IDENTITY_COLUMNS).select(
            "row", lit(default_copies)
        )
    )
    return combined.selectExpr("row", "explode(array_repeat(0, copies))").select(
        "row.*"
    )


def apply_text_kernel(
    kernel: Callable[[list[bytes]], pa.Array], return_type: str
) -> Column:
    """Return a column that applies `kernel` to the UTF-8 bytes of `text`, one chunk of rows at a time."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [kernel(texts[chunk].to_pylist()) for chunk in slice_by_bytes(texts)]
        )
        release_memory()
        return result

    return arrow_udf(apply_in_chunks, return_type)(expr(TEXT_BYTES))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a `scratch_scope` in which Spark cleans up shuffle files after each step and uses small Arrow batches."""
    with session_conf(spark, _WORKSPACE_CONF), scratch_scope() as persist_result:
        yield persist_result
