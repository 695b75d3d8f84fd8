"""Exact deduplication in pure Spark SQL, using a binomial tree merge of sorted runs of digests.

Each input partition starts as one run, with a single entry per text: its preferred id and its count. Each round
shuffles `fan_in` adjacent runs and merges them into one with a multiway sort-merge join. A run is hash-partitioned
across all tasks by digest and sorted within each partition, so even the final merge is parallel.

Entries merge only if their SHA-256 digest, text length and an independent checksum all match.
The texts in each resulting group are then compared byte by byte.
"""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, spark_partition_id

from courtcast.llm.corpus import (
    IDENTITY_COLUMNS,
    TEXT_BYTES,
    build_identity_columns,
    select_documents,
    workspace,
)
from courtcast.operators.membership import KeyFilter
from courtcast.operators.skew import skew_join
from courtcast.sources.scratch import materialize

KeepStrategy = Literal["smallest", "largest"]

FAN_IN = 8
SIGNATURE_EXPRS = {
    "digest": "unhex(sha2(content, 256))",
    "n_bytes": "length(content)",
    "checksum": "xxhash64(content)",
}

# A merge always keeps the smallest rank, so ranking by the id's bitwise complement keeps the largest id.
_RANK_EXPRS = {"smallest": "doc_id", "largest": "~doc_id"}


def find_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest", fan_in: int = FAN_IN
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every row.

    Among identical texts, the smallest or largest id is kept; a null id is kept only if there is no other.
    Null text is treated as empty. Duplicate rows are all counted and get the same result, so every copy of
    the kept row is marked `kept`. Texts of any length are compared in full. Empty input gives an empty result.
    """
    signatures = _materialize_signatures(docs)
    with workspace(docs.sparkSession) as persist_result:
        groups = persist_result(_merge_runs(signatures, keep, fan_in))
        _check_hash_collisions(docs, groups)
    return skew_join(signatures, groups, list(SIGNATURE_EXPRS)).selectExpr(
        "doc_id",
        "best.doc_id AS keep_id",
        "group_size",
        "doc_id <=> best.doc_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def deduplicate_exact(
    docs: DataFrame, keep: KeepStrategy = "smallest", fan_in: int = FAN_IN
) -> DataFrame:
    """Return exactly one row per distinct text, with all its columns, as chosen by `find_exact_duplicates`."""
    signatures = _materialize_signatures(docs)
    with workspace(docs.sparkSession) as persist_result:
        groups = persist_result(_merge_runs(signatures, keep, fan_in))
        _check_hash_collisions(docs, groups)
    return select_documents(
        docs,
        signatures,
        groups.select("best.*").selectExpr(*IDENTITY_COLUMNS, "1 AS copies"),
    )


def _with_signature(docs: DataFrame) -> DataFrame:
    texts = docs.select(
        "doc_id", *build_identity_columns(), F.expr(f"{TEXT_BYTES} AS content")
    )
    return texts.withColumns(
        {name: F.expr(expr) for name, expr in SIGNATURE_EXPRS.items()}
    )


def _materialize_signatures(docs: DataFrame) -> DataFrame:
    return materialize(
        _with_signature(docs).drop("content").withColumn("run", spark_partition_id())
    )


def _merge_runs(signatures: DataFrame, keep: KeepStrategy, fan_in: int) -> DataFrame:
    """Merge all runs into one row per signature, with its `best` document and `group_size`."""
    if keep not in _RANK_EXPRS or fan_in < 2:
        raise ValueError(
            f"need keep 'smallest' or 'largest' and a fan-in of 2 or more, not {keep!r} and {fan_in}"
        )
    best_expr = f"min(struct(isnull(doc_id) AS lacks_id, {_RANK_EXPRS[keep]} AS rank, doc_id, {', '.join(IDENTITY_COLUMNS)})) AS best"
    runs = signatures.groupBy(*SIGNATURE_EXPRS, "run").agg(
        F.expr(best_expr), count("*").alias("group_size")
    )
    last_run = signatures.agg(F.max("run")).first()[0]
    while last_run:
        runs = _merge_round(materialize(runs), min(fan_in, last_run + 1))
        last_run //= fan_in
    return runs.drop("run")


def _merge_round(runs: DataFrame, fan_in: int) -> DataFrame:
    """Merge each group of `fan_in` adjacent runs. Each task sort-merge joins its partitions of those runs."""
    join_keys = [*SIGNATURE_EXPRS, "run"]
    members = range(fan_in)
    grouped_runs = runs.withColumns(
        {"member": col("run") % fan_in, "run": F.expr(f"run DIV {int(fan_in)}")}
    )
    merged = grouped_runs.select(join_keys).distinct()
    for member in members:
        member_entries = grouped_runs.filter(f"member = {member}").selectExpr(
            *join_keys, f"struct(best, group_size) AS entry_{member}"
        )
        merged = merged.join(member_entries.hint("merge"), join_keys, "left")
    return merged.select(
        *join_keys,
        least(*[f"entry_{member}.best" for member in members]).alias("best"),
        sum(coalesce(f"entry_{member}.group_size", lit(0)) for member in members).alias(
            "group_size"
        ),
    )


def _check_hash_collisions(docs: DataFrame, groups: DataFrame) -> None:
    """Raise rather than lose a document, should two different texts agree in their whole signature.

    A Bloom filter leaves the texts without copies where they lie. Copies within a partition are compared and
    folded there, so a hot text is shuffled once per partition.
    """
    duplicate_filter = KeyFilter.of(groups.filter("group_size > 1"), ["checksum"])
    distinct_texts = (
        duplicate_filter.passing(_with_signature(docs), ["checksum"])
        .select(*SIGNATURE_EXPRS, "content")
        .distinct()
    )
    if (
        collisions := distinct_texts.groupBy(*SIGNATURE_EXPRS)
        .count()
        .filter("count > 1")
        .count()
    ):
        raise ArithmeticError(
            f"{collisions} signatures are each shared by different texts"
        )
