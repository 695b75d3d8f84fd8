"""Named queries over a directory of corpus tables. Each applies one operator and summarizes its output for auditing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from courtcast.llm.alignment import align_tokens, compute_link_agreement
from courtcast.llm.corpus import read_corpus
from courtcast.llm.embedding_dedup import find_embedding_duplicates
from courtcast.llm.exact_dedup import find_exact_duplicates
from courtcast.llm.labels import IS_HELD_OUT_EXPR
from courtcast.llm.mixing import Mixture, plan_mixture
from courtcast.llm.packing import tokenize_and_chunk, pack_pieces
from courtcast.llm.quality import QualityModel
from courtcast.llm.secret_scan import BASE_RULES, scan_secrets
from courtcast.llm.sharding import plan_shards
from courtcast.llm.simhash import find_simhash_duplicates
from courtcast.llm.substring_dedup import deduplicate_substrings
from courtcast.llm.tokens import tokenizer_path
from courtcast.llm.toxicity import ToxicityModel
from courtcast.llm.vocabularies import BYTE_TOKENIZER, PIECE_TOKENIZER

TRAINING_MIXTURE = Mixture(weights=(5, 2, 1), share=1.5, max_epochs=2)
END_OF_DOCUMENT = 1
QUALITY_THRESHOLD = 0.3
NUM_SHARDS = 40

# DuckDB SQL equivalent of `exact_duplicates`.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return secret spans and counts per document, using `source` as the owner and `lang` as the repository."""
    docs = read_corpus(spark, data_dir)

    def span_list_expr(condition: str) -> str:
        spans = f"transform(filter(findings, f -> {condition}), f -> concat_ws(':', f.kind, f.start, f.end))"
        return f"array_join({spans}, ',')"

    def count_expr(condition: str) -> str:
        return f"bigint(size(filter(findings, f -> {condition})))"

    return scan_secrets(docs, owner=col("source"), repository=col("lang")).selectExpr(
        "doc_id",
        *[
            f"{count_expr(f'f.kind = {rule.kind!r}')} AS n_{rule.kind}"
            for rule in BASE_RULES
        ],
        f"sha2({span_list_expr(f'f.rule < {len(BASE_RULES)}')}, 256) AS base_sha256",
        f"{span_list_expr('true')} AS spans",
        *[
            f"{count_expr(f'f.verdict = {verdict!r}')} AS n_{verdict}"
            for verdict in ("live", "example")
        ],
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count within its label, and its connected component."""
    return find_embedding_duplicates(read_corpus(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes, returning each document's removal counts and remaining-text digest."""
    return deduplicate_substrings(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the document with the largest id as kept."""
    return find_exact_duplicates(read_corpus(spark, data_dir), keep="largest")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that `TRAINING_MIXTURE` samples from each document."""
    return plan_mixture(read_corpus(spark, data_dir), TRAINING_MIXTURE)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and connected component, at a maximum Hamming distance of 4."""
    components = find_simhash_duplicates(read_corpus(spark, data_dir))
    return components.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the `held_out` documents' labels."""
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    scored = QualityModel.fit(docs, labels.filter(f"NOT {IS_HELD_OUT_EXPR}")).score(
        docs, QUALITY_THRESHOLD
    )
    return scored.selectExpr(
        "doc_id", f"{IS_HELD_OUT_EXPR} AS held_out", "score", "predicted"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity prediction and per-category probabilities."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return (
        ToxicityModel.fit(docs, read_corpus(spark, data_dir, "labels"))
        .score(docs)
        .drop("text")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packed sequence and offset of each document chunk, with a checksum of its token ids."""
    chunks = tokenize_and_chunk(
        read_corpus(spark, data_dir), tokenizer_path(), END_OF_DOCUMENT
    )
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot. `grown_shard` is null: byte balancing is not stable under resharding."""
    plan = plan_shards(read_corpus(spark, data_dir), NUM_SHARDS)
    return plan.selectExpr(
        "* EXCEPT (shard, slot)",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score how common the alignment links are."""
    aligned = align_tokens(
        read_corpus(spark, data_dir),
        *map(tokenizer_path, (BYTE_TOKENIZER, PIECE_TOKENIZER)),
    )
    hashed = aligned.selectExpr(
        "* EXCEPT (groups)", "if(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256"
    )
    return compute_link_agreement(hashed).selectExpr(
        "* EXCEPT (groups_sha256)", "groups_sha256"
    )
