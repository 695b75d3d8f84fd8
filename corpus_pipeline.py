"""Build packed training sequences from raw documents: filter toxic content, deduplicate, mix sources and pack.

Each stage takes a Spark session, the previous stage's output and the input directory. All stages except the last
preserve their input columns, regardless of column names. Every stage treats null text as empty, processes long
text without truncation, handles rows with null IDs or sources like any other row, and returns an empty result for
empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from courtcast.llm.corpus import read_corpus, workspace
from courtcast.llm.exact_dedup import deduplicate_exact
from courtcast.llm.mixing import mix_sources
from courtcast.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from courtcast.llm.queries import END_OF_DOCUMENT, TRAINING_MIXTURE
from courtcast.llm.simhash import deduplicate_simhash
from courtcast.llm.tokens import tokenizer_path
from courtcast.llm.toxicity import ToxicityModel
from courtcast.session import build_session
from courtcast.sources import files
from courtcast.sources.scratch import Scratch, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled corpus. Duplicate rows get the same label."""
    model = ToxicityModel.fit(
        read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "labels")
    )
    return model.drop_toxic(docs)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ID."""
    return deduplicate_exact(docs, keep="largest")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates with SimHash, keeping the row with the smallest ID in each cluster."""
    return deduplicate_simhash(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Copies of an upsampled document share the same ID."""
    return mix_sources(docs, TRAINING_MIXTURE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, chunk and pack all rows, including duplicates. Return each chunk's token IDs, sequence and offset."""
    chunks = tokenize_and_chunk(docs, tokenizer_path(), END_OF_DOCUMENT)
    return pack_pieces(chunks).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` in order on the documents in `sf_dir`.

    Each stage's output is written as Parquet to the shared checkpoint directory and deleted once the next
    stage has finished writing.
    """
    docs = read_corpus(spark, sf_dir)
    previous_checkpoint = None
    for name, stage in STAGES:
        checkpoint = Scratch(spark, name)
        with workspace(spark):
            docs = checkpoint.write(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.remove()
        previous_checkpoint = checkpoint
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write one row per training sequence. Fail fast if the output path already exists."""
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if files.exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    with scratch_scope():
        assemble_sequences(run(spark, args.corpus)).write.parquet(args.output)


if __name__ == "__main__":
    main()
