"""Pack tokenized documents into as few training sequences as possible, splitting only those that are too long."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
)

from courtcast import settings
from courtcast.llm.arrays import slice_by_bytes, release_memory
from courtcast.llm.bin_packing import pack_lengths
from courtcast.llm.corpus import TEXT_BYTES
from courtcast.llm.tokens import (
    ID_BYTES,
    load_column_encoder,
    pack_ids,
    broadcast_tokenizer,
)
from courtcast.sources.scratch import materialize_bucketed

SEQUENCE_TOKENS = 4096
# Each shard leaves about one sequence partly empty, so the wasted space is negligible at this shard size.
SHARD_PIECES = 20_000
# Sequence assignments for 2**BLOCK_BITS consecutive pieces are batched into one row for the join.
BLOCK_BITS = 12


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, eos_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each row with `tokenizer_file`, append `eos_id` and split the ids every `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and `ids`, encoded as little-endian uint32 values.
    A null or empty text produces only `eos_id`. Duplicate rows and rows with a null id each produce their own
    pieces. Empty input returns an empty result.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_column_encoder(tokenizer_broadcast.value)
        piece_bytes = capacity * ID_BYTES
        for batch in batches:
            for batch_slice in slice_by_bytes(batch["content"]):
                pieces = []
                for row, encoded in enumerate(
                    encode(batch["content"][batch_slice]).to_pylist()
                ):
                    ids = encoded + pack_ids([eos_id])
                    pieces += [
                        (row, start // piece_bytes, ids[start : start + piece_bytes])
                        for start in range(0, len(ids), piece_bytes)
                    ]
                row_indices, piece_indices, ids = map(list, zip(*pieces))
                doc_ids = batch["doc_id"][batch_slice].take(row_indices)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "piece": pa.array(piece_indices, pa.int32()),
                        "ids": ids,
                    }
                )
                release_memory()

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT_BYTES} AS content")
    return texts.mapInArrow(
        tokenize, "doc_id bigint, piece int, ids binary"
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {int(capacity)}L AS start",
        f"length(ids) DIV {ID_BYTES} AS length",
        "ids",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Bin-pack rows by `length` and add `sequence_id` and `offset`, replacing any existing columns with those names.

    Rows are distributed evenly across shards regardless of content, which avoids skew and gives each shard the
    corpus's length distribution. Only lengths and assignments are shuffled, never the full rows. Rows of equal
    length are assigned in input order. Rows whose length is null or outside 1 to `capacity` get null assignments.
    Empty input returns an empty result.
    """
    block = shiftright("serial", BLOCK_BITS).alias("block")
    numbered = pieces.select(
        struct("*").alias("row"), monotonically_increasing_id().alias("serial")
    )
    bucketed = materialize_bucketed(
        numbered.select("*", block), ["block"], gather=False
    )
    n_shards = max(1, math.ceil(bucketed.count() / shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "ascending"), ("serial", "ascending")])
        bins = pack_lengths(shard["length"].to_numpy(), capacity)
        bin_indices = np.repeat(
            np.arange(len(bins)), [len(bin_lengths) for bin_lengths in bins]
        )
        lengths = np.concatenate(bins)
        offsets = (
            np.concatenate([np.cumsum(bin_lengths) for bin_lengths in bins]) - lengths
        )
        sort_order = np.argsort(lengths, kind="stable")
        sequence_ids = bin_indices[sort_order] * n_shards + shard["shard"][0].as_py()
        return pa.table(
            {
                "serial": shard["serial"],
                "sequence_id": sequence_ids,
                "offset": offsets[sort_order],
            }
        )

    lengths = bucketed.selectExpr(
        "serial", "row.length AS length", f"pmod(xxhash64(serial), {n_shards}) AS shard"
    )
    # Shards are small in bytes but expensive to pack, so Spark must not coalesce these partitions.
    n_partitions = min(n_shards, settings.shuffle_partitions(pieces.sparkSession))
    has_valid_length = col("length").between(1, capacity).eqNullSafe(True)
    valid_lengths = lengths.filter(has_valid_length).repartition(n_partitions, "shard")
    assignments = valid_lengths.groupBy("shard").applyInArrow(
        pack_shard, "serial bigint, sequence_id bigint, offset bigint"
    )
    assignments = assignments.unionByName(
        lengths.filter(~has_valid_length).select("serial"), allowMissingColumns=True
    )
    block_assignments = assignments.groupBy(block).agg(
        sort_array(collect_list(struct(assignments.columns))).alias("places")
    )
    assignment = get("places", (col("serial") % 2**BLOCK_BITS).cast("int"))
    assigned_row = (
        col("row")
        .withField("sequence_id", assignment.sequence_id)
        .withField("offset", assignment.offset)
    )
    return (
        bucketed.join(block_assignments, "block")
        .select(assigned_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids`, plus `doc_ids` and `offsets` for an attention mask.

    Pieces with no assigned sequence are dropped. Empty input returns an empty result.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, binary(''), (all, ids) -> concat(all, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
