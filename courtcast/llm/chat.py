"""Format conversations for training, with a loss mask and attachment metadata."""

import hashlib
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, expr, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtcast.frames import create_local_df
from courtcast.llm.arrays import PORTION_BYTES
from courtcast.llm.chat_template import (
    PART_SCHEMA,
    Flattener,
    Text,
    TokenCosts,
    parse_turns,
    parse_part,
    unescape,
)
from courtcast.llm.tokens import ID_BYTES, Encoder, load_encoder, broadcast_tokenizer
from courtcast.settings import hot_key_rows, shuffle_partitions

_SEGMENT_SCHEMA = """conv_id bigint, block bigint, piece int, segment int, is_whole boolean, n_turns bigint, formatted string,
              formatted_chars bigint, n_tokens bigint, loss_spans array<struct<start bigint, end bigint>>,
              attachments array<struct<kind string, uri string, start bigint, first_token bigint, tokens bigint>>"""
_DIGEST_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
              formatted_chars bigint, n_tokens bigint, n_attachments bigint"""
_SEGMENT_OR_DIGEST_SCHEMA = (
    f"{_SEGMENT_SCHEMA}, turns_sha256 string, loss_chars bigint, loss_sha256 string"
)
_BATCH_ROWS = 256


@dataclass(frozen=True)
class ChatSettings:
    """Conversation formatting options. Text from `learnt_roles` contributes to the training loss.

    A conversation is split into blocks of `block_turns` turn numbers, starting at 0, which are formatted in
    parallel. If duplicate or null turn numbers make a block too large for one task, it is split into pieces;
    otherwise it is piece 0. A piece starts a new segment once the current one reaches `segment_chars`.
    """

    learnt_roles: Collection[str] = ("assistant",)
    costs: TokenCosts = TokenCosts()
    block_turns: int = 1024
    segment_chars: int = 1 << 22


def format_conversations(
    turns: DataFrame, tokenizer: str, settings: ChatSettings = ChatSettings()
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and either `text`, `parts` (an array of `PART_SCHEMA`) or both.

    Returns `formatted`, its `loss_spans`, its ordered `attachments`, and `n_tokens`, counted with the `tokenizer`
    file and all placeholders expanded. A typical conversation produces one row with `is_whole` set. To reassemble
    a split conversation, concatenate its rows ordered by `block` (nulls last), `piece` and `segment`.

    Turns are sorted by number, nulls last, with ties broken by role and content. Duplicate rows are preserved.
    A null role or text is treated as empty, null parts are skipped, and rows with a null `conv_id` form one
    conversation. A turn is never split across segments, other columns are ignored, and empty input gives an
    empty result.
    """
    tokenizer_broadcast = broadcast_tokenizer(turns.sparkSession, tokenizer)

    def format_partition(rows: Iterator[dict]) -> Iterator[dict]:
        encode = load_encoder(tokenizer_broadcast.value)
        pieces = groupby(rows, itemgetter("conv_id", "block", "piece", "is_only_block"))
        for (conv_id, block, piece, is_only_block), piece_rows in pieces:
            for segment, (flattener, is_last) in enumerate(
                _flatten_block(piece_rows, encode, settings)
            ):
                is_whole = is_only_block and is_last and segment == 0
                metadata = {
                    "conv_id": conv_id,
                    "block": block,
                    "piece": piece,
                    "segment": segment,
                    "is_whole": is_whole,
                }
                yield metadata | vars(flattener) | {
                    "formatted": "".join(flattener.pieces),
                    "formatted_chars": flattener.n_chars,
                }

    normalized = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        f"turn DIV {int(settings.block_turns)} AS block",
        "turn",
        "make_valid_utf8(coalesce(role, '')) AS role",
        (
            "make_valid_utf8(coalesce(text, '')) AS text"
            if "text" in turns.columns
            else "'' AS text"
        ),
        (
            "parts"
            if _has_parts(turns)
            else f"CAST(NULL AS array<{PART_SCHEMA}>) AS parts"
        ),
    )
    return _map_partitions(
        _repartition_by_piece(normalized).sortWithinPartitions(
            *_asc_nulls_last(normalized.columns)
        ),
        format_partition,
        _SEGMENT_SCHEMA,
    )


def digest_conversations(segments: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute digests of their turns and of the text in their loss spans.

    Compare these with digests of the input to verify that formatting was lossless. Unsplit conversations are
    hashed map-side, so their text is not shuffled. Hashing is sequential, so all segments of a split conversation
    go through one task, with only one in memory at a time. Segments with a null `conv_id` form one conversation,
    and empty input gives an empty result.
    """

    def digest_unsplit(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            yield (
                {"conv_id": row["conv_id"], "is_whole": True, **_digest_segments([row])}
                if row["is_whole"]
                else row
            )

    def digest_split(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, is_whole), conv_rows in groupby(
            rows, itemgetter("conv_id", "is_whole")
        ):
            yield from (
                conv_rows
                if is_whole
                else [{"conv_id": conv_id, **_digest_segments(conv_rows)}]
            )

    segments_or_digests = _map_partitions(
        segments, digest_unsplit, _SEGMENT_OR_DIGEST_SCHEMA
    )
    sort_columns = _asc_nulls_last(["conv_id", "block", "piece", "segment"])
    return _map_partitions(
        segments_or_digests.repartition("conv_id").sortWithinPartitions(*sort_columns),
        digest_split,
        _DIGEST_SCHEMA,
    )


def _repartition_by_piece(turns: DataFrame) -> DataFrame:
    """Repartition turns so that each piece of a block is in a single partition.

    A skewed block must exceed the average partition size, so there are fewer skewed blocks than partitions.
    """
    spark = turns.sparkSession
    num_partitions = shuffle_partitions(spark)
    max_block_rows = max(hot_key_rows(spark), turns.count() // num_partitions)
    hot_keys = (
        turns.groupBy("conv_id", "block")
        .count()
        .where(f"count > {max_block_rows}")
        .drop("count")
        .collect()
    )
    if not hot_keys:
        return _repartition_by_block(turns, turns)
    skewed_blocks = broadcast(
        create_local_df(spark, hot_keys, "crowded_id bigint, crowded_block bigint")
    )
    join_condition = expr("conv_id <=> crowded_id AND block <=> crowded_block")
    regular_turns, skewed_turns = (
        turns.join(skewed_blocks, join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    return _repartition_by_block(regular_turns, turns).unionByName(
        _range_partition_blocks(skewed_turns, num_partitions)
    )


def _range_partition_blocks(turns: DataFrame, num_partitions: int) -> DataFrame:
    """Range-partition turns. Exact duplicates can go in any order, so they are salted with their source partition id."""
    salted = turns.withColumn("origin", spark_partition_id())
    salted = salted.repartitionByRange(num_partitions, *_asc_nulls_last(salted.columns))
    return salted.selectExpr(
        *turns.columns, "spark_partition_id() AS piece", "false AS is_only_block"
    )


def _repartition_by_block(turns: DataFrame, all_turns: DataFrame) -> DataFrame:
    """Repartition turns by block, and flag conversations that consist of block 0 only."""
    continued_ids = (
        all_turns.where("block IS DISTINCT FROM 0").select("conv_id").distinct()
    )
    # Emitting the 0 from a generator keeps it a join key, which avoids a second shuffle of the turns.
    continued = continued_ids.selectExpr(
        "conv_id", "stack(1, 0L) AS block", "true AS continues"
    )
    flagged = turns.repartition("conv_id", "block").join(
        continued, ["conv_id", "block"], "left"
    )
    is_only_block = "block <=> 0 AND conv_id IS NOT NULL AND continues IS NULL"
    return flagged.selectExpr(
        *turns.columns, "0 AS piece", f"{is_only_block} AS is_only_block"
    )


def _asc_nulls_last(names: Iterable[str]) -> list[Column]:
    return [asc_nulls_last(name) for name in names]


def _has_parts(turns: DataFrame) -> bool:
    return dict(turns.dtypes).get("parts", "").startswith("array<struct<")


def _flatten_block(
    turns: Iterable[dict], encode: Encoder, settings: ChatSettings
) -> Iterator[tuple[Flattener, bool]]:
    """Yield `(flattener, is_last)` for each segment of a block."""

    def count_tokens(text: str) -> int:
        return len(encode(text.encode())) // ID_BYTES

    flattener = Flattener(count_tokens, settings.costs)
    for turn in turns:
        if flattener.n_chars >= settings.segment_chars:
            yield flattener, False
            flattener = Flattener(count_tokens, settings.costs)
        parts = [
            Text(turn["text"]),
            *[parse_part(fields) for fields in turn["parts"] or [] if fields],
        ]
        flattener.add_turn(turn["role"], parts, turn["role"] in settings.learnt_roles)
    yield flattener, True


def _digest_segments(segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(
        ["n_turns", "loss_chars", "formatted_chars", "n_tokens", "n_attachments"], 0
    )
    for segment in segments:
        formatted = segment["formatted"]
        for role, text in parse_turns(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        for span in segment["loss_spans"]:
            loss_text = unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(formatted)
        totals["n_tokens"] += segment["n_tokens"]
        totals["n_attachments"] += len(segment["attachments"])
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _map_partitions(df: DataFrame, transform, schema: str) -> DataFrame:
    """Stream each partition through `transform` as dictionaries, batching rows to bound memory use."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for offset in range(0, len(batch), _BATCH_ROWS):
                yield from batch.slice(offset, _BATCH_ROWS).to_pylist()

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_chars = [], 0
        for row in transform(iter_rows(batches)):
            buffer.append(row)
            buffered_chars += row["formatted_chars"]
            if buffered_chars >= PORTION_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(transform_batches, schema)
