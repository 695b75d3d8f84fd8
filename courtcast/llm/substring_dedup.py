"""Remove long substrings that already occurred earlier in the corpus, using sharded suffix arrays.

A window is a substring of `min_length` bytes. A suffix array of the whole corpus would not fit on one machine, so
passages are partitioned such that identical windows land in the same shard:

1. Identical windows have the same anchor. Text whose anchor is unique cannot be a duplicate and is filtered out.
2. The remaining text is routed by its anchor's `home`, a canonical block in which that anchor occurs. Consecutive
   anchors of a duplicated passage share a home block, so the passage is shuffled as one record.
3. Each shard builds a suffix array. Its longest common prefix (LCP) array identifies the duplicate windows.

High-frequency anchors are salted across several shards. The first occurrences in each of those shards go through
the same steps again, with whole windows as anchors, until no anchor needs salting. Hashes only determine
partitioning: a collision costs time, but never changes the result.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, sort_array, struct, xxhash64

from courtcast.frames import union_all
from courtcast.llm.anchors import ANCHOR_SCHEMA, SCAN_CHUNK_SIZE, find_anchors
from courtcast.llm.arrays import slice_by_bytes, concat_ranges, find_true_runs
from courtcast.llm.corpus import (
    IDENTITY_COLUMNS,
    TEXT_BYTES,
    build_identity_columns,
    workspace,
)
from courtcast.llm.suffix_array import compute_lcp_array, build_suffix_array
from courtcast.operators.skew import skew_join
from courtcast.sources.scratch import materialize, scratch_scope

# Size of the document blocks that serve as an anchor's `home`.
_HOME_BYTES = 4096
_SEARCH_RESULT_SCHEMA = (
    "id_order bigint, row_key bigint, start bigint, end bigint, content binary"
)
_SPAN_LIST_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


@dataclass(frozen=True)
class SubstringSettings:
    """Settings for removing duplicates of at least `min_length` bytes. The other two fields only affect performance.

    Each shard holds about `shard_bytes` bytes and receives at most about `max_copies` copies of any one anchor.
    """

    min_length: int = 100
    shard_bytes: int = 1 << 19
    max_copies: int = 128

    def __post_init__(self):
        if self.min_length < 16 or self.max_copies < 4:
            raise ValueError(
                f"need a length of 16 bytes or more and room for 4 copies or more: {self}"
            )


def deduplicate_substrings(
    docs: DataFrame, settings: SubstringSettings = SubstringSettings()
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the `removed` spans, the `kept` bytes and their decoded `text` for every row.

    A byte is removed if it lies in a window that also occurs earlier: in a document with a smaller id, or at a
    lower offset in the same document, overlaps included. Spans are maximal, in UTF-8 bytes, with exclusive ends.
    Removing part of a multi-byte character leaves U+FFFD in `text`.

    Null text is treated as empty and null ids sort last. Different texts with the same id are ordered by hash.
    Duplicate rows count as one document and get the same result. Long texts are searched without truncation, as
    passages distributed across many shards. Empty input returns an empty result.
    """
    texts = docs.select(
        "doc_id", *build_identity_columns(), expr(f"{TEXT_BYTES} AS content")
    )
    with workspace(docs.sparkSession) as persist:
        segments = texts.filter(F.length("content") >= settings.min_length).selectExpr(
            *IDENTITY_COLUMNS, "0L AS start", "content"
        )
        duplicate_spans = []
        for iteration in itertools.count():
            results = materialize(_find_duplicate_spans(segments, settings, iteration))
            duplicate_spans.append(results.filter("content IS NULL"))
            segments = results.filter("content IS NOT NULL").drop("end")
            if segments.isEmpty():
                break
        spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
        spans_by_doc = persist(
            union_all(duplicate_spans).groupBy(*IDENTITY_COLUMNS).agg(spans)
        )

    annotated = texts.join(spans_by_doc, IDENTITY_COLUMNS, "left").selectExpr(
        "bigint(doc_id) AS doc_id", "content", "spans"
    )
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start bigint, end bigint>>, kept binary"
    return annotated.mapInArrow(_remove_spans_from_batches, schema).selectExpr(
        "*", "make_valid_utf8(string(kept)) AS text"
    )


def _find_duplicate_spans(
    segments: DataFrame, settings: SubstringSettings, iteration: int
) -> DataFrame:
    """Return duplicate spans (null `content`) and segments that need another iteration (non-null `content`)."""
    segments = segments.withColumn("piece", xxhash64("row_key", "start"))
    with scratch_scope() as persist:
        routes = persist(_route_candidate_passages(segments, settings, iteration))
    num_shards = math.ceil(
        (routes.agg(F.sum("size")).first()[0] or 1) / settings.shard_bytes
    )
    passages = segments.join(routes, "piece").selectExpr(
        "piece",
        *IDENTITY_COLUMNS,
        "start + first AS start",
        "substring(content, first + 1, size) AS content",
        "salted",
        f"pmod(meeting, {num_shards}) AS shard",
    )
    sharded = passages.distinct().groupBy("shard")
    return sharded.applyInArrow(
        lambda shard: _search_shard(shard, settings.min_length), _SEARCH_RESULT_SCHEMA
    )


def _route_candidate_passages(
    segments: DataFrame, settings: SubstringSettings, iteration: int
) -> DataFrame:
    """Return each candidate passage's segment id (`piece`), offset (`first`), `size` and routing key (`meeting`)."""
    kernel = partial(
        find_anchors, length=settings.min_length, whole=iteration > 0, seed=iteration
    )
    anchors = materialize(
        segments.select("piece", "content").mapInArrow(kernel, ANCHOR_SCHEMA)
    )
    # Round up to a power of two so that a passage's anchors get the same salt even if their counts differ slightly.
    num_salts_expr = (
        f"bigint(pow(2, greatest(0, ceil(log2(copies / {settings.max_copies})))))"
    )
    home_blocks = materialize(
        anchors.groupBy("anchor")
        .agg(
            F.sum("copies").alias("copies"),
            expr(f"min(xxhash64(piece, first DIV {_HOME_BYTES})) AS home"),
        )
        .filter("copies > 1")
        .selectExpr("anchor", "home", f"{num_salts_expr} AS salts")
    )
    routing_key_expr = f"xxhash64(home, salts, pmod(xxhash64(first DIV {SCAN_CHUNK_SIZE}, piece), salts))"
    runs = skew_join(anchors.drop("copies"), home_blocks, ["anchor"]).selectExpr(
        "piece",
        "first",
        "first + windows AS stop",
        "salts > 1 AS salted",
        f"{routing_key_expr} AS meeting",
    )
    over_clause = "OVER (PARTITION BY piece ORDER BY first)"
    return (
        runs.selectExpr(
            "*",
            f"first <= lag(stop) {over_clause} AND meeting = lag(meeting) {over_clause} AS continues",
        )
        .selectExpr("*", f"count_if(continues IS NOT TRUE) {over_clause} AS passage")
        .groupBy("piece", "passage", "meeting", "salted")
        .agg(
            F.min("first").alias("first"),
            expr(f"max(stop) - min(first) + {settings.min_length - 1} AS size"),
        )
        .drop("passage")
    )


def _search_shard(passages: pa.Table, length: int) -> pa.Table:
    """Find the windows in a shard that duplicate an earlier one. Passages are concatenated in corpus order."""
    passages = passages.sort_by(
        [(name, "ascending") for name in (*IDENTITY_COLUMNS, "start")]
    )
    contents = passages["content"].to_pylist()
    text = b"".join(contents)
    sizes = np.array([len(content) for content in contents])
    offsets = np.cumsum(sizes) - sizes
    is_window_start = np.zeros(len(text), bool)
    is_window_start[concat_ranges(offsets, np.maximum(sizes - length + 1, 0))] = True

    suffix_array = build_suffix_array(text, length)
    suffix_array = suffix_array[is_window_start[suffix_array]]
    group_starts = np.flatnonzero(
        compute_lcp_array(text, suffix_array, length) < length
    )
    is_first = np.zeros(len(text), bool)
    is_first[np.minimum.reduceat(suffix_array, group_starts)] = True

    def build_span_table(window_mask: np.ndarray, with_content: bool) -> pa.Table:
        starts, stops = find_true_runs(window_mask)
        ends = stops + length - 1
        passage_indices = np.searchsorted(offsets, starts, side="right") - 1
        shift = (passages["start"].to_numpy() - offsets)[passage_indices]
        content = [
            text[start:end] if with_content else None
            for start, end in zip(starts, ends)
        ]
        columns = {
            name: passages[name].take(passage_indices) for name in IDENTITY_COLUMNS
        }
        columns |= {
            "start": starts + shift,
            "end": ends + shift,
            "content": pa.array(content, pa.binary()),
        }
        return pa.table(columns)

    needs_recheck = is_first & np.repeat(passages["salted"].to_numpy(), sizes)
    return pa.concat_tables(
        [
            build_span_table(is_window_start & ~is_first, False),
            build_span_table(needs_recheck, True),
        ]
    )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["content"]):
            contents = batch["content"][row_slice].to_pylist()
            removed_spans = [
                _merge_spans(spans or [])
                for spans in batch["spans"][row_slice].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "n_bytes": [len(content) for content in contents],
                    "removed": pa.array(removed_spans, _SPAN_LIST_TYPE),
                    "kept": pa.array(
                        map(_remove_spans, contents, removed_spans), pa.binary()
                    ),
                }
            )


def _merge_spans(spans: list[dict]) -> list[dict]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    merged = spans[:1]
    for span in spans[1:]:
        if span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def _remove_spans(content: bytes, spans: list[dict]) -> bytes:
    starts = [0, *[span["end"] for span in spans]]
    ends = [*[span["start"] for span in spans], len(content)]
    return b"".join(content[start:end] for start, end in zip(starts, ends))
