"""Align two tokenizations of a corpus to transfer labels or logits between vocabularies.

Texts that fit in one chunk are aligned without a shuffle. Longer texts are split into byte ranges and repartitioned
across all tasks. Each range becomes a `Fragment`, and a tree reduction merges adjacent fragments in shuffle rounds.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    split,
    struct,
    substring_index,
    transform,
)

from courtcast import settings
from courtcast.llm.arrays import slice_by_bytes, release_memory, find_run_starts
from courtcast.llm.corpus import TEXT_BYTES, workspace
from courtcast.llm.fragments import Fragment
from courtcast.llm.vocabularies import Vocabulary
from courtcast.llm.words import Words, find_word_starts
from courtcast.session import broadcast_by_value
from courtcast.sources.scratch import materialize

CHUNK_BYTES = 1 << 15
FAN_IN = 16
# Maximum number of id pairs whose counts are broadcast; rarer pairs use a shuffle join.
MAX_FREQUENT_PAIRS = 500_000

# Approximate batch size. A task tokenizes each distinct word once per batch.
_LEXICON_BATCH_BYTES = 1 << 22
_TOKEN_PAIR_KEY = ["a_id", "b_id"]
_ALIGNMENT_SCHEMA = """doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string,
              links array<struct<a_id int, b_id int, times bigint>>"""
_CHUNK_POSITION_SCHEMA = "doc_id bigint, serial bigint, chunks bigint, position bigint"
_FRAGMENT_SCHEMA = f"{_CHUNK_POSITION_SCHEMA}, fragment binary"


def align_tokens(
    docs: DataFrame,
    tokenizer_a: str,
    tokenizer_b: str,
    chunk_bytes: int = CHUNK_BYTES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return each row's alignment: `doc_id`, the token counts `n_a` and `n_b`, `n_groups`, `groups` and `links`.

    Both tokenizer files encode the text with a leading space and treat special token names as plain text. `groups`
    lists the ids between shared token boundaries, e.g. `a1,a2|b1;a3|b2,b3`; see `parse_alignment_groups`.
    `links` holds each id pair that occurs in the same group, with its co-occurrence count in `times`.

    Texts that are null, empty or not losslessly encoded by both tokenizers have no tokens. Duplicate rows and rows
    with a null id are aligned individually. The result does not depend on how long texts are chunked. Empty input
    produces an empty result.
    """
    if chunk_bytes < 1 or fan_in < 2:
        raise ValueError(
            f"need chunks of a byte or more and a fan-in of 2 or more, not {chunk_bytes} and {fan_in}"
        )
    vocab_broadcast = broadcast_by_value(
        docs.sparkSession, (Vocabulary.load(tokenizer_a), Vocabulary.load(tokenizer_b))
    )

    def align_short_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, "content"):
            texts = batch["content"].to_pylist()
            yield _build_alignment_batch(
                batch["doc_id"],
                _build_fragments(
                    vocab_broadcast, texts, [(0, len(text) + 1) for text in texts]
                ),
            )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT_BYTES} AS content")
    is_long = length("content") >= chunk_bytes
    long_alignments = _merge_chunk_alignments(
        materialize(_split_into_chunks(texts.filter(is_long), chunk_bytes)),
        vocab_broadcast,
        fan_in,
    )
    return (
        texts.filter(~is_long)
        .mapInArrow(align_short_texts, _ALIGNMENT_SCHEMA)
        .union(long_alignments)
    )


def parse_alignment_groups(groups: Column) -> Column:
    """Parse the `groups` column from `align_tokens` into an array of structs with `a_ids` and `b_ids`."""

    def parse_group(group: Column) -> Column:
        sides = [
            split(substring_index(group, "|", side), ",").cast("array<int>")
            for side in (1, -1)
        ]
        return struct(sides[0].alias("a_ids"), sides[1].alias("b_ids"))

    return transform(array_remove(split(groups, ";"), ""), parse_group)


def count_token_links(alignments: DataFrame) -> DataFrame:
    """Build the vocabulary mapping: each linked pair with its document frequency (`holders`) and an `is_best` flag.

    A pair is best if no other pair with its `a_id` is more frequent. Pairs per id are bounded by the vocabulary size.
    """
    counts = (
        alignments.selectExpr("inline(links)")
        .groupBy(*_TOKEN_PAIR_KEY)
        .agg(count("*").alias("holders"))
    )
    return counts.withColumn(
        "is_best", col("holders") == F.max("holders").over(Window.partitionBy("a_id"))
    )


def compute_link_agreement(
    alignments: DataFrame, max_broadcast_pairs: int = MAX_FREQUENT_PAIRS
) -> DataFrame:
    """Replace each row's `links` with metrics of their agreement with `count_token_links` over all rows.

    `n_links` counts a row's token pairs, `n_best` counts those whose id pair is best, and `count_sum` sums their
    document frequencies. Rows without links get zeros, and duplicate rows each count towards document frequency.
    """
    with workspace(alignments.sparkSession) as persist:
        row_struct = struct("*").dropFields("links").alias("row")
        indexed_rows = materialize(
            alignments.select(
                row_struct, "links", monotonically_increasing_id().alias("serial")
            )
        )
        counts = materialize(count_token_links(indexed_rows))
        is_frequent = col("holders") >= _find_hot_key_threshold(
            counts, max_broadcast_pairs
        )

        links = indexed_rows.selectExpr("serial", "inline(links)")
        broadcast_joined = links.join(
            broadcast(counts.filter(is_frequent)), _TOKEN_PAIR_KEY, "left"
        )
        rare_links = (
            broadcast_joined.filter("holders IS NULL")
            .select(links.columns)
            .join(counts.filter(~is_frequent), _TOKEN_PAIR_KEY)
        )
        metric_exprs = {
            "n_links": "times",
            "n_best": "if(is_best, times, 0)",
            "count_sum": "times * holders",
        }
        links_by_row = (
            broadcast_joined.filter("holders IS NOT NULL")
            .unionByName(rare_links)
            .groupBy("serial")
        )
        totals = links_by_row.agg(
            *[F.expr(f"sum({expr}) AS {name}") for name, expr in metric_exprs.items()]
        )

        rows_with_totals, result_struct = indexed_rows.join(
            totals, "serial", "left"
        ), col("row")
        for name in metric_exprs:
            result_struct = result_struct.withField(name, coalesce(name, lit(0)))
        return persist(
            rows_with_totals.select(result_struct.alias("row")).select("row.*")
        )


def _find_hot_key_threshold(counts: DataFrame, pair_budget: int) -> int:
    """Return the smallest power-of-two document frequency that at most `pair_budget` pairs reach.

    Pairs below this threshold cannot be hot keys.
    """
    histogram = counts.groupBy(length(F.bin("holders"))).count().collect()
    for bit_length, num_pairs in sorted(histogram, reverse=True):
        pair_budget -= num_pairs
        if pair_budget < 0:
            return 2**bit_length
    return 1


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split texts with `_iter_byte_ranges`, adding a row id (`serial`), chunk index (`position`) and count (`chunks`)."""

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, text in enumerate(batch["content"]):
                contexts, starts, stops = zip(
                    *_iter_byte_ranges(text.as_py(), chunk_bytes)
                )
                num_chunks = len(contexts)
                id_columns = {
                    name: batch[name].take([row_index] * num_chunks)
                    for name in ("doc_id", "serial")
                }
                position_columns = {
                    "chunks": [num_chunks] * num_chunks,
                    "position": np.arange(num_chunks),
                }
                yield pa.record_batch(
                    id_columns
                    | position_columns
                    | {"context": contexts, "start": starts, "stop": stops}
                )

    indexed_texts = texts.withColumn("serial", monotonically_increasing_id())
    return indexed_texts.mapInArrow(
        split_texts,
        f"{_CHUNK_POSITION_SCHEMA}, context binary, start bigint, stop bigint",
    )


def _iter_byte_ranges(
    text: bytes, chunk_bytes: int
) -> Iterator[tuple[bytes, int, int]]:
    """Yield each byte range's context and its start and stop offsets within that context.

    The context is the whole words that overlap the range, since they determine its tokens. Offsets include the
    leading space. At most one range starts within a word, so even a text without spaces is tokenized at most twice.
    """
    end = len(text) + 1
    word_bounds = np.r_[0, find_word_starts(text) + 1, end]
    chunk_starts = np.arange(0, end, chunk_bytes)
    for start, stop in pairwise(
        [
            *chunk_starts[
                find_run_starts(word_bounds.searchsorted(chunk_starts, "right"))
            ],
            end,
        ]
    ):
        context_start = word_bounds[word_bounds.searchsorted(start, "right") - 1]
        context_stop = word_bounds[word_bounds.searchsorted(stop)]
        yield text[
            context_start : context_stop - 1
        ], start - context_start, stop - context_start


def _merge_chunk_alignments(
    chunks: DataFrame, vocab_broadcast: Broadcast, fan_in: int
) -> DataFrame:
    """Align chunks and tree-reduce them per text. Each text goes through only the rounds its chunk count requires."""

    def align_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, "context"):
            ranges = batch.select(["context", "start", "stop"]).to_pydict()
            fragments = _build_fragments(
                vocab_broadcast, ranges["context"], zip(ranges["start"], ranges["stop"])
            )
            yield batch.drop_columns(list(ranges)).append_column(
                "fragment", pa.array(map(Fragment.packed, fragments))
            )

    def concat_fragments(siblings: pa.Table) -> Fragment:
        return sum(
            map(
                Fragment.unpacked, siblings.sort_by("position")["fragment"].to_pylist()
            ),
            Fragment(),
        )

    def merge_partial(siblings: pa.Table) -> pa.Table:
        parent_row = siblings.select(["doc_id", "serial", "chunks", "parent"])[
            :1
        ].rename_columns({"parent": "position"})
        return parent_row.append_column(
            "fragment", pa.array([concat_fragments(siblings).packed()])
        )

    def merge_final(siblings: pa.Table) -> pa.Table:
        return pa.table(
            _build_alignment_batch(
                siblings["doc_id"][:1].combine_chunks(), [concat_fragments(siblings)]
            )
        )

    max_chunks = chunks.agg(F.max("chunks")).first()[0] or 0
    num_partitions = settings.shuffle_partitions(chunks.sparkSession)

    def merge_level(level_min_chunks: int, level_max_chunks: int) -> DataFrame:
        # Chunks are expensive to process relative to their size, so Spark must not coalesce these partitions.
        level_chunks = chunks.filter(
            col("chunks").between(level_min_chunks, level_max_chunks)
        ).repartition(num_partitions, "serial", "position")
        fragments = level_chunks.mapInArrow(align_chunks, _FRAGMENT_SCHEMA)
        if max_chunks > level_max_chunks:
            fragments = fragments.union(
                merge_level(level_max_chunks + 1, level_max_chunks * fan_in)
            )
        siblings = fragments.withColumn(
            "parent", F.expr(f"position DIV {int(fan_in)}")
        ).groupBy("serial", "parent")
        return (
            siblings.applyInArrow(merge_final, _ALIGNMENT_SCHEMA)
            if level_min_chunks == 1
            else siblings.applyInArrow(merge_partial, _FRAGMENT_SCHEMA)
        )

    return merge_level(1, fan_in)


def _split_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column], _LEXICON_BATCH_BYTES):
            yield batch[row_slice]
            release_memory()


def _build_fragments(
    vocab_broadcast: Broadcast, contexts: list[bytes], ranges: Iterable[tuple[int, int]]
) -> Iterator[Fragment]:
    words = Words.of(contexts)
    tokenized = [vocabulary.tokenize(words) for vocabulary in vocab_broadcast.value]
    for context, (start, stop), tokens_a, tokens_b in zip(contexts, ranges, *tokenized):
        yield (
            Fragment.of(tokens_a, tokens_b, start, stop)
            if context and tokens_a and tokens_b
            else Fragment(faithful=False)
        )


def _build_alignment_batch(
    doc_ids: pa.Array, fragments: Iterable[Fragment]
) -> pa.RecordBatch:
    def to_row(fragment: Fragment) -> tuple:
        groups = fragment.groups()
        return (
            len(groups.a_ids),
            len(groups.b_ids),
            len(groups.a_sizes),
            groups.spelt(),
            *groups.links(),
        )

    n_a, n_b, n_groups, serialized_groups, *links = map(
        list, zip(*map(to_row, fragments))
    )
    link_structs = pa.StructArray.from_arrays(
        list(map(np.concatenate, links)), [*_TOKEN_PAIR_KEY, "times"]
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": n_groups,
            "groups": pa.array(serialized_groups, pa.string()),
            "links": pa.ListArray.from_arrays(
                np.cumsum([0, *map(len, links[0])]), link_structs
            ),
        }
    )
