"""Tests comparing token IDs with the reference tokenizer, and packed sequence counts with their lower bound."""

import itertools
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer, normalizers

from courtcast.frames import create_local_df
from courtcast.llm import packing, tokens
from courtcast.llm.bin_packing import ComplementIndex, pack_lengths
from courtcast.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from courtcast.llm.queries import packed_pieces
from courtcast.llm.tokens import (
    load_column_encoder,
    load_encoder,
    pack_ids,
    tokenizer_path,
)
from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support import assert_same_rows, rows_of


def reference_pieces(rows: list[tuple], tokenizer: str, capacity: int) -> list[tuple]:
    encodings = Tokenizer.from_file(tokenizer).encode_batch(
        [row[1] or "" for row in rows], add_special_tokens=False
    )
    return [
        (row[0], piece_index, piece_index * capacity, len(ids), pack_ids(ids))
        for row, encoding in zip(rows, encodings)
        for piece_index, ids in enumerate(
            itertools.batched([*encoding.ids, 1], capacity)
        )
    ]


def count_sequences(packed, capacity: int) -> int:
    """Assert that every sequence is contiguous and within capacity, then return the number of sequences."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(
        rows_of(packed.select("sequence_id", "offset", "length"))
    ):
        assert offset == end_offsets[sequence_id] and offset + length <= capacity
        end_offsets[sequence_id] += length
    return len(end_offsets)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_WORDS", 50)
    reference = Tokenizer.from_file(tokenizer_path(name))
    encode = load_encoder(reference)
    rng = random.Random(0)
    parts = [
        *map(chr, range(256)),
        *" \n" * 30,
        *["the", "'s", "'", "."] * 15,
        "<|endoftext|>",
        *"ΣİẞＡ日🏀",
        chr(0x301),
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(2000)]
    for text in texts:
        assert encode(text.encode()) == pack_ids(
            reference.encode(text, add_special_tokens=False).ids
        ), text

    monkeypatch.setattr(tokens, "_MAX_LEXICON_BYTES", 20_000)
    column = pa.array([b"", b"not\xff utf8.", *map(str.encode, texts)])
    encode_column = load_column_encoder(reference)
    for start, stop in itertools.pairwise([0, 1, *range(2, len(column) + 1, 100)]):
        assert encode_column(column[start:stop]).to_pylist() == list(
            map(encode, column[start:stop].to_pylist())
        )


def test_index_returns_complement_iff_one_exists():
    rng = random.Random(1)
    for _ in range(100):
        remaining = rng.choices(range(1, 13), k=12)
        index = ComplementIndex(np.array(remaining), 30)
        for gap in rng.choices(range(1, 31), k=6):
            sizes = [
                size
                for size in (1, 2, 3)
                if gap in map(sum, itertools.combinations(remaining, size))
            ]
            complement = index.take_complement(gap)
            assert (len(complement), sum(complement)) == (
                (sizes[0], gap) if sizes else (0, 0)
            )
            for length in complement:
                remaining.remove(length)


def test_exact_complements_use_fewer_bins_than_best_fit():
    assert sorted(map(sorted, pack_lengths(np.array([5, 4, 4, 3, 2, 2]), 10))) == [
        [2, 3, 5],
        [2, 4, 4],
    ]


@pytest.mark.parametrize(
    "lengths", [[3] * 500, [1] * 300, [64] * 5, [33] * 9, list(range(1, 65)) * 3]
)
def test_every_length_is_packed_once(lengths):
    bins = pack_lengths(np.array(lengths), 64)
    assert (
        sorted(itertools.chain(*bins)) == sorted(lengths) and max(map(sum, bins)) <= 64
    )
    assert len(bins) <= max(
        sum(lengths) / 63 + 1, sum(length > 32 for length in lengths)
    )


def test_packed_sequence_count_is_near_lower_bound(spark, sample_dir, tokenizer):
    rows = rows_of(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_pieces(rows, tokenizer, 4096)
    ]
    packed = packed_pieces(spark, sample_dir)
    assert_same_rows(packed.drop("sequence_id", "offset"), expected)
    assert (
        count_sequences(packed, 4096) <= sum(piece[3] for piece in expected) / 4096 + 2
    )


def test_edge_case_rows_round_trip_across_multiple_shards(odd_docs, tokenizer):
    packed = pack_pieces(
        tokenize_and_chunk(odd_docs, tokenizer, 1, 100), 100, shard_pieces=2000
    )
    sequences = {row[0]: row[1] for row in rows_of(assemble_sequences(packed))}
    assert count_sequences(packed, 100) == len(sequences)
    unpacked = [
        (*piece, length, sequences[sequence_id][4 * offset : 4 * (offset + length)])
        for *piece, length, _, sequence_id, offset in rows_of(packed)
    ]
    assert_same_rows(unpacked, reference_pieces(EDGE_CASE_ROWS, tokenizer, 100))


def test_invalid_lengths_are_unassigned_and_other_columns_are_preserved(spark):
    rows = [(length, "kept", "old") for length in (None, 0, 11, 10)]
    packed = pack_pieces(
        create_local_df(spark, rows, "length int, serial string, offset string"), 10
    )
    unassigned = [(length, "kept", None, None) for length in (None, 0, 11)]
    assert_same_rows(packed, [*unassigned, (10, "kept", 0, 0)])


def test_empty_input(no_docs, tokenizer):
    packed = pack_pieces(tokenize_and_chunk(no_docs, tokenizer, 1))
    assert rows_of(packed) == rows_of(assemble_sequences(packed)) == []


def test_assemble_sequences_skips_unassigned_pieces(spark):
    pieces = create_local_df(
        spark,
        [(1, 1, b"abcd"), (2, 3, b"x" * 12)],
        "doc_id bigint, length int, ids binary",
    )
    assert rows_of(assemble_sequences(pack_pieces(pieces, 2))) == [
        (0, b"abcd", [1], [0])
    ]


def test_long_text_without_spaces_is_encoded_but_not_cached(tokenizer):
    reference = Tokenizer.from_file(tokenizer)
    encode = load_encoder(reference)
    text = f"short {'日本語' * 400}"
    assert encode(text.encode()) == pack_ids(
        reference.encode(text, add_special_tokens=False).ids
    )
    cache = encode.__self__
    assert b"short" in cache and max(map(len, cache)) <= tokens._MAX_CACHED_WORD_BYTES


@pytest.mark.parametrize("change", ["phrase", "inner_word", "normalizer"])
def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(
    tokenizer, change
):
    reference = Tokenizer.from_file(tokenizer)
    text = "from New York to new york with kazoos"
    if change == "normalizer":
        reference.normalizer = normalizers.Sequence(
            [normalizers.Lowercase(), normalizers.Replace("new york", "nyc")]
        )
    else:
        reference.add_special_tokens(["New York" if change == "phrase" else "zoo"])
    assert load_encoder(reference)(text.encode()) == pack_ids(
        reference.encode(text, add_special_tokens=False).ids
    )


def test_pack_pieces_assigns_positions_without_shuffling_token_ids(
    spark, many_tasks, monkeypatch, capsys
):
    monkeypatch.setattr(packing, "BLOCK_BITS", 3)
    pieces = spark.range(0, 500, 1, 4).selectExpr(
        "nullif(id % 13, 0) AS length", "string(id) AS ids"
    )
    packed = pack_pieces(pieces, capacity=10, shard_pieces=100)
    packed.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs and not any(
        "row#" in columns or "ids#" in columns for columns in shuffle_inputs
    )

    assignments = packed.toPandas().sort_values("offset")
    assert sorted(map(int, assignments["ids"])) == list(range(500))
    assert (
        assignments["sequence_id"].notna() == assignments["length"].between(1, 10)
    ).all()
    for _, group in assignments.groupby("sequence_id"):
        assert (group["offset"] + group["length"]).tolist() == group[
            "length"
        ].cumsum().tolist() and group["length"].sum() <= 10
