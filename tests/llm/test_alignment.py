"""Test token alignment against a plain Python reference that tokenizes whole texts. Edge-case texts are synthetic."""

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from courtcast.llm import queries
from courtcast.llm.alignment import (
    align_tokens,
    parse_alignment_groups,
    compute_link_agreement,
)
from courtcast.llm.corpus import read_corpus
from courtcast.llm.fragments import Fragment
from courtcast.llm.tokens import tokenizer_path
from courtcast.llm.vocabularies import BYTE_TOKENIZER, PIECE_TOKENIZER, Vocabulary
from courtcast.llm.words import Words, find_word_starts
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, random_text
from tests.support import assert_same_rows, rows_of

TEXT_FRAGMENTS = [
    " ",
    " ",
    " ",
    "\n",
    "\t",
    "\xa0",
    "　",
    "\x1c",
    "\x85",
    "the",
    "'s",
    "É",
    "1",
    "42",
    "...",
    "日本",
    "🏀",
]
EDGE_CASE_TEXTS = [
    "<|endoftext|> <s> </s> <unk> <0x41>",
    "the ▁ of a piece cannot be spelt " + random_text(1, 60),
    "=" * 700 + " " + "ab" * 500,
    *[
        "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=1 + seed % 40))
        for seed in range(400)
    ],
]


@pytest.fixture(scope="module")
def paths() -> tuple[str, str]:
    return tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_TOKENIZER)


def reference_groups(
    texts: list[str | None], paths: tuple[str, str]
) -> list[list[tuple[list, list]]]:
    byte_tokenizer = Tokenizer.from_file(paths[0])
    piece_tokenizer = SentencePieceProcessor(model_file=paths[1])
    byte_tokenizer.encode_special_tokens = True

    def decode_piece(token_id: int) -> bytes:
        piece = piece_tokenizer.id_to_piece(token_id)
        return (
            bytes([int(piece[1:5], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text: str | None) -> list[tuple[list, list]]:
        b_ids = piece_tokenizer.encode(text or "")
        if not text or b"".join(map(decode_piece, b_ids)) != f" {text}".encode():
            return []
        encoded = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
        a_by_end = dict(
            zip(itertools.accumulate(map(len, encoded.tokens)), encoded.ids)
        )
        b_by_end = dict(
            zip(
                itertools.accumulate(len(decode_piece(token_id)) for token_id in b_ids),
                b_ids,
            )
        )
        groups = [([], [])]
        for end in sorted(a_by_end.keys() | b_by_end.keys()):
            for side, ids_by_end in zip(groups[-1], (a_by_end, b_by_end)):
                side += [ids_by_end[end]] if end in ids_by_end else []
            groups += [([], [])] if end in a_by_end and end in b_by_end else []
        return groups[:-1]

    return [align_text(text) for text in texts]


def reference_agreement(rows: list[tuple], paths: tuple[str, str]) -> list[tuple]:
    """Return each document's id, token and group counts, serialized groups and three link aggregates."""
    groups_by_doc = reference_groups([row[1] for row in rows], paths)
    links_by_doc = [
        [pair for group in groups for pair in itertools.product(*group)]
        for groups in groups_by_doc
    ]
    doc_freq = Counter(pair for links in links_by_doc for pair in set(links))
    max_doc_freq = defaultdict(int)
    for (a_id, _), count in doc_freq.items():
        max_doc_freq[a_id] = max(max_doc_freq[a_id], count)
    return [
        (
            row[0],
            *[sum(len(group[side]) for group in groups) for side in (0, 1)],
            len(groups),
            ";".join(
                "|".join(",".join(map(str, side)) for side in group) for group in groups
            ),
            len(links),
            sum(doc_freq[pair] == max_doc_freq[pair[0]] for pair in links),
            sum(doc_freq[pair] for pair in links),
        )
        for row, groups, links in zip(rows, groups_by_doc, links_by_doc)
    ]


def test_fragment_merge_is_associative():
    for seed in range(200):
        rng = np.random.default_rng(seed)
        a_ends, b_ends, boundaries = (
            np.union1d(rng.integers(1, 40, size), [40]) for size in (12, 18, 9)
        )
        a, b = (np.int32(a_ends + 100), a_ends), (np.int32(b_ends + 200), b_ends)
        fragments = [
            Fragment(),
            *[
                Fragment.of(a, b, *span)
                for span in itertools.pairwise([0, *boundaries])
            ],
            Fragment(),
        ]
        while len(fragments) > 1:
            i = rng.integers(len(fragments) - 1)
            fragments[i : i + 2] = [fragments[i] + fragments[i + 1]]
        assert (
            fragments[0].groups().spelt() == Fragment.of(a, b, 0, 40).groups().spelt()
        )


def test_fragment_keeps_tokens_outside_shared_boundaries_in_prefix_and_suffix():
    a = (np.int32([1, 2, 3, 4, 5]), np.array([2, 4, 6, 7, 9]))
    b = (np.int32([6, 7, 8, 9]), np.array([4, 5, 6, 9]))
    middle = Fragment.of(a, b, 3, 8)
    assert (middle.prefix.closed().spelt(), middle.closed.spelt()) == (b"2|6", b"3|7,8")
    assert (middle.suffix.a_ids.tolist(), middle.suffix.b_ids.tolist()) == ([4], [])
    assert (middle + Fragment(faithful=False)).groups().spelt() == b""


def test_counts_links_in_large_group_without_materializing_pairs():
    a_ends = np.r_[2:2_000_001:2]
    b_ends = np.r_[1:2_000_000:2, 2_000_000]
    fragment = Fragment.of(
        (np.int32(a_ends * 0 + 5), a_ends),
        (np.int32(b_ends * 0 + 8), b_ends),
        0,
        2_000_000,
    )
    assert [column.tolist() for column in fragment.groups().links()] == [
        [5],
        [8],
        [1_000_000 * 1_000_001],
    ]


def test_sample_corpus_matches_reference(spark, sample_dir, paths):
    reference_rows = reference_agreement(
        rows_of(read_corpus(spark, sample_dir).select("doc_id", "text")), paths
    )
    expected = [
        (*row[:4], *row[5:], row[4] and hashlib.sha256(row[4].encode()).hexdigest())
        for row in reference_rows
    ]
    assert_same_rows(queries.token_alignment(spark, sample_dir), expected)


def test_edge_case_rows_match_reference(odd_docs, paths):
    assert_same_rows(
        compute_link_agreement(align_tokens(odd_docs, *paths)),
        reference_agreement(EDGE_CASE_ROWS, paths),
    )


@pytest.mark.parametrize(("chunk_bytes", "common_pairs"), [(5, 20), (10**6, 0)])
def test_result_is_independent_of_chunk_and_broadcast_size(
    spark, paths, many_tasks, chunk_bytes, common_pairs
):
    rows = [
        (None, EDGE_CASE_TEXTS[2]),
        *enumerate(EDGE_CASE_TEXTS),
        (2, EDGE_CASE_TEXTS[2]),
    ]
    aligned_df = align_tokens(
        make_documents(spark, rows), *paths, chunk_bytes, fan_in=3
    )
    assert_same_rows(
        compute_link_agreement(aligned_df, common_pairs),
        reference_agreement(rows, paths),
    )


def test_parses_groups_into_token_ids(spark, paths):
    texts = ["", "naïve tokenizers, 2024"]
    aligned_df = align_tokens(
        make_documents(spark, list(enumerate(texts))), *paths
    ).orderBy("doc_id")
    parsed_rows = rows_of(aligned_df.select(parse_alignment_groups(col("groups"))))
    assert [
        [tuple(group.values()) for group in groups] for (groups,) in parsed_rows
    ] == reference_groups(texts, paths)


def test_texts_without_tokens_have_no_digest(spark, tmp_path):
    make_documents(spark, [(1, None), (2, ""), (3, "a▁b")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(
        queries.token_alignment(spark, str(tmp_path)),
        [(n, 0, 0, 0, 0, 0, 0, "") for n in (1, 2, 3)],
    )


def test_empty_input_returns_no_rows(no_docs, paths):
    assert rows_of(compute_link_agreement(align_tokens(no_docs, *paths))) == []


def test_very_long_whitespace_run_is_fully_tokenized(paths):
    ((_, end_offsets),) = Vocabulary.load(paths[0]).tokenize(
        Words.of([b"\t" * 1_100_000 + b"x"])
    )
    assert end_offsets[-1] == 1_100_002


def test_words_start_at_single_space_before_non_whitespace():
    for text in ["", " ", *EDGE_CASE_TEXTS]:
        expected = [
            len(text[: space.start()].encode())
            for space in re.finditer(r"(?<=[^ ]) (?=\S)", text)
        ]
        assert find_word_starts(text.encode()).tolist() == expected


def test_deduplicates_words_and_rejects_only_texts_with_untokenizable_words(paths):
    texts = [b"the cat saw the dog", b"the \xff dog", "the ▁ cat".encode(), b"the dog"]
    words = Words.of(texts)
    piece_tokenizer = SentencePieceProcessor(model_file=paths[1])
    assert words.lexicon == b" the cat saw dog \xff " + "▁".encode()
    actual = [
        tokens and tokens[0].tolist()
        for tokens in Vocabulary.load(paths[1]).tokenize(words)
    ]
    assert actual == [
        piece_tokenizer.encode("the cat saw the dog"),
        None,
        None,
        piece_tokenizer.encode("the dog"),
    ]


def test_rejects_tokenizer_that_normalizes_text(tokenizer):
    with pytest.raises(ValueError, match="byte-level word pattern"):
        Vocabulary.load(tokenizer)
