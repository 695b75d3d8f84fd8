"""Lossless tokenizers whose tokens map to byte offsets in the source text.

Each encodes text with one leading space. Their definitions are validated to ensure that no token crosses a word
boundary, so any sequence of whole words produces the same tokens in isolation as it does in context.
"""

import json
from array import array
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from courtcast.llm.arrays import concat_ranges
from courtcast.llm.fragments import Tokens
from courtcast.llm.words import Words

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

# Pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# tiktoken's rank-based merging is several times faster, but its regex fails on very long matches, so cap its input.
_MAX_CHARS_BY_RANK = 1 << 16
# SentencePiece uses one merge queue for its whole input and is fastest on chunks of about this size.
_CHUNK_BYTES = 256


class Vocabulary:
    """Wrapper around a byte-level `tokenizers` `.json` file or a SentencePiece model.

    Instances are serialisable and self-contained, so executors do not need a copy of the file.
    """

    def __init__(self, codec: "_ByteLevel | _SentencePieces"):
        self._codec = codec
        self._lengths = np.array([len(token_bytes) for token_bytes in codec.spellings])

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a tokenizer file. Raise ValueError if its tokens could cross a word boundary."""
        return cls(
            (_ByteLevel if path.endswith(".json") else _SentencePieceVocabulary)(
                Path(path).read_bytes()
            )
        )

    def tokenize(self, words: Words) -> Iterator[Tokens | None]:
        """Yield the token ids and end offsets for each text, or None if the text does not round-trip exactly."""
        ids, is_encodable = self._tokenize_lexicon(words)
        token_stops = (
            self._lengths.take(ids)
            .cumsum()
            .searchsorted((np.diff(words.offsets) * is_encodable).cumsum(), "right")
        )
        token_counts = np.diff(token_stops, prepend=0)
        for start, stop in pairwise(words.text_bounds.tolist()):
            word_indices = words.uses[start:stop]
            tokens_per_word = token_counts.take(word_indices)
            token_ids = ids.take(
                concat_ranges(
                    token_stops.take(word_indices) - tokens_per_word, tokens_per_word
                )
            )
            yield (
                (token_ids, self._lengths.take(token_ids).cumsum())
                if tokens_per_word.all()
                else None
            )

    def _tokenize_lexicon(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all distinct words that encode losslessly, and a mask identifying those words."""
        ids = array("i")
        is_encodable = np.ones(len(words.offsets) - 1, bool)

        def try_append_tokens(chunk: range) -> bool:
            chunk_bytes = words.spelt(chunk)
            token_ids = self._codec.encode(chunk_bytes[1:].decode(errors="replace"))
            if (
                is_lossless := b"".join(
                    map(self._codec.spellings.__getitem__, token_ids)
                )
                == chunk_bytes
            ):
                ids.fromlist(token_ids)
            return is_lossless

        for chunk in words.passages(_CHUNK_BYTES):
            if not try_append_tokens(chunk):
                is_encodable[chunk] = [
                    try_append_tokens(range(word_index, word_index + 1))
                    for word_index in chunk
                ]
        return np.array(ids, np.int32), is_encodable


class _ByteLevel:
    """Byte-level codec with each token's bytes in `spellings`. Its two encoders are built lazily in each task."""

    def __init__(self, definition: bytes):
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain = not config["normalizer"] and all(
            token["special"] for token in config["added_tokens"]
        )
        if (
            not is_plain
            or pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
        ):
            raise ValueError(
                "need a tokenizer with the byte-level word pattern, no normalizer and no added words"
            )
        tokenizer = Tokenizer.from_buffer(definition)

        # Printable non-space bytes are stored as their Latin-1 characters; the rest use code points from 256 up.
        printable_bytes = {
            byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
        }
        code_point_to_byte = dict(
            enumerate(sorted(set(range(256)) - printable_bytes), start=256)
        )
        entries = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self.spellings = [
            entry.translate(code_point_to_byte).encode("latin-1", errors="replace")
            for entry in entries
        ]

        merge_ids = [
            tokenizer.token_to_id("".join(pair).replace(" ", ""))
            for pair in config["model"].get("merges", ())
        ]
        self._ranks = (
            256 + len(merge_ids)
            if merge_ids and merge_ids == list(range(256, 256 + len(merge_ids)))
            else 0
        )
        self._definition = definition
        self._by_rank = None
        self._general = None

    def encode(self, text: str) -> list[int]:
        """Return the token ids of `text` with a space prepended."""
        if self._ranks and len(text) <= _MAX_CHARS_BY_RANK:
            self._by_rank = self._by_rank or self._rank_encoder()
            return self._by_rank.encode_ordinary(" " + text)
        self._general = self._general or self._general_encoder()
        return self._general.encode(" " + text, add_special_tokens=False).ids

    def _rank_encoder(self) -> tiktoken.Encoding:
        ranks = {
            token_bytes: token_id
            for token_id, token_bytes in enumerate(self.spellings[: self._ranks])
        }
        return tiktoken.Encoding(
            "byte level",
            pat_str=_BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def _general_encoder(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        tokenizer.encode_special_tokens = True
        return tokenizer


class _SentencePieceVocabulary:
    """SentencePiece codec with each token's bytes in `spellings`."""

    def __init__(self, definition: bytes):
        self._model = SentencePieceProcessor(model_proto=definition)
        self.spellings = [
            self._spelling(token_id) for token_id in range(self._model.vocab_size())
        ]
        if any(b" " in piece.lstrip(b" ") for piece in self.spellings):
            raise ValueError(
                "need a SentencePiece model whose pieces hold spaces only at their start"
            )

    def encode(self, text: str) -> list[int]:
        """Return the token ids of `text` with a space prepended."""
        return self._model.encode(text)

    def _spelling(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if self._model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
