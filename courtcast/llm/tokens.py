"""Encode text as token ids using a Hugging Face `tokenizers` tokenizer file."""

import json
import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from courtcast.llm.arrays import iter_word_batches

ID_BYTES = 4
WORD_TOKENIZER = "word_bpe_49k.json"

# Maps UTF-8 text to token ids packed as little-endian uint32.
Encoder = Callable[[bytes], bytes]
# Column version of `Encoder`. The input must be a binary column without nulls.
ColumnEncoder = Callable[[pa.Array], pa.Array]

_LEXICON_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
_MAX_LEXICON_BYTES = 20 << 20
_MAX_REMEMBERED_WORDS = 600_000
# Longer words (e.g. whole paragraphs in scripts without spaces) rarely repeat and would exhaust memory if cached.
_MAX_CACHED_WORD_BYTES = 64
_LETTER_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_LETTERS_THEN_MARKS_PATTERN = re.compile(f"({_LETTER_PATTERN}+)([!-@]*)")
# Matches added tokens that could span two words or be missed inside a word that takes the fast path.
_UNSAFE_ADDED_TOKEN_PATTERN = re.compile(rf"\s|\A(?:{_LETTER_PATTERN}|[!-@])+\Z")

# Pipeline steps, in tokenizer file format, that are known to process each word independently.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def tokenizer_path(name: str = WORD_TOKENIZER, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer with padding and truncation disabled.

    The broadcast size is bounded by the vocabulary, and each worker loads it once.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return spark.sparkContext.broadcast(tokenizer)


def pack_ids(ids: list[int]) -> bytes:
    """Pack token ids as little-endian uint32."""
    return struct.pack(f"<{len(ids)}I", *ids)


def load_encoder(tokenizer: Tokenizer) -> Encoder:
    """Build an encoder that adds no special tokens.

    If the tokenizer splits on whitespace and discards it, token ids are cached per distinct word.
    """
    return (
        _WordTokenCache(tokenizer).encode
        if _supports_wordwise_encoding(tokenizer)
        else partial(_encode_full_text, tokenizer)
    )


def load_column_encoder(tokenizer: Tokenizer) -> ColumnEncoder:
    """Build the column version of `load_encoder`, which uses far less memory."""
    if _supports_wordwise_encoding(tokenizer):
        return _ArrowTokenCache(_WordTokenCache(tokenizer).compute).encode
    # Copies of a document are adjacent in a data mix, so one cache entry is enough.
    encode = lru_cache(maxsize=1)(partial(_encode_full_text, tokenizer))
    return lambda texts: pa.array(map(encode, texts.to_pylist()), pa.binary())


def _encode_full_text(tokenizer: Tokenizer, text: bytes) -> bytes:
    return pack_ids(
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    )


def _supports_wordwise_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether every tokenizer step is known to encode a word the same way regardless of context."""

    def get_steps(component: object, sequence_key: str) -> list[dict]:
        config = json.loads(component.__getstate__()) if component is not None else {}
        return config.get(sequence_key, [config])

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps(tokenizer.normalizer, "normalizers")
        )
        and get_steps(tokenizer.pre_tokenizer, "pretokenizers")
        == _WORDWISE_PRE_TOKENIZERS
        and not getattr(tokenizer.model, "dropout", None)
        and not any(
            token.normalized or _UNSAFE_ADDED_TOKEN_PATTERN.search(token.content)
            for token in added_tokens
        )
    )


class _WordTokenCache(dict):
    """Cache of packed token ids for recently seen words.

    Normalisation and pre-tokenization dominate tokenizer run time. A run of Latin letters needs no splitting and
    can be normalised per character, so it takes a fast path straight to the model. Other input uses the full pipeline.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spelling = {
            ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(letter)
            )[0][0]
            for letter in re.findall(_LETTER_PATTERN, "".join(map(chr, range(256))))
        }

    def encode(self, text: bytes) -> bytes:
        return b"".join(
            b"".join(map(self.__getitem__, words)) for words in iter_word_batches(text)
        )

    def compute(self, word: bytes) -> bytes:
        if not (
            match := _LETTERS_THEN_MARKS_PATTERN.fullmatch(
                word.decode(errors="replace")
            )
        ):
            return _encode_full_text(self._tokenizer, word)
        if match[2]:
            return self[match[1].encode()] + self[match[2].encode()]
        return pack_ids(
            [
                token.id
                for token in self._model.tokenize(match[1].translate(self._spelling))
            ]
        )

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= _MAX_REMEMBERED_WORDS:
            self.clear()
        ids = self.compute(word)
        if len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids


class _ArrowTokenCache:
    """Arrow-backed cache of packed token ids for recently seen words, using a fifth of the memory of a dict."""

    def __init__(self, encode_word: Encoder):
        self._compute = encode_word
        self._known = _LEXICON_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> pa.Array:
        def split_suffixes_and_encode(words: pa.Array) -> pa.Array:
            return _encode_by_word(
                pc.replace_substring_regex(
                    words, f"^({_LETTER_PATTERN}+)([!-@]+)$", r"\1 \2"
                ),
                self._look_up,
            )

        return _encode_by_word(texts.view(pa.string()), split_suffixes_and_encode)

    def _look_up(self, words: pa.Array) -> pa.Array:
        match_indices = pc.index_in(self._known["word"], words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        ids = list(
            map(self._compute, words.view(pa.binary()).take(miss_indices).to_pylist())
        )
        new_entries = pa.table([words.take(miss_indices), ids], schema=_LEXICON_SCHEMA)
        batch_entries = pa.concat_tables(
            [self._known.filter(match_indices.is_valid()), new_entries]
        )
        self._known = (
            pa.concat_tables([self._known, new_entries])
            if self._known.nbytes < _MAX_LEXICON_BYTES
            else batch_entries
        )
        return (
            batch_entries["ids"]
            .combine_chunks()
            .take(np.argsort(np.r_[hit_indices, miss_indices]))
        )


def _encode_by_word(texts: pa.Array, encode_distinct: ColumnEncoder) -> pa.Array:
    """Split texts on ASCII whitespace, encode the distinct words and concatenate the token ids for each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    dict_encoded = word_lists.flatten().dictionary_encode()
    ids = encode_distinct(dict_encoded.dictionary).take(dict_encoded.indices)
    return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")
