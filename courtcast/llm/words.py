"""Split texts into words and dictionary-encode them so that each distinct word is tokenized only once.

A word starts at a space that is not preceded by another space and is followed by a non-whitespace character. It
extends to the next word start, so concatenating the words reproduces the whole text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from courtcast.llm.arrays import sliding_uint64, find_run_starts

_WHITESPACE = [
    chr(code_point).encode()
    for code_point in range(0x3001)
    if chr(code_point).isspace()
]
_WHITESPACE_BY_BYTE_LENGTH = {
    size: np.uint64(
        [
            int.from_bytes(char_bytes, "little")
            for char_bytes in _WHITESPACE
            if len(char_bytes) == size
        ]
    )
    for size in (1, 2, 3)
}


def find_word_starts(text: bytes) -> np.ndarray:
    """Return the byte offsets of the spaces that start a word in UTF-8 text, excluding offset 0."""
    is_space = np.frombuffer(text, np.uint8) == ord(" ")
    space_offsets = np.flatnonzero(is_space[1:-1] & ~is_space[:-2]) + 1
    next_bytes = sliding_uint64(text)[space_offsets + 1]
    whitespace_masks = [
        np.isin(next_bytes & np.uint64(256**size - 1), codes)
        for size, codes in _WHITESPACE_BY_BYTE_LENGTH.items()
    ]
    return space_offsets[~np.any(whitespace_masks, axis=0)]


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts, each with a space prepended.

    `lexicon` concatenates the distinct words, and `uses` holds the word index of each occurrence. Word n is
    `lexicon[offsets[n]:offsets[n + 1]]`, and text n is `uses[text_bounds[n]:text_bounds[n + 1]]`.
    """

    lexicon: bytes
    offsets: np.ndarray
    uses: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Words":
        """Split one or more texts into dictionary-encoded words."""
        joined = b" ".join([b"", *texts])
        text_offsets = np.cumsum([0, *[len(text) + 1 for text in texts]])
        is_boundary = np.zeros(len(joined) + 1, bool)
        is_boundary[text_offsets] = is_boundary[find_word_starts(joined)] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(joined)]
        dict_encoded = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        _, offsets, lexicon = dict_encoded.dictionary.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(dict_encoded.dictionary) + 1)
        return cls(
            lexicon[: offsets[-1]].to_pybytes(),
            offsets,
            dict_encoded.indices.to_numpy(),
            boundaries.searchsorted(text_offsets),
        )

    def spelt(self, word_range: range) -> bytes:
        """Return the bytes of a range of lexicon words, including their leading spaces."""
        return self.lexicon[
            self.offsets[word_range.start] : self.offsets[word_range.stop]
        ]

    def passages(self, chunk_size: int) -> list[range]:
        """Split the lexicon into chunks of about `chunk_size` bytes that preserve the original word boundaries.

        Only an irregular first or last word of a text, such as one with a trailing space, forces an extra split.
        """
        is_word_start = np.zeros(len(self.lexicon) + 1, bool)
        is_word_start[find_word_starts(self.lexicon)] = True
        boundaries = np.union1d(
            np.flatnonzero(~is_word_start[self.offsets]),
            find_run_starts(self.offsets // chunk_size),
        )
        return [range(start, stop) for start, stop in pairwise(boundaries.tolist())]
