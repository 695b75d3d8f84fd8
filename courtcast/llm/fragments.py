"""Align two tokenizations over a byte range and merge the alignments of adjacent ranges.

A shared boundary is an offset where both tokenizations end a token, and the tokens between two shared boundaries
form a group. Each token belongs to the range it ends in. A range's fragment holds its complete groups, plus the
ungrouped tokens before its first shared boundary and after its last. Merging fragments is associative, so they
can be combined in any reduction tree.
"""

import pickle
from dataclasses import astuple, dataclass

import numpy as np

from courtcast.llm.arrays import concat_ranges

_EMPTY_IDS = np.zeros(0, np.int32)
_ID_BITS = 32
_ID_MASK = (1 << _ID_BITS) - 1
_MAX_LISTED_LINKS_PER_TOKEN = 8
_DIGIT_TABLE_CACHE: dict[int, np.ndarray] = {}

# Token ids and their end offsets.
Tokens = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True, eq=False)
class Groups:
    """Consecutive alignment groups, stored as flat token ids and group sizes for each tokenization."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray

    def __add__(self, other: "Groups") -> "Groups":
        return Groups(
            *map(np.concatenate, zip(vars(self).values(), vars(other).values()))
        )

    def spelt(self) -> bytes:
        """Format the groups as text, such as `a1,a2|b1;a3|b2,b3`."""
        a_ends = self.a_sizes.cumsum()
        b_ends = self.b_sizes.cumsum()
        ids = np.empty(len(self.a_ids) + len(self.b_ids), np.intp)
        ids[
            np.arange(len(self.a_ids)) + np.repeat(b_ends - self.b_sizes, self.a_sizes)
        ] = self.a_ids
        ids[np.arange(len(self.b_ids)) + np.repeat(a_ends, self.b_sizes)] = self.b_ids
        chars = _get_digit_table(int(ids.max(initial=0)).bit_length()).take(ids, axis=0)
        chars[a_ends + b_ends - self.b_sizes - 1, -1] = ord("|")
        chars[a_ends + b_ends - 1, -1] = ord(";")
        return chars.tobytes().translate(None, b"\0")[:-1]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct id pairs that share a group, with their co-occurrence counts.

        For very large groups, such as a long run of one letter, duplicate ids are aggregated before pairing.
        """
        if self.a_sizes.astype(
            np.int64
        ) @ self.b_sizes <= _MAX_LISTED_LINKS_PER_TOKEN * len(self.a_ids):
            a_idx, b_idx = _cross_product_indices(self.a_sizes, self.b_sizes)
            pairs, counts = np.unique(
                _pack_id_pairs(self.a_ids.take(a_idx), self.b_ids.take(b_idx)),
                return_counts=True,
            )
        else:
            a_ids, a_sizes, a_counts = _count_ids_per_group(self.a_ids, self.a_sizes)
            b_ids, b_sizes, b_counts = _count_ids_per_group(self.b_ids, self.b_sizes)
            a_idx, b_idx = _cross_product_indices(a_sizes, b_sizes)
            pairs, pair_idx = np.unique(
                _pack_id_pairs(a_ids[a_idx], b_ids[b_idx]), return_inverse=True
            )
            counts = np.zeros(len(pairs), np.int64)
            np.add.at(counts, pair_idx, a_counts[a_idx] * b_counts[b_idx])
        return (
            (pairs >> _ID_BITS).astype(np.int32),
            (pairs & _ID_MASK).astype(np.int32),
            counts,
        )


EMPTY_GROUPS = Groups(_EMPTY_IDS, _EMPTY_IDS, _EMPTY_IDS, _EMPTY_IDS)


@dataclass(frozen=True, eq=False)
class Run:
    """Consecutive token ids from both tokenizations with no shared boundary between them."""

    a_ids: np.ndarray
    b_ids: np.ndarray

    def __add__(self, other: "Run") -> "Run":
        return Run(
            np.concatenate([self.a_ids, other.a_ids]),
            np.concatenate([self.b_ids, other.b_ids]),
        )

    def closed(self) -> Groups:
        """Convert the run to a single group, assuming a shared boundary at both ends."""
        return Groups(
            self.a_ids,
            self.b_ids,
            np.int32([len(self.a_ids)]),
            np.int32([len(self.b_ids)]),
        )


@dataclass(frozen=True, eq=False)
class Fragment:
    """A partial alignment made of an open `prefix`, `closed` groups and an open `suffix`.

    Without a shared boundary, all tokens are in `prefix` and `suffix` is None. `Fragment()` is the identity for
    merging. `faithful` is False if the tokens do not reproduce the text, and this propagates through merges.
    """

    prefix: Run = Run(_EMPTY_IDS, _EMPTY_IDS)
    closed: Groups = EMPTY_GROUPS
    suffix: Run | None = None
    faithful: bool = True

    @classmethod
    def of(cls, a: Tokens, b: Tokens, start: int, stop: int) -> "Fragment":
        """Build a fragment from the tokens whose end offsets are in `(start, stop]`."""
        (a_ids, a_ends), (b_ids, b_ends) = _select_tokens_ending_in_range(
            a, start, stop
        ), _select_tokens_ending_in_range(b, start, stop)
        end_counts = np.zeros(stop + 1, np.uint8)
        end_counts[a_ends] = 1
        end_counts[b_ends] += 1
        a_splits, b_splits = (
            np.flatnonzero(end_counts[ends] == 2).astype(np.int32) + 1
            for ends in (a_ends, b_ends)
        )
        if len(a_splits) == 0:
            return cls(Run(a_ids, b_ids))
        (a_first, a_last), (b_first, b_last) = a_splits[[0, -1]], b_splits[[0, -1]]
        closed = Groups(
            a_ids[a_first:a_last],
            b_ids[b_first:b_last],
            np.diff(a_splits),
            np.diff(b_splits),
        )
        return cls(
            Run(a_ids[:a_first], b_ids[:b_first]),
            closed,
            Run(a_ids[a_last:], b_ids[b_last:]),
        )

    def __add__(self, other: "Fragment") -> "Fragment":
        if not (self.faithful and other.faithful):
            return Fragment(faithful=False)
        if self.suffix is None:
            return Fragment(self.prefix + other.prefix, other.closed, other.suffix)
        merged_run = self.suffix + other.prefix
        if other.suffix is None:
            return Fragment(self.prefix, self.closed, merged_run)
        return Fragment(
            self.prefix, self.closed + merged_run.closed() + other.closed, other.suffix
        )

    def packed(self) -> bytes:
        """Serialize the fragment as plain arrays for transfer between tasks."""
        return pickle.dumps(astuple(self))

    @classmethod
    def unpacked(cls, payload: bytes) -> "Fragment":
        """Deserialize a fragment produced by `packed`."""
        prefix, closed, suffix, is_lossless = pickle.loads(payload)
        return cls(Run(*prefix), Groups(*closed), suffix and Run(*suffix), is_lossless)

    def groups(self) -> Groups:
        """Return the groups of a complete text, which starts and ends at a shared boundary.

        There are no groups if the text is empty or its tokens do not reproduce it.
        """
        return (
            EMPTY_GROUPS if self.suffix is None else self.prefix.closed() + self.closed
        )


def _select_tokens_ending_in_range(tokens: Tokens, start: int, stop: int) -> Tokens:
    ids, ends = tokens
    in_range = slice(*ends.searchsorted((start, stop), "right"))
    return ids[in_range], ends[in_range]


def _count_ids_per_group(
    ids: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each group's distinct ids, the distinct count per group, and each id's frequency in its group."""
    keys, counts = np.unique(
        _pack_id_pairs(np.arange(len(sizes)).repeat(sizes), ids), return_counts=True
    )
    return keys & _ID_MASK, np.bincount(keys >> _ID_BITS), counts


def _cross_product_indices(
    a_sizes: np.ndarray, b_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices on each side for every within-group pair, given the group sizes."""
    pair_counts = b_sizes.repeat(a_sizes)
    return np.arange(len(pair_counts)).repeat(pair_counts), concat_ranges(
        (b_sizes.cumsum() - b_sizes).repeat(a_sizes), pair_counts
    )


def _pack_id_pairs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.int64) << _ID_BITS | low


def _get_digit_table(bits: int) -> np.ndarray:
    """Return a cached lookup table mapping each integer below `2**bits` to its digits, NUL padding and a comma."""
    if bits not in _DIGIT_TABLE_CACHE:
        width = len(str(2**bits)) + 1
        _DIGIT_TABLE_CACHE[bits] = (
            np.arange(2**bits).astype(f"S{width}").view(np.uint8).reshape(-1, width)
        )
        _DIGIT_TABLE_CACHE[bits][:, -1] = ord(",")
    return _DIGIT_TABLE_CACHE[bits]
