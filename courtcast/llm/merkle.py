"""A streaming Merkle tree that builds inclusion proofs as nodes are appended.

Digests are SHA-256 in lowercase hexadecimal. A parent is the hash of its children's concatenated hex digests,
and a node without a sibling is hashed alone. A proof has one step per level, from leaf to root: the sibling's
side, followed by the sibling's digest if there is one.
"""

import hashlib
from typing import NamedTuple

LEFT, RIGHT = "L", "R"

MerkleProof = list[str]


class _Subtree(NamedTuple):
    height: int
    digest: str
    witnesses: list[MerkleProof]


class MerkleAccumulator:
    """Incremental Merkle tree builder that keeps one unmerged subtree per set bit in the node count."""

    def __init__(self):
        self._open: list[_Subtree] = []

    def append(self, digest: str, proof: MerkleProof | None = None) -> None:
        """Append a node. Its `proof` is extended in place each time its subtree is merged with a sibling."""
        self._push(_Subtree(0, digest, [] if proof is None else [proof]))

    def close(self, min_height: int = 0) -> str:
        """Finalize a non-empty tree with at least `min_height` levels above the leaves and return its root."""
        while len(self._open) > 1 or self._open[0].height < min_height:
            self._push(_Subtree(self._open[-1].height, "", []))
        return self._open[0].digest

    def _push(self, right: _Subtree) -> None:
        while self._open and self._open[-1].height == right.height:
            left = self._open.pop()
            for subtree, step in (
                (left, RIGHT + right.digest),
                (right, LEFT + left.digest),
            ):
                for proof in subtree.witnesses:
                    proof.append(step)
            digest = hashlib.sha256((left.digest + right.digest).encode()).hexdigest()
            right = _Subtree(left.height + 1, digest, left.witnesses + right.witnesses)
        self._open.append(right)
