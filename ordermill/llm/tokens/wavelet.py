"""The wavelet matrix of Claude, Navarro and Ordóñez (2015): a searchable sequence of token ids.

It stores one bit plane per bit of the ids, most significant first. At each level the tokens are
stably partitioned by that bit, zeros before ones, so equal tokens end up contiguous.
"""

from dataclasses import dataclass

import numpy as np

_BLOCK_BITS = 512
_BLOCK_WORDS = _BLOCK_BITS // 64
# Row i masks the first i bits of a block.
_PREFIX_MASKS = np.packbits(np.tri(_BLOCK_BITS, k=-1, dtype=bool), axis=1).view(
    np.uint64
)


@dataclass(frozen=True)
class WaveletMatrix:
    """``planes[level, block]`` holds 512 bits, and ``ranks[level, block]`` counts the set bits in earlier blocks."""

    length: int
    planes: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, tokens: np.ndarray) -> "WaveletMatrix":
        max_id = int(tokens.max(initial=1))
        n_levels = max_id.bit_length()
        n_blocks = len(tokens) // _BLOCK_BITS + 1
        tokens = tokens.astype(np.min_scalar_type(max_id))
        planes = np.zeros((n_levels, n_blocks * _BLOCK_BITS // 8), np.uint8)
        for level, shift in enumerate(reversed(range(n_levels))):
            bits = (tokens & (1 << shift)) != 0
            planes[level, : (len(tokens) + 7) // 8] = np.packbits(bits)
            tokens = np.concatenate([tokens.compress(~bits), tokens.compress(bits)])
        planes = planes.view(np.uint64).reshape(n_levels, n_blocks, _BLOCK_WORDS)
        popcounts = np.bitwise_count(planes).sum(axis=2)
        return cls(
            len(tokens), planes, (popcounts.cumsum(axis=1) - popcounts).astype("<u4")
        )

    @classmethod
    def from_bytes(cls, length: int, planes: bytes, ranks: bytes) -> "WaveletMatrix":
        n_blocks = length // _BLOCK_BITS + 1
        return cls(
            length,
            np.frombuffer(planes, np.uint64).reshape(-1, n_blocks, _BLOCK_WORDS),
            np.frombuffer(ranks, "<u4").reshape(-1, n_blocks),
        )

    def tokens(self) -> np.ndarray:
        """Decode the full sequence by inverting each level's stable partition, from last level to first."""
        tokens = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(self.planes[::-1]):
            bits = np.unpackbits(plane.view(np.uint8), count=self.length).view(bool)
            zero_positions = np.flatnonzero(~bits)
            reordered = np.empty_like(tokens)
            reordered[zero_positions] = tokens[: len(zero_positions)]
            reordered[np.flatnonzero(bits)] = tokens[len(zero_positions) :] | (
                1 << shift
            )
            tokens = reordered
        return tokens

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        tokens = np.zeros(len(positions), np.int64)
        for level in range(len(self.planes)):
            bits = self._rank(level, 1, positions + 1) - self._rank(level, 1, positions)
            tokens = (tokens << 1) | bits
            positions = self._descend(level, bits, positions)
        return tokens

    def count(self, token: int) -> int:
        """Return the number of occurrences of the token."""
        return len(self._final_range(token))

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of the token in ascending order."""
        final_range = self._final_range(token)
        positions = np.arange(final_range.start, final_range.stop)
        for shift, level in enumerate(reversed(range(len(self.planes)))):
            bit = (token >> shift) & 1
            positions = self._select(level, bit, positions - bit * self._zeros(level))
        return positions

    def _final_range(self, token: int) -> range:
        """Return the contiguous range that the token's occurrences occupy after the last level."""
        n_levels = len(self.planes)
        if not 0 <= token < 1 << n_levels:
            return range(0)
        bounds = np.array([0, self.length])
        for level, shift in enumerate(reversed(range(n_levels))):
            bounds = self._descend(level, (token >> shift) & 1, bounds)
        return range(*bounds)

    def _descend(
        self, level: int, bits: np.ndarray | int, positions: np.ndarray
    ) -> np.ndarray:
        return bits * self._zeros(level) + self._rank(level, bits, positions)

    def _zeros(self, level: int) -> int:
        return int(self._rank(level, 0, np.array([self.length]))[0])

    def _rank(
        self, level: int, bits: np.ndarray | int, positions: np.ndarray
    ) -> np.ndarray:
        """Count the occurrences of the given bit value before each position in a plane."""
        block_indices, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        popcounts = np.bitwise_count(
            self.planes[level, block_indices] & _PREFIX_MASKS[bit_offsets]
        )
        rank1 = self.ranks[level, block_indices] + popcounts.sum(axis=1, dtype=np.int64)
        return np.where(bits, rank1, positions - rank1)

    def _select(self, level: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        rank1 = self.ranks[level].astype(np.int64)
        block_ranks = rank1 if bit else np.arange(len(rank1)) * _BLOCK_BITS - rank1
        positions = (
            np.searchsorted(block_ranks, ranks, side="right") - 1
        ) * _BLOCK_BITS
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self._rank(level, bit, positions + step) <= ranks)
        return positions
