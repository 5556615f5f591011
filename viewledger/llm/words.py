"""Vectorised tokenisation and span hashing for batches of texts."""

from collections.abc import Sequence

import numpy as np

from viewledger.llm.batches import mix64

_HASH_BASE = 0x9E3779B97F4A7C15
_TABLE_BITS = 16


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class SpanHasher:
    """Polynomial rolling hash of array spans. Equal spans have the same hash at any offset."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_HASH_BASE, len(values)), out=self._sums[1:])
        self._inverses = _powers(pow(_HASH_BASE, -1, 2**64), len(values) + 1)

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])


class HashIndex:
    """An index of sorted hashes, with a prefilter on the leading bits to reject most misses early."""

    def __init__(self, hashes: np.ndarray, slots: np.ndarray | None = None):
        self.hashes, self.slots = hashes, slots
        slot_bits = max(len(hashes).bit_length() + 3, _TABLE_BITS)
        self._shift = np.uint64(64 - slot_bits)
        if slots is None:
            self.slots = np.zeros(1 << slot_bits, bool)
            self.slots[hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each matching hash's position in the input and its first position in the index."""
        positions = np.flatnonzero(
            self.slots.take((hashes >> self._shift).view(np.int64))
        )
        index_positions = np.searchsorted(self.hashes, hashes[positions])
        is_match = self.hashes.take(index_positions, mode="clip") == hashes[positions]
        return positions[is_match], index_positions[is_match]


class TokenizedTexts:
    """A batch of tokenised texts, concatenated with a separator before and after each.

    `alphabet` maps each code point to its normalised form, or to 0 for a delimiter. Code points
    outside its range are unchanged. Token `i` is `codes[starts[i]:ends[i]]`. Text `t` starts at
    offset `origins[t]` in `codes` and contains the tokens in `range(firsts[t], firsts[t + 1])`.
    """

    def __init__(self, texts: Sequence[str], alphabet: np.ndarray):
        code_points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        )
        self.codes = alphabet.take(code_points, mode="clip")
        np.copyto(self.codes, code_points, where=code_points >= len(alphabet))
        boundaries = np.flatnonzero(np.diff(self.codes != 0)) + 1
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.firsts = np.searchsorted(self.starts, self.origins)
        self.hash = SpanHasher(self.codes)

    def text_of(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each token."""
        return np.searchsorted(self.firsts, token_indices, side="right") - 1

    def spell(self, start: int, end: int) -> str:
        """Return the normalised tokens from `start` to `end` (exclusive), joined by spaces."""
        decoded = (
            self.codes[self.starts[start] : self.ends[end - 1]]
            .tobytes()
            .decode("utf-32-le")
        )
        return " ".join(filter(None, decoded.split("\0")))


def ascii_alphabet() -> np.ndarray:
    """Return an alphabet that lowercases ASCII alphanumerics and keeps all non-ASCII characters."""
    return _build_alphabet(folded_below=128)


def unicode_alphabet() -> np.ndarray:
    """Return an alphabet that lowercases alphanumerics of any script and keeps emoji."""
    return _build_alphabet(folded_below=1 << _TABLE_BITS)


def _build_alphabet(folded_below: int) -> np.ndarray:
    characters = map(chr, range(folded_below))
    return np.array(
        [ord(char.lower()[0]) if char.isalnum() else 0 for char in characters], "<u4"
    )
