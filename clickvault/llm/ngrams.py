"""Hashed character n-grams of whole texts as numpy arrays, for models over many documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_PRIME = np.uint64(0x100000001B3)
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Characters hashed at a time, which bounds memory for very long texts.
BLOCK = 1 << 18


def character_ngrams(text: str, lengths: range, bits: int) -> Iterator[np.ndarray]:
    """Hashes below 2**``bits`` of all n-grams of ``text`` with n in ``lengths``, in blocks."""
    for first in range(0, len(text), BLOCK):
        # A block also holds the first characters of the next one, so no n-gram is lost between them.
        block = text[first : first + BLOCK + lengths[-1] - 1]
        codes = np.frombuffer(block.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        hashes = np.zeros(len(codes), np.uint64)
        for n in range(1, min(lengths[-1], len(codes)) + 1):
            hashes = hashes[: len(codes) - n + 1] * _PRIME + codes[n - 1 :]
            if n in lengths:
                yield ((hashes[:BLOCK] * _MIX) >> np.uint64(64 - bits)).astype(np.int64)
