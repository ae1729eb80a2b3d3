"""Hashed word n-gram features of one text, as sorted distinct indices."""

from __future__ import annotations

import re
import zlib

import numpy as np

from writerscope.functions.shipping import ship_with_tasks

#: Features are indices below 2 ** HASH_BITS.
HASH_BITS = 20

_LETTERS_ONLY = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
_TOKENS = re.compile(r"\w+|[^\w\s]+")
_REPEAT = np.uint32(0x5BD1E995)


def _mixed(*parts: np.ndarray) -> np.ndarray:
    """One well-spread index per position from the hashes of its words and a
    constant that tells the kinds of n-gram apart."""
    out = np.zeros(len(parts[0]), np.uint64)
    for p in parts:
        out = (out ^ p) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return (out >> np.uint64(64 - HASH_BITS)).astype(np.int32)


def _kind(code: int, n: int) -> np.ndarray:
    return np.full(max(n, 0), code, np.uint64)


def word_and_skip_grams(text: str | None) -> np.ndarray:
    """Words, adjacent pairs and pairs with one word between, ignoring case,
    digits and punctuation.  Repeats are kept; NULL and blank texts have none."""
    words = (text or "").lower().encode("utf-8", "replace").translate(_LETTERS_ONLY).split()
    h = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    n = len(h)
    return np.concatenate([_mixed(h, _kind(1, n)), _mixed(h[:-1], h[1:], _kind(2, n - 1)),
                           _mixed(h[:-2], h[2:], _kind(3, n - 2))])


def style_grams(text: str | None) -> np.ndarray:
    """Words and punctuation runs, and their pairs and triples.

    A token that repeats the one before it is replaced by a repeat mark, so
    that stuttering text looks alike whatever word it repeats.
    """
    tokens = _TOKENS.findall((text or "").lower())
    h = np.fromiter((zlib.crc32(t.encode("utf-8", "replace")) for t in tokens), np.uint64, len(tokens))
    n = len(h)
    if n > 1:
        h[1:][h[1:] == h[:-1]] = _REPEAT
    return np.concatenate([_mixed(h, _kind(4, n)), _mixed(h[:-1], h[1:], _kind(5, n - 1)),
                           _mixed(h[:-2], h[1:-1], h[2:], _kind(6, n - 2))])


ship_with_tasks(__name__)
