"""Hashing the words of a text, all at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that belong to words: ASCII digits, lower-case letters and everything beyond ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: All bytes but ASCII white space.
FILLED_BYTES = np.ones(256, bool)
FILLED_BYTES[[*range(0x09, 0x0E), 0x20]] = False

#: Characters and texts worked on together.
CHARS_AT_ONCE = 1_000_000
TEXTS_AT_ONCE = 1000

_BASE = 0x9E3779B97F4A7C15
_PRIME = np.uint64(_BASE)
_BLOCK = 1 << 16


def _powers(base: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(_BLOCK - 1, base & (1 << 64) - 1, np.uint64))])


_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def word_codes(texts: list[str | None]) -> list[np.ndarray]:
    """For each text, a 64-bit hash of each of its words in lower case, in order."""
    return byte_codes([(t or "").lower().encode() for t in texts], WORD_BYTES)


def byte_codes(encoded: list[bytes], word_bytes: np.ndarray) -> list[np.ndarray]:
    """For each text, a 64-bit hash of each run of ``word_bytes``, in order.

    All texts are hashed together: a running polynomial hash of the bytes gives
    each word's own hash as a difference of two places.
    """
    raw = np.frombuffer(b" ".join(encoded) + b" ", np.uint8)
    inside = word_bytes[raw]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        edges = np.concatenate([np.zeros(1, np.int64), edges])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw + np.uint64(1)) * np.resize(_POWERS, len(raw)), out=sums[1:])
    codes = (sums[ends] - sums[starts]) * _INVERSES[starts & (_BLOCK - 1)]
    # The powers start anew in each block, so a word across a border is hashed by itself.
    for k in np.flatnonzero(starts >> 16 != (ends - 1) >> 16):
        codes[k] = _long_code(raw[starts[k] : ends[k]])
    codes ^= codes >> np.uint64(29)
    codes *= np.uint64(0xBF58476D1CE4E5B9)
    borders = np.cumsum([len(e) + 1 for e in encoded])
    return np.split(codes, np.searchsorted(starts, borders[:-1]))


def _long_code(word: np.ndarray) -> np.uint64:
    """The hash of one word without the running sums, for words that cross a block border."""
    total = np.zeros(1, np.uint64)
    for i in range(0, len(word), _BLOCK):
        part = word[i : i + _BLOCK]
        total += ((part + np.uint64(1)) * _POWERS[: len(part)]).sum(dtype=np.uint64)
    return total[0]


def spans(codes: np.ndarray, n: int) -> np.ndarray:
    """A hash of the ``n`` codes at each place."""

    def joined(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
        size = max(0, len(b) - distance)
        both = (a[:size] ^ (a[:size] >> np.uint64(31))) * _PRIME + b[distance:]
        return both ^ (both >> np.uint64(29))

    out, covered, power, length = None, 0, codes, 1
    while True:
        if n & length:
            out = power if out is None else joined(out, power, covered)
            covered += length
        if covered == n:
            return out[: max(0, len(codes) - n + 1)]
        power, length = joined(power, power, length), length * 2


def slices(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """Consecutive texts, at most ``TEXTS_AT_ONCE`` and about ``CHARS_AT_ONCE`` characters, with the place of the first."""
    first, part, size = 0, [], 0
    for place, text in enumerate(texts):
        part.append(text.as_py())
        size += len(part[-1] or "")
        if size >= CHARS_AT_ONCE or len(part) == TEXTS_AT_ONCE:
            yield first, part
            first, part, size = place + 1, [], 0
    if part:
        yield first, part
