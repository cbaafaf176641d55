"""Texts of an Arrow batch as flat numpy arrays: whole documents hashed word by word, without a Python loop per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked on in pieces of about this many bytes, so that memory does not follow a text's length.
PIECE_BYTES = 1 << 20

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_SPACES = np.zeros(256, bool)
_SPACES[[32, *range(9, 14)]] = True

#: Bytes that belong to a word: all but white space, or only ASCII letters, digits and what lies beyond ASCII.
NOT_SPACE, ALPHANUMERIC = ~_SPACES, _LETTERS

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOW = 1 << 11


def _powers(base: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to 2**22 of ``base`` modulo 2**64, as products of an entry of each table."""
    step = pow(base, _LOW, 1 << 64)
    return tuple(np.array([pow(b, i, 1 << 64) for i in range(_LOW)], np.uint64) for b in (step, base))


_UP, _DOWN = _powers(_BASE), _powers(_INVERSE)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end and where each text begins (one entry more than texts); null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def pieces(data: np.ndarray, offsets: np.ndarray, word: np.ndarray, size: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Cuts the bytes into ranges of about ``size``, at the end of a text or, in a long text, between words.

    A single word longer than ``size`` is cut every ``size`` bytes.
    """
    start = 0
    while start < len(data):
        end = min(start + size, len(data))
        if end < len(data):
            edge = offsets[np.searchsorted(offsets, end, "right") - 1]
            if edge > start:
                end = int(edge)
            else:
                gaps = np.flatnonzero(~word[data[start:end]])
                end = start + int(gaps[-1]) + 1 if len(gaps) else end
        yield start, end
        start = end


def hashed_words(texts: pa.Array, word: np.ndarray = ALPHANUMERIC, prefix: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """64-bit hashes of all words in order, each text's first word (one entry more than texts), hashes of word beginnings.

    ``word`` tells which bytes form words; ``prefix`` gives the bytes a word's beginning has (0: none are returned).
    """
    data, offsets = utf8_bytes(texts)
    found, begun, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for lo, hi in pieces(data, offsets, word):
        part = data[lo:hi]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = word[part]
        first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        edges = offsets[np.searchsorted(offsets, lo, "left"):np.searchsorted(offsets, hi, "left")] - lo
        first[edges] = inside[1:-1][edges]
        edges = edges[edges > 0] - 1
        last[edges] = inside[1:-1][edges]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        rows = -(-len(part) // _LOW)
        power = (_UP[0][:rows, None] * _UP[1][None, :]).ravel()[:len(part)]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * power, out=total[1:])
        down = _DOWN[0][starts // _LOW] * _DOWN[1][starts % _LOW]
        found.append(_mixed((total[ends] - total[starts]) * down))
        if prefix:
            begun.append(_mixed((total[np.minimum(starts + prefix, ends)] - total[starts]) * down + np.uint64(1)))
        at.append(starts + lo)
    return np.concatenate(found), np.searchsorted(np.concatenate(at), offsets), np.concatenate(begun) if prefix else None


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the sums over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def row_groups(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``size`` entries together; a larger row stands alone."""
    row = 0
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end
        row = end


def slices(texts: pa.Array, size: int = 4 * PIECE_BYTES) -> Iterator[pa.Array]:
    """The texts in parts of about ``size`` bytes, whole texts each."""
    for lo, hi in row_groups(utf8_bytes(texts)[1], size):
        yield texts.slice(lo, hi - lo)
