"""Vectorised hashes of words and of windows over Arrow text columns.

Texts stay in their Arrow buffers; NumPy computes on bytes and words of a
whole slice at once, so no Python runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; longer single texts form a slice of their own.
SLICE_BYTES = 1 << 21

BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A pseudo-random number for each byte value.
BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, more than ``n`` of each."""
    if len(_powers[0]) <= n:
        size = max(1 << 16, 1 << int(n + 1).bit_length())
        for i, factor in enumerate((BASE, INVERSE)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Sums from which :func:`stretch_hash` derives any stretch's hash."""
    out = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * powers(len(codes))[0][:len(codes)], out=out[1:])
    return out


def stretch_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the codes in ``[start, end)``, equal for equal stretches."""
    inverse = powers(len(sums))[1]
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def slices(text: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, row offsets into them) of slices of a text
    column that hold about ``most`` bytes each; null texts are empty."""
    if isinstance(text, pa.ChunkedArray):
        text = text.combine_chunks()
    if text.null_count:
        text = text.fill_null("")
    wide = pa.types.is_large_string(text.type)
    _, offsets, data = text.buffers()
    if not len(text):
        return
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[text.offset:text.offset + len(text) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(text):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end) of the words in bytes, and how many words come before each
    row (one more entry than rows). ``is_word`` tells for each byte value."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = is_word[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.concatenate(([False], inside[:-1])) & ~cut[:-1]
    after = np.concatenate((inside[1:], [False])) & ~cut[1:]
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    return start, end, np.searchsorted(start, offsets)


def byte_classes(separators: bytes) -> np.ndarray:
    """True for each byte value that belongs to a word."""
    out = np.ones(256, bool)
    out[list(separators)] = False
    return out


#: Words end at a space and at the control characters from tab to return.
PLAIN_WORDS = byte_classes(b" \t\n\x0b\x0c\r")


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray,
                codes: np.ndarray = BYTE_CODE) -> np.ndarray:
    """One hash for each word; ``codes`` may give several bytes one code."""
    return stretch_hash(prefix_sums(codes[data]), start, end)


def windows(before: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(first item, row) of all windows of ``width`` items that lie in one row;
    ``before`` counts the items before each row."""
    count = np.maximum(np.diff(before) - width + 1, 0)
    row = np.repeat(np.arange(len(count)), count)
    first = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + before[:-1][row]
    return first, row


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours, from running minima of blocks."""
    n = len(values)
    if n < width:
        return values[:0]
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])
