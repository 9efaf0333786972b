"""Vectorised word splitting and hashing over the UTF-8 buffer of an Arrow string column.

A batch of texts arrives in a Python worker as one contiguous byte buffer with offsets. Words are
found and hashed on that buffer with NumPy, so no text is ever turned into Python strings. Working
memory per byte is bounded: hashes are summed block by block, however long a text or a word is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_TABLE = 1 << 16
_WEIGHTS = np.random.default_rng(20240229).integers(0, 1 << 63, _TABLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)


def _byte_table(is_word) -> np.ndarray:
    """Per byte value: 0 outside words, else the A-Z lower-cased byte plus one."""
    table = np.zeros(256, np.uint64)
    for b in range(256):
        low = b + 32 if 65 <= b <= 90 else b
        if is_word(low):
            table[b] = low + 1
    return table


#: Words end at ASCII white space (space and 0x09 to 0x0D).
SPACE_SEPARATED = _byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: Words are runs of digits, letters and non-ASCII characters.
ALPHANUMERIC = _byte_table(lambda b: 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80)


@dataclass
class Words:
    """All words of a batch: byte ranges in ``data``, 64-bit hashes, and each text's slice of them."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # text i owns words first[i] to first[i + 1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * _M1
    h = (h ^ (h >> np.uint64(27))) * _M2
    return h ^ (h >> np.uint64(31))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts in them; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offs = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offs[0]:offs[-1]], offs - offs[0]


def slices(offsets: np.ndarray, max_bytes: int = 4 * BLOCK_BYTES) -> list[tuple[int, int]]:
    """Row ranges of at most ``max_bytes`` of text each; a longer text stands alone."""
    out, i, n = [], 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + max_bytes, "right")) - 1)
        out.append((i, j))
        i = j
    return out


def split_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """Find and hash the words of every text; A-Z counts as a-z."""
    inside = (table != 0)[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    before[:-1] = inside[1:]
    before[-1:] = False
    ends = np.flatnonzero(inside & (~before | edge[1:])) + 1
    return Words(data, starts, ends, _hash_words(data, starts, ends, table), np.searchsorted(starts, offsets))


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray) -> np.ndarray:
    out = np.zeros(len(starts), np.uint64)
    i, n = 0, len(starts)
    while i < n:
        base = starts[i]
        j = int(np.searchsorted(ends, base + BLOCK_BYTES, "right"))
        if j <= i:  # one word longer than a block: sum it piece by piece
            total = np.uint64(0)
            for p in range(int(base), int(ends[i]), BLOCK_BYTES):
                q = min(p + BLOCK_BYTES, int(ends[i]))
                total = total + (table[data[p:q]] * _WEIGHTS[np.arange(p - base, q - base) % _TABLE]).sum(dtype=np.uint64)
            out[i] = total
            i += 1
            continue
        at = starts[i:j] - base
        size = int(ends[j - 1] - base)
        place = np.arange(size, dtype=np.int64) - np.repeat(at, np.diff(np.append(at, size)))
        place &= _TABLE - 1
        out[i:j] = np.add.reduceat(table[data[base:base + size]] * _WEIGHTS[place], at)
        i = j
    return mix(out)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and each text's slice of them.

    A text with fewer words, but not none, has one shingle: its whole sequence.
    """
    count = np.diff(words.first)
    n = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], n)
    length = np.repeat(np.minimum(count, size), n)
    out = length.astype(np.uint64)
    for k in range(size):
        use = np.flatnonzero(length > k) if len(length) and length.min() <= k else slice(None)
        out[use] = mix(out[use] * _M1 + words.hashes[at[use] + k])
    return out, first
