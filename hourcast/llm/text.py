"""Vectorized access to the bytes and words of Arrow text columns."""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ODD = np.uint64(0x9E3779B97F4A7C15)


def byte_view(column) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, bytes) of a text column; null is empty.  Document i is bytes[offsets[i]:offsets[i + 1]]."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return offsets - offsets[0], data[offsets[0]:offsets[-1]]


def document_blocks(offsets: np.ndarray, size: int = 1 << 20):
    """Slices (first, last) of whole documents of about `size` bytes together; a longer document stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def join_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Identifiers of joined sequences from those of their parts."""
    out = left * _ODD
    out += right
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of each `width` neighbours."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return values if size == width else np.minimum(values[:len(values) - (width - size)], values[width - size:])


_CODEC = pa.Codec("zstd", 3)


def sealed(content: tuple) -> tuple[int, bytes]:
    """Size and compressed form of arrays and bytes that travel together."""
    raw = pickle.dumps(content, protocol=5)
    return len(raw), _CODEC.compress(raw, asbytes=True)


def opened(size: int, packed: bytes) -> tuple:
    """What `sealed` packed."""
    return pickle.loads(_CODEC.decompress(packed, size, asbytes=True))


class WordHasher:
    """64-bit hashes of all words of a block of documents, by differences of one running polynomial."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.up) <= n:
            inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
            steps = np.full(n + 1, _ODD), np.full(n + 1, inverse)
            steps[0][0] = steps[1][0] = 1
            self.up, self.down = np.cumprod(steps[0]), np.cumprod(steps[1])

    def words(self, data: np.ndarray, offsets: np.ndarray, lower: bool = True):
        """(hash, start, end) of each run of bytes other than ASCII white space.

        `offsets` are the documents' borders in `data`; no word crosses them.
        """
        if not len(data):
            none = np.zeros(0, np.int64)
            return none.astype(np.uint64), none, none
        self._grow(len(data))
        solid = (data != 32) & ((data < 9) | (data > 13))
        starts = solid.copy()
        starts[1:] &= ~solid[:-1]
        ends = solid.copy()
        ends[:-1] &= ~solid[1:]
        borders = offsets[(offsets > 0) & (offsets < len(data))]
        starts[borders] = solid[borders]
        ends[borders - 1] = solid[borders - 1]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        if lower:
            data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
        running = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[:len(data)], out=running[1:])
        return mix((running[ends] - running[starts]) * self.down[starts]), starts, ends


def shingles(words: np.ndarray, document: np.ndarray, n_documents: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each document, ascending, and the documents' borders in them.

    `document` is the ascending document number of each word hash.  A document
    with fewer than `width` words has one shingle, its whole sequence; one
    without words has none.
    """
    counts = np.bincount(document, minlength=n_documents)
    first = np.concatenate([[0], np.cumsum(counts)])
    position = np.arange(len(words)) - first[document]
    follow = counts[document] - position
    chosen = np.flatnonzero((follow >= width) | (position == 0))
    out = np.full(len(chosen), np.uint64(width))
    for k in range(width):
        inside = follow[chosen] > k
        step = np.where(inside, words[np.minimum(chosen + k, len(words) - 1)], np.uint64(0))
        out = mix(out * _ODD + step) if k else mix(out + step)
    owner = document[chosen]
    order = np.lexsort((out, owner))
    out, owner = out[order], owner[order]
    new = np.ones(len(out), bool)
    new[1:] = (out[1:] != out[:-1]) | (owner[1:] != owner[:-1])
    out, owner = out[new], owner[new]
    return out, np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n_documents))])
