"""Words as pointers into Arrow text buffers, so that whole batches are cut, compared and hashed at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; a longer single text is handled alone.
SLICE = 1 << 22
#: Every byte, with A to Z in lower case.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(32)) * MIX
    return h ^ h >> np.uint64(29)


class Texts:
    """The rows of a batch slice: their bytes, A to Z in lower case unless ``exact``, and each row's place in them."""

    def __init__(self, column: pa.Array, exact: bool = False):
        column = column.cast(pa.large_binary())
        bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
        self.size = len(data)
        self.bytes = np.zeros(len(data) + 8, np.uint8)  # a key may be read at the last byte
        self.bytes[:-8] = data if exact else LOWER[data]
        self.bounds = bounds - bounds[0]
        self.keys = np.ndarray((len(data) + 1,), ">u8", self.bytes, strides=(1,))

    def words(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and lengths of all runs of bytes for which the table ``inside`` is true; no run crosses rows."""
        word = np.zeros(self.size + 1, bool)
        word[:-1] = inside[self.bytes[: self.size]]
        cut = np.zeros(self.size + 1, bool)
        cut[self.bounds] = True
        before = np.concatenate([[False], word[:-1]])
        starts = np.flatnonzero(word & (cut | ~before))
        return starts, np.flatnonzero(before & (cut | ~word)) - starts

    def key(self, starts: np.ndarray, lengths: np.ndarray, depth: int) -> np.ndarray:
        """Bytes 8 * depth to 8 * depth + 7 of each word as a number that sorts like them; zeros beyond its end."""
        left = np.clip(lengths - 8 * depth, 0, 8)
        at = np.minimum(starts + 8 * depth, self.size)
        gone = (8 * (8 - left)).astype(np.uint64)
        full = self.keys[at].astype(np.uint64)
        return np.where(left == 0, np.uint64(0), full >> np.minimum(gone, np.uint64(63)) << np.minimum(gone, np.uint64(63)))

    def hashes(self, starts: np.ndarray, lengths: np.ndarray, seeds: np.ndarray | int = 0) -> np.ndarray:
        """A 64-bit hash of each word and its seed, never zero."""
        h = lengths.astype(np.uint64) + np.uint64(seeds)
        left, depth = np.arange(len(starts)), 0
        while len(left):
            h[left] = mixed(h[left] ^ self.key(starts[left], lengths[left], depth)) + np.uint64(depth)
            depth += 1
            left = left[lengths[left] > 8 * depth]
        return h | np.uint64(1)

    def texts(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """The words as an Arrow string column; broken UTF-8 cannot occur, since words end at ASCII bytes."""
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        return pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(self.bytes[at])])


def cut(batches: Iterator[pa.RecordBatch], text: int, size: int) -> Iterator[pa.RecordBatch]:
    """Batches cut so that a piece holds about ``size`` bytes of the text column, which is given by its place."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(text)).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < batch.num_rows:
            held = sizes[first - 1] if first else 0
            last = max(int(np.searchsorted(sizes, held + size, side="right")), first + 1)
            yield batch.slice(first, last - first)
            first = last


def slices(batches: Iterator[pa.RecordBatch], text: int, size: int) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """The pieces of ``cut``, each with its texts."""
    for piece in cut(batches, text, size):
        yield piece, Texts(piece.column(text))


def sorted_words(texts: Texts, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Multikey quicksort of word pointers: their order, and true where a word differs from the one before.

    Words are sorted by their first eight bytes; slices that agree so far are sorted by the
    next eight, until no slice has bytes left.  Equal words keep their order.  Words hold no
    zero byte.
    """
    key = texts.key(starts, lengths, 0)
    order = np.argsort(key, kind="stable")
    key = key[order]
    new = np.ones(len(order), bool)
    new[1:] = key[1:] != key[:-1]
    open_, depth = np.arange(len(order)), 1
    while True:
        alone = new[open_] & np.append(new, True)[open_ + 1]
        open_ = open_[~alone & (lengths[order[open_]] >= 8 * depth)]
        if not len(open_):
            return order, new
        run = np.cumsum(new)[open_]
        rows = order[open_]
        key = texts.key(starts[rows], lengths[rows], depth)
        inner = np.lexsort([key, run])
        order[open_], key = rows[inner], key[inner]
        new[open_[1:]] |= (key[1:] != key[:-1]) & (run[1:] == run[:-1])
        depth += 1
