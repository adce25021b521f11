"""Words and hashes of whole text columns as numpy arrays."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at once; a longer text is worked on alone.
SLICE = 4 << 20
_FIRST = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_slices(column: pa.Array, size: int = SLICE) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows: first row, last row + 1, UTF-8 bytes and the rows' bounds in them.

    A run has at most ``size`` bytes, or one text.  Eight zero bytes follow the last text.  A null text is empty.
    """
    column = column.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        part = data[bounds[first]:bounds[last]]
        yield first, last, np.concatenate([part, np.zeros(8, np.uint8)]), bounds[first:last + 1] - bounds[first]
        first = last


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word; blank, tab, line feed, vertical tab, form feed and return separate words."""
    inside = (data != 32) & ((data < 9) | (data > 13))
    inside[bounds[-1]:] = False
    begin = inside.copy()
    begin[1:] &= ~inside[:-1]
    end = inside.copy()
    end[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < bounds[-1])]
    begin[edges] = inside[edges]
    end[edges - 1] = inside[edges - 1]
    starts = np.nonzero(begin)[0]
    return starts, np.nonzero(end)[0] + 1, np.searchsorted(bounds, starts, "right") - 1


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, eight bytes at a time."""
    eights = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    length = ends - starts
    codes = length.astype(np.uint64)
    at, todo = starts, np.arange(len(starts))
    for _ in range(32):
        left = ends[todo] - at
        codes[todo] = mix(codes[todo] * np.uint64(0x9E3779B97F4A7C15) + (eights[at] & _FIRST[np.minimum(left, 8)]))
        more = left > 8
        at, todo = at[more] + 8, todo[more]
        if not len(todo):
            break
    for i in todo:  # the few words of over 256 bytes
        codes[i] = int.from_bytes(hashlib.blake2b(data[starts[i]:ends[i]], digest_size=8).digest(), "little")
    return codes


def runs(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` codes that start at each place."""
    count = max(0, len(codes) - size + 1)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + count]
    return mix(total)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and length of every run of equal values in sorted ``keys``."""
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.r_[0, np.nonzero(keys[1:] != keys[:-1])[0] + 1]
    return starts, np.diff(np.r_[starts, len(keys)])


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values that start at each place."""
    low, done = values, 1
    while done < width:
        step = min(done, width - done)
        low = np.minimum(low[:len(low) - step], low[step:]) if len(low) > step else low[:0]
        done += step
    return low


def covered(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge intervals that overlap or touch."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] > reach[:-1]
    return starts[new], reach[np.r_[new[1:], True]] if len(starts) else reach
