"""Blocks of whole texts that ask buckets of a corpus what they need to know, and work on the answers.

A block holds some megabytes of text in one compressed row. It sends each bucket one packed row with its questions; a
bucket hears all blocks and sends packed answers back. So the rows between them are few, and their bytes follow the text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash

TEXT_CODEC = pa.Codec("zstd", compression_level=3)


def pack_text(text: bytes) -> bytes:
    """Compressed bytes after their size."""
    return len(text).to_bytes(8, "little") + TEXT_CODEC.compress(text, asbytes=True)


def read_text(packed: bytes) -> bytes:
    return TEXT_CODEC.decompress(packed[8:], int.from_bytes(packed[:8], "little"), asbytes=True)


def pack_numbers(values: np.ndarray, kind: str) -> bytes:
    """An array of type ``kind`` as the compressed steps between its values, which are small if it ascends."""
    steps = np.diff(values.astype(kind), prepend=np.zeros(1, kind))
    return pack_text(np.ascontiguousarray(steps.view("u1").reshape(len(steps), steps.itemsize).T).tobytes())


def read_numbers(packed: bytes, kind: str) -> np.ndarray:
    raw = np.frombuffer(read_text(packed), "u1")
    steps = np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()
    return np.cumsum(steps, dtype=kind)


def packed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows one by one, so that only one is unpacked at a time."""
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def numbered(items: Iterable[bytes], n: int) -> tuple[np.ndarray, list[bytes]]:
    """Number ``n`` items in the order of their first occurrence; the numbers, and the distinct items."""
    number = defaultdict(count().__next__)
    numbers = np.fromiter(map(number.__getitem__, items), np.int64, n)
    return numbers, list(number)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Numbers spread evenly over 64 bits, equal ones alike."""
    values = (values ^ values >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(29)


def rolled(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit key for the ``width`` values from each start."""
    key = np.zeros(len(starts), np.uint64)
    for k in range(width):
        key = key * np.uint64(0x9E3779B97F4A7C15) + values[starts + k].astype(np.uint64) + np.uint64(1)
    return key


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its size says."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def same_windows(codes: np.ndarray, starts: np.ndarray, width: int, key: np.ndarray | None = None) -> np.ndarray:
    """A number for each window of ``width`` codes, counted from 0 and equal for equal windows only.

    Windows are sorted by a key, and neighbours are compared code by code.
    """
    key = rolled(codes, starts, width) if key is None else key
    order = np.argsort(key, kind="stable")
    a, b = starts[order[:-1]], starts[order[1:]]
    differ = np.zeros(len(a), bool)
    for k in range(width):
        differ |= codes[a + k] != codes[b + k]
    if (differ & (key[order[1:]] == key[order[:-1]])).any():
        # different windows share a key, so equal ones may not be neighbours
        return np.unique(codes[starts[:, None] + np.arange(width)], axis=0, return_inverse=True)[1].ravel()
    found = np.empty(len(starts), np.int64)
    found[order] = np.concatenate((np.zeros(min(len(starts), 1), np.int64), np.cumsum(differ)))
    return found
