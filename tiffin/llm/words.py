"""Words and word shingles of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
Whole Arrow string arrays are hashed together, in blocks of bounded size, so a
very long text needs no more memory than many short ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 18

_random = np.random.default_rng(20240607)
_POSITION = _random.integers(0, 1 << 63, 1 << 12, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _random.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTE[65:91] = _BYTE[97:123]
_BYTE[_SPACE] = 0


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the result depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string array and each text's bounds in them (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every word in the texts' bytes."""
    inner = ~_SPACE[data]
    beside = np.zeros(len(data), bool)
    beside[1:] = inner[:-1]
    beside[bounds[:-1][bounds[:-1] < len(data)]] = False
    starts = np.flatnonzero(inner > beside)
    beside[:-1], beside[-1:] = inner[1:], False
    beside[bounds[1:][bounds[1:] > 0] - 1] = False
    ends = np.flatnonzero(inner > beside)
    ends += 1
    return starts, ends


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words that lie at the given spans of the texts' bytes."""
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + BLOCK_BYTES, "right")))
        start, length = starts[first:last] - starts[first], ends[first:last] - starts[first:last]
        block = data[starts[first]:ends[last - 1]]
        place = np.arange(len(block))
        place -= np.repeat(start, np.diff(start, append=len(block)))
        values = _BYTE[block] * _POSITION[place & (len(_POSITION) - 1)]
        hashes[first:last] = mix(np.add.reduceat(values, start) + length.astype(np.uint64))
        first = last
    return hashes


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and each text's bounds among them."""
    data, bounds = text_bytes(texts)
    starts, ends = word_spans(data, bounds)
    return span_hashes(data, starts, ends), np.searchsorted(starts, bounds)


def text_slices(batch: pa.RecordBatch, column: int, most_bytes: int):
    """Slices of a batch whose texts together hold at most about ``most_bytes`` (one text at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = int(ends[start - 1]) if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield batch.slice(start, end - start)
        start = end


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's set of word shingles as a sorted array of signed 64-bit hashes.

    A text with fewer words than ``width`` has its whole word sequence as its only
    shingle; a text without words has none.
    """
    return shingles_of_words(*word_hashes(texts), width)


def shingles_of_words(words: np.ndarray, bounds: np.ndarray, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Like ``shingle_sets``, from the hashes of all words and each text's bounds among them."""
    runs = np.full(max(0, len(words) - width + 1), width, np.uint64)
    for j in range(width):
        runs += words[j:j + len(runs)] * _PLACE[j]
    runs = mix(runs).view(np.int64)
    found = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= width:
            found.append(np.unique(runs[start:end - width + 1]))
        else:
            short = words[start:end]
            whole = np.sum(short * _PLACE[:len(short)], dtype=np.uint64) + np.uint64(len(short))
            found.append(mix(np.array([whole], np.uint64)).view(np.int64)[:len(short)])
    return found
