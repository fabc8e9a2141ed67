"""Vectorised hashing of the words in a whole Arrow column of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE, WORD, SYMBOL = 0, 1, 2
_STEP = 1 << 20          # bytes hashed at a time, which bounds temporary memory
_POWERS = np.cumprod(np.full(4096, 0x9E3779B97F4A7C15 | 1, np.uint64))
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

SPACES = np.array([9, 10, 11, 12, 13, 32])
#: Byte classes: anything that is not white space is a word.
BY_SPACE = np.full(256, WORD, np.uint8)
BY_SPACE[SPACES] = WHITE
#: Byte classes: ASCII punctuation forms tokens of its own.
BY_KIND = BY_SPACE.copy()
BY_KIND[[b for b in range(33, 127) if not chr(b).isalnum()]] = SYMBOL
#: ASCII capitals to small letters.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets between them; a null text counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Row ranges of ``batch`` whose texts hold about ``limit`` bytes (one longer text stands alone)."""
    _, offsets = utf8(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def words(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of bytes of one class, white space left out, and the first run of each text."""
    kind = kinds[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[offsets] = True
    bounds = np.flatnonzero(edge)
    starts, ends = bounds[:-1], bounds[1:]
    kept = kind[starts] != WHITE if len(starts) else np.empty(0, bool)
    starts, ends = starts[kept], ends[kept]
    return starts, ends, np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """A 64-bit hash of each run of bytes; ``fold`` ignores ASCII case."""
    values = _VALUES[LOWER] if fold else _VALUES
    out = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        high = max(low + 1, int(np.searchsorted(ends, starts[low] + _STEP, "right")))
        first = starts[low]
        at, stop = starts[low:high] - first, ends[low:high] - first
        size = stop - at
        base = np.cumsum(size) - size                    # the runs side by side, gaps dropped
        place = np.arange(size.sum()) - np.repeat(base, size)
        part = data[first:first + stop[-1]][place + np.repeat(at, size)]
        out[low:high] = np.add.reduceat(values[part] * _POWERS[place & 4095], base)
        low = high
    return mix(out)
