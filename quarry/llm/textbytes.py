"""Text columns as numpy arrays of UTF-8 bytes, a bounded block at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000


def utf8_blocks(column: pa.Array,
                most: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first, end, data, edges)`` for runs of rows with about ``most`` bytes together.

    Row ``first + i`` holds ``data[edges[i]:edges[i + 1]]``.  Null counts as empty.  A row is
    never divided, so a single text may exceed ``most``.
    """
    texts = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(edges, edges[first] + most, "right")) - 1)
        yield first, end, data[edges[first]:edges[end]], edges[first:end + 1] - edges[first]
        first = end


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
