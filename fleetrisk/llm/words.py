"""Words of many texts at once, as Arrow arrays that share one buffer."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Text that is cut into words together; a longer text is cut alone.
BLOCK_BYTES = 1 << 22
GAP, END = b" ", b"\n"


def byte_classes(gaps: Iterable[int], ends: Iterable[int] = ()) -> bytes:
    """A table for ``bytes.translate``: A-Z in lower case, gaps and ends of pieces by one byte each."""
    table = bytearray(bytes(range(256)).lower())
    for byte in gaps:
        table[byte] = GAP[0]
    for byte in ends:
        table[byte] = END[0]
    return bytes(table)


def cut(texts: Iterable[str | None], classes: bytes) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Blocks of texts as words (UTF-8) and the number of the piece that each word lies in.

    Each text ends a piece. Without other ends, the pieces of a block are its texts in order.
    """
    held, size = [], 0
    for text in texts:
        held.append((text or "").encode("utf-8", "replace").translate(classes))
        size += len(held[-1])
        if size >= BLOCK_BYTES:
            yield _cut(held)
            held, size = [], 0
    if held:
        yield _cut(held)


def _cut(coded: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    data = np.frombuffer(END + END.join(coded), np.uint8)
    inside = (data != GAP[0]) & (data != END[0])
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    # Without the bytes between them, words lie end to end, as Arrow stores them.
    kept = data[inside]
    lengths = np.flatnonzero(inside & ~np.r_[inside[1:], False]) + 1 - starts
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(kept)])
    return words, np.searchsorted(np.flatnonzero(data == END[0]), starts) - 1
