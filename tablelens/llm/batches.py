"""Bounded pieces of Arrow data, so that a task's memory follows its longest text and not the batch length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1_000_000


def cuts(texts: pa.Array, piece_bytes: int = PIECE_BYTES) -> list[tuple[int, int]]:
    """(offset, length) of consecutive pieces that hold about ``piece_bytes`` of text each, one text at least."""
    if not len(texts):
        return []
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    piece = (np.cumsum(sizes, dtype=np.int64) - sizes) // piece_bytes
    starts = np.flatnonzero(np.diff(piece, prepend=-1)).tolist()
    return [(a, b - a) for a, b in zip(starts, [*starts[1:], len(texts)], strict=True)]


def pieces(texts: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of a text array."""
    return (texts.slice(*cut) for cut in cuts(texts, piece_bytes))


def batch_pieces(batches: Iterator[pa.RecordBatch], column: str, piece_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of record batches, cut by the length of the texts in ``column``."""
    for batch in batches:
        for cut in cuts(batch.column(column), piece_bytes):
            yield batch.slice(*cut)
