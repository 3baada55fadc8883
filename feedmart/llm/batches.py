"""Helpers for the NumPy and Arrow code that runs inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def slice_by_bytes(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_bytes``; an oversized text gets its own slice.

    Processing one slice at a time bounds task memory regardless of Spark's Arrow batch size.
    """
    texts = texts.cast(pa.large_string())
    _, offsets = get_utf8_buffer(texts)
    start = 0
    while start < len(texts):
        end_within_limit = (
            np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1
        )
        end = max(int(end_within_limit), start + 1)
        yield texts[start:end]
        start = end


def iter_text_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield the UTF-8 bytes of each text. Texts must be non-null."""
    for chunk in slice_by_bytes(texts):
        yield from chunk.cast(pa.large_binary()).to_pylist()


def get_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 buffer of non-null texts, and their offsets into it."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(lengths.sum())
