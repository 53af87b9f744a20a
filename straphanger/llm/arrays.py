"""Executor-side NumPy helpers for tokenization, hashing and index ranges."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 20

# Odd 64-bit multipliers with well-distributed bits, from the SplitMix64 generator.
HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into about ``CHUNK_BYTES`` of ``text`` each, to bound memory."""
    for batch in batches:
        text_sizes = pc.binary_length(batch["text"]).to_numpy()
        chunks = ValueRuns(np.cumsum(text_sizes, dtype=np.int64) // CHUNK_BYTES)
        for start, size in zip(chunks.starts, chunks.sizes):
            yield batch.slice(start, size)


def flatten(
    values: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return binary or string values as one flat ``dtype`` array, plus the value offsets into it."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    flat = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return flat, (offsets - offsets[0]) // flat.itemsize


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat data and offsets; the inverse of :func:`flatten`."""
    buffers = [(offsets * flat.itemsize).astype(np.int32), flat.view(np.uint8)]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def as_lists(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), flat)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans into maximal spans."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer so that every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * HASH_MULTIPLIERS[1]
    values = (values ^ (values >> 27)) * HASH_MULTIPLIERS[2]
    return values ^ (values >> 31)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset of ``data``, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


def hash128(chunks: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the 128-bit hash of each chunk as two arrays of 64-bit halves."""
    halves = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, chunks)), np.uint64)
    return halves[0::2], halves[1::2]


class ValueRuns:
    """Runs of consecutive equal values in an array."""

    def __init__(self, values: np.ndarray):
        self.is_first = np.ones(len(values), bool)
        self.is_first[1:] = values[1:] != values[:-1]
        self.starts = np.flatnonzero(self.is_first)
        self.offsets = np.append(self.starts, len(values))
        self.sizes = np.diff(self.offsets)

    def spread(self, reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce ``values`` within each run and broadcast the result to the run's elements."""
        return np.repeat(reducer.reduceat(values, self.starts), self.sizes)

    def first_where(self, mask: np.ndarray) -> np.ndarray:
        """Flag the first element of each run for which ``mask`` is true."""
        indices = np.arange(len(mask))
        return indices == self.spread(np.minimum, np.where(mask, indices, len(indices)))


class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace.

    ``data`` holds the newline-terminated texts, which begin at ``text_starts``. Word ``k`` is
    ``data[starts[k]:ends[k]]``, and text ``i`` has ``counts[i]`` words starting at ``offsets[i]``.
    """

    def __init__(self, texts: pa.Array, *, lower: bool = False):
        texts = texts.cast(pa.string())
        terminated = pc.binary_join_element_wise(
            pc.ascii_lower(texts) if lower else texts, "", "\n"
        )
        self.data, self.text_starts = flatten(terminated)
        is_space = (self.data == 0x20) | (self.data - 0x09 <= 0x0D - 0x09)
        boundaries = np.flatnonzero(np.diff(is_space, prepend=True))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        starts = self.starts
        sizes = self.ends - self.starts
        uint64_view = sliding_uint64_view(self.data.tobytes())
        prefix = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = mix_hash64(prefix ^ (sizes.astype(np.uint64) * HASH_MULTIPLIERS[0]))
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            chunk = (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(sizes[pending] - offset, 8)]
            )
            hashes[pending] = mix_hash64(hashes[pending] ^ chunk)
            pending = pending[sizes[pending] > offset + 8]
        hashes[pending], _ = hash128(
            self.data[starts[k] : self.ends[k]] for k in pending
        )
        return hashes


def hash_windows(hashes: np.ndarray, width: int, variant: int = 0) -> np.ndarray:
    """Hash the sliding window of ``width`` hashes at each position, zero-padding past the end.

    Variants 0, 1 and 2 are independent hash functions.
    """
    window_hashes = hashes.copy()
    for offset in range(1, width):
        window_hashes *= HASH_MULTIPLIERS[variant]
        window_hashes[: max(len(hashes) - offset, 0)] += hashes[offset:]
    return mix_hash64(window_hashes)
