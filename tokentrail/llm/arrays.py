"""Flat NumPy representations of text for vectorized processing of many documents at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

type Batches = Iterator[pa.RecordBatch]

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = ord(" ")
CHUNK_BYTES = 1 << 21

# Byte translation table that lowercases A-Z and maps all ASCII whitespace to spaces.
NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    indices = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    indices += np.arange(len(indices))
    return indices


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype=np.float64
) -> np.ndarray:
    """Sum each segment delimited by `offsets`. Empty segments sum to zero."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all `keys` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes, and each text's offset in it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield chunks of about `limit` bytes without splitting a text. Nulls become empty strings."""
    texts = texts.fill_null("")
    offsets = find_run_offsets(
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // limit
    )
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        yield texts[start:end]


def rebatch_by_group(
    batches: Batches, *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield (batch, group offsets) with no group split. Input must be sorted by numeric `keys`."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        offsets = find_run_offsets(*(batch[key].to_numpy() for key in keys))
        if len(offsets) > 2:
            yield batch[: offsets[-2]], offsets[:-1]
        pending = [batch[offsets[-2] :]] if len(batch) else []
    for batch in pending:
        yield batch, np.array([0, len(batch)])


@dataclass(frozen=True)
class Words:
    """Words from multiple texts in a flat byte buffer, each followed by one space."""

    data: np.ndarray
    byte_offsets: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, translation_table: bytes = NORMALIZATION_TABLE
    ) -> Words:
        """Normalize the bytes with `translation_table`, then split on spaces."""
        raw_bytes, offsets = flatten(texts)
        data = np.frombuffer(
            np.insert(raw_bytes, offsets[1:], SPACE)
            .tobytes()
            .translate(translation_table),
            "u1",
        )
        keep_mask = data != SPACE
        word_ends = np.flatnonzero(keep_mask[:-1] > keep_mask[1:]) + 1
        keep_mask[word_ends] = True
        data = data[keep_mask]
        byte_offsets = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
        return cls(
            data,
            byte_offsets,
            np.searchsorted(word_ends, offsets + np.arange(len(offsets))),
        )

    def values(self) -> pa.Array:
        return to_binary_array(self.data, self.byte_offsets)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index."""
        encoded = self.values().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()
