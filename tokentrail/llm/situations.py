"""Encode bytes and their contexts as states that Spark can partition and count exactly.

A state is an array column of two integers. The first packs the previous six bytes, the position in
the word and the next byte; the second holds the word's earlier bytes. States are sharded by their
last three context bytes, so all occurrences of a context at least that long go to the same shard.

Most states have a short word prefix (at most six bytes) and are fully described by seven bytes.
These are aggregated as packed counts (`marks`): single integers with a count in the eighth byte.
Long-prefix states (`late`) need both integers.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa

from tokentrail.llm.arrays import (
    SPACE,
    Words,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    sum_segments,
    splitmix64_finalize,
)

# Context lengths in bytes. The current word prefix is one additional context.
ORDERS = (2, 4, 6)
NUM_CONTEXTS = len(ORDERS) + 1
SHARD_KEY_BYTES = 3

# Whitespace is already normalized to single spaces, so a newline can safely terminate a text and a
# tab can serve as the bucket key for long-prefix states.
END, LATE = ord("\n"), ord("\t")
HISTORY_BYTES = 16
SUFFIX_MASKS = np.array(
    [(1 << 64) - (1 << 64 - 8 * count) for count in range(9)], np.uint64
)
EMPTY_HISTORY = np.uint64(0x0101010101010000 * END)
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Bytes per read window, and the approximate number of states per merge batch within a shard.
READING_BYTES = 1 << 15
MERGING_SITUATIONS = 1 << 21
# Counts are buffered until they reach this many bytes, then aggregated.
HEAP_BYTES = 32 << 20
# Tag bits that fit in one integer with a short-prefix state, excluding its last context byte.
TAG_BITS = 13


def build_byte_stream(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the END-terminated texts after history padding, and offsets excluding that padding."""
    offsets = words.byte_offsets[words.text_offsets]
    ends = np.concatenate([np.zeros(HISTORY_BYTES, int), offsets[1:]])
    return np.insert(words.data, ends, END), offsets + np.arange(len(offsets))


def iter_windows(stream: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Yield windows of up to `size` bytes, each prefixed with its history."""
    return (
        stream[start : start + HISTORY_BYTES + size]
        for start in range(0, len(stream) - HISTORY_BYTES, size)
    )


def _sliding_uint64(window: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a little-endian uint64."""
    uint16s = window[1:].astype(np.uint16) << 8 | window[:-1]
    uint32s = uint16s[2:].astype(np.uint32) << 16 | uint16s[:-2]
    return np.stack([uint32s[:-4], uint32s[4:]], axis=1).view("<u8").ravel()


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    return (data == SPACE) | (data == END)


def _word_prefix_lengths(uint64s: np.ndarray) -> np.ndarray:
    """Count the bytes after the last word boundary in each eight-byte value."""
    boundary_bits = _word_boundary_mask(uint64s.view(np.uint8)).view(np.uint64)
    for shift in (8, 16, 32):
        boundary_bits |= boundary_bits >> shift
    return 8 - np.bitwise_count(boundary_bits)


def _long_prefix_mask(window: np.ndarray) -> np.ndarray:
    """Flag each byte after the history whose word prefix is longer than six bytes."""
    has_boundary = _word_boundary_mask(window[HISTORY_BYTES - 7 : -1])
    for shift in (1, 2, 3):
        has_boundary = has_boundary[shift:] | has_boundary[:-shift]
    return ~has_boundary


def _short_prefix_states(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    states = np.zeros((2, len(contexts)), np.uint64)
    prefix_lengths = _word_prefix_lengths(contexts | SPACE << 8).astype(np.uint16)
    np.bitwise_or(contexts, prefix_lengths << 8 | symbols, out=states[0])
    return states


def _long_prefix_states(
    uint64s: np.ndarray, indices: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    older_bytes = uint64s[2:].take(indices)
    prefix_lengths = _word_prefix_lengths(older_bytes) + np.uint16(6)
    older_bytes >>= 112 - 8 * prefix_lengths
    overflow = np.flatnonzero(prefix_lengths == 14)
    oldest_bytes = uint64s.take(indices.take(overflow)) & 0xFFFF
    prefix_lengths[overflow] += _word_prefix_lengths(oldest_bytes << 48 | SPACE << 40)
    older_bytes[overflow] ^= (
        oldest_bytes >> 128 - 8 * prefix_lengths.take(overflow)
    ) * HASH_MULTIPLIER
    return np.array(
        [
            uint64s[8:].take(indices) & SUFFIX_MASKS[6]
            | (prefix_lengths << 8 | symbols),
            older_bytes,
        ]
    )


def _read(window: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return every byte's six-byte context, and the indices and states of long-prefix bytes."""
    uint64s = _sliding_uint64(window)
    symbols = window[HISTORY_BYTES:]
    contexts = uint64s[8:-1] & SUFFIX_MASKS[6]
    text_starts = np.flatnonzero(window == END) + 1 - HISTORY_BYTES
    for offset, mask in enumerate(SUFFIX_MASKS[:6]):
        indices = text_starts + offset
        indices = indices[(indices >= 0) & (indices < len(contexts))]
        contexts[indices] = contexts[indices] & mask | EMPTY_HISTORY & ~mask
    long_indices = np.flatnonzero(_long_prefix_mask(window))
    return (
        contexts,
        long_indices,
        _long_prefix_states(uint64s, long_indices, symbols.take(long_indices)),
    )


def extract_states(stretch: np.ndarray) -> np.ndarray:
    """Return the state of each byte in `stretch`, excluding the leading history."""
    contexts, long_indices, long_states = _read(stretch)
    states = _short_prefix_states(contexts, stretch[HISTORY_BYTES:])
    states[:, long_indices] = long_states
    return states


def get_symbols(states: np.ndarray) -> np.ndarray:
    return states[0].astype(np.uint8)


def get_word_positions(states: np.ndarray) -> np.ndarray:
    return (states[0] >> 8).astype(np.uint8)


def get_context_keys(states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of keys per context type, and a mask of contexts too short to be shard-local.

    Keys encode the type and bytes directly. Only word prefixes over six bytes use a 64-bit hash.
    """
    contexts = states[0]
    prefix_lengths = get_word_positions(states).astype(np.uint64)
    word_keys = (
        contexts >> 64 - 8 * np.minimum(prefix_lengths, 6) | prefix_lengths + 8 << 48
    ) ^ splitmix64_finalize(states[1])
    keys = np.array(
        [*(contexts >> 64 - 8 * order | order << 48 for order in ORDERS), word_keys]
    )
    return (
        keys.view(np.int64),
        np.array(np.broadcast_arrays(*ORDERS, prefix_lengths)) < SHARD_KEY_BYTES,
    )


def _argsort_high_bits(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort by the high bits. Overwrites `keys`, using low bits for indices."""
    index_bits = len(keys).bit_length()
    keys &= (1 << 64) - (1 << index_bits)
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.view(np.int64).sort()
    keys &= (1 << index_bits) - 1
    return keys.view(np.int64)


def group_states(states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group equal states into runs and return (state per run, sort order, run offsets).

    All states in a run are equal, but a state may occasionally be split across several runs.
    """
    keys = states[1] * HASH_MULTIPLIER
    suffixes = states[0] >> 32
    keys += states[0]
    keys ^= suffixes
    keys *= HASH_MULTIPLIER
    # Adjacent states usually share a suffix. Keeping them together improves memory locality.
    keys >>= 10
    suffixes *= HASH_MULTIPLIER
    keys += suffixes
    order = _argsort_high_bits(keys)
    sorted_states = states[:2].take(order, axis=1)
    bounds = find_run_offsets(*sorted_states)
    return sorted_states.take(bounds[:-1], axis=1), order, bounds


def scatter(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Undo the permutation applied by `take(order)`."""
    restored = np.empty_like(values)
    restored[order] = values
    return restored


def _bucket_by_byte(keys: np.ndarray) -> tuple[np.ndarray, dict[int, slice]]:
    """Return the sort order of the single-byte `keys` and each key's slice of that order."""
    order = keys.argsort(kind="stable")
    ends = keys.searchsorted(np.arange(256, dtype=np.uint8), "right", order)
    spans = enumerate(pairwise([0, *ends.tolist()]))
    return order, {key: slice(start, end) for key, (start, end) in spans if start < end}


def _short_prefix_runs(
    last_byte: int, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys.view(np.int64).sort()
    tags = keys.astype(np.uint16)
    keys >>= 16
    bounds = find_run_offsets(keys)
    keys = keys.take(bounds[:-1])
    run_states = _short_prefix_states(
        keys >> 8 << 16 | last_byte << 56, keys.astype(np.uint8)
    )
    return run_states, np.diff(bounds), tags


def _long_prefix_runs(
    states: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (state per run, run lengths, input indices) for each distinct last context byte."""
    bucket_order, buckets = _bucket_by_byte((states[0] >> 56).astype(np.uint8))
    for bucket in buckets.values():
        bucket_states = states.take(bucket_order[bucket], axis=1)
        # Both sorts are stable on any CPU, so a retried task produces the same runs.
        order = _argsort_high_bits(
            bucket_states[0] << 48 | bucket_states[1] * HASH_MULTIPLIER >> 16
        )
        order = order.take(_argsort_high_bits(bucket_states[0].take(order) << 8))
        bucket_states = bucket_states.take(order, axis=1)
        bounds = find_run_offsets(*bucket_states)
        yield bucket_states.take(bounds[:-1], axis=1), np.diff(bounds), bucket_order[
            bucket
        ].take(order)


def count_state_runs(stretch: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
    """Group the states in `stretch` and return [state per run, run lengths, `tags` in run order].

    States are bucketed by their last context byte to keep the working set in the CPU cache. Each
    short-prefix state is sorted with its tag as one integer; word positions are computed per run.
    """
    short_buckets, long_states, long_tags = defaultdict(list), [], []
    for window_index, window in enumerate(iter_windows(stretch, READING_BYTES)):
        keys, long_indices, states = _read(window)
        window_tags = tags[window_index * READING_BYTES :][: len(keys)]
        long_states.append(states)
        long_tags.append(window_tags.take(long_indices))
        last_bytes = window[HISTORY_BYTES - 1 : -1].copy()
        last_bytes[long_indices] = LATE
        order, buckets = _bucket_by_byte(last_bytes)
        keys <<= 8
        keys |= window[HISTORY_BYTES:].astype(np.uint32) << 16 | window_tags
        keys = keys.take(order)
        for byte in buckets.keys() - {LATE}:
            short_buckets[byte].append(keys[buckets[byte]])
    runs = [
        _short_prefix_runs(byte, np.concatenate(short_buckets.pop(byte)))
        for byte in sorted(short_buckets)
    ]
    long_states, long_tags = np.hstack(long_states), np.hstack(long_tags)
    runs += [
        (*run, long_tags.take(indices))
        for *run, indices in _long_prefix_runs(long_states)
    ]
    return [np.hstack(parts) for parts in zip(*runs, strict=True)]


def _pack_counts(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Pack each key with its count in the low byte, splitting large counts across entries."""
    packed = keys << 8
    large_indices = np.flatnonzero(counts >= 128)
    overflow = (packed.take(large_indices) | 128).repeat(
        counts.take(large_indices) >> 7
    )
    packed |= counts.astype(np.uint8) & 127
    return np.concatenate([packed, overflow])


def _sum_packed_counts(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum packed counts by key and return (distinct keys, totals). Overwrites `marks`."""
    marks.view(np.int64).sort()
    counts = marks.astype(np.uint8)
    marks >>= 8
    bounds = find_run_offsets(marks)
    cumulative_counts = counts.cumsum(dtype=np.int64).take(bounds[1:] - 1)
    return marks.take(bounds[:-1]), np.diff(cumulative_counts, prepend=0)


def _collect_observations(stretch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed short-prefix counts and unaggregated long-prefix states of `stretch`."""
    keys = np.empty(len(stretch), np.uint64)
    num_keys = 0
    long_states = []
    for window in iter_windows(stretch, READING_BYTES):
        contexts, long_indices, states = _read(window)
        long_states.append(states)
        contexts >>= 8
        contexts |= window[HISTORY_BYTES:]
        short_keys = np.delete(contexts, long_indices)
        keys[num_keys : num_keys + len(short_keys)] = short_keys
        num_keys += len(short_keys)
    keys = keys[:num_keys]
    keys.view(np.int64).sort()
    bounds = find_run_offsets(keys)
    return _pack_counts(keys.take(bounds[:-1]), np.diff(bounds)), np.hstack(long_states)


def _coalesce_parts(
    parts: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[list[np.ndarray]]:
    """Buffer consecutive array tuples and concatenate them once they reach `HEAP_BYTES`."""
    buffer, buffered_bytes = [], 0
    for part in parts:
        buffer.append(part)
        if (
            buffered_bytes := buffered_bytes + sum(array.nbytes for array in part)
        ) >= HEAP_BYTES:
            yield _concat_parts(buffer)
            buffered_bytes = 0
    if buffer:
        yield _concat_parts(buffer)


def _concat_parts(buffer: list[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    concatenated = [np.hstack(arrays) for arrays in zip(*buffer, strict=True)]
    buffer.clear()
    return concatenated


def _combine_counts(
    marks: np.ndarray, late: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    runs = (
        np.vstack([run_states, counts.view(np.uint64)])
        for run_states, counts, _ in _long_prefix_runs(late)
    )
    return _pack_counts(*_sum_packed_counts(marks)), np.hstack(
        [np.zeros((3, 0), np.uint64), *runs]
    )


def count_states_batched(
    chunks: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (packed short-prefix counts, long-prefix states with a count row) for each batch."""
    return starmap(_combine_counts, _coalesce_parts(map(_collect_observations, chunks)))


def unpack_state_counts(
    partial_counts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[np.ndarray]:
    """Unpack `count_states_batched` output for `merge_state_counts`, summing packed counts."""
    for packed, long_states in _coalesce_parts(partial_counts):
        keys, counts = _sum_packed_counts(packed)
        short_states = _short_prefix_states(keys >> 8 << 16, keys.astype(np.uint8))
        yield np.vstack([short_states, counts.view(np.uint64)])
        yield long_states


def partition_by_shard(
    states: np.ndarray, num_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (shard id, state indices) per non-empty shard. Fastest in `count_state_runs` order."""
    suffixes = states[0] >> 64 - 8 * SHARD_KEY_BYTES
    bounds = find_run_offsets(suffixes)
    shard_ids = splitmix64_finalize(suffixes.take(bounds[:-1])) % num_shards
    shard_order = shard_ids.argsort(kind="stable")
    shard_ids = shard_ids.take(shard_order)
    sizes = np.diff(bounds).take(shard_order)
    order = concat_ranges(bounds.take(shard_order), sizes)
    offsets = lengths_to_offsets(sizes)
    for start, end in pairwise(find_run_offsets(shard_ids).tolist()):
        yield int(shard_ids[start]), order[offsets[start] : offsets[end]]


def merge_state_counts(parts: Iterable[np.ndarray]) -> np.ndarray:
    """Sum the counts (third row) by state and return the sorted distinct states with totals."""

    def merge_parts(buffer: list[np.ndarray]) -> np.ndarray:
        rows = np.hstack(buffer)
        run_states, order, bounds = group_states(rows)
        return np.vstack(
            [run_states, sum_segments(rows[2].take(order), bounds, np.uint64)]
        )

    buffer, num_pending = [], 0
    for part in parts:
        buffer.append(part)
        if (num_pending := num_pending + part.shape[1]) > max(
            MERGING_SITUATIONS, buffer[0].shape[1]
        ):
            buffer, num_pending = [merge_parts(buffer)], 0
    rows = merge_parts(buffer)
    rows = rows.take(np.lexsort(rows[1::-1]), axis=1)
    bounds = find_run_offsets(*rows[:2])
    return np.vstack(
        [rows[:2].take(bounds[:-1], axis=1), sum_segments(rows[2], bounds, np.uint64)]
    )


def squeeze(values: np.ndarray) -> bytes:
    """Compress an array with zstd after a byte shuffle that groups bytes by significance."""
    planes = values.ravel().view(np.uint8).reshape(-1, values.itemsize).T.copy()
    return planes.size.to_bytes(8) + pa.compress(planes.ravel(), "zstd", asbytes=True)


def expand(compressed: bytes, dtype=np.uint64) -> np.ndarray:
    """Decompress the output of `squeeze` into a flat array."""
    planes = np.frombuffer(
        pa.decompress(compressed[8:], int.from_bytes(compressed[:8]), "zstd"), np.uint8
    )
    return (
        np.stack(planes.reshape(np.dtype(dtype).itemsize, -1), axis=1)
        .view(dtype)
        .ravel()
    )
