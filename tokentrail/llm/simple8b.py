"""Simple-8b word-aligned encoding of token ids (Anh and Moffat 2010), with escapes.

The top four bits of a 64-bit word select how many equal-width codes its other 60 bits hold. Ids
are encoded in word-aligned blocks, which can be decoded independently or in one vectorized pass.

A single large id would widen every code in its word, so code 0 is reserved as an escape that refers
to the next entry in a separate list. All other ids are encoded as `id + 1`.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tokentrail.llm.arrays import lengths_to_offsets

# Codes per word and bits per code, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
PAYLOAD_BITS = 60
BLOCK_IDS = 1024

# Candidate bit widths above which a code is escaped. The encoder picks the best on a sample.
ESCAPE_WIDTHS = (33, 20, 15, 12, 8, 4)
SAMPLE_IDS = 4 * BLOCK_IDS


@dataclass(frozen=True)
class EncodedIds:
    """Encoded ids. Offsets mark each block's start in `words` and `escapes`, plus the final end."""

    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray

    def decode(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Decode the ids in `[start, end)`, reading only the blocks that contain them."""
        start_block = start // BLOCK_IDS
        end_block = len(self.word_offsets) - 1 if end is None else -(-end // BLOCK_IDS)
        words = self.words[
            self.word_offsets[start_block] : self.word_offsets[end_block]
        ]
        selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
        code_offsets = lengths_to_offsets(COUNTS[selectors])
        codes = np.zeros(code_offsets[-1], np.uint32)
        for word_indices, count, width in _group_by_selector(selectors):
            packed = words[word_indices]
            positions = code_offsets[word_indices]
            for slot in range(count):
                codes[slot:][positions] = (packed >> slot * width) & ((1 << width) - 1)
        ids = codes - np.uint32(1)
        ids[codes == 0] = self.escapes[
            self.escape_offsets[start_block] : self.escape_offsets[end_block]
        ]
        base_offset = start_block * BLOCK_IDS
        return ids[start - base_offset : None if end is None else end - base_offset]


def _group_by_selector(selectors: np.ndarray):
    """Yield (word indices, codes per word, bit width) for each used selector of nonzero width."""
    for selector in np.flatnonzero(np.bincount(selectors)):
        if WIDTHS[selector]:
            word_indices = np.flatnonzero(selectors == selector)
            yield word_indices, int(COUNTS[selector]), int(WIDTHS[selector])


def _densest_selectors(codes: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most codes within the block."""
    sentinel_width = PAYLOAD_BITS + 1
    num_blocks = -(-len(codes) // BLOCK_IDS)
    bit_lengths = np.full(num_blocks * BLOCK_IDS, sentinel_width, np.uint8)
    bit_lengths[: len(codes)] = np.frexp(codes)[1]
    max_widths = bit_lengths.reshape(num_blocks, BLOCK_IDS)
    window_size = 1
    selectors = np.full(max_widths.shape, len(COUNTS) - 1, np.uint8)
    # Each count is at most twice the previous one, so two overlapping windows cover the next.
    for count, width in zip(
        COUNTS[-2::-1].tolist(), WIDTHS[-2::-1].tolist(), strict=True
    ):
        step, window_size = count - window_size, count
        max_widths[:, :-step] = np.maximum(max_widths[:, :-step], max_widths[:, step:])
        max_widths[:, -step:] = sentinel_width
        selectors -= max_widths <= width
    return selectors.ravel()[: len(codes)]


def _word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return each word's start position under greedy packing, vectorized across blocks."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_IDS)
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        positions = positions[
            (positions % BLOCK_IDS > 0) & (positions < len(selectors))
        ]
    return np.flatnonzero(is_start)


def _ids_to_codes(ids: np.ndarray, width: int) -> np.ndarray:
    # The maximum 32-bit id wraps to 0, so it is always escaped.
    codes = ids + np.uint32(1)
    return codes if width > 32 else np.where(codes >> width, np.uint32(0), codes)


def _estimate_bytes(codes: np.ndarray) -> float:
    return 8 * (1 / COUNTS[_densest_selectors(codes)]).sum() + 4 * np.count_nonzero(
        codes == 0
    )


def encode(ids: np.ndarray) -> EncodedIds:
    """Encode any number of unsigned 32-bit ids."""
    ids = np.asarray(ids, np.uint32)
    sample = ids[:SAMPLE_IDS]
    codes = _ids_to_codes(
        ids,
        min(
            ESCAPE_WIDTHS, key=lambda bits: _estimate_bytes(_ids_to_codes(sample, bits))
        ),
    )
    selectors = _densest_selectors(codes)
    starts = _word_starts(selectors)
    selectors = selectors[starts]
    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for word_indices, count, width in _group_by_selector(selectors):
        packed = words[word_indices]
        positions = starts[word_indices]
        for slot in range(count):
            packed |= codes[slot:][positions].astype(np.uint64) << slot * width
        words[word_indices] = packed
    escape_indices = np.flatnonzero(codes == 0)
    block_offsets = np.arange(0, len(ids) + BLOCK_IDS, BLOCK_IDS)
    return EncodedIds(
        words,
        ids[escape_indices],
        starts.searchsorted(block_offsets),
        escape_indices.searchsorted(block_offsets),
    )
