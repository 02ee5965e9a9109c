"""Convert texts to sets of word shingles, ordered by ascending frequency.

A token packs a frequency rank above a 56-bit shingle hash, so sorting puts rare shingles first.
Ranks are estimated from hash bucket counts; errors can affect performance but not correctness.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tokentrail.llm.arrays import (
    Words,
    lengths_to_offsets,
    concat_ranges,
    splitmix64_finalize,
    iter_text_chunks,
)
from tokentrail.llm.runtime import build_count_table

HASH_BITS = 56
RARITY_LEVELS = 128


def shingle_hashes(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles of `length` words, and the per-text offsets into them.

    A shorter text produces a single shingle of all its words. A text with no words produces none.
    """
    words = Words.of(texts)
    distinct_words, indices = words.distinct()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, np.asarray(distinct_words)), np.uint64
    )
    # Zero-pad each text so that short texts still fill one shingle.
    padding = length - 1
    padded = np.insert(word_hashes[indices], words.text_offsets[1:].repeat(padding), 0)
    hashes = np.zeros(len(padded) - padding, np.uint64)
    for step in range(length):
        hashes = splitmix64_finalize(hashes + padded[step : step + len(hashes)])
    word_counts = np.diff(words.text_offsets)
    shingle_counts = np.maximum(word_counts - padding, np.minimum(word_counts, 1))
    starts = words.text_offsets[:-1] + padding * np.arange(len(texts))
    return (hashes[concat_ranges(starts, shingle_counts)] >> 64 - HASH_BITS).view(
        np.int64
    ), lengths_to_offsets(shingle_counts)


@dataclass(frozen=True)
class Shingler:
    length: int
    rarities: np.ndarray

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct tokens of each text in ascending order."""
        sets = []
        for chunk in iter_text_chunks(texts):
            hashes, offsets = shingle_hashes(chunk, self.length)
            frequency_ranks = self.rarities[hashes & len(self.rarities) - 1]
            tokens = frequency_ranks.astype(np.int64) << HASH_BITS | hashes
            for start, end in pairwise(offsets.tolist()):
                tokens[start:end].sort()
            is_first = np.ones(len(tokens) + 1, bool)
            is_first[1:-1] = tokens[1:] != tokens[:-1]
            is_first[offsets] = True
            sets += np.split(
                tokens[is_first[:-1]],
                np.flatnonzero(is_first).searchsorted(offsets[1:-1]),
            )
        return sets


def fit_shingler(docs: DataFrame, length: int, counter_bits: int) -> Shingler:
    """Count all shingles in `2 ** counter_bits` hash buckets and rank the buckets by frequency."""

    def count_shingles(texts: pa.Array):
        yield shingle_hashes(texts, length)[0] & (1 << counter_bits) - 1, 1

    counts = build_count_table(docs, 1 << counter_bits, count_shingles)
    # Half the levels are quantiles; the rest are log-spaced to separate the few heavy hitters.
    quantile_edges = np.quantile(
        counts, np.arange(1, RARITY_LEVELS // 2) / (RARITY_LEVELS // 2)
    )
    tail_edges = np.geomspace(
        quantile_edges[-1] + 1, counts.max() + 1, RARITY_LEVELS // 2
    )
    return Shingler(
        length,
        np.concatenate([quantile_edges, tail_edges])
        .searchsorted(counts)
        .astype(np.uint8),
    )
