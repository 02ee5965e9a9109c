"""Exact Jaccard similarity join within one tile, using index-level and answer-level skipping.

Follows Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (2017). Each set is a
sorted array of tokens. Thresholds are integer percentages, so all comparisons are exact.
"""

from collections.abc import Iterator

import numpy as np

from tokentrail.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    sum_segments,
)


def min_candidate_size(size, percent: int):
    """Return the minimum size of a similar set, which is also a lower bound on the overlap."""
    return -(-size * percent // 100)


def max_candidate_size(size, overlap, percent: int):
    """Return the maximum size of a similar set that shares at most `overlap` tokens."""
    return overlap * (100 + percent) // percent - size


def min_required_overlap(size, other_size, percent: int):
    return -(-(size + other_size) * percent // (100 + percent))


def prefix_length(size, percent: int):
    """Return the length of the prefix that must hold the first token shared with a similar set."""
    return size - min_candidate_size(size, percent) + 1


class BlockIndex:
    """Inverted index whose posting lists are split into blocks by set size.

    Each block is sorted by token position, so a scan can stop at the first entry that occurs too
    late in its set to reach the required overlap.
    """

    def __init__(self, tokens, sizes, positions, set_ids, percent: int) -> None:
        order = np.lexsort((positions, sizes, tokens))
        keys = (tokens << 32 | sizes)[order]
        self._starts = find_run_offsets(keys)
        self._blocks = keys[self._starts[:-1]]
        block_ids = np.arange(len(self._blocks)).repeat(np.diff(self._starts))
        self._entries = block_ids << 32 | positions[order]
        self._members = set_ids[order]
        self._percent = percent

    def probe(self, tokens: np.ndarray, positions: np.ndarray, size: int) -> np.ndarray:
        """Return candidate sets up to `size`, assuming the first common token is in `tokens`."""
        max_sizes = max_candidate_size(size, size - positions, self._percent).clip(
            0, size
        )
        first = self._blocks.searchsorted(
            tokens << 32 | min_candidate_size(size, self._percent)
        )
        last = self._blocks.searchsorted(tokens << 32 | max_sizes, "right")
        blocks = concat_ranges(first, (last - first).clip(0))
        sizes = self._blocks[blocks] & 0xFFFFFFFF
        max_positions = sizes - min_required_overlap(size, sizes, self._percent)
        starts = self._starts[blocks]
        ends = self._entries.searchsorted(blocks << 32 | max_positions, "right")
        return np.unique(self._members[concat_ranges(starts, ends - starts)])


class Tile:
    """One partition of the join: sets in ascending size, with the token positions the tile owns.

    A pair of sets can appear in several tiles. Only the tile that owns their first common token
    emits the pair, so each link is found exactly once.
    """

    def __init__(
        self, sets: list[np.ndarray], owned_positions: list[np.ndarray], percent: int
    ) -> None:
        self._percent = percent
        self._owned = owned_positions
        self._sizes = np.array([len(tokens) for tokens in sets])
        self._offsets = lengths_to_offsets(self._sizes)

        # Map tokens to dense, order-preserving ids and build a posting list for each.
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        self._lists = find_run_offsets(tokens[order])
        self._list_sizes = np.diff(self._lists)
        self._holders = np.arange(len(sets)).repeat(self._sizes)[order]
        self._tokens = np.empty_like(order)
        self._tokens[order] = np.arange(len(self._list_sizes)).repeat(self._list_sizes)
        self._marks = np.zeros(len(self._list_sizes), bool)

        set_ids = np.arange(len(sets)).repeat(
            [len(positions) for positions in owned_positions]
        )
        positions = np.concatenate(owned_positions)
        indexed_tokens = self._tokens[self._offsets[set_ids] + positions]
        self._index = BlockIndex(
            indexed_tokens, self._sizes[set_ids], positions, set_ids, percent
        )

    def _set(self, set_id: int) -> np.ndarray:
        return self._tokens[self._offsets[set_id] : self._offsets[set_id + 1]]

    def _held_by(self, set_id: int, tokens: np.ndarray) -> np.ndarray:
        self._marks[self._set(set_id)] = True
        in_set = self._marks[tokens]
        self._marks[self._set(set_id)] = False
        return in_set

    def _overlaps(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of `tokens` each set contains."""
        postings = self._holders[
            concat_ranges(self._lists[tokens], self._list_sizes[tokens])
        ]
        return np.bincount(postings, minlength=len(self._sizes))

    def _probed_answers(self, set_id: int) -> np.ndarray:
        """Find similar earlier sets by probing the index and verifying the candidates."""
        size = self._sizes[set_id]
        positions = self._owned[set_id]
        candidates = self._index.probe(self._set(set_id)[positions], positions, size)
        candidates = candidates[candidates < set_id]
        sizes = self._sizes[candidates]
        in_set = self._held_by(
            set_id, self._tokens[concat_ranges(self._offsets[candidates], sizes)]
        )
        overlaps = sum_segments(in_set, lengths_to_offsets(sizes), np.int64)
        return candidates[overlaps >= min_required_overlap(size, sizes, self._percent)]

    def _derived_answers(
        self, set_id: int, pivot_id: int, overlaps: np.ndarray
    ) -> np.ndarray:
        """Find similar earlier sets by incrementally updating the pivot set's overlap counts."""
        tokens = self._set(set_id)
        pivot_tokens = self._set(pivot_id)
        added = tokens[~self._held_by(pivot_id, tokens)]
        removed = pivot_tokens[~self._held_by(set_id, pivot_tokens)]
        overlaps = overlaps + self._overlaps(added) - self._overlaps(removed)
        min_overlaps = min_required_overlap(
            len(tokens), self._sizes[:set_id], self._percent
        )
        return np.flatnonzero(overlaps[:set_id] >= min_overlaps)

    def _own_links(self, set_id: int, matches: np.ndarray) -> np.ndarray:
        """Keep the `matches` whose first token shared with `set_id` is owned by this tile."""
        prefix = self._set(set_id)[: prefix_length(self._sizes[set_id], self._percent)]
        owned_positions = set(self._owned[set_id].tolist())
        pending = np.zeros(len(self._sizes), bool)
        pending[matches] = True
        links = [matches[:0]]
        for position in np.flatnonzero(self._list_sizes[prefix] > 1).tolist():
            if not pending.any():
                break
            token = prefix[position]
            postings = self._holders[self._lists[token] : self._lists[token + 1]]
            if position in owned_positions:
                links.append(postings[pending[postings]])
            pending[postings] = False
        return np.concatenate(links)

    def links(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set id except the first, with the earlier sets this tile links it to."""
        pending = np.arange(len(self._sizes)) > 0
        for pivot_id in range(len(self._sizes) - 1, 0, -1):
            if not pending[pivot_id]:
                continue
            pending[pivot_id] = False
            matches = self._probed_answers(pivot_id)
            yield pivot_id, self._own_links(pivot_id, matches)
            if pending[matches].any():
                overlaps = self._overlaps(self._set(pivot_id))
                sym_diff_sizes = self._sizes + self._sizes[pivot_id] - 2 * overlaps
                for set_id in np.flatnonzero(
                    pending & (2 * sym_diff_sizes <= self._sizes)
                ):
                    pending[set_id] = False
                    derived_matches = self._derived_answers(set_id, pivot_id, overlaps)
                    yield set_id, self._own_links(set_id, derived_matches)
