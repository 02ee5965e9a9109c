"""Tokenize texts with a `tokenizers` file, caching the token ids of each distinct word.

Word-splitting tokenizers never merge across certain boundaries, such as the space before a word.
Texts are split into pieces at those boundaries, and each worker caches the ids of the pieces it has
seen. This produces the same ids as encoding whole texts at a fraction of the cost.
"""

import os
import string
from collections.abc import Callable
from functools import lru_cache
from itertools import batched, chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tokentrail.llm.arrays import (
    SPACE,
    to_binary_array,
    flatten,
    lengths_to_offsets,
    concat_ranges,
    sum_segments,
    splitmix64_finalize,
)

ID_DTYPE = np.dtype("<u4")

# Per-worker limits on cached pieces and on bytes of text or ids. The cache is cleared when full.
MAX_CACHED_PIECES = 1 << 21
MAX_CACHED_BYTES = 48 << 20
SLOT_BITS = 23
PIECES_PER_CALL = 512

# ASCII whitespace, control characters, and the UTF-8 lead bytes of all non-ASCII whitespace.
POSSIBLE_WHITESPACE_BYTES = bytes([*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3])
TRAILING_PUNCTUATION = b".,;:!?#$%&*"

# Splitting is only enabled if every triple of these encodes identically with and without it.
PROBES = [" ", "  ", "\n", "\t", " ", "the", "A", "é", "́", "12", "'s", ".", ",", "#"]

_BLANK, _OTHER, _LETTER, _MARK = range(4)
_BYTE_CLASSES = dict.fromkeys(POSSIBLE_WHITESPACE_BYTES, _BLANK) | dict.fromkeys(
    TRAILING_PUNCTUATION, _MARK
)
_BYTE_CLASSES |= dict.fromkeys(string.ascii_letters.encode(), _LETTER)
_BYTE_CLASS_TABLE = bytes(_BYTE_CLASSES.get(byte, _OTHER) for byte in range(256))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the tokenizer definition so executors do not need a copy of the file."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def _piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Split before a word's leading space or trailing punctuation, and after a single newline."""
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == SPACE) & (byte_classes[1:] > 0)
    is_boundary[1:-1] |= (byte_classes[:-1] == _LETTER) & (byte_classes[1:] == _MARK)
    is_boundary[2:-1] |= (
        (byte_classes[:-2] >= _LETTER)
        & (data[1:-1] == ord("\n"))
        & (byte_classes[2:] > 0)
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class _BytesPool:
    """Append-only array of byte strings backed by preallocated buffers. Entry 0 is empty."""

    def __init__(self) -> None:
        self._data = np.empty(MAX_CACHED_BYTES, np.uint8)
        self._offsets = np.zeros(MAX_CACHED_PIECES + 1, np.int64)
        self.count = 1

    def has_room(self, values: pa.Array) -> bool:
        end = self._offsets[self.count] + values.nbytes
        return self.count + len(values) <= MAX_CACHED_PIECES and end <= MAX_CACHED_BYTES

    def extend(self, values: pa.Array) -> None:
        (data, offsets), start = flatten(values), self._offsets[self.count]
        self._data[start : start + len(data)] = data
        self._offsets[self.count : self.count + len(offsets)] = start + offsets
        self.count += len(values)

    def take(self, indices: np.ndarray) -> pa.Array:
        return to_binary_array(self._data, self._offsets[: self.count + 1]).take(
            indices
        )


class _PieceCache:
    """Direct-mapped cache of token ids. Slots keep the latest piece; hits need an exact match."""

    def __init__(self) -> None:
        self._forget()

    def _forget(self) -> None:
        self._entries = np.zeros(1 << SLOT_BITS, np.int32)
        self._pieces, self._ids = _BytesPool(), _BytesPool()

    def recall(
        self, pieces: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the ids of distinct, non-empty `pieces`, passing only cache misses to `encode`."""
        data, offsets = flatten(pieces)
        positions = concat_ranges(
            np.ones(len(pieces), np.int64), np.diff(offsets)
        ).view(np.uint64)
        slots = (
            sum_segments(splitmix64_finalize(positions << 8 | data), offsets, np.uint64)
            >> 64 - SLOT_BITS
        )
        entries = self._entries[slots]
        is_miss = pc.not_equal(self._pieces.take(entries), pieces)
        new_pieces = pieces.filter(is_miss)
        new_ids = encode(new_pieces)
        ids = pc.replace_with_mask(self._ids.take(entries), is_miss, new_ids)
        if self._pieces.has_room(new_pieces) and self._ids.has_room(new_ids):
            self._entries[slots[np.asarray(is_miss)]] = self._ids.count + np.arange(
                len(new_ids)
            )
            self._pieces.extend(new_pieces)
            self._ids.extend(new_ids)
        else:
            self._forget()
        return ids


class Encoder:
    """Batch text encoder that matches the tokenizer's output with `add_special_tokens=False`."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core, so disable tokenizer parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = _PieceCache()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = "".join(map("".join, product(PROBES, repeat=3))) + " a  ".join(
            ["", *added_tokens, ""]
        )
        piecewise_ids = self._in_pieces(pa.array([probe]))[0].tobytes()
        self.splits_at_words = (
            piecewise_ids == self._whole(pa.array([probe]))[0].as_py()
        )

    def _whole(self, texts: pa.Array) -> pa.Array:
        encoded = []
        for batch in batched(
            np.asarray(texts.cast(pa.large_binary())), PIECES_PER_CALL
        ):
            decoded = [text.decode(errors="replace") for text in batch]
            results = self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            encoded += [result.ids for result in results]
        offsets = lengths_to_offsets(list(map(len, encoded))) * ID_DTYPE.itemsize
        return to_binary_array(
            np.fromiter(chain.from_iterable(encoded), ID_DTYPE), offsets
        )

    def _in_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten(texts)
        piece_offsets = _piece_offsets(data, text_offsets)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        encoded = self._memory.recall(pieces.dictionary, self._whole)
        ids, offsets = flatten(encoded.take(pieces.indices))
        return ids, offsets[np.searchsorted(piece_offsets, text_offsets)]

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, appending `end_id` to each text if given."""
        if self.splits_at_words:
            data, offsets = self._in_pieces(texts)
        else:
            data, offsets = flatten(self._whole(texts))
        ids = data.view(ID_DTYPE)
        offsets = offsets // ID_DTYPE.itemsize
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the worker's encoder, reusing it and its piece cache across tasks."""
    return Encoder(definition)
