"""A byte-level language model using online logistic context mixing (Mahoney 2005).

Each byte is Huffman-coded as a sequence of binary decisions. For every decision, several contexts
each predict the bit from their counts, weights selected by a gate mix these predictions as logits,
and an adaptive probability map (APM) refines the result.

Every context has its own counts, stored in a sharded table that grows with the corpus. Texts are
scored by sending their states (each a byte and its contexts) to the shards. Only contexts of up to
two bytes, whose number is bounded by the alphabet, are broadcast. The weights and APM are trained
online in each shard, predicting before updating, and are then averaged and frozen so that a text's
score does not depend on which texts the task processed before it.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, count, groupby, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, when

from tokentrail.llm.arrays import (
    Batches,
    Words,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    iter_text_chunks,
)
from tokentrail.llm.boosting import logistic
from tokentrail.llm.runtime import map_batches, store
from tokentrail.llm.situations import (
    NUM_CONTEXTS,
    MERGING_SITUATIONS,
    ORDERS,
    TAG_BITS,
    build_byte_stream,
    count_state_runs,
    get_context_keys,
    count_states_batched,
    partition_by_shard,
    expand,
    group_states,
    get_word_positions,
    scatter,
    unpack_state_counts,
    squeeze,
    get_symbols,
    merge_state_counts,
    iter_windows,
)

NODES = 256

# Bytes of training text per shard, and the minimum number of shards.
SHARD_BYTES, FEWEST_SHARDS = 1 << 22, 16
MESSAGE_SCHEMA = "shard long, block long, content binary"
# Sentinels: COUNTS is the block ID of a counts message, TEXT the shard ID of a block's metadata.
COUNTS = TEXT = -1

# A gate is selected by the decision's depth in the Huffman code, the byte's position in its word,
# and the number of contexts with a nonzero logit.
GATE_DEPTHS, GATE_PLACES = 4, 12
NUM_GATES = GATE_DEPTHS * GATE_PLACES * (NUM_CONTEXTS + 1)

# Logits are quantized to int8 in steps of 1 / LOGIT_STEPS; the APM has one knot per logit unit.
LOGIT_STEPS, LOGIT_LIMIT = 10, 12
PRIOR_COUNT = 0.4
LEARNING_RATE = 0.05
NUM_KNOTS = 2 * LOGIT_LIMIT + 1
INITIAL_WEIGHT = 1.2 / NUM_CONTEXTS

# Texts are read in chunks of about GROUP_BYTES; a very long text is split into several blocks.
GROUP_BYTES, BLOCK_BYTES = 4 << 20, 5 << 20
# Minimum training steps per shard, and the number of states per training and mixing batch.
LEARNING_STEPS = 1 << 7
LEARNING_SITUATIONS = 1 << 10
MIXING_SITUATIONS = 1 << 13


@dataclass(frozen=True)
class HuffmanCode:
    """A Huffman code. `branches[byte, depth]` encodes a decision as `2 * node + bit`."""

    lengths: np.ndarray
    branches: np.ndarray

    @classmethod
    def of(cls, frequencies: np.ndarray) -> HuffmanCode:
        counts = frequencies + 1
        trees = sorted((count, [byte]) for byte, count in enumerate(counts.tolist()))
        paths = [[] for _ in counts]
        # The most visited nodes get the lowest IDs, so they share a cache line in every context.
        for node in reversed(range(len(counts) - 1)):
            children = heapq.heappop(trees), heapq.heappop(trees)
            for bit, (_, leaves) in enumerate(children):
                for byte in leaves:
                    paths[byte].insert(0, 2 * node + bit)
            heapq.heappush(
                trees,
                (children[0][0] + children[1][0], children[0][1] + children[1][1]),
            )
        lengths = np.array([len(path) for path in paths], np.uint8)
        padded = [path + [0] * (int(lengths.max()) - len(path)) for path in paths]
        return cls(lengths, np.array(padded))

    def decisions(
        self, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the symbol index, depth and branch for each binary decision of each symbol."""
        lengths = self.lengths[symbols].astype(np.intp)
        owners = np.arange(len(symbols)).repeat(lengths)
        depths = np.arange(len(owners)) - lengths_to_offsets(lengths).take(owners)
        row_offsets = symbols.astype(np.intp) * self.branches.shape[1]
        return owners, depths, self.branches.take(row_offsets.take(owners) + depths)

    @cached_property
    def paths(self) -> np.ndarray:
        """A bitmap of the nodes on each byte's path through the Huffman tree."""
        owners, _, branches = self.decisions(np.arange(len(self.lengths)))
        visited = np.zeros((len(self.lengths), NODES), bool)
        visited[owners, branches >> 1] = True
        return np.packbits(visited, axis=1, bitorder="little").view("<u8")


def _lookup_indices(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of `keys` in sorted `known`, or `len(known)` for missing keys."""
    indices = known.searchsorted(keys)
    return (
        np.where(known.take(indices, mode="clip") == keys, indices, len(known))
        if len(known)
        else indices
    )


def _bitmap_rank(
    bitmap: np.ndarray, before: np.ndarray, cells: np.ndarray
) -> np.ndarray:
    """Return each cell's 1-based rank among the set bits of `bitmap`, or 0 if its bit is unset."""
    word_indices = cells >> 6
    prefix_bits = bitmap.take(word_indices) << (~cells & 63).view(np.uint64)
    return (
        before.take(word_indices) + np.bitwise_count(prefix_bits)
    ) & prefix_bits.view(np.int64) >> 63


@dataclass(frozen=True)
class ContextCounts:
    """Counts of zeros and ones per (context, node) cell. Row 0 is reserved for unseen cells.

    `present` is a bitmap over all possible cells; `before` counts the set bits in earlier words.
    """

    contexts: np.ndarray
    present: np.ndarray
    before: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls,
        code: HuffmanCode,
        keys: np.ndarray,
        symbols: np.ndarray,
        frequencies: np.ndarray,
    ):
        contexts, inverse = np.unique(keys, return_inverse=True)
        pairs, inverse = np.unique(inverse << 8 | symbols, return_inverse=True)
        bitmap = np.zeros((len(contexts) + 1, NODES // 64), np.uint64)
        paths = code.paths.take(pairs & 255, axis=0)
        np.bitwise_or.reduceat(
            paths, find_run_offsets(pairs >> 8)[:-1], out=bitmap[:-1]
        )
        rank_offsets = lengths_to_offsets(np.bitwise_count(bitmap)).astype(np.uint32)

        owners, _, branches = code.decisions(pairs & 255)
        frequencies = np.bincount(inverse, frequencies).take(owners)
        rows = _bitmap_rank(
            bitmap, rank_offsets, ((pairs >> 8) * NODES).take(owners) + (branches >> 1)
        )
        counts = np.bincount(
            2 * rows + (branches & 1), frequencies, 2 * int(rank_offsets[-1]) + 2
        )
        return cls(contexts, bitmap, rank_offsets, counts.reshape(-1, 2))

    @classmethod
    def of_shard(cls, code: HuffmanCode, state_counts: np.ndarray) -> ContextCounts:
        keys, is_short = get_context_keys(state_counts)
        state_indices = np.nonzero(~is_short)[1]
        return cls.of(
            code,
            keys[~is_short],
            get_symbols(state_counts)[state_indices],
            state_counts[2, state_indices],
        )

    @cached_property
    def opinions(self) -> np.ndarray:
        return _counts_to_logits(*self.counts.T)

    @cached_property
    def opinions_of_others(self) -> np.ndarray:
        """Leave-one-out logits for each cell: with a 0 bit removed, and with a 1 bit removed."""
        (zeros, ones), decremented = self.counts.T, np.maximum(self.counts.T - 1, 0)
        return np.stack(
            [
                _counts_to_logits(decremented[0], ones),
                _counts_to_logits(zeros, decremented[1]),
            ],
            axis=1,
        )

    def rows(
        self, keys: np.ndarray, owners: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        run_offsets = find_run_offsets(keys)
        cell_offsets = (
            _lookup_indices(self.contexts, keys.take(run_offsets[:-1])) * NODES
        ).repeat(np.diff(run_offsets))
        return _bitmap_rank(
            self.present, self.before, cell_offsets.take(owners) + nodes
        )

    def counted(self, rows: np.ndarray, _: np.ndarray) -> np.ndarray:
        return self.counts.take(rows, axis=0)

    def frozen(self, rows: np.ndarray, _: np.ndarray) -> np.ndarray:
        return self.opinions.take(rows)

    def leaving_out(self, rows: np.ndarray, branches: np.ndarray) -> np.ndarray:
        return self.opinions_of_others.take(2 * rows + (branches & 1))


def _iter_decision_batches(
    code: HuffmanCode,
    short_counts: ContextCounts,
    long_counts: ContextCounts,
    states: np.ndarray,
    read: Callable[
        [ContextCounts, np.ndarray, np.ndarray], np.ndarray
    ] = ContextCounts.counted,
) -> Iterator:
    """Yield batches of decisions as (per-context counts, depths, word positions, branches).

    Pass a different `read` to fetch logits instead of counts; they are computed once per cell.
    """
    for start in range(0, states.shape[1], MIXING_SITUATIONS):
        batch = states[:, start : start + MIXING_SITUATIONS]
        owners, depths, branches = code.decisions(get_symbols(batch))
        nodes = branches >> 1
        context_values = [
            sum(
                read(table, table.rows(keys, owners, nodes), branches)
                for table, mask in ((short_counts, is_short), (long_counts, ~is_short))
                if mask.any()
            )
            for keys, is_short in zip(*get_context_keys(batch), strict=True)
        ]
        word_positions = np.minimum(get_word_positions(batch), GATE_PLACES - 1)
        yield np.array(context_values), depths, word_positions.take(owners), branches


def _counts_to_logits(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the quantized logit of a 1 bit, given the counts of zeros and ones."""
    logits = np.log((ones + PRIOR_COUNT) / (zeros + PRIOR_COUNT))
    return np.rint(logits.clip(-LOGIT_LIMIT, LOGIT_LIMIT) * LOGIT_STEPS).astype(np.int8)


def _select_gates(
    logits: np.ndarray, depths: np.ndarray, word_positions: np.ndarray
) -> np.ndarray:
    """Return the gate index for each decision. Contexts are on the last axis."""
    # View each decision's four boolean flags as one uint32 to count them with a single popcount.
    num_active = np.bitwise_count((logits != 0).view(np.uint32))[..., 0]
    buckets = (
        np.minimum(depths, GATE_DEPTHS - 1).astype(np.uint8) * GATE_PLACES
        + word_positions
    )
    return buckets * (NUM_CONTEXTS + 1) + num_active


def _mix_logits(
    weights: np.ndarray, logits: np.ndarray, gates: np.ndarray
) -> np.ndarray:
    """Return mixed logits in quantization steps above the minimum. Contexts are on the last axis."""
    terms = weights.take(gates, axis=0)
    terms *= logits.astype(np.float32)
    mixed_logits = terms @ np.ones(NUM_CONTEXTS, np.float32) + LOGIT_LIMIT * LOGIT_STEPS
    return mixed_logits.clip(0.0, 2.0 * LOGIT_LIMIT * LOGIT_STEPS - 1, out=mixed_logits)


def _to_message_batch(rows: Iterable[tuple[int, int, bytes]]) -> pa.RecordBatch:
    return pa.record_batch(
        [*map(list, zip(*rows, strict=True))], ["shard", "block", "content"]
    )


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values(), strict=True)


def _serialize_arrays(*arrays: np.ndarray) -> bytes:
    return b"".join(len(part).to_bytes(8) + part for part in map(squeeze, arrays))


def _deserialize_arrays(payload: bytes, *dtypes: type) -> Iterator[np.ndarray]:
    for dtype in dtypes:
        end = 8 + int.from_bytes(payload[:8])
        yield expand(payload[8:end], dtype)
        payload = payload[end:]


def _delta_encode_tags(
    tags: np.ndarray, run_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode runs of ascending tags as one-byte deltas plus an overflow array for deltas >= 255."""
    deltas = np.diff(tags, prepend=np.uint16(0))
    run_starts = lengths_to_offsets(run_lengths)[:-1]
    deltas[run_starts] = tags.take(run_starts)
    return np.minimum(deltas, 255).astype(np.uint8), deltas.take(
        np.flatnonzero(deltas >= 255)
    )


def _delta_decode_tags(
    byte_deltas: np.ndarray, overflow: np.ndarray, run_lengths: np.ndarray
) -> np.ndarray:
    deltas = byte_deltas.astype(np.uint16)
    run_starts = lengths_to_offsets(run_lengths)[:-1]
    deltas[np.flatnonzero(byte_deltas == 255)] = overflow
    prefix_sums = deltas.cumsum(dtype=np.uint16)
    return prefix_sums - (
        prefix_sums.take(run_starts) - deltas.take(run_starts)
    ).repeat(run_lengths)


def _iter_text_blocks(batches: Batches) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield (row IDs, texts) in chunks small enough to give each text a unique tag."""
    for batch in batches:
        for start in range(0, len(batch), 1 << TAG_BITS):
            sub_batch = batch.slice(start, 1 << TAG_BITS)
            row_ids = sub_batch["row"].to_numpy()
            for texts in iter_text_chunks(sub_batch["text"], GROUP_BYTES):
                yield row_ids[: len(texts)], texts
                row_ids = row_ids[len(texts) :]


def _build_shard_requests(batches: Batches, num_shards: int) -> Batches:
    """For each text block, yield a metadata message and one request per shard it needs.

    The metadata maps each response back to its texts, so the texts need not be read again.
    """
    block_ids = count(TaskContext.get().partitionId() << 32)
    for row_ids, texts in _iter_text_blocks(batches):
        stream, offsets = build_byte_stream(Words.of(texts))
        for window_index, window in enumerate(iter_windows(stream, BLOCK_BYTES)):
            sizes = np.diff((offsets - window_index * BLOCK_BYTES).clip(0, BLOCK_BYTES))
            # Assign adjacent tags to long texts to keep most tag deltas small.
            size_order = (-sizes).argsort(kind="stable")
            tags = scatter(np.arange(len(sizes), dtype=np.uint16), size_order).repeat(
                sizes
            )
            unique_states, run_lengths, tags = count_state_runs(window, tags)
            block, indices_by_shard = next(block_ids), dict(
                partition_by_shard(unique_states, num_shards)
            )
            index_deltas = np.diff(
                np.concatenate([*indices_by_shard.values()]), prepend=0
            ).astype(np.int32)
            layout = np.array([row_ids, sizes]).take(size_order, axis=1)
            metadata = _serialize_arrays(
                layout,
                index_deltas,
                run_lengths.astype(np.int32),
                *_delta_encode_tags(tags, run_lengths),
            )
            yield _to_message_batch([(TEXT, block, metadata)])
            yield _to_message_batch(
                (shard, block, squeeze(unique_states.take(indices, axis=1)))
                for shard, indices in indices_by_shard.items()
            )


def _sum_text_costs(batches: Batches) -> Batches:
    """Sum the shard responses per text. Each block's metadata must precede its responses."""
    for _, messages in groupby(_iter_rows(batches), itemgetter(1)):
        metadata, *responses = map(itemgetter(2), messages)
        dtypes = np.int64, np.int32, np.int32, np.uint8, np.uint16
        layout, index_deltas, run_lengths, *tag_deltas = _deserialize_arrays(
            metadata, *dtypes
        )
        row_ids, sizes = layout.reshape(2, -1)
        costs = np.concatenate(
            [expand(response, np.float32) for response in responses], dtype=float
        )
        costs = scatter(costs, index_deltas.cumsum()).repeat(run_lengths)
        bits = np.zeros(len(row_ids))
        np.add.at(bits, _delta_decode_tags(*tag_deltas, run_lengths), costs)
        yield pa.record_batch({"row": row_ids, "bits": bits, "bytes": sizes}).filter(
            sizes > 0
        )


@dataclass(frozen=True)
class Predictor:
    """Model data shared by all shards. `costs[branch, step]` is the bit cost at a mixed logit."""

    code: HuffmanCode
    short: ContextCounts
    weights: np.ndarray
    costs: np.ndarray

    def byte_costs(self, long_counts: ContextCounts, states: np.ndarray) -> np.ndarray:
        """Return the cost in bits of each state's byte, scoring duplicate states only once."""
        (unique_states, group_order, group_offsets), batch_costs = (
            group_states(states),
            [],
        )
        sort_order = unique_states[0].argsort()
        unique_states = unique_states.take(sort_order, axis=1)
        decision_batches = _iter_decision_batches(
            self.code, self.short, long_counts, unique_states, ContextCounts.frozen
        )
        for context_logits, depths, word_positions, branches in decision_batches:
            logits = np.stack(context_logits, axis=1)
            mixed_logits = _mix_logits(
                self.weights, logits, _select_gates(logits, depths, word_positions)
            )
            costs = self.costs.take(
                branches * self.costs.shape[1] + mixed_logits.astype(np.intp)
            )
            batch_costs.append(np.add.reduceat(costs, np.flatnonzero(depths == 0)))
        return scatter(
            scatter(np.concatenate(batch_costs), sort_order).repeat(
                np.diff(group_offsets)
            ),
            group_order,
        )

    def _replies(
        self, shard: int, long_counts: ContextCounts, requests: dict[int, np.ndarray]
    ) -> pa.RecordBatch:
        costs = self.byte_costs(long_counts, np.hstack([*requests.values()]))
        block_costs = np.split(
            costs, np.cumsum([states.shape[1] for states in requests.values()])[:-1]
        )
        return _to_message_batch(
            (shard, *response)
            for response in zip(requests, map(squeeze, block_costs), strict=True)
        )

    def answer(self, batches: Batches) -> Batches:
        """Replace requested states with their costs. A shard's counts, if any, must come first."""
        for shard, messages in groupby(_iter_rows(batches), itemgetter(0)):
            if shard == TEXT:
                yield from (_to_message_batch([message]) for message in messages)
                continue
            long_counts = ContextCounts.of_shard(self.code, np.zeros((3, 0), np.uint64))
            requests = {}
            num_pending = 0
            for _, block, payload in messages:
                if block == COUNTS:
                    long_counts = ContextCounts.of_shard(
                        self.code, expand(payload).reshape(3, -1)
                    )
                    continue
                requests[block] = expand(payload).reshape(2, -1)
                if (
                    num_pending := num_pending + requests[block].shape[1]
                ) > MERGING_SITUATIONS:
                    yield self._replies(shard, long_counts, requests)
                    requests, num_pending = {}, 0
            if requests:
                yield self._replies(shard, long_counts, requests)


@dataclass(frozen=True)
class ContextMixer:
    """A frozen model: one message of state counts per shard, and the predictor that uses them."""

    counts: DataFrame
    shards: int
    predictor: Predictor

    def bits(self, texts: DataFrame) -> DataFrame:
        """Return (`row`, `bits`, `bytes`): each `text`'s cost and length including its terminator.

        `row` must be a unique ID. Materialize `texts` first so that retried tasks read the same data.
        """
        num_shards = self.shards
        predictor_bc = texts.sparkSession.sparkContext.broadcast(self.predictor)
        texts = texts.select(col("row").cast("long"), col("text").cast("string"))
        requests = map_batches(
            texts,
            lambda batches: _build_shard_requests(batches, num_shards),
            MESSAGE_SCHEMA,
        )
        partition_key = when(col("shard") == TEXT, col("block")).otherwise(col("shard"))
        partitioned = (
            requests.union(self.counts)
            .repartition(partition_key)
            .sortWithinPartitions("shard", "block")
        )
        responses = map_batches(
            partitioned,
            lambda batches: predictor_bc.value.answer(batches),
            MESSAGE_SCHEMA,
        )
        costs = map_batches(
            responses.repartition("block").sortWithinPartitions("block", "shard"),
            _sum_text_costs,
            "row long, bits double, bytes long",
        )
        return costs.groupBy("row").agg(
            *(F.sum(name).alias(name) for name in ("bits", "bytes"))
        )


class _AdaGradParameters:
    """A parameter array updated with AdaGrad."""

    def __init__(self, values: np.ndarray) -> None:
        self.values = values.astype(np.float32)
        self._squares = np.ones_like(self.values)

    def step(self, indices: np.ndarray, gradients: np.ndarray) -> None:
        gradient_sum = np.bincount(indices.ravel(), gradients.ravel(), self.values.size)
        gradient_sum = gradient_sum.reshape(self.values.shape)
        self._squares += gradient_sum**2
        self.values += LEARNING_RATE * gradient_sum / np.sqrt(self._squares)


def _refine_probabilities(
    knots: np.ndarray, nodes: np.ndarray, mixed_logits: np.ndarray
):
    """Apply each node's APM. Return P(1), the two knot indices and their interpolation weights."""
    positions = mixed_logits / LOGIT_STEPS
    lower_knot = np.floor(positions)
    fraction = positions - lower_knot
    lower_index = nodes * knots.shape[1] + lower_knot.astype(np.intp)
    knot_indices = np.stack([lower_index, lower_index + 1])
    knot_weights = np.stack([1 - fraction, fraction])
    logits = (
        positions - LOGIT_LIMIT + (knots.take(knot_indices) * knot_weights).sum(axis=0)
    )
    return logistic(logits.astype(float)), knot_indices, knot_weights


def _train_shard_online(
    code: HuffmanCode, short_counts: ContextCounts, state_counts: np.ndarray
) -> pa.RecordBatch:
    """Train the weights and APM on one shard, using leave-one-out predictions for each byte.

    Return one row per parameter used, with its value and the number of decisions that used it.
    """
    decision_batches = []
    long_counts = ContextCounts.of_shard(code, state_counts)
    for context_logits, *gate_features, branches in _iter_decision_batches(
        code, short_counts, long_counts, state_counts, ContextCounts.leaving_out
    ):
        logits = np.stack(context_logits, axis=1)
        decision_batches.append(
            (logits, _select_gates(logits, *gate_features), branches.astype(np.int16))
        )
    decisions = [*map(np.concatenate, zip(*decision_batches, strict=True))]
    lengths = code.lengths[get_symbols(state_counts)].astype(np.intp)
    starts = lengths_to_offsets(lengths)
    frequencies = state_counts[2].astype(np.int64)

    # Split each frequent state into several samples, each weighted by its share of the count.
    repeats = -(
        -frequencies
        // max(frequencies.sum() // (LEARNING_STEPS * LEARNING_SITUATIONS), 1)
    )
    sample_weights = frequencies / repeats
    order = np.random.default_rng(0).permutation(
        np.arange(len(repeats)).repeat(repeats)
    )
    num_steps = min(max(LEARNING_STEPS, len(order) // LEARNING_SITUATIONS), len(order))

    weights = _AdaGradParameters(np.full((NUM_GATES, NUM_CONTEXTS), INITIAL_WEIGHT))
    knots = _AdaGradParameters(np.zeros((NODES, NUM_KNOTS)))
    gate_uses = np.zeros(NUM_GATES)
    knot_uses = np.zeros(NODES * NUM_KNOTS)
    for minibatch in np.array_split(order, num_steps):
        sizes = lengths.take(minibatch)
        indices, decision_weights = concat_ranges(
            starts.take(minibatch), sizes
        ), sample_weights.take(minibatch).repeat(sizes)
        inputs, gates, branches = (column.take(indices, axis=0) for column in decisions)
        bits = (branches & 1).astype(float)
        gates = gates.astype(np.intp)
        mixed_logits = _mix_logits(weights.values, inputs, gates)
        refined_probs, knot_indices, knot_weights = _refine_probabilities(
            knots.values, branches >> 1, mixed_logits
        )

        errors = (
            decision_weights
            * (bits - logistic(mixed_logits / LOGIT_STEPS - LOGIT_LIMIT))
            / LOGIT_STEPS
        )
        gradients = errors * inputs.T.astype(float, order="C")
        weights.step(gates * NUM_CONTEXTS + np.arange(NUM_CONTEXTS)[:, None], gradients)
        knots.step(
            knot_indices, decision_weights * (bits - refined_probs) * knot_weights
        )
        gate_uses += np.bincount(gates, decision_weights, len(gate_uses))
        knot_uses += np.bincount(
            knot_indices.ravel(),
            (decision_weights * knot_weights).ravel(),
            len(knot_uses),
        )

    values = np.append(weights.values, knots.values).astype(float)
    uses = np.ceil(np.append(gate_uses.repeat(NUM_CONTEXTS), knot_uses)).astype(
        np.int64
    )
    used_indices = np.flatnonzero(uses)
    return pa.record_batch(
        {
            "parameter": used_indices,
            "value": values[used_indices],
            "uses": uses[used_indices],
        }
    )


def _fit_predictor(
    code: HuffmanCode, short_counts: ContextCounts, counts: DataFrame
) -> Predictor:
    """Train on each shard, then average each parameter across shards, weighted by usage count."""
    short_counts_bc = counts.sparkSession.sparkContext.broadcast(short_counts)

    def train_shards(batches: Batches) -> Batches:
        for *_, payload in _iter_rows(batches):
            yield _train_shard_online(
                code, short_counts_bc.value, expand(payload).reshape(3, -1)
            )

    shard_parameters = map_batches(
        counts, train_shards, "parameter long, value double, uses long"
    )
    # Sum as decimals so the result does not depend on aggregation order.
    weighted_mean = F.sum(col("value").cast("decimal(12,6)") * col("uses")) / F.sum(
        "uses"
    )
    values = np.append(
        np.full(NUM_GATES * NUM_CONTEXTS, INITIAL_WEIGHT), np.zeros(NODES * NUM_KNOTS)
    )
    for parameter, value in (
        shard_parameters.groupBy("parameter")
        .agg(weighted_mean.cast("double"))
        .collect()
    ):
        values[parameter] = value
    weights, knots = np.split(values.astype(np.float32), [NUM_GATES * NUM_CONTEXTS])

    nodes, steps = np.indices((NODES, 2 * LOGIT_LIMIT * LOGIT_STEPS))
    prob_one = _refine_probabilities(
        knots.reshape(NODES, NUM_KNOTS), nodes, steps + 0.5
    )[0]
    costs = -np.log2(np.stack([1 - prob_one, prob_one], axis=1)).reshape(2 * NODES, -1)
    # Round up to multiples of 2**-14 so that sums are exact and scores do not depend on batching.
    costs = (np.ceil(costs * 2**14) / 2**14).astype(np.float32)
    return Predictor(
        code, short_counts, weights.reshape(NUM_GATES, NUM_CONTEXTS), costs
    )


def _compute_partial_counts(batches: Batches, num_shards: int) -> Batches:
    """Return partial counts per shard, pre-aggregated across blocks to reduce shuffle volume."""
    chunks = chain.from_iterable(
        iter_text_chunks(batch["text"], GROUP_BYTES) for batch in batches
    )
    streams = (build_byte_stream(Words.of(chunk))[0] for chunk in chunks)
    windows = chain.from_iterable(
        iter_windows(stream, BLOCK_BYTES) for stream in streams
    )

    def iter_shard_messages(
        packed: np.ndarray, wide: np.ndarray
    ) -> Iterator[tuple[int, int, bytes]]:
        packed_indices = dict(partition_by_shard(packed[None], num_shards))
        wide_indices = dict(partition_by_shard(wide, num_shards))
        for shard in packed_indices | wide_indices:
            shard_arrays = packed.take(packed_indices.get(shard, [])), wide.take(
                wide_indices.get(shard, []), axis=1
            )
            yield shard, COUNTS, _serialize_arrays(*shard_arrays)

    return map(
        _to_message_batch, starmap(iter_shard_messages, count_states_batched(windows))
    )


def _merge_counts(batches: Batches) -> Batches:
    for shard, messages in groupby(_iter_rows(batches), itemgetter(0)):
        partial_counts = (
            _deserialize_arrays(payload, np.uint64, np.uint64)
            for *_, payload in messages
        )
        state_counts = merge_state_counts(
            unpack_state_counts(
                (packed, wide.reshape(3, -1)) for packed, wide in partial_counts
            )
        )
        yield _to_message_batch([(shard, COUNTS, squeeze(state_counts))])


def _count_contexts(texts: DataFrame, num_shards: int) -> DataFrame:
    partial_counts = map_batches(
        texts,
        lambda batches: _compute_partial_counts(batches, num_shards),
        MESSAGE_SCHEMA,
    )
    partitioned = partial_counts.repartition("shard").sortWithinPartitions("shard")
    return map_batches(partitioned, _merge_counts, MESSAGE_SCHEMA)


def _collect_short_contexts(counts: DataFrame) -> list[np.ndarray]:
    """Collect the keys, next bytes and frequencies of the short contexts, which span shards."""

    def count_short_contexts(batches: Batches) -> Batches:
        for *_, payload in _iter_rows(batches):
            state_counts = expand(payload).reshape(3, -1)
            keys, is_short = get_context_keys(state_counts)
            pairs, inverse = np.unique(
                (keys << 8 | get_symbols(state_counts))[is_short], return_inverse=True
            )
            frequencies = np.bincount(inverse, state_counts[2, np.nonzero(is_short)[1]])
            yield pa.record_batch(
                {"pair": pairs, "amount": frequencies.astype(np.int64)}
            )

    totals = (
        map_batches(counts, count_short_contexts, "pair long, amount long")
        .groupBy("pair")
        .sum("amount")
    )
    pairs, frequencies = (column.to_numpy() for column in totals.toArrow().columns)
    return [pairs >> 8, pairs & 255, frequencies]


def train_mixer(docs: DataFrame) -> ContextMixer:
    """Train a context-mixing model on the full text of every document, treating null as empty.

    Every byte contributes to the Huffman code, the weights and the APM. With an empty corpus, every
    byte costs about eight bits.
    """
    texts = docs.select(coalesce(col("text").cast("string"), lit("")).alias("text"))
    total_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    num_shards = max(FEWEST_SHARDS, -(-total_bytes // SHARD_BYTES))
    counts = store(_count_contexts(texts, num_shards))
    keys, symbols, frequencies = _collect_short_contexts(counts)
    # Each byte of the corpus follows exactly one context of the lowest order.
    is_lowest_order = keys >> 48 == ORDERS[0]
    code = HuffmanCode.of(
        np.bincount(symbols[is_lowest_order], frequencies[is_lowest_order], 256)
    )
    return ContextMixer(
        counts,
        num_shards,
        _fit_predictor(
            code, ContextCounts.of(code, keys, symbols, frequencies), counts
        ),
    )
