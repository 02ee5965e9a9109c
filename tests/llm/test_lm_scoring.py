import math
import random
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    documents,
    generate_text,
    collect_records,
    tokenize_words,
)
from tests.test_costs import measured
from tokentrail.llm import context_mixing, queries
from tokentrail.llm.arrays import Words
from tokentrail.llm.context_mixing import (
    BLOCK_BYTES,
    HuffmanCode,
    ContextCounts,
    _iter_decision_batches,
    train_mixer,
)
from tokentrail.llm.lm_scoring import score_documents
from tokentrail.llm.situations import (
    build_byte_stream,
    partition_by_shard,
    expand,
    extract_states,
)


def assert_base_scores(scored: list[dict], train_texts: list[str | None]) -> None:
    counts = Counter(
        token for text in train_texts for token in [*tokenize_words(text), None]
    )
    total = counts.total()
    for row in scored:
        token_counts = [
            counts[token] for token in [*tokenize_words(row["content"]), None]
        ]
        base_score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert (row["train_tokens"], row["base_score"]) == (
            total,
            pytest.approx(base_score, rel=1e-10),
        )
        assert -math.inf < row["score"] < 0


def score_rows(docs, train_docs, **options) -> list[dict]:
    return collect_records(
        score_documents(docs.withColumn("content", col("text")), train_docs, **options)
    )


PHRASES = [generate_text(random.Random(seed), 6) for seed in range(40)]


def sample_phrases(rng: random.Random, count: int) -> str:
    return " ".join(rng.choices(PHRASES, k=count))


@pytest.fixture(scope="module")
def mixer(spark):
    rng = random.Random(1)
    return train_mixer(
        documents(spark, [(None, sample_phrases(rng, 20)) for _ in range(300)])
    )


def bits(mixer, *texts: str) -> list[float]:
    texts_df = mixer.counts.sparkSession.createDataFrame(
        [*enumerate(texts)], "row long, text string"
    )
    return [row.bits for row in sorted(mixer.bits(texts_df.coalesce(1)).collect())]


def collect_shard_counts(mixer) -> dict[int, np.ndarray]:
    return {
        row.shard: expand(row.content).reshape(3, -1) for row in mixer.counts.collect()
    }


def test_sample_base_scores_are_exact_and_held_out_compression_beats_zlib(
    spark, sample_dir
):
    texts_df = queries.read_documents(spark, sample_dir).selectExpr(
        "doc_id", "text AS content"
    )
    scored = collect_records(
        queries.model_scores(spark, sample_dir).join(texts_df, "doc_id")
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 10 == 0)
        for row in scored
    )
    assert_base_scores(
        scored, [row["content"] for row in scored if not row["held_out"]]
    )

    held_out = [row for row in scored if row["held_out"]]
    words = (word for row in held_out for word in tokenize_words(row["content"]))
    compressed = zlib.compress(b" ".join(words), 9)
    assert sum(row["score"] for row in held_out) / -math.log10(2) < 0.85 * 8 * len(
        compressed
    )


@pytest.mark.parametrize("common_words", [0, 50])
def test_handles_edge_case_rows_and_conflicting_columns(spark, common_words):
    rows = make_edge_case_rows()
    docs = documents(spark, rows, "score", "words", "count", *CONFLICTING_COLUMNS)
    scored = score_rows(docs, documents(spark, rows[::2]), common_words=common_words)
    assert len(scored) == len(rows)
    assert_base_scores(scored, [row[1] for row in rows[::2]])


@pytest.mark.parametrize("history", ["", PHRASES[0], "never seen"])
def test_next_byte_probabilities_sum_to_one(mixer, history):
    stream = build_byte_stream(Words.of(pa.array([history])))[0][:-1]
    long_counts = ContextCounts.of_shard(
        mixer.predictor.code, np.hstack([*collect_shard_counts(mixer).values()])
    )
    candidate_states = (
        extract_states(np.append(stream, np.uint8(byte))) for byte in range(256)
    )
    costs = [
        mixer.predictor.byte_costs(long_counts, states)[-1]
        for states in candidate_states
    ]
    assert np.exp2(-np.array(costs)).sum() == pytest.approx(1, abs=1e-3)


def test_score_depends_on_word_order_and_spelling(mixer):
    rng = random.Random(2)
    text = sample_phrases(rng, 50)
    shuffled_text = " ".join(rng.sample(text.split(), len(text.split())))
    original_bits, shuffled_bits, reversed_bits = bits(
        mixer, text, shuffled_text, text[::-1]
    )
    assert 2 * original_bits < shuffled_bits < reversed_bits


def test_score_is_independent_of_other_texts_in_batch(mixer):
    texts = [
        "",
        "k",
        sample_phrases(random.Random(3), 2000),
        "ka" * 20,
        "LO\tmi",
        "lo mi",
    ]
    batch_bits = bits(mixer, *texts)
    assert batch_bits == [bits(mixer, text)[0] for text in texts]
    assert batch_bits[-1] == batch_bits[-2]


def test_mixer_learns_underrepresented_language(spark):
    rng = random.Random(4)
    texts = [generate_text(rng, 50, "south") for _ in range(20)]
    rows = [(None, sample_phrases(rng, 20)) for _ in range(300)]
    baseline_model, augmented_model = (
        train_mixer(documents(spark, rows + [(None, text) for text in extra_texts]))
        for extra_texts in ([], texts)
    )
    assert all(
        np.array(bits(augmented_model, *texts))
        < 0.6 * np.array(bits(baseline_model, *texts))
    )


def test_huffman_code_and_weights_use_all_training_bytes(spark):
    rng = random.Random(8)
    texts = [sample_phrases(rng, 2) for _ in range(600)] + ["xq " * 20_000]
    model = train_mixer(documents(spark, [(None, text) for text in texts]))
    stream = b"".join(b" ".join([*tokenize_words(text), b"\n"]) for text in texts)
    frequencies = np.bincount(np.frombuffer(stream, np.uint8), minlength=256)
    code = model.predictor.code
    short_counts = model.predictor.short
    assert np.array_equal(code.branches, HuffmanCode.of(frequencies).branches)

    shard_weights = [
        context_mixing._train_shard_online(code, short_counts, shard)
        for shard in collect_shard_counts(model).values()
    ]
    param_ids, values, usage_counts = (
        column.to_numpy() for column in pa.concat_batches(shard_weights).columns
    )
    weights = model.predictor.weights.ravel()
    totals, weighted_sums = (
        np.bincount(param_ids, terms)[: len(weights)]
        for terms in (usage_counts, usage_counts * values)
    )
    assert totals.sum() / context_mixing.NUM_CONTEXTS == pytest.approx(
        frequencies @ code.lengths, 0.01
    )
    assert weights[totals > 0] == pytest.approx(
        weighted_sums[totals > 0] / totals[totals > 0], abs=1e-5
    )


def test_counts_are_exact_per_context(spark, monkeypatch):
    def iter_reference_decisions(texts: list[str]):
        for text in texts:
            history = b"\n" * 6
            for byte in b"".join(word + b" " for word in tokenize_words(text)) + b"\n":
                word = history.replace(b"\n", b" ").rpartition(b" ")[2][-16:]
                contexts = history[-2:], history[-4:], history[-6:], word
                for branch in code.branches[byte, : code.lengths[byte]].tolist():
                    yield [
                        (*context, branch >> 1) for context in enumerate(contexts)
                    ], branch & 1
                history += bytes([byte])

    # Synthetic data: random letters produce many distinct contexts.
    rng = random.Random(5)
    texts = [
        "".join(rng.choices("abcdefgh\0é ", k=rng.randrange(300))) for _ in range(200)
    ]
    monkeypatch.setattr(context_mixing, "SHARD_BYTES", 500)
    model = train_mixer(documents(spark, [(None, text) for text in texts[:150]]))
    assert model.shards > 2 * context_mixing.FEWEST_SHARDS
    code = model.predictor.code
    short_counts = model.predictor.short
    shard_counts = collect_shard_counts(model)
    bit_counts = Counter(
        (key, bit)
        for keys, bit in iter_reference_decisions(texts[:150])
        for key in keys
    )
    expected = [
        [(bit_counts[key, 0], bit_counts[key, 1]) for key in keys]
        for keys, _ in iter_reference_decisions(texts)
    ]

    states = extract_states(build_byte_stream(Words.of(pa.array(texts)))[0])
    expected = np.array(expected)
    byte_indices = code.decisions(states[0].astype(np.uint8))[0]
    for shard, indices in partition_by_shard(states, model.shards):
        long_counts = ContextCounts.of_shard(code, shard_counts[shard])
        batch_counts = [
            batch[0]
            for batch in _iter_decision_batches(
                code, short_counts, long_counts, states[:, np.sort(indices)]
            )
        ]
        assert np.array_equal(
            np.hstack(batch_counts).swapaxes(0, 1),
            expected[np.isin(byte_indices, indices)],
        )


def test_sharded_scores_match_unsharded_scores(mixer):
    long_text = sample_phrases(random.Random(6), BLOCK_BYTES // min(map(len, PHRASES)))
    texts = ["", long_text, generate_text(random.Random(7), 300, "south"), "k"]
    stream, offsets = build_byte_stream(Words.of(pa.array(texts)))
    long_counts = ContextCounts.of_shard(
        mixer.predictor.code, np.hstack([*collect_shard_counts(mixer).values()])
    )
    costs = mixer.predictor.byte_costs(long_counts, extract_states(stream))
    assert (
        bits(mixer, *texts)
        == np.add.reduceat(costs, offsets[:-1], dtype=float).tolist()
    )


def test_batched_scoring_matches_single_pass(spark, mixer, monkeypatch):
    expected = bits(mixer, *PHRASES)
    batch_sizes = []
    original_bits = context_mixing.ContextMixer.bits

    def spy_bits(model, texts):
        batch_sizes.append(texts.count())
        return original_bits(model, texts)

    monkeypatch.setattr(context_mixing.ContextMixer, "bits", spy_bits)
    monkeypatch.setattr("tokentrail.llm.lm_scoring.train_mixer", lambda _: mixer)
    docs = documents(spark, [*enumerate(PHRASES)])
    scored = collect_records(score_documents(docs, docs).orderBy("doc_id"))
    assert [row["score"] for row in scored] == [
        cost * -math.log10(2) for cost in expected
    ]
    assert max(batch_sizes) < sum(batch_sizes) == len(PHRASES)


def test_handles_empty_tables(spark):
    empty_df = documents(spark, [])
    assert not score_rows(empty_df, empty_df)
    assert_base_scores(
        score_rows(documents(spark, [(1, "some words"), (2, None)]), empty_df), []
    )


def test_aggregates_shard_responses_without_rereading_texts(mixer, monkeypatch):
    texts = [*PHRASES, "", "supercalifragilisticexpialidocious " * 3]
    expected = bits(mixer, *texts)
    monkeypatch.setattr(
        TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    batch = pa.record_batch({"row": range(len(texts)), "text": texts})
    requests = context_mixing._iter_rows(
        context_mixing._build_shard_requests([batch], mixer.shards)
    )
    messages = context_mixing._to_message_batch(
        sorted([*requests, *map(tuple, mixer.counts.collect())])
    )

    monkeypatch.delattr("tokentrail.llm.situations._read")
    (costs,) = context_mixing._sum_text_costs(mixer.predictor.answer([messages]))
    assert costs.sort_by("row")["bits"].to_pylist() == expected


def test_scores_stay_aligned_across_many_short_texts(mixer):
    texts = ["", "k", "lo mi"]
    assert bits(mixer, *texts * 3300) == bits(mixer, *texts) * 3300


def test_counts_are_aggregated_map_side_before_shuffle(spark, settings):
    rng = random.Random(9)
    docs = documents(spark, [(None, sample_phrases(rng, 20)) for _ in range(200)])
    texts_df = docs.select("text").coalesce(1).localCheckpoint()

    def count_with_batch_size(batch_size: int) -> tuple[list, int]:
        settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_size)})
        with measured(spark) as metrics:
            counts = sorted(context_mixing._count_contexts(texts_df, 4).collect())
        return counts, metrics["shuffled_bytes"]

    (expected, baseline_bytes), (actual, shuffled_bytes) = count_with_batch_size(
        200
    ), count_with_batch_size(10)
    assert actual == expected
    assert 0 < shuffled_bytes < 1.2 * baseline_bytes


@pytest.mark.parametrize("heap_bytes", [1, 20_000, 1 << 25])
def test_counts_are_exact_across_block_and_buffer_boundaries(monkeypatch, heap_bytes):
    # Synthetic data: words of varying length, one longer than a block, and high-frequency words.
    rng = random.Random(10)
    texts = [
        "".join(rng.choices([*"ab\0é \t", "xxxxxxx"], k=size % 40))
        for size in range(200)
    ]
    texts += [
        "w" * 5000,
        *(f"n{repeats} " * repeats for repeats in (127, 128, 129, 255, 256, 257, 3000)),
    ]
    expected = Counter(
        zip(*extract_states(build_byte_stream(Words.of(pa.array(texts)))[0]).tolist())
    )

    monkeypatch.setattr(context_mixing, "BLOCK_BYTES", 1001)
    monkeypatch.setattr("tokentrail.llm.situations.HEAP_BYTES", heap_bytes)
    partial_counts = context_mixing._iter_rows(
        context_mixing._compute_partial_counts([pa.record_batch({"text": texts})], 50)
    )
    merged_counts = context_mixing._merge_counts(
        [context_mixing._to_message_batch(sorted(partial_counts))]
    )
    shards = [
        expand(content).reshape(3, -1)
        for *_, content in context_mixing._iter_rows(merged_counts)
    ]
    actual = sorted(zip(*np.hstack(shards).tolist()))
    assert actual == sorted((*state, count) for state, count in expected.items())
