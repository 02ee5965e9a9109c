"""Language identification by averaged subword embeddings (Joulin et al. 2017).

A text is represented by the mean embedding of its words' hashed byte n-grams and classified by a
linear softmax layer. Both layers are trained with stochastic gradient descent on a bounded sample.
A 20% holdout of that sample calibrates the probabilities and the out-of-distribution threshold.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, lit, pmod, xxhash64

from tokentrail.llm.arrays import (
    SPACE,
    Words,
    flatten,
    lengths_to_offsets,
    concat_ranges,
    sum_segments,
    splitmix64_finalize,
)
from tokentrail.llm.runtime import (
    pack_other_columns,
    sample_excerpts,
    with_text_columns,
)

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
NGRAM_BYTES = 5
BUCKET_BITS = 18
EMBEDDING_DIM = 16

# Padding index in the embedding table, used when a word is too short for an n-gram.
NO_SUBWORD = 1 << BUCKET_BITS
# Byte translation table that maps every non-letter ASCII byte to a space.
LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else SPACE for byte in range(256)
)

# Examples are spans of up to `MAX_SPAN_LENGTH` words, so the model also learns short texts.
MAX_SPAN_LENGTH = 64
BATCH_SIZE = 32
STEPS_PER_LANGUAGE = 400
EMBEDDING_RATE, SOFTMAX_RATE = 4.0, 0.02
CALIBRATION_SPANS = 4000
GATHER_ROWS = 1 << 14


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each space-padded word's n-grams, and the per-word offsets."""
    data, offsets = flatten(words)
    padded = np.concatenate([np.full(NGRAM_BYTES, SPACE, np.uint8), data])
    buckets = np.empty((len(data), NGRAM_BYTES - 1), np.int32)
    ngram = data.astype(np.uint64)
    in_word = np.ones(len(data), bool)
    for lag in range(1, NGRAM_BYTES):
        prev_bytes = padded[NGRAM_BYTES - lag : -lag]
        ngram = ngram << 8 | prev_bytes
        buckets[:, lag - 1] = np.where(
            in_word, splitmix64_finalize(ngram) >> 64 - BUCKET_BITS, NO_SUBWORD
        )
        in_word &= prev_bytes != SPACE
    return buckets.ravel(), offsets * (NGRAM_BYTES - 1)


def _gather_and_sum(
    table: np.ndarray, rows: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute `sum_segments(table[rows], offsets)` in chunks to bound memory on very long texts."""
    sums = np.zeros((len(offsets) - 1, table.shape[1]))
    for start in range(0, len(rows), GATHER_ROWS):
        end = min(start + GATHER_ROWS, len(rows))
        first = offsets.searchsorted(start, "right") - 1
        last = offsets.searchsorted(end)
        chunk_offsets = offsets[first : last + 1].clip(start, end) - start
        sums[first:last] += sum_segments(
            table.take(rows[start:end], axis=0), chunk_offsets
        )
    return sums


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class _IndexedTexts:
    """Dictionary-encoded texts, so each distinct word's subwords are hashed only once."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words.of(pc.utf8_lower(texts), LETTERS_ONLY)
        vocabulary, self.words = words.distinct()
        self.offsets = words.text_offsets
        self.subwords, self.subword_offsets = _hash_subwords(vocabulary)

    def sums(
        self, table: np.ndarray, words: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        word_sums = _gather_and_sum(table, self.subwords, self.subword_offsets)
        return _gather_and_sum(word_sums, words, offsets)

    def draw_runs(self, text_ids: np.ndarray, rng) -> tuple[np.ndarray, np.ndarray]:
        """Sample one span from each of `text_ids`; return the word indices and span lengths."""
        sizes = self.offsets[text_ids + 1] - self.offsets[text_ids]
        lengths = np.minimum(
            sizes, (MAX_SPAN_LENGTH ** rng.random(len(text_ids))).round().astype(int)
        )
        starts = self.offsets[text_ids] + rng.integers(sizes - lengths + 1)
        return self.words[concat_ranges(starts, lengths)], lengths


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identifier.

    Each row of `table` holds a bucket's embedding, a seen-in-training flag, and a constant 1 for
    counting subwords. Logits are multiplied by `scale * n_subwords ** power`, since longer texts
    provide more evidence.
    """

    languages: list[str]
    table: np.ndarray
    softmax: np.ndarray
    scale: float = 1.0
    power: float = 0.0
    most_evidence: float = 1.0
    least_familiarity: float = 0.0

    def logits(self, sums: np.ndarray) -> np.ndarray:
        n_subwords = np.maximum(sums[:, -1:], 1)
        inverse_temperature = (
            self.scale * np.minimum(n_subwords, self.most_evidence) ** self.power
        )
        return (
            (sums[:, :EMBEDDING_DIM] / n_subwords) @ self.softmax * inverse_temperature
        )

    def predict(self, texts: pa.Array, min_score: float) -> list[pa.Array]:
        """Return each text's predicted language, its probability, and a rejection flag."""
        has_letter = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        if not self.languages:
            unknown = pa.array([UNDETERMINED] * len(texts))
            return [unknown, pa.array(np.zeros(len(texts))), pa.array(~has_letter)]
        indexed = _IndexedTexts(texts)
        sums = indexed.sums(self.table, indexed.words, indexed.offsets)
        probabilities = _softmax(self.logits(sums))
        predicted = np.where(
            has_letter, probabilities.argmax(axis=1), len(self.languages)
        )
        scores = probabilities.max(axis=1).round(9) * has_letter
        low_coverage = sums[:, -2] < self.least_familiarity * sums[:, -1]
        return [
            pa.array([*self.languages, UNDETERMINED]).take(predicted),
            pa.array(scores),
            pa.array(~has_letter | low_coverage | (scores < min_score)),
        ]


def _fit_sgd(
    languages: list[str], indexed: _IndexedTexts, labels, text_ids, rng
) -> LanguageModel:
    """Fit both layers on spans sampled from `text_ids`.

    Embeddings are zero-initialized, so unseen buckets contribute nothing.
    """
    table = np.zeros((NO_SUBWORD + 1, EMBEDDING_DIM + 2), np.float32)
    table[:NO_SUBWORD, -1] = 1
    embeddings = table[:, :EMBEDDING_DIM]
    softmax_weights = rng.normal(
        0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, len(languages))
    )
    steps = STEPS_PER_LANGUAGE * len(languages)
    for decay in np.linspace(1, 0, steps, endpoint=False):
        batch_ids = rng.choice(text_ids, BATCH_SIZE)
        words, lengths = indexed.draw_runs(batch_ids, rng)
        starts = indexed.subword_offsets[words]
        counts = indexed.subword_offsets[words + 1] - starts
        buckets = indexed.subwords[concat_ranges(starts, counts)]
        row_idx = (
            np.arange(BATCH_SIZE).repeat(lengths).repeat(counts)[buckets != NO_SUBWORD]
        )
        active, col_idx = np.unique(buckets[buckets != NO_SUBWORD], return_inverse=True)
        freqs = np.bincount(
            row_idx * len(active) + col_idx, minlength=BATCH_SIZE * len(active)
        )
        freqs = freqs.reshape(BATCH_SIZE, -1).astype(np.float32)
        freqs /= np.maximum(freqs.sum(axis=1, keepdims=True), 1)

        means = freqs @ embeddings[active]
        errors = _softmax(means @ softmax_weights)
        errors[np.arange(BATCH_SIZE), labels[batch_ids]] -= 1
        update = (decay * EMBEDDING_RATE * errors @ softmax_weights.T).astype(
            np.float32
        )
        embeddings[active] -= freqs.T @ update
        softmax_weights -= decay * SOFTMAX_RATE * means.T @ errors
        table[active, -2] = 1
    # Quantize so that sums are exact and results do not depend on how texts are batched.
    return LanguageModel(languages, np.round(table * 4096) / 4096, softmax_weights)


def _calibrate(
    model: LanguageModel, indexed: _IndexedTexts, labels, text_ids, rng
) -> LanguageModel:
    """Tune logit scaling for log loss and set a subword coverage threshold known text exceeds."""
    sampled_ids = rng.choice(text_ids, CALIBRATION_SPANS)
    words, lengths = indexed.draw_runs(sampled_ids, rng)
    sums = indexed.sums(model.table, words, lengths_to_offsets(lengths))
    # Text in an unknown script hits seen buckets only through hash collisions.
    collision_rate = model.table[:, -2].mean()
    known_coverage = np.quantile(sums[:, -2] / sums[:, -1].clip(1), 0.01)
    model = replace(
        model,
        most_evidence=sums[:, -1].max(),
        least_familiarity=min(known_coverage, (collision_rate + known_coverage) / 2),
    )

    def log_loss(candidate: LanguageModel) -> float:
        label_probs = _softmax(candidate.logits(sums))[
            np.arange(len(sampled_ids)), labels[sampled_ids]
        ]
        return -np.log(label_probs + 1e-9).mean()

    grid = product(np.geomspace(1 / 64, 2, 15), (0.0, 0.25, 0.5, 0.75))
    return min(
        (replace(model, scale=scale, power=power) for scale, power in grid),
        key=log_loss,
    )


def train_identifier(
    docs: DataFrame, sample_rows: int = 8000, excerpt_chars: int = 600, seed: int = 0
) -> LanguageModel:
    """Train a language identifier using only `text` and non-null `lang` labels.

    Training uses at most `sample_rows` excerpts of `excerpt_chars` characters, sampled evenly
    across languages; duplicates count once. If no labelled text contains a letter, the returned
    model has no languages.
    """
    labelled = docs.select(
        col("text").cast("string"), col("lang").cast("string")
    ).dropna()
    distinct = labelled.select("lang", xxhash64("text")).distinct()
    lang_counts = (
        distinct.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(sample_rows)
    )
    lang_counts = docs.sparkSession.createDataFrame(lang_counts.toArrow())
    rows_per_lang = sample_rows // max(lang_counts.count(), 1)
    stratified = labelled.join(broadcast(lang_counts), "lang").filter(
        pmod(xxhash64("text", lit(seed)), col("count")) < rows_per_lang
    )
    sample = sample_excerpts(
        stratified.select("text", "lang"), sample_rows, excerpt_chars
    )
    sample = sample.filter(pc.match_substring_regex(sample["text"], LETTER_PATTERN))
    if not len(sample):
        return LanguageModel([], np.zeros(0), np.zeros(0))

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    indexed = _IndexedTexts(sample["text"].combine_chunks())
    rng = np.random.default_rng(seed)
    sorted_ids = np.argsort(labels, kind="stable")
    is_holdout = (
        concat_ranges(np.zeros(len(languages), int), np.bincount(labels)) % 5 == 4
    )
    model = _fit_sgd(languages.tolist(), indexed, labels, sorted_ids[~is_holdout], rng)
    return _calibrate(
        model, indexed, labels, sorted_ids[is_holdout | ~is_holdout.any()], rng
    )


def identify(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Add or replace `lang_pred`, `score` and `rejected`, using only each row's full text.

    `score` is the calibrated probability of `lang_pred`. A text is rejected if its score is below
    `min_score` or most of its subwords were unseen in training. Null texts and texts without
    letters are labelled `und`, scored 0 and rejected. A model with no languages labels every text
    `und` but rejects only those null or letterless texts. Ties are broken by language name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(
        docs,
        lambda texts: broadcast_model.value.predict(texts, min_score),
        "lang_pred string, score double, rejected boolean",
    )


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop the rows that `identify` rejects, leaving all columns unchanged."""
    predictions = identify(
        docs.select("text", pack_other_columns(docs, "text").alias("others")), model
    )
    accepted = predictions.filter(~col("rejected")).select("text", "others.*")
    return accepted.select(pack_other_columns(docs).alias("row")).select("row.*")
