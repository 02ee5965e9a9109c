"""Document scoring with a context-mixing model and an exact unigram baseline."""

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from tokentrail.llm.arrays import (
    CHUNK_BYTES,
    Batches,
    Words,
    lengths_to_offsets,
    sum_segments,
    iter_text_chunks,
)
from tokentrail.llm.context_mixing import ContextMixer, train_mixer
from tokentrail.llm.runtime import (
    map_batches,
    pack_other_columns,
    store,
    with_text_columns,
)
from tokentrail.operators.joins import union_all

SMOOTHING_ALPHA = 0.1

# Maximum length of a common word, which bounds the size of the broadcast vocabulary.
MAX_COMMON_WORD_BYTES = 32
RESULT_COLUMNS = [
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
    "score",
    "bits_per_byte",
]
WORD_STATS_SCHEMA = "words long, known long, lift double, rare array<binary>"

# More passes use less disk, but each pass reads all of the mixer's counts.
NUM_SCORING_PASSES = 2


def count_words(docs: DataFrame) -> DataFrame:
    """Return (`word`, `count`) over all texts; `word` is lowercased bytes plus a trailing space."""

    def count_partition(batches: Batches) -> Batches:
        for batch in batches:
            for texts in iter_text_chunks(batch["text"], 2 * CHUNK_BYTES):
                words, counts = Words.of(texts).values().value_counts().flatten()
                yield pa.record_batch(
                    {"word": words.cast(pa.binary()), "count": counts}
                )

    texts = docs.select(col("text").cast("string"))
    partial_counts = map_batches(texts, count_partition, "word binary, count long")
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _compute_mixture_bits(mixer: ContextMixer, texts: DataFrame) -> DataFrame:
    """Compute `bits` for all texts in passes, freeing each pass's shuffle files before the next."""
    pass_id = pmod(xxhash64("row"), lit(NUM_SCORING_PASSES))
    return union_all(
        store(mixer.bits(texts.filter(pass_id == i))) for i in range(NUM_SCORING_PASSES)
    )


def score_documents(
    docs: DataFrame, training: DataFrame, common_words: int = 200_000
) -> DataFrame:
    """Score every row of `docs` with models trained on all of `training`, and drop `text`.

    Both models see a text as its ASCII-lowercased words followed by an end-of-sequence (EOS) token;
    null and empty texts contain only EOS. These columns are added or replaced:

    - `score`, `bits_per_byte`: the context-mixing model's log10 probability and bits per byte.
    - `base_score`: the unigram log10 probability with additive smoothing of 0.1.
    - `n_tokens`, `n_known`: the text's token count, and how many of those were seen in training.
    - `train_tokens`: the total number of training tokens.

    Duplicate rows are counted every time they occur. With no training rows, no tokens are known and
    the base score is 0. At most `common_words` counts are broadcast, which keeps hot keys out of
    the join that looks up the remaining words.
    """
    vocabulary = store(count_words(training))
    # Safe to collect: counts that sum to N have fewer than sqrt(2 N) distinct values.
    histogram = sorted(
        vocabulary.groupBy("count").agg(F.count("*")).collect(), reverse=True
    )
    eos_count = training.count()
    train_tokens = eos_count + sum(count * n_words for count, n_words in histogram)
    vocab_size = bool(eos_count) + sum(n_words for _, n_words in histogram)
    ranks = zip(histogram, accumulate(n_words for _, n_words in histogram), strict=True)
    max_rare_count = next(
        (count for (count, _), rank in ranks if rank > common_words), 0
    )
    common_vocab = vocabulary.filter(
        (col("count") > max_rare_count) & (length("word") <= MAX_COMMON_WORD_BYTES)
    )
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        common_vocab.toArrow().combine_chunks()
    )
    mixer = train_mixer(training)

    def compute_word_stats(texts: pa.Array) -> list:
        lookup = broadcast_vocab.value
        words = Words.of(texts)
        counts = lookup["count"].take(pc.index_in(words.values(), lookup["word"]))
        counts = counts.fill_null(0).to_numpy()
        sizes = np.diff(words.text_offsets)
        n_known = sum_segments(counts > 0, words.text_offsets, np.int64)
        lift = sum_segments(np.log10(1 + counts / SMOOTHING_ALPHA), words.text_offsets)
        rare_words = words.values().filter(counts == 0).cast(pa.binary())
        rare_words = pa.ListArray.from_arrays(
            lengths_to_offsets(sizes - n_known), rare_words
        )
        return [sizes, n_known, lift, rare_words]

    rows = docs.select(
        pack_other_columns(docs, "text", *RESULT_COLUMNS).alias("carried"), "text"
    )
    # Use large chunks because Arrow rebuilds the common-word hash table for every chunk.
    word_stats = with_text_columns(
        rows, compute_word_stats, WORD_STATS_SCHEMA, 5 * CHUNK_BYTES
    )
    word_stats = store(word_stats.withColumn("row", monotonically_increasing_id()))
    rare_stats = (
        word_stats.select("row", explode("rare").alias("word"))
        .join(vocabulary, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(log10(1 + col("count") / SMOOTHING_ALPHA)).alias("rare_lift"),
        )
    )
    # A token's log probability is the out-of-vocabulary value plus a lift, which is zero if unseen.
    oov_log_prob = math.log10(
        SMOOTHING_ALPHA / (train_tokens + SMOOTHING_ALPHA * (vocab_size + 1))
    )
    lift = (
        col("lift")
        + zeroifnull("rare_lift")
        + math.log10(1 + eos_count / SMOOTHING_ALPHA)
    )
    n_tokens = col("words") + 1
    scored = word_stats.drop("text").join(
        _compute_mixture_bits(mixer, word_stats), "row"
    )
    return scored.join(rare_stats, "row", "left").select(
        "carried.*",
        n_tokens.alias("n_tokens"),
        (col("known") + zeroifnull("rare_known") + min(eos_count, 1)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (n_tokens * oov_log_prob + lift).alias("base_score"),
        (col("bits") * -math.log10(2)).alias("score"),
        (col("bits") / col("bytes")).alias("bits_per_byte"),
    )
