"""Bottom-k sketches of word shingles, as Spark SQL expressions (Broder 1997; Beyer et al. 2007).

A sketch is the sorted array of the k smallest distinct 64-bit hashes of a text's shingles. Sketches
can be merged to get the sketch of a union. A sketch with fewer than k hashes holds the entire set,
so its estimates are exact; otherwise their standard error is about `1 / sqrt(k)` or less.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tokentrail.llm.arrays import WORD_PATTERN

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

# Long texts are sketched in chunks of this many shingles to keep each sort small.
PART_SHINGLES = 1024


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once however often `body` or its lambdas use it."""
    return transform(array(value), lambda bound: body(bound))[0]


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of their union."""
    return F.slice(sort_array(array_union(left, right)), 1, k)


def sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of a full text of any length, ignoring case and whitespace differences.

    Text shorter than a shingle produces one shingle. Null text or no words gives an empty sketch.
    """
    empty_sketch = array().cast("array<long>")

    def sketch_words(words: Column) -> Column:
        last_start = greatest(size(words) - shingle_words, lit(0))

        def hash_shingle(start: Column) -> Column:
            return xxhash64(
                *(get(words, start + offset) for offset in range(shingle_words))
            )

        def merge_chunk(acc: Column, start: Column) -> Column:
            hashes = transform(
                sequence(start, least(start + PART_SHINGLES - 1, last_start)),
                hash_shingle,
            )
            candidates = F.filter(hashes, lambda value: value < get(acc, k - 1))
            return merge(acc, when(size(acc) < k, hashes).otherwise(candidates), k)

        merged = aggregate(
            sequence(lit(0), last_start, lit(PART_SHINGLES)), empty_sketch, merge_chunk
        )
        return when(size(words) > 0, merged).otherwise(empty_sketch)

    return _let(regexp_extract_all(lower(text), lit(WORD_PATTERN), 0), sketch_words)


def resemblance(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate Jaccard similarity as the fraction of the union's sketch found in both sets.

    Two empty sets have a similarity of 1.
    """

    def estimate_jaccard(union: Column) -> Column:
        intersection = array_intersect(union, array_intersect(left, right))
        return coalesce(try_divide(size(intersection), size(union)), lit(1.0))

    return _let(merge(left, right, k), estimate_jaccard)


def containment(query: Column, reference: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of `query` contained in `reference`, or return 1 if `query` is empty.

    When the `reference` sketch is full, only hashes up to its maximum can be checked. If `query` is
    so much smaller that it has no hashes in that range, there is no estimate and the result is null.
    """

    def estimate_containment(sketches: Column) -> Column:
        query_hashes = sketches[0]
        reference_hashes = sketches[1]
        comparable = F.filter(
            query_hashes,
            lambda value: value <= coalesce(get(reference_hashes, k - 1), value),
        )
        fraction = try_divide(
            size(array_intersect(query_hashes, reference_hashes)), size(comparable)
        )
        return when(size(query_hashes) == 0, 1.0).otherwise(fraction)

    return _let(array(query, reference), estimate_containment)


def estimate_distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the cardinality of the sketched set from its k-th smallest hash."""
    normalized_kth_hash = get(hashes, k - 1) / 2.0**64 + 0.5
    return coalesce(
        try_divide(lit(k - 1), normalized_kth_hash), size(hashes).cast("double")
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")


def with_sketch(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add or replace the `sketch` column for every row, including duplicates, without a shuffle."""
    return docs.withColumn("sketch", sketch(col("text"), k, shingle_words))


def merge_sketches_by_key(
    sketches: DataFrame, key: str, k: int = SKETCH_SIZE
) -> DataFrame:
    """Return (`key`, `sketch`) with one merged sketch per key, such as a book or a source.

    Null keys form their own group. Each task keeps only the k smallest hashes per key before the
    final merge, so a key can have any number of sketches.
    """
    hashes = sketches.select(
        col(key).alias("key"), explode_outer("sketch").alias("hash")
    )
    rank = row_number().over(Window.partitionBy("key").orderBy(asc_nulls_last("hash")))
    bottom_k = hashes.distinct().withColumn("place", rank).filter(col("place") <= k)
    return (
        bottom_k.groupBy("key")
        .agg(sort_array(collect_list("hash")))
        .toDF(key, "sketch")
    )
