"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last return rows of `docs` unchanged, including extra columns. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tokentrail.llm.exact_dedup import drop_exact_duplicates
from tokentrail.llm.jaccard_join import drop_near_duplicates
from tokentrail.llm.language import drop_unidentified, train_identifier
from tokentrail.llm.mixing import mix_documents
from tokentrail.llm.queries import MIX_PARAMS, packing_index, read_documents
from tokentrail.llm.runtime import store


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the labelled rows and drop documents it cannot identify.

    Texts that are null or have no letters are always dropped. A null `lang` alone drops no row.
    """
    return drop_unidentified(docs, train_identifier(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest `doc_id` even if rows repeat."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest `doc_id` per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0, 1 or 2 times so that every source, including null, meets its target."""
    return mix_documents(docs, **MIX_PARAMS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences. A document sampled twice is packed twice."""
    return packing_index(docs)


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", keep_one_copy),
    ("jaccard_join", keep_one_near_copy),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = store(stage_fn(spark, docs, sf_dir))
    return docs
