"""Run the corpus operators with their production settings on a folder of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from tokentrail.llm.exact_dedup import find_exact_duplicates
from tokentrail.llm.jaccard_join import link_documents
from tokentrail.llm.language import identify, train_identifier
from tokentrail.llm.lm_scoring import score_documents
from tokentrail.llm.mixing import plan_mix
from tokentrail.llm.packing import (
    assemble_sequences,
    split_documents,
    index_sequences,
    pack,
)
from tokentrail.llm.personal_data import find_personal_data, train_detector
from tokentrail.llm.personal_spans import STRICT_PATTERNS
from tokentrail.llm.token_files import read_token_files, write_token_files
from tokentrail.llm.tokenizing import tokenizer_file
from tokentrail.session import apply_required_settings, work_folder

# Weights are assigned round-robin to the sorted sources. The total budget is 1.5x the corpus size.
MIX_PARAMS = {"weights": (5, 2, 1), "volume": 1.5, "max_epochs": 2}


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return apply_required_settings(spark).read.parquet(f"{folder}/documents.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Flag documents whose id hashes to `fold` as held out. Null ids are never held out."""
    assigned_fold = crc32(col("doc_id").cast("string")) % num_folds
    return assigned_fold.eqNullSafe(fold).alias("held_out")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the corpus from training."""
    docs = read_documents(spark, folder).select(
        "doc_id", _in_fold(2, 4), "text", "lang"
    )
    return identify(docs, train_identifier(docs.filter(~col("held_out")))).drop(
        "text", "lang"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's strict match counts by kind and all detected PII spans."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return concat_ws(",", formatted)

    def count_strict_spans(kind: str) -> Column:
        return size(F.filter(strict_spans, lambda span: span.kind == kind)).cast("long")

    docs = read_documents(spark, folder).select("doc_id", "text")
    strict_spans = F.filter("spans", lambda span: span.certain)
    return find_personal_data(docs, train_detector(docs)).select(
        "doc_id",
        *(count_strict_spans(kind).alias(f"n_{kind}") for kind in STRICT_PATTERNS),
        sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood under language models trained with a 10% holdout."""
    docs = read_documents(spark, folder).select("doc_id", _in_fold(0, 10), "text")
    return score_documents(docs, docs.filter(~col("held_out")))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at 90% Jaccard similarity over three-word shingles."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return link_documents(docs, shingle_words=3, percent=90)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the retained id and the size of each document's exact-duplicate group."""
    digest = sha2(coalesce("text", lit("")), 256).alias("text_sha256")
    duplicates_df = find_exact_duplicates(
        read_documents(spark, folder).select("doc_id", "text", digest)
    )
    return duplicates_df.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's position and checksum."""
    output_dir = work_folder(spark, "tokens")
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    write_token_files(
        read_documents(spark, folder), output_dir, tokenizer_path, end_id=0
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted mix."""
    docs = read_documents(spark, folder).select("doc_id", "text", "source")
    usage_df = plan_mix(docs, **MIX_PARAMS).usage()
    return usage_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def training_sequences(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents into 4,096-token sequences, padding with the end token."""
    pieces = split_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return assemble_sequences(pack(pieces), pad_id=2)


def packing_index(docs: DataFrame) -> DataFrame:
    """Return each piece's position and checksum, read from the output of `training_sequences`."""
    index_df = index_sequences(training_sequences(docs))
    return index_df[
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    ]


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `packing_index` of all documents."""
    return packing_index(read_documents(spark, folder))
