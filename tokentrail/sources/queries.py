"""Queries that run the source readers and writers against a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tokentrail.defaults import FEATURED_TOKEN
from tokentrail.functions.text import validate_token_id
from tokentrail.functions.times import batch_time
from tokentrail.schemas import RAW_FIELDS
from tokentrail.session import work_folder
from tokentrail.sources import inbox, metadata
from tokentrail.sources.listings import extract_sales
from tokentrail.sources.raw_csv import LandingFolder
from tokentrail.sources.tables import read_table, repartition_if_small


def listing_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract raw sales from the stored listing pages."""
    return extract_sales(read_table(spark, data_dir, "listing_pages")).drop("crawl_id")


def raw_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inbox files to a folder and read their valid records, quarantining the rest."""
    folder = work_folder(spark, "inbox")
    inbox.write_inbox_files(
        repartition_if_small(read_table(spark, data_dir, "inbox_files")),
        f"{folder}/files",
    )
    return inbox.scan_inbox(spark, f"{folder}/files", f"{folder}/quarantine")


def land_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw rows as timestamped CSV batches and read them back."""
    landing = LandingFolder(spark, f"{work_folder(spark, 'landing')}/raw-data")
    landing.land(read_table(spark, data_dir, "raw_trades"))
    return landing.read().select(batch_time("file_name").alias("batch_at"), *RAW_FIELDS)


def token_metadata(
    spark: SparkSession, data_dir: str, token_id: int | str | None = None
) -> DataFrame:
    """Return the token ID, image URL and rarity rank per valid fetch, optionally for one token."""
    payloads = metadata.read_payloads(spark, data_dir)
    if token_id is not None:
        payloads = payloads.filter(
            col("requested_token") == validate_token_id(token_id)
        )
    return metadata.parse_valid_fetches(payloads).select(
        "fetch_id", col("stated_token").alias("token_id"), "image_url", "rarity_rank"
    )


def token_details(
    spark: SparkSession, data_dir: str, token_id: int | str = FEATURED_TOKEN
) -> DataFrame:
    """Return a token's current image, rarity and attributes, or no rows without a valid fetch."""
    return metadata.token_details(
        read_table(spark, data_dir, "token_payloads"), token_id
    )
