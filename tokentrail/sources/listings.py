"""Extract raw sales from stored listing pages."""

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from tokentrail.functions.text import empty_to_null, token_from_label
from tokentrail.schemas import RAW_FIELDS
from tokentrail.sources import listing_markup
from tokentrail.sources.listing_markup import parse_listed_sales
from tokentrail.sources.tables import repartition_if_small

# Pickle the parser module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(listing_markup)

ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Input and output batch limits that bound Python worker memory; pages are decoded one at a time.
PAGE_BYTES, ROWS_PER_BATCH = "8m", 2000

HTTP_OK = 200
NO_BUYER_PATTERN = r"(?U)\A\s*-\s*\z"
TEXT_COLUMNS = [*RAW_FIELDS[:5], "buyer_text", "buyer", "label"]
ROW_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "crawl_id": pa.int64(), "row_no": pa.int32()}
    | dict.fromkeys(TEXT_COLUMNS, pa.string())
)


def is_successful_fetch() -> Column:
    return col("http_status").eqNullSafe(HTTP_OK) & col("html").isNotNull()


def extract_table_rows(pages: DataFrame) -> DataFrame:
    """Extract every complete sales table row from successfully fetched pages."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (page_id.as_py(), crawl_id.as_py(), *sale)
            for batch in batches
            for page_id, crawl_id, html in zip(*batch.columns, strict=True)
            for sale in parse_listed_sales(html.as_py())
        )
        for chunk in batched(rows, ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema=ROW_SCHEMA)

    conf = pages.sparkSession.conf
    conf.set(
        ARROW_BATCH_BYTES_SETTING,
        conf.get(ARROW_BATCH_BYTES_SETTING, None) or PAGE_BYTES,
    )
    fetched = pages.where(is_successful_fetch()).select("page_id", "crawl_id", "html")
    return repartition_if_small(fetched).mapInArrow(
        parse_batches, from_arrow_schema(ROW_SCHEMA)
    )


def drop_rows_without_buyer(df: DataFrame) -> DataFrame:
    """Filter out rows whose buyer cell contains only a dash."""
    return df.where(~col("buyer_text").rlike(NO_BUYER_PATTERN))


def extract_sales(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `crawl_id`, `row_no` and the seven raw fields for each listed sale."""
    sales = drop_rows_without_buyer(extract_table_rows(pages)).withColumn(
        "token_text", token_from_label(col("label"))
    )
    fields = (empty_to_null(col(name)).alias(name) for name in RAW_FIELDS)
    return sales.select("page_id", "crawl_id", "row_no", *fields)
