"""Parse images, rarity and traits from stored token metadata API responses."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    desc,
    inline,
    sort_array,
    struct,
    transform,
    try_variant_get,
)

from tokentrail.functions.display import rarity_label
from tokentrail.functions.documents import (
    get_variant_field,
    get_integer_digits,
    parse_json_document,
    get_string_value,
)
from tokentrail.functions.text import validate_token_id, empty_to_null, ipfs_to_https
from tokentrail.operators.batches import stage_batch
from tokentrail.operators.cleaning import with_parsed
from tokentrail.operators.joins import join_aggregate
from tokentrail.operators.ranking import last_per_key
from tokentrail.session import materialize
from tokentrail.sources.listings import HTTP_OK
from tokentrail.sources.tables import read_table, repartition_if_small

log = logging.getLogger(__name__)

FETCH_ORDER = ["fetched_at", "fetch_id"]
TOKEN_COLUMNS = ["token_id", "fetch_id", "fetched_at", "image_url", "rarity_rank"]


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored responses, repartitioning if needed so parsing uses all cores."""
    return repartition_if_small(read_table(spark, data_dir, "token_payloads"))


def parse_valid_fetches(payloads: DataFrame) -> DataFrame:
    """Parse successful fetches that contain a token ID, silently dropping malformed responses.

    `token_id` is the requested token and `stated_token` is the ID string in the response. The
    response's `metadata` string holds a nested JSON document, whose image takes precedence.
    """
    responses = payloads.filter(col("http_status") == HTTP_OK)
    response = col("reply")
    embedded = col("embedded")
    parsed = with_parsed(
        with_parsed(responses, reply=parse_json_document(col("payload"))),
        stated_token=get_string_value(get_variant_field(response, "$.token_id")),
        embedded=parse_json_document(
            get_string_value(get_variant_field(response, "$.metadata"))
        ),
    )
    image = coalesce(
        empty_to_null(get_string_value(get_variant_field(embedded, "$.image"))),
        get_string_value(get_variant_field(response, "$.normalized_metadata.image")),
    )
    return parsed.filter(col("stated_token") != "").select(
        col("requested_token").alias("token_id"),
        "fetch_id",
        "fetched_at",
        "stated_token",
        image.alias("stated_image"),
        ipfs_to_https(image).alias("image_url"),
        get_integer_digits(get_variant_field(response, "$.rarity_rank"))
        .try_cast("int")
        .alias("rarity_rank"),
        try_variant_get(embedded, "$.attributes", "array<variant>").alias("attributes"),
    )


def current_metadata(payloads: DataFrame) -> DataFrame:
    """Return the latest valid fetch per token, without filling nulls from older fetches."""
    return last_per_key(
        parse_valid_fetches(payloads).select(*TOKEN_COLUMNS), ["token_id"], FETCH_ORDER
    )


def _extract_traits() -> Column:
    """Extract the distinct traits with a non-empty type and value from `attributes`."""

    def parse_trait(attribute: Column) -> Column:
        value = get_variant_field(attribute, "$.value")
        return struct(
            get_string_value(get_variant_field(attribute, "$.trait_type")).alias(
                "trait_type"
            ),
            coalesce(get_string_value(value), get_integer_digits(value)).alias(
                "trait_value"
            ),
        )

    def is_complete(trait: Column) -> Column:
        return (trait.trait_type != "") & (trait.trait_value != "")

    return array_distinct(F.filter(transform("attributes", parse_trait), is_complete))


def current_profiles(payloads: DataFrame) -> DataFrame:
    """Return each token's `rarity_rank` and distinct `traits` from its latest valid fetch."""
    fetches = parse_valid_fetches(payloads).select(
        "token_id", *FETCH_ORDER, "rarity_rank", _extract_traits().alias("traits")
    )
    return last_per_key(fetches, ["token_id"], FETCH_ORDER).drop(*FETCH_ORDER)


def token_details(payloads: DataFrame, token_id: int | str) -> DataFrame:
    """Return one token's image, rarity and sorted traits from its latest valid fetch.

    Only that token's responses are parsed. If none is valid, log a warning and return no rows.
    """
    responses = payloads.filter(col("requested_token") == validate_token_id(token_id))
    latest = parse_valid_fetches(responses).orderBy(*map(desc, FETCH_ORDER)).limit(1)
    details = stage_batch(
        latest.select(
            col("stated_token").alias("token_id"),
            *("fetch_id", "image_url", "rarity_rank"),
            sort_array(coalesce(_extract_traits(), array())).alias("attributes"),
        )
    )
    if not details.size:
        log.warning("Token %s was not found", token_id)
    return details.rows


def current_traits(payloads: DataFrame) -> DataFrame:
    """Explode `current_profiles` into one (`token_id`, `trait_type`, `trait_value`) per trait."""
    return current_profiles(payloads).select("token_id", inline("traits"))


def with_token_metadata(report: DataFrame, tokens: DataFrame) -> DataFrame:
    """Add `image_url` and `rarity_text` from `tokens`, which has one row per token.

    The report's `token_id` may be numeric or a string. Rows without matching metadata are kept.
    """
    token_id = col("token_id").cast(report.schema["token_id"].dataType)
    token_metadata = tokens.select(token_id, "image_url", "rarity_rank")
    return join_aggregate(report, token_metadata, ["token_id"], "left").select(
        *report.columns,
        "image_url",
        rarity_label(col("rarity_rank")).alias("rarity_text"),
    )


def enrich_top_k_report(report: DataFrame, payloads: DataFrame) -> DataFrame:
    """Apply `with_token_metadata` to a top-k report, parsing only the responses for its tokens."""
    report = materialize(report)
    report_tokens = report.select(
        col("token_id").try_cast("bigint").alias("requested_token")
    )
    responses = payloads.join(broadcast(report_tokens), "requested_token", "left_semi")
    return with_token_metadata(report, current_metadata(responses))
