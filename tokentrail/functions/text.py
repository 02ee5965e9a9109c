"""Helpers for parsing, normalizing and comparing scraped text."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import collate, lit, replace, split_part, when

TOKEN_PATTERN = r"\A *[0-9]{1,18} *\z"
MAX_TOKEN_ID = 9999

# Images stored on IPFS are served to browsers through this public gateway.
IPFS_SCHEME = "ipfs://"
IPFS_GATEWAY = "https://ipfs.io/ipfs/"


def empty_to_null(text: Column) -> Column:
    return when(text != "", text)


def fold_case_and_accents(name: Column) -> Column:
    """Apply a case- and accent-insensitive collation; whitespace and punctuation still matter."""
    return collate(name, "UNICODE_CI_AI")


def parse_token(text: Column) -> Column:
    """Parse a token id of 1 to 18 digits, ignoring surrounding spaces; return null if invalid."""
    return when(text.rlike(TOKEN_PATTERN), text.try_cast("bigint"))


def validate_token_id(token_id: int | str) -> int:
    """Return `token_id` as an int for lookups; raise `ValueError` if malformed or out of range."""
    if (
        not re.fullmatch(r"[0-9]+", str(token_id).strip())
        or int(token_id) > MAX_TOKEN_ID
    ):
        raise ValueError(
            f"A token id is an integer from 0 to {MAX_TOKEN_ID}: {token_id!r}"
        )
    return int(token_id)


def token_from_label(label: Column) -> Column:
    """Extract the token id string (second "#"-delimited field) from a label like "Golem #42"."""
    return empty_to_null(split_part(label, lit("#"), lit(2)))


def ipfs_to_https(url: Column) -> Column:
    """Rewrite IPFS URLs to use the HTTPS gateway, leaving other URLs unchanged."""
    gateway_url = replace(url, lit(IPFS_SCHEME), lit(IPFS_GATEWAY))
    return when(url.startswith(IPFS_SCHEME), gateway_url).otherwise(url)
