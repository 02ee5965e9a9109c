"""Test binary encoding of hashes and wallet addresses, using synthetic valid and malformed values."""

from pyspark.sql.functions import col

from tests.builders import make_df
from tests.comparing import collect_rows
from tokentrail.functions.compact import pack_hex, unpack_hex, encode_wallet_key

WALLETS = [
    f"0x{prefix}{'0' * 36}{suffix}"
    for prefix in ("ab", "Ab", "aB")
    for suffix in ("0f", "0F", "0g")
]
EDGE_CASE_STRINGS = [
    "",
    "0x",
    "0x0",
    "0x00",
    "0X00",
    "0xAB",
    "0xab",
    "0xab\n\n",
    "\0",
    "\x01a",
    "0x61",
    "é",
]


def test_hex_packing_round_trips_and_keys_are_unique(spark):
    values = [None, *WALLETS, *EDGE_CASE_STRINGS]
    text_col = col("text")
    df = make_df(spark, [(value,) for value in values], "text string")
    encoded_df = df.select(
        unpack_hex(pack_hex(text_col)), pack_hex(text_col), encode_wallet_key(text_col)
    )
    unpacked, packed, keys = zip(*collect_rows(encoded_df), strict=True)
    assert list(unpacked) == values and len(set(packed)) == len(set(keys)) == len(
        values
    )
    assert (packed[0], keys[0], len(packed[1])) == (None, None, 21)
