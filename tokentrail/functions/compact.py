"""Binary encodings for hashes and wallets, since hex strings compress poorly in shuffle files."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    lit,
    lower,
    octet_length,
    substr,
    substring,
    translate,
    unhex,
    when,
)

HASH_COLUMN = "transaction_hash"

# A one-byte prefix identifies the encoding of the payload.
PLAIN, LOWER_HEX, MIXED_HEX = b"\0", b"\1", b"\2"


def pack_hex(text: Column) -> Column:
    """Losslessly encode any string as binary, halving the size of "0x"-prefixed lowercase hex."""
    is_hex = text.rlike(r"\A0x[0-9a-f]*\z") & (octet_length(text) % 2 == 0)
    packed = concat(lit(LOWER_HEX), unhex(substr(text, lit(3))))
    return when(is_hex, packed).otherwise(concat(lit(PLAIN), text.cast("binary")))


def unpack_hex(packed: Column) -> Column:
    """Decode the output of `pack_hex` to the original string."""
    is_hex = substring(packed, 1, 1) == lit(LOWER_HEX)
    payload = substr(packed, lit(2))
    hex_string = concat(lit("0x"), lower(F.hex(payload)))
    return when(is_hex, hex_string).otherwise(payload.cast("string"))


def encode_wallet_key(wallet: Column) -> Column:
    """Encode a wallet as a collision-free binary key: the address bytes plus a case bitmask."""
    digits = substr(wallet, lit(3))
    case_mask = conv(
        translate(digits, "123456789abcdefABCDEF", "0" * 15 + "1" * 6), 2, 16
    )
    address_key = concat(lit(MIXED_HEX), unhex(digits), unhex(case_mask))
    plain_key = concat(lit(PLAIN), wallet.cast("binary"))
    return when(wallet.rlike(r"\A0x[0-9a-fA-F]{40}\z"), address_key).otherwise(
        plain_key
    )


def pack_hashes(df: DataFrame) -> DataFrame:
    """Pack the hash column as binary. Equality is preserved, but sort order may change."""
    return df.withColumn(HASH_COLUMN, pack_hex(col(HASH_COLUMN)))


def unpack_hashes(df: DataFrame) -> DataFrame:
    return df.withColumn(HASH_COLUMN, unpack_hex(col(HASH_COLUMN)))


def shuffle_with_packed_hashes(
    df: DataFrame, shuffle_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `shuffle_fn`, packing the string hash column (if any) before and unpacking it after."""
    if (HASH_COLUMN, "string") not in df.dtypes:
        return shuffle_fn(df)
    return unpack_hashes(shuffle_fn(pack_hashes(df)))
