"""Lookup and dimension tables: detect new members and map values to and from surrogate keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnull, length, lit, struct, when

from tokentrail.functions.compact import encode_wallet_key, shuffle_with_packed_hashes
from tokentrail.functions.text import fold_case_and_accents
from tokentrail.operators.batches import in_months, collect_months, stage_batch
from tokentrail.operators.joins import union_all
from tokentrail.schemas import MAX_IDENTIFIER_LENGTH, MAX_NAME_LENGTH

# Reads a stored table by name.
TableReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Role:
    """A sale column backed by a dimension, and the foreign key column that replaces it."""

    value_column: str
    id_column: str
    optional: bool = False


TIME = Role("sold_at", "time_id")
BUYER = Role("buyer", "buyer_id")
SELLER = Role("seller", "seller_id", optional=True)
MARKET = Role("market_name", "market_id")
ACTION = Role("action_name", "action_id")


@dataclass(frozen=True)
class Dimension:
    """A table of (id, member) rows. If `loose`, matching is case- and accent-insensitive."""

    label: str
    table: str
    roles: tuple[Role, ...]
    limit: int | None = None
    loose: bool = False
    member_type: str = "string"

    def key(self, member: Column) -> Column:
        return fold_case_and_accents(member) if self.loose else member

    def fits(self, member: Column) -> Column:
        return (
            member.isNotNull() if self.limit is None else length(member) <= self.limit
        )

    def owns_row(self) -> Column:
        """Return whether a row from `extract_members` belongs to this dimension."""
        return col("dimension") == self.label

    def typed(self, members: DataFrame) -> DataFrame:
        """Return (`member_id`, `member`) with `member` cast back to its stored type."""
        return members.select("member_id", col("member").try_cast(self.member_type))


SERVING_MARKETS = Dimension(
    "market", "serving_markets", (MARKET,), MAX_NAME_LENGTH, loose=True
)
SERVING_ACTIONS = Dimension(
    "action", "serving_actions", (ACTION,), MAX_NAME_LENGTH, loose=True
)
SERVING_ADDRESSES = Dimension(
    "address", "serving_addresses", (BUYER,), MAX_IDENTIFIER_LENGTH, loose=True
)
LOOKUPS = (SERVING_MARKETS, SERVING_ACTIONS, SERVING_ADDRESSES)

STAR_TIMES = Dimension("time", "time_dim", (TIME,), member_type="timestamp")
STAR_ADDRESSES = Dimension(
    "address", "addresses_dim", (BUYER, SELLER), MAX_IDENTIFIER_LENGTH
)
STAR_MARKETS = Dimension("market", "marketplaces_dim", (MARKET,), MAX_NAME_LENGTH)
STAR_ACTIONS = Dimension("action", "actions_dim", (ACTION,), MAX_NAME_LENGTH)
DIMENSIONS = (STAR_MARKETS, STAR_ACTIONS, STAR_TIMES, STAR_ADDRESSES)


def extract_members(sales: DataFrame, dimensions: Iterable[Dimension]) -> DataFrame:
    """Return (`dimension`, `member` as string) for valid members in `sales`, once per spelling."""

    def build_member_struct(dimension: Dimension, value: Column) -> Column:
        member = when(dimension.fits(value), value.cast("string"))
        return struct(lit(dimension.label).alias("dimension"), member.alias("member"))

    member_structs = (
        build_member_struct(dim, col(role.value_column))
        for dim in dimensions
        for role in dim.roles
    )
    return sales.select(inline(array(*member_structs))).dropna().distinct()


def _with_member_key(members: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    if len({dimension.loose for dimension in dimensions}) > 1:
        raise ValueError("Loose and exact dimensions cannot be matched together")
    # Spark can hash a collated join key only if it is a plain column.
    return members.withColumn("key", dimensions[0].key(col("member")))


def _member_window() -> WindowSpec:
    return Window.partitionBy("dimension", "key")


def match_members(
    sales: DataFrame, dimensions: Sequence[Dimension], read_table: TableReader
) -> DataFrame:
    """Return each row of `extract_members` with its lowest stored `member_id`, or null if new.

    `smallest` flags each member's first spelling in sort order. Stored tables are filtered at the
    scan to the members in `sales`, and the time dimension also to their months, so unrelated rows
    are never shuffled.
    """
    timestamp = when(STAR_TIMES.owns_row(), col("member")).try_cast("timestamp")
    member_batch = stage_batch(
        extract_members(sales, dimensions), months=collect_months(timestamp)
    )
    members = _with_member_key(member_batch.rows, dimensions)

    def read_members(dimension: Dimension) -> DataFrame:
        dimension_df = read_table(dimension.table).toDF("member_id", "member")
        if dimension == STAR_TIMES:
            dimension_df = dimension_df.filter(
                in_months(col("member"), member_batch.measures["months"])
            )
        label = lit(dimension.label).alias("dimension")
        return dimension_df.select(label, col("member").cast("string"), "member_id")

    existing_members = _with_member_key(
        union_all(map(read_members, dimensions)), dimensions
    )
    return (
        existing_members.join(members, ["dimension", "key"], "left_semi")
        .unionByName(members, allowMissingColumns=True)
        .withColumn("lowest", F.min("member_id").over(_member_window()))
        .withColumn("smallest", col("member") == F.min("member").over(_member_window()))
        .filter(isnull("member_id"))
        .select("dimension", "member", col("lowest").alias("member_id"), "smallest")
    )


def unmatched_members(matches: DataFrame) -> DataFrame:
    """Return (`dimension`, `member`) per unmatched member, using the spelling that sorts first."""
    unmatched_df = matches.filter(isnull("member_id") & col("smallest"))
    return unmatched_df.select("dimension", "member")


def fill_missing_ids(
    matches: DataFrame, new_members: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Assign every spelling of an unmatched member its id from `new_members`."""
    combined_df = matches.withColumn("used", lit(True)).unionByName(
        new_members, allowMissingColumns=True
    )
    if dimensions[0].loose:
        canonical_id = F.min("member_id").over(_member_window())
        combined_df = (
            _with_member_key(combined_df, dimensions)
            .withColumn("member_id", canonical_id)
            .filter("used")
        )
    return combined_df.select(*matches.columns).dropna()


def encode(sales: DataFrame, id_mappings: dict[Dimension, DataFrame]) -> DataFrame:
    """Add each role's id from (`member`, `member_id`) mappings; unmatched values get a null id."""

    def join_ids(df: DataFrame) -> DataFrame:
        for dimension, members in id_mappings.items():
            for role in dimension.roles:
                lookup_df = members["member", "member_id"].toDF(
                    role.value_column, role.id_column
                )
                df = df.join(lookup_df, role.value_column, "left")
        return df

    return shuffle_with_packed_hashes(sales, join_ids)


def encode_facts(
    sales: DataFrame, id_mappings: dict[Dimension, DataFrame]
) -> DataFrame:
    """Apply `encode` with the star schema's dimensions and drop their values, except the timestamp.

    Each join narrows the rows for the next. The time dimension is joined last, so grouping the
    result by keys that include the timestamp needs no further shuffle.
    """
    wallet_keys = {
        name: encode_wallet_key(col(name))
        for name in (BUYER.value_column, SELLER.value_column)
    }
    ordered_mappings = {
        dim: id_mappings[dim] for dim in (STAR_MARKETS, STAR_ACTIONS)
    } | {
        STAR_ADDRESSES: id_mappings[STAR_ADDRESSES].withColumn(
            "member", encode_wallet_key(col("member"))
        ),
        STAR_TIMES: id_mappings[STAR_TIMES],
    }
    encoded_df = encode(sales.withColumns(wallet_keys), ordered_mappings)
    return encoded_df.drop(*wallet_keys, MARKET.value_column, ACTION.value_column)


def decode(
    df: DataFrame,
    dimensions: Iterable[Dimension],
    read_table: TableReader,
    keep_unknown: bool = False,
) -> DataFrame:
    """Add the dimension value for each role's id.

    Rows with an unmatched required id are dropped, or get a null value if `keep_unknown` is set.
    """

    def join_values(df: DataFrame) -> DataFrame:
        for dimension in dimensions:
            dimension_df = read_table(dimension.table)
            for role in dimension.roles:
                lookup_df = dimension_df.toDF(role.id_column, role.value_column)
                join_type = "left" if role.optional or keep_unknown else "inner"
                df = df.join(lookup_df, role.id_column, join_type)
        return df

    return shuffle_with_packed_hashes(df, join_values)
