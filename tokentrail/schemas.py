"""Schemas and column limits for the raw files and stored tables."""

# Raw sale fields mapped to their CSV headers, in file order.
RAW_HEADERS = {
    "transaction_hash": "Transaction Hash",
    "time_text": "DateTime (UTC)",
    "action_name": "Action",
    "price_text": "Price",
    "market_name": "Market",
    "buyer": "Buyer",
    "token_text": "Token ID",
}
RAW_FIELDS = list(RAW_HEADERS)
RAW_SCHEMA = ", ".join(f"{field} string" for field in RAW_FIELDS)

# The same seven fields after cleaning and type casting.
SALE_FIELDS = [
    "transaction_hash",
    "sold_at",
    "action_name",
    "price",
    "market_name",
    "buyer",
    "token_id",
]

PRICE = "decimal(20,2)"
VOLUME = "decimal(30,2)"

# Maximum stored string lengths for names (markets, actions) and identifiers (hashes, addresses).
MAX_NAME_LENGTH = 25
MAX_IDENTIFIER_LENGTH = 255

SERVING_TABLES = [
    "serving_trades",
    "serving_addresses",
    "serving_markets",
    "serving_actions",
]
DIMENSION_TABLES = ["time_dim", "addresses_dim", "marketplaces_dim", "actions_dim"]
STAR_TABLES = [*DIMENSION_TABLES, "transactions_fact"]

# The fact table's primary key, as surrogate keys and as the corresponding natural keys.
FACT_ID_KEY = ["time_id", "buyer_id", "token_id", "market_id", "action_id"]
FACT_KEY = ["sold_at", "buyer", "token_id", "market_name", "action_name"]

# Each write to the two large tables is partitioned by time, so reports, loads and repairs can
# prune partitions. Each partition is sorted by token to speed up lookups.
PARTITION_EXPRESSIONS = {
    "serving_trades": "year(sold_at) * 100 + month(sold_at)",
    "transactions_fact": "shiftright(time_id, 16)",
}
FILE_SORT_COLUMNS = {
    "serving_trades": ["token_id", "sold_at", "transaction_id"],
    "transactions_fact": ["token_id", "time_id"],
}

TABLE_SCHEMAS = {
    "raw_trades": f"file_name string, {RAW_SCHEMA}",
    "inbox_files": "file_name string, csv_text string",
    "listing_pages": (
        "page_id bigint, crawl_id bigint, page_no int, fetched_at timestamp, http_status int, "
        "url string, html string"
    ),
    "token_payloads": (
        "fetch_id bigint, requested_token bigint, fetched_at timestamp, http_status int, "
        "payload string"
    ),
    "serving_trades": (
        "transaction_id bigint, transaction_hash string, sold_at timestamp, action_id bigint, "
        f"buyer_id bigint, token_id bigint, price {PRICE}, market_id bigint"
    ),
    "serving_addresses": "address_id bigint, address string",
    "serving_markets": "market_id bigint, market_name string",
    "serving_actions": "action_id bigint, action_name string",
    "time_dim": "time_id bigint, sold_at timestamp",
    "addresses_dim": "address_id bigint, address string",
    "marketplaces_dim": "market_id bigint, market_name string",
    "actions_dim": "action_id bigint, action_name string",
    "transactions_fact": (
        "time_id bigint, buyer_id bigint, seller_id bigint, token_id bigint, market_id bigint, "
        "action_id bigint, price double, transaction_hash string"
    ),
}
# The previously loaded fact table, as it is named in a folder of input tables.
TABLE_SCHEMAS["stored_facts"] = TABLE_SCHEMAS["transactions_fact"]


def table_columns(table: str) -> list[str]:
    return [column.split()[0] for column in TABLE_SCHEMAS[table].split(", ")]


def id_column(table: str) -> str:
    """Return the name of a stored table's ID column, which is its first column."""
    return table_columns(table)[0]
