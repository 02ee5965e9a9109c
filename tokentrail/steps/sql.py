"""DuckDB reference queries used to test the output of individual pipeline steps."""

from tokentrail.operators.sql import (
    BATCH_AT,
    CHAINED_TRADES,
    EVENTS,
    LATEST_DAY_ROWS,
    PARSED_ROWS,
    ROWS_WITH_SELLERS,
    SERVING_ROWS,
    TRADES,
    WAREHOUSE_ROWS,
    cleaned,
    loose,
)
from tokentrail.plans.sql import (
    ALL_FACTS,
    DIMENSIONS,
    EXPORT_FLAT_TRADES,
    FACT_VALUES,
    NEW_LISTED_SALES,
    UPSERT_DIMENSIONS,
    added_members,
    sales_with_sellers,
    used_members,
    with_dimension_ids,
)
from tokentrail.quality.sql import CHECK_STORE_CONSTRAINTS
from tokentrail.reports.sql import (
    LABEL,
    PERIOD_SUMMARY,
    SALES_BY_INTERVAL,
    SUMMARY_FIGURES,
    whole_dollars,
)
from tokentrail.sources.sql import (
    TOKEN_METADATA_COLUMNS,
    CURRENT_FETCHES,
    FIELDS,
    VALID_FETCHES,
    NULLED_FIELDS,
    ROWS_WITH_BUYER,
    TABLE_ROWS,
)

LATEST_SALES = cleaned(LATEST_DAY_ROWS, "warehouse")


def _raw_and_parsed_sql(raw_column: str, parsed_expr: str) -> str:
    return f"""
        SELECT file_name, {raw_column}, {parsed_expr} FROM raw_trades
        LEFT JOIN (SELECT DISTINCT {raw_column}, {parsed_expr.split()[0]} FROM {PARSED_ROWS}) USING ({raw_column})
    """


DROP_BUYERLESS = f"SELECT page_id, row_no, buyer FROM {ROWS_WITH_BUYER}"

TOKEN_FROM_LABEL = f"SELECT page_id, row_no, label, token_text FROM {TABLE_ROWS}"

HIGH_WATER_MARK = f"SELECT max(sold_at) AS mark_at FROM {TRADES}"

NEWER_THAN_MARK = f"SELECT {FIELDS} FROM {NEW_LISTED_SALES}"

PROJECT_RAW = f"SELECT file_name, {NULLED_FIELDS} FROM raw_trades"

DAILY_BATCH_SCAN = f"SELECT file_name, {NULLED_FIELDS} FROM {LATEST_DAY_ROWS}"

HISTORY_SCAN = f"SELECT * FROM {EVENTS}"

BATCH_STAMP = f"""
    SELECT file_name, {BATCH_AT} AS batch_at, count(*) AS row_count FROM raw_trades GROUP BY ALL
"""

PARSE_TIME = _raw_and_parsed_sql("time_text", "sold_at")

USD_LENIENT = _raw_and_parsed_sql("price_text", "amount")

USD_STRICT = _raw_and_parsed_sql("price_text", "warehouse_price AS amount")

MONEY_CAST = f"SELECT file_name, amount, serving_price AS price FROM {PARSED_ROWS}"

DROP_INCOMPLETE = """
    SELECT 'serving' AS profile, * FROM raw_trades WHERE price_text <> '' AND buyer <> ''
    UNION ALL SELECT 'warehouse', * FROM raw_trades WHERE COLUMNS(*) <> ''
"""

DROP_EXCLUDED_PRICES = """
    SELECT * FROM raw_trades WHERE NOT regexp_matches(price_text, '0 W?ETH|EDC')
"""

DROP_UNPRICED = " UNION ALL ".join(f"""
    SELECT '{profile}' AS profile, * FROM raw_trades
    WHERE price_text IN (SELECT price_text FROM {PARSED_ROWS} WHERE {profile}_price IS NOT NULL)
    """ for profile in ("serving", "warehouse"))

CLEANED_CSV_SINK = f"""
    SELECT transaction_hash, sold_at::VARCHAR AS time_text, action_name,
           price::VARCHAR AS price_text, market_name, buyer, token_id::VARCHAR AS token_text
    FROM {SERVING_ROWS}
"""

HISTORY_FOR_BATCH = f"SELECT * FROM {EVENTS} SEMI JOIN {LATEST_SALES} USING (token_id)"

BATCH_PLUS_HISTORY = f"""
    SELECT token_id, sold_at, buyer FROM {LATEST_SALES} UNION ALL {HISTORY_FOR_BATCH}
"""

DEDUPE_OWNERSHIP = f"SELECT DISTINCT * FROM {EVENTS}"

ATTACH_SELLERS = (
    f"SELECT {FACT_VALUES} FROM {sales_with_sellers(LATEST_DAY_ROWS, 'raw_trades')}"
)

ALL_ADDRESSES = (
    f"SELECT member AS address FROM {used_members('address', ROWS_WITH_SELLERS)}"
)

DISTINCT_MEMBERS = f"WITH sales AS MATERIALIZED {ROWS_WITH_SELLERS}" + " UNION ALL ".join(
    f"SELECT '{label}' AS dimension, member::VARCHAR AS member FROM {used_members(label, 'sales')}"
    for label in DIMENSIONS
)

NEW_MEMBERS = f"SELECT dimension, member FROM ({UPSERT_DIMENSIONS})"

SURROGATE_KEYS = f"""
    SELECT member_id AS time_id, member AS sold_at FROM {added_members("time", WAREHOUSE_ROWS)}
"""

UPSERT_DIMENSION = f"""
    SELECT * FROM addresses_dim UNION ALL {added_members("address", ROWS_WITH_SELLERS)}
"""

NORMALIZE_TRADES = f"""
    SELECT transaction_hash, sold_at, action_id, address_id AS buyer_id, token_id, price, market_id
    FROM {SERVING_ROWS} AS sale
    LEFT JOIN serving_actions AS a ON {loose("a.action_name")} = {loose("sale.action_name")}
    LEFT JOIN serving_markets AS m ON {loose("m.market_name")} = {loose("sale.market_name")}
    LEFT JOIN serving_addresses ON {loose("address")} = {loose("buyer")}
"""

RESOLVE_STAR_KEYS = with_dimension_ids(ROWS_WITH_SELLERS, extended=False)

PROJECT_FACT = f"""
    SELECT time_id, buyer_id, seller_id, token_id, market_id, action_id, price, transaction_hash
    FROM ({with_dimension_ids(ALL_FACTS, extended=True)})
"""

# A load introduces no constraint violations beyond those already in the input tables.
CHECK_CONSTRAINTS = f"""
    {CHECK_STORE_CONSTRAINTS}
    UNION ALL SELECT 'transactions_fact', unnest([
        'null_value', 'key_repeated', 'time_missing', 'buyer_missing', 'seller_missing',
        'market_missing', 'action_missing']), 0
"""

TABLE_SCAN = f"SELECT * FROM {TRADES}"

TRAILING_INTERVAL = (
    f"SELECT interval_code, transaction_id, sold_at FROM {SALES_BY_INTERVAL}"
)

TOKEN_FILTER = f"SELECT * FROM {TRADES} WHERE token_id = 42"

DECODE_IDS = f"SELECT * EXCLUDE (sale_month) FROM ({EXPORT_FLAT_TRADES})"

PREVIOUS_OWNER = f"""
    SELECT transaction_id, token_id, sold_at, buyer_id, seller_id FROM {CHAINED_TRADES}
"""

RESALE_PROFIT = f"""
    SELECT transaction_id, token_id, price, previous_price, profit FROM {CHAINED_TRADES}
"""

RESALES_ONLY = f"""
    SELECT * FROM {TRADES}
    QUALIFY row_number() OVER (PARTITION BY token_id ORDER BY sold_at, transaction_id) > 1
"""

SELLER_SELF_JOIN = f"""
    SELECT transaction_id, seller_id, price, tie_size FROM {CHAINED_TRADES} WHERE sale_no > 1
"""

HIGHEST_SALE = f"""
    SELECT interval_code, highest_price_token_id, highest_price FROM ({PERIOD_SUMMARY})
"""

EMPTY_DEFAULTS = f"""
    SELECT 3 AS interval_code, {SUMMARY_FIGURES} FROM serving_trades
    UNION ALL SELECT unnest([0, 1, 2]), 0, 0, 0, 'N/A', 0
"""

IPFS_TO_HTTPS = f"SELECT fetch_id, stated_image, image_url FROM {VALID_FETCHES}"

ENRICH_METADATA = f"""
    SELECT transaction_id, token_id, {TOKEN_METADATA_COLUMNS}
    FROM serving_trades LEFT JOIN {CURRENT_FETCHES} USING (token_id)
"""

SHORT_ADDRESS = f"SELECT *, {LABEL} AS label FROM serving_addresses"

DISPLAY_VALUES = f"""
    SELECT transaction_id, sold_at::DATE::VARCHAR AS day_text,
           {whole_dollars("price")} AS dollars_text, price || ' USD' AS price_text
    FROM {TRADES}
"""
