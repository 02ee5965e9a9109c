"""DuckDB reference queries used to test the output of the load and maintenance jobs."""

from tokentrail.operators.sql import (
    BATCH_AT,
    LATEST_DAY_ROWS,
    ROWS_WITH_SELLERS,
    SERVING_ROWS,
    TRADES,
    ownership_chain,
    cleaned,
    loose,
    month,
    parsed_rows,
    utc,
)
from tokentrail.sources.sql import CURRENT_FETCHES, FIELDS, LISTED_SALES

FACT_KEY = "sold_at, buyer, token_id, market_name, action_name"
FACT_VALUES = f"{FACT_KEY}, seller, price, transaction_hash"
WITHIN_LENGTH_LIMITS = """
    length(market_name) <= 25 AND length(action_name) <= 25
    AND length(transaction_hash) <= 255 AND length(buyer) <= 255
"""
VALID_FOR_SERVING = (
    f"coalesce({WITHIN_LENGTH_LIMITS} AND token_id IS NOT NULL AND price >= 0, false)"
)
VALID_FOR_WAREHOUSE = f"({WITHIN_LENGTH_LIMITS} AND coalesce(length(seller), 0) <= 255)"

# Lookup name -> (table, ID column, member column, sales column, max member length).
LOOKUPS = {
    "market": ("serving_markets", "market_id", "market_name", "market_name", 25),
    "action": ("serving_actions", "action_id", "action_name", "action_name", 25),
    "address": ("serving_addresses", "address_id", "address", "buyer", 255),
}
# Dimension name -> (table, ID column, member expression, sales columns, max length as a string).
DIMENSIONS = {
    "market": ("marketplaces_dim", "market_id", "market_name", "[market_name]", 25),
    "action": ("actions_dim", "action_id", "action_name", "[action_name]", 25),
    "time": ("time_dim", "time_id", utc("sold_at"), "[sold_at]", 19),
    "address": ("addresses_dim", "address_id", "address", "[buyer, seller]", 255),
}

NEW_LISTED_SALES = f"""(
    SELECT file_name, {FIELDS}
    FROM {parsed_rows(f"(SELECT 'tonight' AS file_name, {FIELDS} FROM {LISTED_SALES})")}
    WHERE sold_at > (SELECT coalesce(max(sold_at), '-infinity') FROM {TRADES})
)"""


def _canonical_name_sql(lookup: str) -> str:
    table, _, member, column, _ = LOOKUPS[lookup]
    return f"""coalesce(
        (SELECT known.{member} FROM {table} AS known
         WHERE {loose(f"known.{member}")} = {loose(f"sale.{column}")}),
        (SELECT first(other.{column} ORDER BY other.file_name, other.{column}) FROM added AS other
         WHERE {loose(f"other.{column}")} = {loose(f"sale.{column}")})
    ) AS {column}"""


def appended_sales(raw: str) -> str:
    return f"""
        WITH chosen AS (
            SELECT *, {loose("buyer")} AS wallet FROM {cleaned(raw, "serving")} WHERE {VALID_FOR_SERVING}
            QUALIFY row_number() OVER (
                PARTITION BY transaction_hash, token_id, sold_at, wallet
                ORDER BY file_name, price, market_name, action_name, buyer) = 1
        ), stored AS (
            SELECT *, {loose("address")} AS wallet
            FROM {TRADES} JOIN serving_addresses ON address_id = buyer_id
        ), added AS MATERIALIZED (
            SELECT *, row_number() OVER (ORDER BY sold_at, transaction_hash, token_id, buyer) AS no
            FROM chosen ANTI JOIN stored USING (transaction_hash, token_id, sold_at, wallet)
        )
        SELECT no + (SELECT coalesce(max(transaction_id), 0) FROM serving_trades) AS transaction_id,
               transaction_hash, sold_at, token_id, {_canonical_name_sql("address")}, price,
               {_canonical_name_sql("market")}, {_canonical_name_sql("action")}
        FROM added AS sale
    """


def sales_with_sellers(batch: str, history: str) -> str:
    sales = cleaned(batch, "warehouse")
    return f"(FROM {sales} JOIN {ownership_chain(history)} USING (token_id, sold_at, buyer))"


def facts(batch: str, history: str) -> str:
    return f"""(
        SELECT {FACT_VALUES} FROM {sales_with_sellers(batch, history)} WHERE {VALID_FOR_WAREHOUSE}
        QUALIFY row_number() OVER (
            PARTITION BY {FACT_KEY} ORDER BY file_name, transaction_hash, price) = 1
    )"""


def used_members(dimension: str, sales: str) -> str:
    *_, source_columns, max_length = DIMENSIONS[dimension]
    return f"""(
        SELECT DISTINCT member FROM (SELECT unnest({source_columns}) AS member FROM {sales})
        WHERE length(member::VARCHAR) <= {max_length}
    )"""


def stored_members(dimension: str) -> str:
    table, id_column, member, *_ = DIMENSIONS[dimension]
    return f"(SELECT min({id_column}) AS member_id, {member} AS member FROM {table} GROUP BY ALL)"


def added_members(dimension: str, sales: str) -> str:
    table, id_column, *_ = DIMENSIONS[dimension]
    return f"""(
        SELECT row_number() OVER (ORDER BY member)
               + (SELECT coalesce(max({id_column}), 0) FROM {table}) AS member_id, member
        FROM {used_members(dimension, sales)} ANTI JOIN {stored_members(dimension)} USING (member)
    )"""


def with_dimension_ids(sales: str, extended: bool) -> str:
    """Build SQL that adds the five dimension IDs to `sales`, including new members if `extended`."""

    def members_sql(dimension: str) -> str:
        new_members = (
            f" UNION ALL {added_members(dimension, 'sales')}" if extended else ""
        )
        return f"({stored_members(dimension)}{new_members})"

    return f"""
        WITH sales AS MATERIALIZED {sales}
        SELECT {FACT_VALUES}, t.member_id AS time_id, b.member_id AS buyer_id,
               s.member_id AS seller_id, m.member_id AS market_id, a.member_id AS action_id
        FROM sales
        LEFT JOIN {members_sql("time")} AS t ON t.member = sold_at
        LEFT JOIN {members_sql("address")} AS b ON b.member = buyer
        LEFT JOIN {members_sql("address")} AS s ON s.member = seller
        LEFT JOIN {members_sql("market")} AS m ON m.member = market_name
        LEFT JOIN {members_sql("action")} AS a ON a.member = action_name
    """


def _table_growth_sql(table: str, existing_count: str, new_rows: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, count(*) + {existing_count} AS row_count,
               count(*) + {existing_count} AS distinct_keys, count(*) AS added_rows,
               0::BIGINT AS changed_rows
        FROM {new_rows}
    """


def _serving_growth_sql(raw: str) -> str:
    new_rows = {"serving_trades": "sales"} | {
        table: f"(SELECT {loose(column)} FROM sales EXCEPT SELECT {loose(member)} FROM {table})"
        for table, _, member, column, _ in LOOKUPS.values()
    }
    queries = (
        _table_growth_sql(table, f"(SELECT count(*) FROM {table})", rows)
        for table, rows in new_rows.items()
    )
    return f"(WITH sales AS MATERIALIZED ({appended_sales(raw)}) {' UNION ALL '.join(queries)})"


ALL_FACTS = facts("raw_trades", "raw_trades")

LOAD_SERVING = appended_sales(NEW_LISTED_SALES)

BACKFILL_SERVING = appended_sales("raw_trades")

RESTART_SERVING_LOAD = f"""
    SELECT * RENAME (distinct_keys AS distinct_ids) FROM {_serving_growth_sql(NEW_LISTED_SALES)}
"""

LOAD_WAREHOUSE = with_dimension_ids(facts(LATEST_DAY_ROWS, "raw_trades"), extended=True)

REBUILD_WAREHOUSE = f"SELECT * FROM {ALL_FACTS}"

RESTART_WAREHOUSE_LOAD = f"WITH facts AS MATERIALIZED {ALL_FACTS}" + " UNION ALL ".join(
    [_table_growth_sql("transactions_fact", "0", "facts")]
    + [
        _table_growth_sql(
            table, f"(SELECT count(*) FROM {table})", added_members(dimension, "facts")
        )
        for dimension, (table, *_) in DIMENSIONS.items()
    ]
)

GROWTH_OF_BOTH_STORES = (
    f"FROM {_serving_growth_sql('raw_trades')} UNION ALL ({RESTART_WAREHOUSE_LOAD})"
)

NIGHTLY_RUN = f"""
    WITH landed AS MATERIALIZED {NEW_LISTED_SALES},
         history AS (FROM raw_trades UNION ALL FROM landed)
    SELECT 'landed' AS stage, count(*) AS row_count FROM landed
    UNION ALL SELECT 'cleaned', count(*) FROM {cleaned("landed", "serving")}
    UNION ALL SELECT 'serving_set_aside', count(*) FROM {cleaned("landed", "serving")}
              WHERE NOT {VALID_FOR_SERVING}
    UNION ALL SELECT 'serving_appended', count(*) FROM ({appended_sales("landed")})
    UNION ALL SELECT 'warehouse_set_aside', count(*) FROM {sales_with_sellers("landed", "history")}
              WHERE NOT {VALID_FOR_WAREHOUSE}
    UNION ALL SELECT 'facts_appended', count(*) FROM {facts("landed", "history")}
"""

INFER_SELLERS = f"SELECT file_name, {FACT_VALUES} FROM {ROWS_WITH_SELLERS}"

REPAIR_SELLERS = f"""
    WITH early AS (FROM raw_trades WHERE {BATCH_AT} < TIMESTAMP '2025-02-01')
    SELECT {FACT_KEY}, stored.seller AS old_seller,
           CASE WHEN length(now.seller) <= 255 THEN now.seller END AS new_seller
    FROM {facts("early", "early")} AS stored
    JOIN {ownership_chain("raw_trades")} AS now USING (token_id, sold_at, buyer)
    WHERE old_seller IS DISTINCT FROM new_seller
"""

UPSERT_LOOKUPS = " UNION ALL ".join(f"""
    SELECT '{lookup}' AS lookup, {member} AS member, {id_column} AS stored_id, {id_column} AS member_id
    FROM {table}
    UNION ALL
    SELECT '{lookup}', min({column}), NULL,
           row_number() OVER (ORDER BY min({column}))
           + (SELECT coalesce(max({id_column}), 0) FROM {table})
    FROM {SERVING_ROWS}
    WHERE length({column}) <= {max_length}
      AND {loose(column)} NOT IN (SELECT {loose(member)} FROM {table})
    GROUP BY {loose(column)}
    """ for lookup, (table, id_column, member, column, max_length) in LOOKUPS.items())

UPSERT_DIMENSIONS = f"WITH sales AS MATERIALIZED {ROWS_WITH_SELLERS}" + " UNION ALL ".join(
    f"""
    SELECT '{dimension}' AS dimension, member::VARCHAR AS member, member_id
    FROM {added_members(dimension, "sales")}
    """ for dimension in DIMENSIONS
)

UPSERT_TOKEN_METADATA = f"""
    SELECT token_id, fetch_id, fetched_at, image_url, rarity_rank FROM {CURRENT_FETCHES}
"""

MERGE_DAILY_TOTALS = f"""
    SELECT sold_at::DATE AS sale_day, market_name, count(*) AS sale_count,
           sum(price)::DECIMAL(30, 2) AS total_volume, max(price) AS highest_price
    FROM (
        SELECT sold_at, market_name, price FROM {TRADES} JOIN serving_markets USING (market_id)
        UNION ALL SELECT sold_at, market_name, price FROM ({BACKFILL_SERVING})
    )
    GROUP BY ALL
"""

EXPORT_FLAT_TRADES = f"""
    SELECT transaction_id, transaction_hash, sold_at, token_id, address AS buyer, price,
           market_name, action_name, {month("sold_at")} AS sale_month
    FROM {TRADES}
    JOIN serving_addresses ON address_id = buyer_id
    JOIN serving_markets USING (market_id)
    JOIN serving_actions USING (action_id)
"""

COMPACT_SALES = f"""
    SELECT * EXCLUDE (sale_month) FROM ({EXPORT_FLAT_TRADES}) UNION ALL ({BACKFILL_SERVING})
"""


def _canonical_id_join_sql(
    foreign_key: str, table: str, id_column: str, member: str
) -> str:
    return f"""
        LEFT JOIN (
            SELECT {id_column} AS {foreign_key},
                   min({id_column}) OVER (PARTITION BY {member}) AS new_{foreign_key}
            FROM {table}
        ) USING ({foreign_key})
    """


REPAIR_STAR_KEYS = f"""
    SELECT new_time_id AS time_id, new_buyer_id AS buyer_id, new_seller_id AS seller_id, token_id,
           new_market_id AS market_id, new_action_id AS action_id, price, transaction_hash,
           count(*) OVER same AS copy_count
    FROM stored_facts
    {_canonical_id_join_sql("time_id", "time_dim", "time_id", "sold_at")}
    {_canonical_id_join_sql("buyer_id", "addresses_dim", "address_id", "address")}
    {_canonical_id_join_sql("seller_id", "addresses_dim", "address_id", "address")}
    {_canonical_id_join_sql("market_id", "marketplaces_dim", "market_id", "market_name")}
    {_canonical_id_join_sql("action_id", "actions_dim", "action_id", "action_name")}
    WHERE price >= 0 AND new_time_id + new_buyer_id + new_market_id + new_action_id IS NOT NULL
      AND (stored_facts.seller_id IS NULL OR new_seller_id IS NOT NULL)
    WINDOW same AS (PARTITION BY new_time_id, new_buyer_id, token_id, new_market_id, new_action_id)
    QUALIFY row_number() OVER (same ORDER BY transaction_hash, price, new_seller_id NULLS LAST) = 1
"""

SYNC_WAREHOUSE = f"""
    WITH served AS (
        SELECT *, address AS buyer
        FROM {TRADES} LEFT JOIN serving_addresses ON address_id = buyer_id
        LEFT JOIN serving_markets USING (market_id) LEFT JOIN serving_actions USING (action_id)
        QUALIFY row_number() OVER (
            PARTITION BY transaction_hash, token_id, sold_at, lower(buyer) ORDER BY transaction_id
        ) = 1
    ), chained AS (
        SELECT *, lag(buyer) OVER (PARTITION BY token_id ORDER BY sold_at, transaction_id) AS seller
        FROM served
    ), facts AS (
        SELECT transaction_hash, token_id, {utc("sold_at")} AS sold_at, address AS buyer,
               market_name, action_name
        FROM stored_facts LEFT JOIN time_dim USING (time_id)
        LEFT JOIN addresses_dim ON address_id = buyer_id
        LEFT JOIN marketplaces_dim USING (market_id) LEFT JOIN actions_dim USING (action_id)
    ), chosen AS (
        SELECT c.* FROM chained c ANTI JOIN facts f
          ON c.transaction_hash = f.transaction_hash AND c.token_id = f.token_id
         AND c.sold_at = f.sold_at AND lower(c.buyer) IS NOT DISTINCT FROM lower(f.buyer)
        WHERE {VALID_FOR_WAREHOUSE} AND price >= 0
        QUALIFY row_number() OVER (PARTITION BY {FACT_KEY} ORDER BY transaction_id) = 1
    )
    SELECT {FACT_KEY}, seller, price::DOUBLE AS price, transaction_hash
    FROM chosen ANTI JOIN facts USING ({FACT_KEY})
"""
