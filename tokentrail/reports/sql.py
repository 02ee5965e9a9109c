"""DuckDB reference queries that produce the expected report output for tests."""

from tokentrail.operators.sql import (
    CHAINED_TRADES,
    SERVING_ROWS,
    STORE_INTERVALS,
    TRADES,
    intervals,
    mean_price,
    month,
)
from tokentrail.plans.sql import ALL_FACTS
from tokentrail.sources.sql import TOKEN_METADATA_COLUMNS, CURRENT_FETCHES

SALES_BY_INTERVAL = (
    f"(FROM {CHAINED_TRADES} JOIN {STORE_INTERVALS} ON sold_at >= starts_at)"
)
SUMMARY_FIGURES = f"""
    coalesce(sum(price), 0)::DOUBLE AS total_volume,
    {mean_price("sum(price)", "count(price)")} AS average_price,
    count(price) AS transaction_count,
    coalesce(first(token_id ORDER BY price DESC, transaction_id)::VARCHAR, 'N/A')
        AS highest_price_token_id,
    coalesce(max(price), 0)::DOUBLE AS highest_price
"""
DAYS = f"""(
    SELECT unnest(generate_series(min(sold_at)::DATE, max(sold_at)::DATE, INTERVAL 1 DAY))::DATE
        AS day
    FROM {TRADES}
)"""
LABEL = "left(address, 6) || '...' || right(address, 4)"


def whole_dollars(amount: str) -> str:
    return f"format('{{:,}} USD', floor({amount})::HUGEINT)"


def leaders(volume_query: str) -> str:
    return f"""
        SELECT interval_code,
               row_number() OVER (
                   PARTITION BY interval_code ORDER BY total_volume DESC, address)::INT AS place,
               address, {LABEL} AS label, total_volume, transaction_count
        FROM ({volume_query}) QUALIFY place <= 5
    """


PERIOD_SUMMARY = f"""
    SELECT interval_code, {SUMMARY_FIGURES}
    FROM {STORE_INTERVALS} LEFT JOIN {TRADES} ON sold_at >= starts_at
    GROUP BY interval_code
"""

SUMMARY_CARDS = f"""
    WITH summary AS (
        SELECT interval_code, {SUMMARY_FIGURES},
               coalesce(sum(price), 0) AS exact_volume, coalesce(max(price), 0) AS exact_highest
        FROM {STORE_INTERVALS} LEFT JOIN {TRADES} ON sold_at >= starts_at
        GROUP BY interval_code
    )
    SELECT interval_code, {whole_dollars("exact_volume")} AS volume_text,
           {whole_dollars("average_price")} AS average_text,
           format('{{:,}}', transaction_count) AS count_text,
           {whole_dollars("exact_highest")} AS highest_text,
           highest_price_token_id AS token_id, {TOKEN_METADATA_COLUMNS}
    FROM summary
    LEFT JOIN {CURRENT_FETCHES} AS token ON token.token_id::VARCHAR = highest_price_token_id
"""

ROLLING_SUMMARY = f"""
    SELECT day AS end_day, window_days, {SUMMARY_FIGURES}
    FROM (SELECT day, unnest([7, 30, 365]) AS window_days FROM {DAYS})
    LEFT JOIN {TRADES} ON sold_at::DATE > day - window_days AND sold_at::DATE <= day
    GROUP BY day, window_days
"""

BUYER_VOLUME = f"""
    SELECT interval_code, address, sum(price)::DOUBLE AS total_volume, count(*) AS transaction_count
    FROM {SALES_BY_INTERVAL} JOIN serving_addresses ON address_id = buyer_id
    GROUP BY ALL
"""

SELLER_VOLUME = f"""
    SELECT interval_code, address, sum(price * tie_size)::DOUBLE AS total_volume,
           sum(tie_size)::BIGINT AS transaction_count
    FROM {SALES_BY_INTERVAL} JOIN serving_addresses ON address_id = seller_id
    GROUP BY ALL
"""

TOP_BUYERS = leaders(BUYER_VOLUME)

TOP_SELLERS = leaders(SELLER_VOLUME)

TOP_BUYERS_SELLERS = f"""
    SELECT interval_code, 'buyer' AS side, * EXCLUDE (interval_code) FROM ({TOP_BUYERS})
    UNION ALL SELECT interval_code, 'seller', * EXCLUDE (interval_code) FROM ({TOP_SELLERS})
"""

WALLET_VOLUMES = f"""
    WITH bought AS (
        SELECT interval_code, buyer_id AS address_id, sum(price) AS volume, count(*) AS sales
        FROM {SALES_BY_INTERVAL} GROUP BY ALL
    ), sold AS (
        SELECT interval_code, seller_id AS address_id, sum(price) AS volume, count(*) AS sales
        FROM {SALES_BY_INTERVAL} GROUP BY ALL
    )
    SELECT interval_code, address,
           coalesce(bought.volume, 0)::DECIMAL(30, 2) AS bought_volume,
           coalesce(bought.sales, 0) AS bought_count,
           coalesce(sold.volume, 0)::DECIMAL(30, 2) AS sold_volume,
           coalesce(sold.sales, 0) AS sold_count
    FROM bought FULL JOIN sold USING (interval_code, address_id)
    JOIN serving_addresses USING (address_id)
"""

MARKETPLACE_COMPARISON = f"""
    SELECT interval_code, market_name AS marketplace,
           row_number() OVER (
               PARTITION BY interval_code ORDER BY sum(price) DESC, market_name)::INT AS place,
           sum(price)::DOUBLE AS total_volume,
           {mean_price("sum(price)", "count(*)")} AS average_price, count(*) AS transaction_count
    FROM {SALES_BY_INTERVAL} JOIN serving_markets USING (market_id)
    GROUP BY interval_code, market_name
"""

MARKETPLACE_SHARE = f"""
    SELECT interval_code, marketplace,
           100 * (total_volume / nullif(sum(total_volume) OVER whole, 0)) AS volume_percent,
           100 * (transaction_count / sum(transaction_count) OVER whole) AS trade_percent
    FROM ({MARKETPLACE_COMPARISON}) WINDOW whole AS (PARTITION BY interval_code)
"""

MONTHLY_MARKET_TREND = f"""
    WITH months AS (
        SELECT {month("sold_at")} AS sale_month, market_name AS marketplace, count(*) AS sale_count,
               sum(price)::DECIMAL(30, 2) AS total_volume
        FROM {TRADES} JOIN serving_markets USING (market_id) GROUP BY ALL
    )
    SELECT this.*,
           this.total_volume / nullif(sum(this.total_volume) OVER whole, 0) AS volume_share,
           row_number() OVER (
               whole ORDER BY this.total_volume DESC, this.marketplace)::INT AS place,
           (this.total_volume - earlier.total_volume) / earlier.total_volume AS growth
    FROM months AS this
    LEFT JOIN months AS earlier
           ON earlier.marketplace = this.marketplace AND earlier.total_volume > 0
          AND earlier.sale_month + INTERVAL 1 MONTH = this.sale_month
    WINDOW whole AS (PARTITION BY this.sale_month)
"""

MARKETPLACE_FLOWS = f"""
    SELECT origin.market_name AS from_market, target.market_name AS to_market,
           count(*) AS resale_count, count(*) FILTER (profit > 0) AS gain_count,
           sum(profit)::DECIMAL(31, 2) AS total_profit,
           count(*) / sum(count(*)) OVER (PARTITION BY origin.market_name) AS flow_share
    FROM {CHAINED_TRADES} AS sale
    JOIN serving_markets AS origin ON origin.market_id = sale.previous_market_id
    JOIN serving_markets AS target ON target.market_id = sale.market_id
    GROUP BY origin.market_name, target.market_name
"""

TOP_RESALES = f"""
    SELECT interval_code,
           row_number() OVER (
               PARTITION BY interval_code ORDER BY profit DESC, transaction_id)::INT AS place,
           token_id::VARCHAR AS token_id, profit::DOUBLE AS total_profit, address AS seller
    FROM {SALES_BY_INTERVAL} JOIN serving_addresses ON address_id = seller_id
    QUALIFY place <= 5
"""

RESALE_CARDS = f"""
    SELECT resale.*, {TOKEN_METADATA_COLUMNS}
    FROM ({TOP_RESALES}) AS resale
    LEFT JOIN {CURRENT_FETCHES} AS token ON token.token_id::VARCHAR = resale.token_id
"""

RAW_TOP_RESALES = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (
            ORDER BY sold_at, transaction_hash NULLS FIRST, token_id, buyer, price) AS sale_no
        FROM {SERVING_ROWS} WHERE token_id IS NOT NULL
    ), resold AS (
        SELECT *, lag(buyer) OVER history AS seller, price - lag(price) OVER history AS profit
        FROM numbered WINDOW history AS (PARTITION BY token_id ORDER BY sale_no)
    )
    SELECT interval_code,
           row_number() OVER (
               PARTITION BY interval_code ORDER BY profit DESC, sale_no)::INT AS place,
           token_id::VARCHAR AS token_id, profit::DOUBLE AS total_profit, seller
    FROM resold JOIN {intervals("2025-02-20")} ON sold_at >= starts_at
    WHERE seller IS NOT NULL QUALIFY place <= 5
"""

TOKEN_HISTORY = f"""
    SELECT interval_code,
           row_number() OVER (
               PARTITION BY interval_code ORDER BY sold_at DESC, transaction_id DESC) AS place,
           sold_at AS sold_date, price::DOUBLE AS price, transaction_hash, address AS buyer_address
    FROM {SALES_BY_INTERVAL} JOIN serving_addresses ON address_id = buyer_id
    WHERE token_id = 42
"""

PUBLISH_TOKEN_PAGES = f"""
    WITH tokens AS (
        SELECT token_id, count(*) AS sale_count, min(sold_at)::DATE::VARCHAR AS first_day,
               max(sold_at)::DATE::VARCHAR AS last_day,
               last(address ORDER BY sold_at, transaction_id) AS last_buyer,
               last(price ORDER BY sold_at, transaction_id) || ' USD' AS last_price_text
        FROM {TRADES} JOIN serving_addresses ON address_id = buyer_id GROUP BY token_id
    )
    SELECT tokens.*, {TOKEN_METADATA_COLUMNS} FROM tokens LEFT JOIN {CURRENT_FETCHES} USING (token_id)
"""

PUBLISH_RECENT_HISTORIES = f"""
    WITH records AS (
        SELECT *, row_number() OVER (
            PARTITION BY token_id, interval_code ORDER BY sold_at DESC, transaction_id DESC
        ) AS number
        FROM {SALES_BY_INTERVAL} JOIN serving_addresses ON address_id = buyer_id
    )
    SELECT token_id, interval_code, coalesce(number, 0) AS place, sold_at AS sold_date,
           price::DOUBLE AS price, transaction_hash, address AS buyer_address
    FROM (SELECT DISTINCT token_id, unnest([0, 1, 2]) AS interval_code FROM serving_trades)
    LEFT JOIN records USING (token_id, interval_code)
"""

STAR_TOTALS = f"""
    SELECT sale_month, market_name, action_name, count(*) AS fact_count, sum(price) AS total_volume,
           avg(price) AS average_price, count(DISTINCT buyer) AS buyer_count,
           count(DISTINCT seller) AS seller_count, count(DISTINCT token_id) AS token_count
    FROM (SELECT *, {month("sold_at")} AS sale_month FROM {ALL_FACTS})
    GROUP BY CUBE (sale_month, market_name, action_name) HAVING count(*) > 0
"""

BI_DASHBOARD_EXTRACTS = f"WITH facts AS MATERIALIZED {ALL_FACTS}" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS "extract", count(DISTINCT ({grain})) AS row_count, count(*) AS fact_count,
           coalesce(sum(price), 0) AS total_volume
    FROM facts
    """
    for name, grain in {
        "market_days": "sold_at::DATE, market_name, action_name",
        "token_months": f"{month('sold_at')}, token_id",
        "buyer_months": f"{month('sold_at')}, buyer",
    }.items()
)
