"""DuckDB batch reference queries used to test the final results of the streaming jobs."""

from tokentrail.operators.sql import (
    BATCH_AT,
    EVENTS,
    SERVING_ROWS,
    TRADES,
    WAREHOUSE_ROWS,
)
from tokentrail.sources.sql import CURRENT_FETCHES

ON_TIME_ROWS = f"""(
    FROM {WAREHOUSE_ROWS} WHERE sold_at <= {BATCH_AT} AND sold_at > {BATCH_AT} - INTERVAL 7 DAY
)"""

STREAM_PREVIOUS_OWNER = f"""
    WITH events AS (
        SELECT DISTINCT file_name, token_id, sold_at, buyer, struct_pack(sold_at, buyer) AS event
        FROM {WAREHOUSE_ROWS}
    ), compared AS (
        SELECT *, max(event) OVER (
            PARTITION BY token_id ORDER BY file_name, sold_at, buyer
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known
        FROM events
    )
    SELECT file_name, token_id, sold_at, buyer,
           CASE WHEN event > known THEN known.buyer END AS seller,
           known IS NOT NULL AND event < known AS is_late
    FROM compared WHERE event IS DISTINCT FROM known
"""

STREAM_CURRENT_OWNERS = f"""
    SELECT token_id, buyer AS owner, sold_at FROM {EVENTS} WHERE buyer IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY token_id ORDER BY sold_at DESC, buyer DESC) = 1
"""

STREAM_HOURLY_MARKETS = f"""
    SELECT date_trunc('hour', sold_at) AS hour_start, market_name, count(*) AS sale_count,
           sum(price) AS total_volume, max(price) AS highest_price
    FROM (SELECT DISTINCT * EXCLUDE (file_name) FROM {ON_TIME_ROWS}) GROUP BY ALL
"""

STREAM_TRAILING_WEEK = f"""
    SELECT window_start, window_start + INTERVAL 7 DAY AS window_end, count(*) AS transaction_count,
           sum(price)::DECIMAL(30, 2) AS total_volume, sum(price) / count(*) AS average_price,
           max(price) AS highest_price
    FROM (
        SELECT price, (sold_at::DATE - unnest(range(7))::INT)::TIMESTAMP AS window_start
        FROM {SERVING_ROWS}
    )
    GROUP BY window_start
"""

STREAM_TOP_BUYERS = f"""
    SELECT row_number() OVER (ORDER BY sum(price) DESC, address)::INT AS place, address,
           sum(price)::DECIMAL(30, 2) AS total_volume, count(*) AS transaction_count
    FROM (
        SELECT lower(address) AS address, price
        FROM serving_trades JOIN serving_addresses ON address_id = buyer_id
        UNION ALL SELECT lower(buyer), price FROM {SERVING_ROWS}
    )
    GROUP BY address QUALIFY place <= 5
"""

STREAM_BUYING_SPREES = f"""
    WITH purchases AS (SELECT DISTINCT lower(buyer) AS buyer, token_id, sold_at FROM {ON_TIME_ROWS}),
    gaps AS (
        SELECT *, date_diff(
            'second', lag(sold_at) OVER (PARTITION BY buyer ORDER BY sold_at), sold_at) AS gap
        FROM purchases
    ), numbered AS (
        SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY buyer ORDER BY sold_at) AS spree
        FROM gaps
    )
    SELECT buyer, min(sold_at) AS first_at, max(sold_at) AS last_at, count(*) AS purchase_count
    FROM numbered GROUP BY buyer, spree HAVING count(*) >= 3
"""

STREAM_PRICE_ALERTS = f"""
    SELECT file_name, transaction_hash, token_id, sold_at, price, stored_price,
           if(price > stored_price, 'up', 'down') AS direction, image_url, rarity_rank
    FROM {SERVING_ROWS}
    JOIN (
        SELECT token_id, last(price ORDER BY sold_at, transaction_id) AS stored_price
        FROM {TRADES} WHERE price > 0 GROUP BY token_id
    ) USING (token_id)
    LEFT JOIN {CURRENT_FETCHES} USING (token_id)
    WHERE price >= 2 * stored_price OR 2 * price <= stored_price
"""
