"""DuckDB reference queries used to test the exact (non-approximate) analytics."""

from tokentrail.operators.sql import CHAINED_TRADES, PARSED_ROWS, TRADES, month
from tokentrail.reports.sql import DAYS
from tokentrail.sources.sql import CURRENT_FETCHES, CURRENT_TRAITS, VALID_FETCHES

SALE_MONTH = f"{month('sold_at')} AS sale_month"
TRANSFERS = f"(FROM {CHAINED_TRADES} WHERE seller_id <> buyer_id)"
NUMBER_PATTERN = r"(\d[\d,]*(?:\.\d+)?)"


def _median_sql(column: str) -> str:
    return f"median({column}::DECIMAL(24, 3))"


def _extract_number_sql(pattern: str, group: int) -> str:
    return f"try_cast(replace(regexp_extract(price_text, '{pattern}', {group}), ',', '') AS DOUBLE)"


DAY_MEDIANS = f"""(
    SELECT sold_at::DATE AS day, {_median_sql("price")} AS day_median
    FROM {TRADES} WHERE price > 0 GROUP BY ALL
)"""

DAILY_PRICE_SERIES = f"""
    SELECT day AS sale_day, count(price) AS sale_count,
           coalesce(sum(price), 0)::DECIMAL(30, 2) AS total_volume,
           count(DISTINCT buyer_id) AS buyer_count, min(price) FILTER (price > 0) AS floor_price,
           ({_median_sql("price")} FILTER (price > 0))::DOUBLE AS median_price,
           max(price) FILTER (price > 0) AS highest_price,
           last_value(last(price ORDER BY sold_at, transaction_id) FILTER (price > 0) IGNORE NULLS)
               OVER (ORDER BY day) AS close_price
    FROM {DAYS} LEFT JOIN {TRADES} ON sold_at::DATE = day GROUP BY day
"""

PRICE_OUTLIERS = f"""
    SELECT transaction_id, token_id, sold_at, price, days.day_median::DOUBLE AS day_median,
           if(price > days.day_median, 'high', 'low') AS direction
    FROM {TRADES} JOIN {DAY_MEDIANS} AS days ON sold_at::DATE = day
    WHERE price > 5 * days.day_median OR 5 * price < days.day_median
"""

RARITY_PRICE_BANDS = f"""
    SELECT {SALE_MONTH}, if(rarity_rank > 0, (rarity_rank - 1) // 1000 + 1, 0) AS rarity_band,
           count(*) AS sale_count, count(DISTINCT token_id) AS token_count,
           sum(price)::DECIMAL(30, 2) AS total_volume, {_median_sql("price")}::DOUBLE AS median_price
    FROM {TRADES} LEFT JOIN {CURRENT_FETCHES} USING (token_id) GROUP BY ALL
"""

TRAIT_PREMIUMS = f"""
    SELECT trait_type, trait_value, count(*) AS sale_count, count(DISTINCT token_id) AS token_count,
           exp(avg(ln(ratio))) AS premium
    FROM (
        SELECT token_id, price / exp(avg(ln(price)) OVER (PARTITION BY {month("sold_at")})) AS ratio
        FROM {TRADES} WHERE price > 0
    )
    JOIN {CURRENT_TRAITS} USING (token_id) GROUP BY ALL
"""

_QUOTED_PRICE_PATTERN = rf"^ *{NUMBER_PATTERN} W?ETH \(\${NUMBER_PATTERN}\) *$"
IMPLIED_ETH_RATE = f"""
    SELECT date_trunc('hour', sold_at) AS hour_start, count(*) AS quote_count,
           sum(ether) AS eth_volume, sum(usd) AS usd_volume, sum(usd) / sum(ether) AS usd_per_eth
    FROM (
        SELECT sold_at, {_extract_number_sql(_QUOTED_PRICE_PATTERN, 1)} AS ether, {_extract_number_sql(_QUOTED_PRICE_PATTERN, 2)} AS usd
        FROM {PARSED_ROWS}
    )
    WHERE sold_at IS NOT NULL AND ether > 0 AND usd > 0 GROUP BY ALL
"""

PRICE_UNQUOTED_SALES = f"""
    SELECT transaction_hash, token_id, sold_at, eth_amount, hour_start AS rate_hour,
           eth_amount * usd_per_eth AS usd_price
    FROM (
        SELECT *, {_extract_number_sql(f"^ *{NUMBER_PATTERN} W?ETH *$", 1)} AS eth_amount
        FROM {PARSED_ROWS} WHERE sold_at IS NOT NULL AND eth_amount > 0
    )
    ASOF LEFT JOIN ({IMPLIED_ETH_RATE}) ON sold_at >= hour_start
"""

RESALE_LEDGER = f"""
    SELECT transaction_id, token_id, sold_at, seller_id, buyer_id, price, previous_price, profit,
           held_seconds
    FROM {CHAINED_TRADES} WHERE sale_no > 1
"""

OWNERSHIP_SPELLS = f"""
    WITH numbered AS (
        SELECT *, count(*) FILTER (seller_id IS DISTINCT FROM buyer_id)
            OVER (PARTITION BY token_id ORDER BY sale_no) AS spell_no
        FROM {CHAINED_TRADES}
    )
    SELECT token_id, spell_no, min(buyer_id) AS owner_id, min(sold_at) AS valid_from,
           lead(min(sold_at)) OVER (PARTITION BY token_id ORDER BY spell_no) AS valid_to,
           first(price ORDER BY sale_no) AS cost, count(*) AS sale_count
    FROM numbered GROUP BY token_id, spell_no
"""

TOKEN_PERFORMANCE = f"""
    SELECT token_id, count(*) AS sale_count, count(DISTINCT buyer_id) AS owner_count,
           first(price ORDER BY sale_no) AS first_price, last(price ORDER BY sale_no) AS last_price,
           max(profit) AS best_profit, max(peak - price) AS deepest_fall
    FROM (
        SELECT *, max(price) OVER (PARTITION BY token_id ORDER BY sale_no) AS peak
        FROM {CHAINED_TRADES}
    )
    GROUP BY token_id
"""

HOLDING_PERIODS = f"""
    SELECT {SALE_MONTH},
           CASE WHEN held_seconds < 3600 THEN 'hour'
                WHEN held_seconds < 86400 THEN 'day'
                WHEN held_seconds < 86400 * 7 THEN 'week'
                WHEN held_seconds < 86400 * 30 THEN 'month'
                WHEN held_seconds < 86400 * 365 THEN 'year'
                ELSE 'longer' END AS hold_band,
           count(*) AS resale_count, count(*) FILTER (profit > 0) AS gain_count,
           sum(profit)::DECIMAL(31, 2) AS total_profit, {_median_sql("profit")}::DOUBLE AS median_profit
    FROM {TRANSFERS} GROUP BY ALL
"""

TOKEN_TRAITS = f"""
    SELECT *, count(*) OVER (PARTITION BY trait_type, trait_value) AS token_count,
           token_count / count(DISTINCT token_id) OVER () AS trait_share
    FROM {CURRENT_TRAITS}
"""

METADATA_HISTORY = f"""
    SELECT token_id, row_number() OVER history AS version_no, fetched_at AS valid_from,
           lead(fetched_at) OVER history AS valid_to, image_url, rarity_rank
    FROM (
        FROM {VALID_FETCHES}
        QUALIFY (image_url, rarity_rank) IS DISTINCT FROM
            lag((image_url, rarity_rank)) OVER (PARTITION BY token_id ORDER BY fetched_at, fetch_id)
    )
    WINDOW history AS (PARTITION BY token_id ORDER BY fetched_at, fetch_id)
"""

WALLET_PROFIT = f"""
    SELECT buyer_id AS wallet_id, address, sum(price)::DECIMAL(30, 2) AS spent,
           coalesce(sum(resold_for), 0)::DECIMAL(30, 2) AS proceeds,
           coalesce(sum(resold_for - price), 0)::DECIMAL(31, 2) AS realised_profit,
           count(resold_for) AS resale_count, count(*) FILTER (resold_for IS NULL) AS tokens_held,
           coalesce(sum(price) FILTER (resold_for IS NULL), 0)::DECIMAL(30, 2) AS held_cost
    FROM (
        SELECT *, lead(price) OVER (PARTITION BY token_id ORDER BY sold_at, transaction_id)
            AS resold_for
        FROM {TRADES}
    )
    LEFT JOIN serving_addresses ON address_id = buyer_id GROUP BY ALL
"""

HOLDER_CONCENTRATION = f"""
    WITH owners AS (
        SELECT sale_month, token_id, last(buyer_id ORDER BY sold_at, transaction_id) AS owner_id
        FROM (SELECT DISTINCT {month("day")} AS sale_month FROM {DAYS})
        JOIN {TRADES} ON {month("sold_at")} <= sale_month GROUP BY ALL
    ), holdings AS (
        SELECT sale_month, owner_id, count(*) AS holding FROM owners GROUP BY ALL
    )
    SELECT sale_month, sum(holding)::BIGINT AS token_count, count(*) AS holder_count,
           count(*) FILTER (holding = 1) AS single_holders, max(holding) AS largest_holding,
           list_sum(max(holding, 10)) / sum(holding) AS top_ten_share
    FROM holdings GROUP BY sale_month
"""

BUYER_COHORTS = f"""
    WITH cohorts AS (
        SELECT buyer_id, {month("min(sold_at)")} AS cohort_month,
               count(*) OVER (PARTITION BY cohort_month) AS size
        FROM {TRADES} GROUP BY buyer_id
    )
    SELECT cohort_month, date_diff('month', cohort_month, sold_at)::INT AS months_later,
           count(DISTINCT buyer_id) AS buyer_count, sum(price)::DECIMAL(30, 2) AS total_volume,
           count(DISTINCT buyer_id) / min(size) AS retention
    FROM {TRADES} JOIN cohorts USING (buyer_id) GROUP BY ALL
"""

BUNDLE_PURCHASES = f"""
    SELECT transaction_hash, buyer_id, min(sold_at) AS sold_at, count(*) AS token_count,
           list(token_id ORDER BY token_id) AS token_ids, sum(price)::DECIMAL(30, 2) AS total_price
    FROM (
        FROM {TRADES} QUALIFY row_number() OVER (
            PARTITION BY transaction_hash, buyer_id, token_id ORDER BY transaction_id) = 1
    )
    GROUP BY transaction_hash, buyer_id HAVING count(*) > 1
"""

WALLET_PAIRS = f"""
    SELECT least(seller_id, buyer_id) AS wallet_a, greatest(seller_id, buyer_id) AS wallet_b,
           count(*) FILTER (seller_id < buyer_id) AS a_to_b,
           count(*) FILTER (seller_id > buyer_id) AS b_to_a,
           sum(price)::DECIMAL(30, 2) AS total_volume, count(DISTINCT token_id) AS token_count,
           max(sold_at) AS last_sold_at
    FROM {TRANSFERS} GROUP BY ALL
"""

TRADING_RINGS = f"""
    WITH RECURSIVE links AS (
        SELECT DISTINCT wallet_id, other FROM (
            SELECT token_id, seller_id AS wallet_id, buyer_id AS other FROM {TRANSFERS}
            INTERSECT SELECT token_id, buyer_id, seller_id FROM {TRANSFERS}
        )
    ), reached AS (
        SELECT wallet_id, wallet_id AS origin FROM links GROUP BY wallet_id
        HAVING wallet_id < min(other)
        UNION SELECT other, origin FROM reached JOIN links USING (wallet_id)
    )
    SELECT wallet_id, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_size, link_count
    FROM (SELECT wallet_id, min(origin) AS ring_id FROM reached GROUP BY ALL)
    JOIN (SELECT wallet_id, count(*) AS link_count FROM links GROUP BY ALL) USING (wallet_id)
"""

TOP_BUYER_REACH = f"""
    WITH RECURSIVE steps AS MATERIALIZED (SELECT DISTINCT seller_id, buyer_id FROM {TRANSFERS}),
    reached (wallet_id, hops, source_id) USING KEY (wallet_id) AS (
        (SELECT buyer_id, 0, buyer_id FROM serving_trades
         GROUP BY buyer_id ORDER BY sum(price) DESC, buyer_id LIMIT 5)
        UNION ALL
        SELECT buyer_id, min(hops) + 1, min(source_id)
        FROM reached JOIN steps ON seller_id = wallet_id
        WHERE buyer_id NOT IN (SELECT wallet_id FROM recurring.reached) GROUP BY buyer_id
    )
    SELECT * FROM reached
"""

ROUND_TRIP_SALES = f"""
    SELECT back.transaction_id, back.token_id, back.buyer_id, back.price,
           away.transaction_id AS given_up_id,
           date_diff('second', away.sold_at, back.sold_at) AS away_seconds,
           back.sale_no - away.sale_no - 1 AS sales_between
    FROM {TRANSFERS} AS back
    ASOF JOIN {TRANSFERS} AS away
      ON back.token_id = away.token_id AND back.buyer_id = away.seller_id
     AND back.sale_no > away.sale_no
    WHERE away_seconds <= 2592000
"""

WASH_TRADE_SCORES = f"""
    WITH signals AS (
        SELECT transaction_id, token_id, sold_at, seller_id, buyer_id, price,
               coalesce(seller_id = buyer_id AND held_seconds > 0, false) AS self_trade,
               EXISTS (FROM {TRANSFERS} AS back
                       WHERE back.token_id = sale.token_id AND back.buyer_id = sale.seller_id
                         AND back.seller_id = sale.buyer_id) AS mutual_pair,
               transaction_id IN (SELECT unnest([trip.transaction_id, given_up_id])
                                  FROM ({ROUND_TRIP_SALES}) AS trip) AS round_trip,
               coalesce(price > 3 * day_median, false) AS inflated_price,
               coalesce(seller_id <> buyer_id AND held_seconds < 3600, false) AS quick_resale
        FROM {CHAINED_TRADES} AS sale LEFT JOIN {DAY_MEDIANS} ON sold_at::DATE = day
    )
    SELECT *, 1 - (1 - 0.6 * self_trade::DOUBLE) * (1 - 0.5 * mutual_pair::DOUBLE)
                * (1 - 0.4 * round_trip::DOUBLE) * (1 - 0.3 * inflated_price::DOUBLE)
                * (1 - 0.15 * quick_resale::DOUBLE) AS score
    FROM signals
"""
