"""DuckDB reference queries used to test the output of cleaning and the data quality audits."""

from tokentrail.operators.sql import (
    BATCH_AT,
    PARSED_ROWS,
    SERVING_ROWS,
    TRADES,
    WAREHOUSE_ROWS,
    cleaned,
    loose,
    parsed_rows,
    utc,
)
from tokentrail.plans.sql import ALL_FACTS, COMPACT_SALES, DIMENSIONS, FACT_KEY, LOOKUPS
from tokentrail.sources.sql import (
    CURRENT_FETCHES,
    FIELDS,
    INBOX_FILES,
    INBOX_RECORDS,
    LISTED_SALES,
)

CLEAN_SERVING = f"SELECT * FROM {SERVING_ROWS}"

CLEAN_WAREHOUSE = f"SELECT * FROM {WAREHOUSE_ROWS}"

REJECT_REASONS = " UNION ALL ".join(f"""
    SELECT '{profile}' AS profile, file_name, {profile} AS outcome, count(*) AS row_count
    FROM {PARSED_ROWS} GROUP BY ALL
    """ for profile in ("serving", "warehouse"))

RECONCILE_PROFILES = f"""
    SELECT sold_at::DATE AS sale_day,
           count(*) FILTER (serving = warehouse) AS both_rows,
           count(*) FILTER (warehouse <> 'kept') AS serving_only_rows,
           count(*) FILTER (serving <> 'kept') AS warehouse_only_rows,
           coalesce(sum(serving_price) FILTER (serving = 'kept'), 0)::DOUBLE AS serving_volume,
           coalesce(sum(warehouse_price) FILTER (warehouse = 'kept'), 0) AS warehouse_volume
    FROM {PARSED_ROWS} WHERE 'kept' IN (serving, warehouse) GROUP BY ALL
"""

RECOVER_ROUND_PRICES = f"""
    SELECT file_name, transaction_hash, sold_at, action_name, serving_price AS price, market_name,
           buyer, token_id
    FROM {PARSED_ROWS}
    WHERE serving = 'excluded_price' AND sold_at IS NOT NULL AND serving_price IS NOT NULL
      AND NOT contains(price_text, 'EDC') AND NOT regexp_matches(price_text, '^ *[0,.]+ W?ETH')
"""

DEDUPE_SALES = f"""
    SELECT transaction_hash, token_id, sold_at, lower(buyer) AS buyer, min(file_name) AS first_file,
           first(price ORDER BY file_name, price) AS price, count(*) AS copy_count,
           count(DISTINCT file_name) AS file_count, count(DISTINCT price) AS price_count
    FROM {SERVING_ROWS} WHERE transaction_hash IS NOT NULL AND token_id IS NOT NULL GROUP BY ALL
"""


def _count_where_sql(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def _count_duplicates_sql(key: str, condition: str = "true") -> str:
    return (
        f"count(*) FILTER ({condition}) - count(DISTINCT ({key})) FILTER ({condition})"
    )


_BATCH_RULES = {
    "hash_null": _count_where_sql("transaction_hash IS NULL"),
    "action_null": _count_where_sql("action_name IS NULL"),
    "market_null": _count_where_sql("market_name IS NULL"),
    "token_null": _count_where_sql("token_id IS NULL"),
    "hash_too_long": _count_where_sql("length(transaction_hash) > 255"),
    "buyer_too_long": _count_where_sql("length(buyer) > 255"),
    "action_too_long": _count_where_sql("length(action_name) > 25"),
    "market_too_long": _count_where_sql("length(market_name) > 25"),
    "price_negative": _count_where_sql("price < 0"),
    "fact_key_repeated": _count_duplicates_sql(
        FACT_KEY, "token_id || market_name || action_name IS NOT NULL"
    ),
}
CHECK_BATCH_CONSTRAINTS = f"WITH sales AS MATERIALIZED {SERVING_ROWS}" + " UNION ALL ".join(
    f"SELECT '{rule}' AS rule, {count_expr} AS violations, count(*) AS checked_rows FROM sales"
    for rule, count_expr in _BATCH_RULES.items()
)


def _member_rules(
    id_column: str, member: str, unique_key: str, max_length: int
) -> dict[str, str]:
    return {
        "null_value": _count_where_sql(f"{id_column} IS NULL OR {member} IS NULL"),
        "id_repeated": _count_duplicates_sql(id_column),
        "member_repeated": _count_duplicates_sql(unique_key),
        "too_long": _count_where_sql(f"length({member}) > {max_length}"),
    }


_STORE_RULES = {
    "serving_trades": {
        "null_value": _count_where_sql(
            "transaction_id || transaction_hash || sold_at || action_id || buyer_id || token_id"
            " || price || market_id IS NULL"
        ),
        "id_repeated": _count_duplicates_sql("transaction_id"),
        "too_long": _count_where_sql("length(transaction_hash) > 255"),
        "buyer_missing": _count_where_sql(
            "buyer_id NOT IN (SELECT address_id FROM serving_addresses)"
        ),
        "market_missing": _count_where_sql(
            "market_id NOT IN (SELECT market_id FROM serving_markets)"
        ),
        "action_missing": _count_where_sql(
            "action_id NOT IN (SELECT action_id FROM serving_actions)"
        ),
        "price_negative": _count_where_sql("price < 0"),
        "sale_repeated": _count_duplicates_sql(
            "transaction_hash, token_id, sold_at, buyer_id"
        ),
    },
    **{
        table: _member_rules(id_column, member, loose(member), max_length)
        for table, id_column, member, _, max_length in LOOKUPS.values()
    },
    **{
        table: _member_rules(id_column, member, member, max_length)
        for table, id_column, member, _, max_length in DIMENSIONS.values()
    },
}
CHECK_STORE_CONSTRAINTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{rule}' AS rule, {count_expr} AS violations FROM {table}"
    for table, rules in _STORE_RULES.items()
    for rule, count_expr in rules.items()
    if (table, rule) != ("time_dim", "too_long")
)

CRAWL_AUDIT = f"""
    WITH fetches AS (
        SELECT crawl_id, count(*) AS fetch_count, count(*) FILTER (NOT good) AS failed_fetches,
               greatest(max(page_no), 0) - count(DISTINCT page_no) FILTER (good AND page_no > 0)
                   AS missing_pages
        FROM (
            SELECT *, coalesce(http_status = 200 AND html IS NOT NULL, false) AS good
            FROM listing_pages
        )
        GROUP BY ALL
    ), listed AS (
        SELECT file_name AS crawl_id, count(*) AS sales, {_count_duplicates_sql(FIELDS)} AS repeats,
               min(sold_at) AS oldest_sale, max(sold_at) AS newest_sale
        FROM {parsed_rows(f"(SELECT crawl_id AS file_name, {FIELDS} FROM {LISTED_SALES})")} GROUP BY ALL
    )
    SELECT fetches.*, coalesce(sales, 0) AS listed_rows, coalesce(repeats, 0) AS repeated_rows,
           oldest_sale, newest_sale
    FROM fetches LEFT JOIN listed USING (crawl_id)
"""

VALIDATE_CSV_FILES = f"""
    WITH good AS MATERIALIZED {INBOX_RECORDS}, counted AS (
        SELECT *,
               (SELECT count(*) FROM good WHERE good.file_name = file.file_name) AS good_rows,
               (SELECT count(*) FROM {cleaned("good", "warehouse")} AS kept
                WHERE kept.file_name = file.file_name) AS loadable_rows
        FROM {INBOX_FILES} AS file
    )
    SELECT file_name,
           CASE WHEN coalesce(len(records), 0) = 0 THEN 'empty'
                WHEN NOT headed THEN 'bad_header'
                WHEN len(records) = 1 THEN 'no_rows'
                WHEN len(records) - 1 > good_rows THEN 'damaged'
                ELSE 'ok' END AS verdict,
           good_rows, if(headed, len(records) - 1 - good_rows, 0) AS bad_rows, loadable_rows
    FROM counted
"""

BATCH_CALENDAR = f"""
    WITH stamped AS (SELECT *, {BATCH_AT} AS stamp FROM {PARSED_ROWS}), days AS (
        SELECT unnest(generate_series(min(stamp)::DATE, max(stamp)::DATE, INTERVAL 1 DAY))::DATE
            AS batch_day
        FROM stamped
    )
    SELECT batch_day, count(DISTINCT file_name) AS file_count, count(file_name) AS row_count,
           count(*) FILTER (warehouse = 'kept') AS clean_rows, min(stamp) AS first_stamp,
           max(stamp) AS last_stamp
    FROM days LEFT JOIN stamped ON stamp::DATE = batch_day GROUP BY ALL
"""

LATE_SALES_AUDIT = f"""
    WITH sales AS MATERIALIZED {SERVING_ROWS}, seen AS MATERIALIZED (
        SELECT file_name, transaction_hash, token_id, sold_at FROM sales
        UNION ALL SELECT '', transaction_hash, token_id, sold_at FROM {TRADES}
    ), marked AS (
        SELECT *, (SELECT max(sold_at) FROM seen WHERE seen.file_name < sale.file_name) AS mark_at,
               NOT EXISTS (
                   FROM seen WHERE seen.file_name < sale.file_name AND seen.sold_at = sale.sold_at
                    AND seen.transaction_hash IS NOT DISTINCT FROM sale.transaction_hash
                    AND seen.token_id IS NOT DISTINCT FROM sale.token_id) AS unseen
        FROM sales AS sale
    )
    SELECT file_name, mark_at,
           count(*) FILTER (mark_at IS NULL OR sold_at > mark_at) AS fresh_rows,
           count(*) FILTER (sold_at = mark_at) AS same_second_rows,
           count(*) FILTER (sold_at < mark_at) AS late_rows,
           count(*) FILTER (sold_at <= mark_at AND unseen) AS lost_rows,
           coalesce(sum(price) FILTER (sold_at <= mark_at AND unseen), 0)::DECIMAL(30, 2)
               AS lost_volume
    FROM marked GROUP BY ALL
"""


def _lowest_prices_sql(sales: str) -> str:
    return f"""(
        SELECT transaction_hash, token_id, sold_at, lower(buyer) AS buyer, min(price) AS price
        FROM {sales} GROUP BY ALL
    )"""


RECONCILE_STORES = f"""
    SELECT sold_at::DATE AS sale_day, count(served.price + fact.price) AS in_both,
           count(*) FILTER (fact.price IS NULL) AS serving_only,
           count(*) FILTER (served.price IS NULL) AS warehouse_only,
           count(*) FILTER (abs(served.price - fact.price) > 0.006) AS price_differs
    FROM {_lowest_prices_sql(f"({COMPACT_SALES})")} AS served
    FULL JOIN {_lowest_prices_sql(ALL_FACTS)} AS fact USING (transaction_hash, token_id, sold_at, buyer)
    GROUP BY ALL
"""

STALE_METADATA = f"""
    WITH sold AS (
        SELECT token_id, count(*) AS sale_count, max(sold_at) AS last_sold_at
        FROM {TRADES} GROUP BY ALL
    ), tried AS (
        SELECT requested_token AS token_id, max({utc("fetched_at")}) AS last_tried_at
        FROM token_payloads GROUP BY ALL
    )
    SELECT sold.*, last_tried_at, fetched_at AS last_found_at,
           CASE WHEN last_tried_at IS NULL THEN 'never_requested'
                WHEN fetched_at IS NULL THEN 'never_found'
                ELSE 'sold_since' END AS reason
    FROM sold LEFT JOIN tried USING (token_id) LEFT JOIN {CURRENT_FETCHES} USING (token_id)
    WHERE fetched_at IS NULL OR fetched_at < last_sold_at
"""
