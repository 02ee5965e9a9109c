"""DuckDB reference SQL for cleaning, intervals and ownership, shared by the other `sql` modules.

Each package's `sql` module defines its queries' expected results in simple SQL that is not tuned
for scale. Tests compare the Spark jobs against it. Timestamps are timezone-naive UTC.
"""


def utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def month(column: str) -> str:
    return f"date_trunc('month', {column})::DATE"


def loose(column: str) -> str:
    return f"lower(strip_accents({column}))"


def mean_price(total: str, count: str) -> str:
    """Build SQL for `total / count`, rounded half up to six decimals using integer arithmetic."""
    micros = f"(2 * abs({total} * 100)::HUGEINT * 10000 + {count}) // (2 * nullif({count}, 0))"
    return f"coalesce(sign({total}) * ({micros}) / 1e6, 0)"


def intervals(as_of: str) -> str:
    return f"""(
        SELECT interval_code,
               coalesce(TIMESTAMP '{as_of}' - to_days(days), '-infinity') AS starts_at
        FROM (VALUES (0, 7), (1, 30), (2, 365), (3, NULL)) AS codes (interval_code, days)
    )"""


def parsed_rows(raw: str) -> str:
    """Build SQL that nulls empty strings, parses values and adds each profile's cleaning status."""
    return rf"""(
        WITH fields AS (
            SELECT file_name, nullif(COLUMNS(* EXCLUDE (file_name)), '') AS "\0" FROM {raw}
        ), amounts AS (
            SELECT *,
                CASE WHEN regexp_full_match(
                        time_text, ' *\d{{4}}-\d\d-\d\d[ T]([01]?\d|2[0-3]):[0-5]\d:[0-5]\d *')
                     AND NOT regexp_matches(time_text, '^ *0000')
                     THEN try_strptime(replace(trim(time_text), 'T', ' '), '%Y-%m-%d %H:%M:%S')
                END AS sold_at,
                CASE WHEN regexp_full_match(token_text, ' *\d{{1,18}} *')
                     THEN trim(token_text)::BIGINT END AS token_id,
                CASE WHEN contains(price_text, '(') AND contains(price_text, '$')
                     THEN replace(regexp_extract(price_text, '(?s)\(\$(.*?)\)', 1), ',', '')
                     WHEN contains(price_text, 'USD')
                     THEN regexp_replace(price_text, '[^0-9.]', '', 'g')
                END AS found,
                CASE WHEN regexp_full_match(found, '-?\d*\.?\d*') AND regexp_matches(found, '\d')
                     THEN found END AS amount,
                try_cast(amount AS DECIMAL(20, 2)) AS serving_price,
                try_cast(replace(
                    CASE WHEN contains(price_text, '($')
                         THEN regexp_extract(price_text, '\(\$([0-9,]+\.[0-9]+)\)', 1)
                         WHEN contains(price_text, 'USD')
                         THEN regexp_extract(price_text, '[0-9,]+\.[0-9]+')
                    END, ',', '') AS DOUBLE) AS warehouse_price,
                regexp_matches(price_text, '0 W?ETH|EDC') AS excluded
            FROM fields
        )
        SELECT *,
            CASE WHEN price_text || buyer IS NULL THEN 'missing_field'
                 WHEN excluded THEN 'excluded_price'
                 WHEN sold_at IS NULL THEN 'bad_time'
                 WHEN serving_price IS NULL THEN 'no_amount'
                 ELSE 'kept' END AS serving,
            CASE WHEN transaction_hash || time_text || action_name || price_text || market_name
                      || buyer || token_text IS NULL THEN 'missing_field'
                 WHEN excluded THEN 'excluded_price'
                 WHEN sold_at IS NULL THEN 'bad_time'
                 WHEN token_id IS NULL THEN 'bad_token'
                 WHEN warehouse_price IS NULL THEN 'no_amount'
                 ELSE 'kept' END AS warehouse
        FROM amounts
    )"""


def cleaned(raw: str, profile: str) -> str:
    return f"""(
        SELECT file_name, transaction_hash, sold_at, action_name, {profile}_price AS price,
               market_name, buyer, token_id
        FROM {parsed_rows(raw)} WHERE {profile} = 'kept'
    )"""


def events(raw: str) -> str:
    return f"""(
        SELECT token_id, sold_at, buyer FROM {parsed_rows(raw)}
        WHERE token_id IS NOT NULL AND sold_at IS NOT NULL
    )"""


def ownership_chain(raw: str) -> str:
    return f"""(
        SELECT *,
               lag(buyer) OVER (PARTITION BY token_id ORDER BY sold_at, buyer NULLS FIRST) AS seller
        FROM (SELECT DISTINCT * FROM {events(raw)})
    )"""


BATCH_AT = "strptime(file_name[14:28], '%Y%m%d_%H%M%S')"
STORE_INTERVALS = intervals("2024-12-21")

PARSED_ROWS = parsed_rows("raw_trades")
SERVING_ROWS = cleaned("raw_trades", "serving")
WAREHOUSE_ROWS = cleaned("raw_trades", "warehouse")
EVENTS = events("raw_trades")
ROWS_WITH_SELLERS = f"""(
    SELECT * FROM {WAREHOUSE_ROWS} JOIN {ownership_chain("raw_trades")} USING (token_id, sold_at, buyer)
)"""
LATEST_DAY_ROWS = """(
    SELECT * FROM raw_trades WHERE file_name[:21] = (SELECT max(file_name)[:21] FROM raw_trades)
)"""

TRADES = f"(SELECT * REPLACE ({utc('sold_at')} AS sold_at) FROM serving_trades)"
CHAINED_TRADES = f"""(
    SELECT *,
           lag(buyer_id) OVER history AS seller_id,
           lag(price) OVER history AS previous_price,
           lag(market_id) OVER history AS previous_market_id,
           price - lag(price) OVER history AS profit,
           date_diff('second', lag(sold_at) OVER history, sold_at) AS held_seconds,
           row_number() OVER history AS sale_no,
           count(*) OVER (PARTITION BY token_id, sold_at) AS tie_size
    FROM {TRADES}
    WINDOW history AS (PARTITION BY token_id ORDER BY sold_at, transaction_id)
)"""
