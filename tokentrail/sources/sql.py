"""DuckDB reference queries used to test the readers' output.

The HTML and CSV queries use regular expressions that only handle well-formed markup and quoting.
The readers' handling of malformed input is covered by handwritten test cases.
"""

from tokentrail.operators.sql import BATCH_AT, utc
from tokentrail.schemas import RAW_FIELDS, RAW_HEADERS

FIELDS = ", ".join(RAW_FIELDS)
ENTITIES = {
    "&#36;": "$",
    "&quot;": '"',
    "&nbsp;": "\xa0",
    "&hellip;": "…",
    "&amp;": "&",
}


def _strip_markup_sql(markup: str) -> str:
    expr = f"regexp_replace({markup}, '<[^>]*>', '', 'g')"
    for entity, character in ENTITIES.items():
        expr = f"replace({expr}, '{entity}', '{character}')"
    return expr


def _first_match_sql(cell_index: int, pattern: str) -> str:
    return _strip_markup_sql(
        f"regexp_extract_all(cells[{cell_index}], '(?s){pattern}', 1)[1]"
    )


TABLE_ROWS = f"""(
    WITH bodies AS (
        SELECT page_id, crawl_id, regexp_extract_all(
            regexp_extract(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'),
                           '(?s)id="datatable">.*?<tbody>(.*?)</tbody>', 1),
            '(?s)<tr>(.*?)</tr>', 1) AS body
        FROM listing_pages WHERE http_status = 200
    ), numbered AS (
        SELECT page_id, crawl_id, generate_subscripts(body, 1)::INT AS row_no,
               regexp_extract_all(unnest(body), '(?s)<td[^>]*>(.*?)</td>', 1) AS cells
        FROM bodies
    )
    SELECT page_id, crawl_id, row_no,
           {_first_match_sql(2, "hash-tag[^>]*>(.*?)</a>")} AS transaction_hash,
           {_first_match_sql(4, 'showDate"><span>(.*?)</span>')} AS time_text,
           {_first_match_sql(5, '"text-success">(.*?)</span>')} AS action_name,
           {_strip_markup_sql("cells[6]")} AS price_text,
           {_first_match_sql(7, "<span>(.*?)</span>")} AS market_name,
           {_strip_markup_sql("cells[8]")} AS buyer_text,
           {_first_match_sql(8, "data-clipboard-text=.([^>]*).>")} AS buyer,
           {_first_match_sql(10, "<span>([^<]*#[^<]*)</span>")} AS label,
           nullif(split_part(label, '#', 2), '') AS token_text
    FROM numbered WHERE len(cells) >= 10
)"""
ROWS_WITH_BUYER = (
    rf"(FROM {TABLE_ROWS} WHERE NOT regexp_full_match(buyer_text, '\s*-\s*'))"
)
NULLED_FIELDS = ", ".join(f"nullif({field}, '') AS {field}" for field in RAW_FIELDS)
LISTED_SALES = (
    f"(SELECT page_id, crawl_id, row_no, {NULLED_FIELDS} FROM {ROWS_WITH_BUYER})"
)

LISTING_EXTRACT = f"SELECT * EXCLUDE (crawl_id) FROM {LISTED_SALES}"

_UNQUOTED_FIELDS = ", ".join(
    rf"""nullif(replace(regexp_replace(fields[{index}], '(?s)^"(.*)"$', '\1'), '""', '"'), '')"""
    f" AS {field}"
    for index, field in enumerate(RAW_FIELDS, 1)
)
INBOX_FILES = rf"""(
    SELECT file_name,
           regexp_extract_all(ltrim(csv_text, chr(65279)), '(?:"[^"]*"?|[^"\r\n])+') AS records,
           coalesce(records[1] = '{",".join(RAW_HEADERS.values())}', false) AS headed
    FROM inbox_files
)"""
INBOX_RECORDS = f"""(
    SELECT file_name, {_UNQUOTED_FIELDS}
    FROM (
        SELECT file_name, unnest(records[2:]) AS record FROM {INBOX_FILES} WHERE headed
    ), LATERAL (SELECT regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1) AS fields)
    WHERE len(fields) = 7 AND len(string_split(record, '"')) % 2 = 1
)"""

RAW_CSV_SCAN = (
    f"SELECT file_name, {BATCH_AT} AS batch_at, {FIELDS} FROM {INBOX_RECORDS}"
)

LAND_RAW_CSV = f"SELECT {BATCH_AT} AS batch_at, {NULLED_FIELDS} FROM raw_trades"


def _json_string_sql(document: str, path: str) -> str:
    return f"CASE WHEN json_type({document}, '{path}') = 'VARCHAR' THEN {document} ->> '{path}' END"


VALID_FETCHES = f"""(
    WITH replies AS (
        SELECT *, CASE WHEN json_valid(payload) THEN payload END AS reply
        FROM token_payloads WHERE http_status = 200
    ), documents AS (
        SELECT *, {_json_string_sql("reply", "$.metadata")} AS inner_text,
               CASE WHEN json_valid(inner_text) THEN inner_text END AS embedded
        FROM replies
    )
    SELECT requested_token AS token_id, fetch_id, {utc("fetched_at")} AS fetched_at, embedded,
           {_json_string_sql("reply", "$.token_id")} AS stated_token,
           coalesce(nullif({_json_string_sql("embedded", "$.image")}, ''),
                    {_json_string_sql("reply", "$.normalized_metadata.image")}) AS stated_image,
           if(starts_with(stated_image, 'ipfs://'),
              replace(stated_image, 'ipfs://', 'https://ipfs.io/ipfs/'), stated_image) AS image_url,
           CASE WHEN json_type(reply, '$.rarity_rank') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(reply ->> '$.rarity_rank' AS INT) END AS rarity_rank
    FROM documents WHERE stated_token <> ''
)"""
CURRENT_FETCHES = f"""(
    FROM {VALID_FETCHES}
    QUALIFY row_number() OVER (PARTITION BY token_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)"""
CURRENT_TRAITS = f"""(
    SELECT DISTINCT token_id, {_json_string_sql("entry", "$.trait_type")} AS trait_type,
           entry ->> '$.value' AS trait_value
    FROM (
        SELECT token_id, unnest(json_extract(embedded, '$.attributes[*]')) AS entry
        FROM {CURRENT_FETCHES}
    )
    WHERE json_type(entry, '$.value') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
      AND trait_type <> '' AND trait_value <> ''
)"""
TOKEN_METADATA_COLUMNS = (
    "image_url, coalesce(nullif(rarity_rank, 0)::VARCHAR, 'N/A') AS rarity_text"
)

TOKEN_METADATA = f"""
    SELECT fetch_id, stated_token AS token_id, image_url, rarity_rank FROM {VALID_FETCHES}
"""

TOKEN_DETAILS = f"""
    SELECT stated_token AS token_id, fetch_id, image_url, rarity_rank, (
        SELECT coalesce(list_sort(list(struct_pack(trait_type, trait_value))), [])
        FROM {CURRENT_TRAITS} AS traits WHERE traits.token_id = 42
    ) AS attributes
    FROM {CURRENT_FETCHES} AS fetches WHERE fetches.token_id = 42
"""
