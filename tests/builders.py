"""Builders for small test inputs. All hashes, wallets and names are synthetic."""

from datetime import UTC, datetime
from decimal import Decimal
from html import escape

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tokentrail.schemas import TABLE_SCHEMAS


def at(text: str) -> datetime:
    """Parse an ISO timestamp into a naive datetime, matching the output of `collect_rows`."""
    return datetime.fromisoformat(text)


def parse_utc(text: str) -> datetime:
    return at(text).replace(tzinfo=UTC)


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows: list[tuple], schema: str):
    """Create a DataFrame from `rows`. `schema` is a known table name or a DDL string."""
    return spark.createDataFrame(
        make_arrow_table(rows, TABLE_SCHEMAS.get(schema, schema))
    )


def make_batch_name(day: int, hour: int = 1) -> str:
    return f"transactions_202501{day:02d}_{hour:02d}0000.csv"


def raw_row(
    time="2025-01-01 00:00:00",
    buyer="ann",
    token="1",
    price="1.5 ETH ($100.00)",
    *,
    file=make_batch_name(2),
    hash="h",
    market="Bazaar",
    action="Bought",
) -> tuple:
    return file, hash, time, action, price, market, buyer, token


def make_trade(
    number: int, time: str, token: int, buyer: int, price, market: int = 1
) -> tuple:
    return number, f"h{number}", at(time), 1, buyer, token, Decimal(price), market


def make_listing_row(hash, time, action, price, market, buyer, token) -> str:
    """Render a sale as an HTML table row in the listing page's standard markup."""
    hash, time, action, price, market, token = (
        escape(value or "", quote=False)
        for value in (hash, time, action, price, market, token)
    )
    wallet = (
        "-"
        if buyer is None
        else f'<a class="js-clipboard" data-clipboard-text="{buyer}"></a>'
    )
    cells = [
        "",
        f'<a class="hash-tag text-truncate">{hash}</a>',
        '<span class="badge text-success">Filled</span>',
        f'<div class="showDate"><span>{time}</span></div>',
        f'<span class="text-success">{action}</span>',
        price,
        f'<img src="m.svg"><span>{market}</span>',
        wallet,
        "1",
        '<a><div class="hash-tag text-truncate">'
        f"<span>Set</span><span>No #{token}</span></div></a>",
    ]
    return "<tr>" + "".join(f"<td>{cell}</td>" for cell in cells) + "</tr>"


def make_listing_page(rows: list[str]) -> str:
    header = "<thead><tr><th></th></tr></thead>"
    return f'<html><table id="datatable">{header}<tbody>{"".join(rows)}</tbody></table>'


def make_page_row(
    page_id: int, html: str | None, status: int | None = 200, crawl=1, number=1
) -> tuple:
    return (
        page_id,
        crawl,
        number,
        at("2025-01-01"),
        status,
        f"/sales?page={number}",
        html,
    )
