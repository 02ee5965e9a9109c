"""Test extracting sales from listing pages. All HTML is synthetic, and much of it is malformed."""

import time
import tracemalloc

import pytest

from tests.builders import make_df, make_listing_page, make_listing_row, make_page_row
from tests.comparing import collect_rows
from tokentrail.sources.listing_markup import parse_listed_sales
from tokentrail.sources.listings import extract_sales, extract_table_rows

SALE = (
    "0xh",
    "2025-01-01 10:00:00",
    "Bought",
    "1.5 ETH ($9.99)",
    "Bazaar",
    "0xann",
    "42",
)
ROW = make_listing_row(*SALE)
EXPECTED_VALUES = (*SALE[:5], "", "0xann", "No #42")
FIELD_NAMES = (
    "hash",
    "time",
    "action",
    "price",
    "market",
    "buyer_text",
    "buyer",
    "label",
)


def get_changed_fields(old: str, new: str) -> dict:
    """Return the parsed fields that change when `old` is replaced with `new` in the row's HTML."""
    assert old in ROW
    ((_, *values),) = parse_listed_sales(make_listing_page([ROW.replace(old, new)]))
    return {
        name: value
        for name, value, baseline in zip(FIELD_NAMES, values, EXPECTED_VALUES)
        if value != baseline
    }


@pytest.mark.parametrize(
    "html",
    [
        make_listing_page([ROW]),
        f"<table id=datatable>{ROW}",
        f"<TABLE ID='datatable'>{ROW.replace('<td', '<TD').replace('class=', 'CLASS = ')}</TABLE>",
        make_listing_page([ROW.replace("</td>", "").replace("</tr>", "")]),
        make_listing_page(
            [f"<!-- {ROW} -->", ROW, f"<script>var row = '{ROW}';</script>"]
        ),
        f'<table id="datatable2">{ROW}</table>{make_listing_page([ROW])}<table>{ROW}</table>',
        f'<table data-id="datatable" title=\' id="datatable"\'>{ROW}</table>{make_listing_page([ROW])}',
        f"<table><tr><td>{make_listing_page([ROW])}</td></tr>{ROW}</table>",
        f'<table id="datatable"><thead>{ROW}<tbody>{ROW}<tfoot>{ROW}</table>',
        make_listing_page(
            [ROW.replace("<td>1</td>", f"<td><table>{ROW}</table></td>")]
        ),
        make_listing_page(
            [ROW.replace("<td></td>", '<td><i title="a > b</td><td>"></td>')]
        ),
        f"<!DOCTYPE html><![if old]><?x?></table></td>{make_listing_page([ROW])}<!-- {ROW}",
    ],
)
def test_parses_only_sales_table_body_rows(html):
    assert list(parse_listed_sales(html)) == [(1, *EXPECTED_VALUES)]


@pytest.mark.parametrize(
    "html", ["", "<p>Busy", make_listing_page([]), f"<table>{ROW}</table>", ROW]
)
def test_pages_without_sales_yield_no_rows(html):
    assert not list(parse_listed_sales(html))


@pytest.mark.parametrize(
    ("old", "new", "expected"),
    [
        ("1.5 ETH ($9.99)", "1<b>.</b>5 ETH <i><i>(&#36;9<!-- x -->.99)</i></i>", {}),
        ("1.5 ETH", " 1 < 2&nbsp;ETH\n", {"price": " 1 < 2\xa0ETH\n ($9.99)"}),
        ("Bazaar", "A &amp;amp; <span>B</span> C", {"market": "A &amp; B C"}),
        ("Bazaar</span>", "Bazaar<br/> Two", {"market": "Bazaar Two"}),
        ("<span>Bazaar</span>", "<b><span>Bazaar</b> Two</i><span>Three</span>", {}),
        ("<span>Bazaar</span>", "Bazaar", {"market": None}),
        (
            '<a class="hash-tag text-truncate">',
            '<a class="text-truncate\tx hash-tag">',
            {},
        ),
        ('<a class="hash-tag text-truncate">', '<a class="hash-tag">', {"hash": None}),
        (
            '<span class="text-success">',
            '<span class="text-success-soft">',
            {"action": None},
        ),
        ('<div class="showDate">', '<span>now</span><div class="showDate"><p>', {}),
        (
            '<div class="showDate"><span>',
            '<div class="showDate"></div><span>',
            {"time": None},
        ),
        ('"0xann"', "'a&quot;b' data-clipboard-text=second", {"buyer": 'a"b'}),
        ('<a class="js-clipboard"', '<input class="js-clipboard"', {}),
        ("data-clipboard-text", "data-text", {"buyer": None}),
        ("<a><div", "<b><div", {"label": None}),
    ],
)
def test_parses_fields_from_irregular_html(old, new, expected):
    assert get_changed_fields(old, new) == expected


@pytest.mark.parametrize(
    "junk", ["<a b=", '<a b="', "<", "<!--", "<script>", "<b>", "</b>", "&"]
)
def test_parses_malformed_html_in_linear_time(junk):
    start_time = time.thread_time()
    list(parse_listed_sales(make_listing_page([ROW.replace("Bazaar", junk * 100_000)])))
    assert time.thread_time() - start_time < 5


def test_extract_sales_preserves_row_numbers_and_skips_failed_pages(spark):
    missing_buyer_row = make_listing_row(*SALE[:5], None, "42").replace(
        ">-<", "> <i>-</i>\n<"
    )
    blank_row = make_listing_row("", "", "", "", "", "", "")
    html = make_listing_page(
        ["<tr><td>Advert</td></tr>", missing_buyer_row, ROW, ROW, blank_row]
    )
    pages = [
        make_page_row(1, html),
        make_page_row(2, html, 503),
        make_page_row(3, html, None),
        make_page_row(4, None),
    ]
    sales_df = extract_sales(make_df(spark, pages, "listing_pages")).drop("crawl_id")
    assert collect_rows(sales_df) == [(1, 3, *SALE), (1, 4, *SALE), (1, 5, *[None] * 7)]


def test_large_batch_is_decoded_one_page_at_a_time(spark, monkeypatch):
    html = make_listing_page([ROW] * 3) + "x" * 30_000
    pages_df = make_df(
        spark, [make_page_row(page_id, html) for page_id in range(700)], "listing_pages"
    )
    batches = (
        pages_df["page_id", "crawl_id", "html"].toArrow().combine_chunks().to_batches()
    )
    parsers = {}
    original_map_in_arrow = type(pages_df).mapInArrow

    def capture_parser(df, parser, schema):
        parsers[df.sparkSession] = parser
        return original_map_in_arrow(df, parser, schema)

    monkeypatch.setattr(type(pages_df), "mapInArrow", capture_parser)
    extract_table_rows(pages_df)
    tracemalloc.start()
    try:
        row_count = sum(map(len, parsers[spark](iter(batches))))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert row_count == 2100 and peak_bytes < 700 * len(html) / 3


def test_large_page_is_parsed_one_row_at_a_time():
    html = make_listing_page([ROW.replace("0xann", f"0x{i}") for i in range(3000)])
    tracemalloc.start()
    try:
        row_count = sum(
            sale[7] == f"0x{i}" for i, sale in enumerate(parse_listed_sales(html))
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert row_count == 3000 and peak_bytes < 1_000_000
