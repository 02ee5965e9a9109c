"""Parse a listing page in Python, since Spark's XPath functions reject HTML that is not valid XML.

The parser makes a single pass without building a DOM, buffering only one table row's tags and
text. Elements are index ranges into that buffer. Most tags repeat verbatim in every row, so parsed
tags are kept in an LRU cache.
"""

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Sale field locators: the table's ID, then a (1-based cell index, CSS selector) pair per field.
TABLE_ID = "datatable"
CELL_COUNT = 10
HASH = (2, ".hash-tag.text-truncate")
TIME = (4, ".showDate span")
ACTION = (5, ".text-success")
PRICE = (6, "")
MARKET = (7, "span")
BUYER_CELL = (8, "")
BUYER = (8, ".js-clipboard")
BUYER_ATTRIBUTE = "data-clipboard-text"
LABEL = (10, "a .hash-tag.text-truncate span")

TAG_CACHE_SIZE = 512

# HTML void elements (which never have content) and table structure elements.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
TABLE_TAGS = frozenset("table caption colgroup thead tbody tfoot tr td th".split())

# Comments, scripts and styles are matched as single tokens, so their contents are ignored.
MARKUP = re.compile(
    r"""(<(?: (?:script|style)(?=[\s/>]) .*? (?:</(?:script|style)\s*>|\Z)
            | /?[a-z] (?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?)*+ >?
            | !--.*?(?:-->|\Z)
            | [!?/][^>]*+>? ))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
TAG_NAME = re.compile(
    r"<(/?)(?!(?:script|style)[\s/>])([a-z][^\s/>]*)", re.ASCII | re.IGNORECASE
)
ATTRIBUTE = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.ASCII
)


class Tag(NamedTuple):
    name: str
    is_end: bool
    attributes: dict[str, str]
    # Simple selectors that match this tag: its name and each class prefixed with a dot.
    traits: frozenset[str]


def read_tag(markup: str) -> Tag | None:
    """Parse `markup` as a start or end tag; return None for comments, scripts and similar."""
    name_match = TAG_NAME.match(markup)
    if name_match is None:
        return None
    name, attributes = name_match[2].lower(), {}
    for key, *value in ATTRIBUTE.findall(markup, name_match.end()):
        attributes.setdefault(key.lower(), unescape("".join(value)))
    classes = [f".{class_name}" for class_name in attributes.get("class", "").split()]
    return Tag(name, bool(name_match[1]), attributes, frozenset([name, *classes]))


# Each selector split into required traits per step: ancestors (outermost first), then the target.
SELECTOR_STEPS = {
    selector: [frozenset(re.findall(r"\.?[^.]+", step)) for step in selector.split()]
    for _, selector in (HASH, TIME, ACTION, PRICE, MARKET, BUYER, LABEL)
}


class Cell:
    """A table cell's tags and text. An element is the index range from its start to its end tag."""

    def __init__(self) -> None:
        self.tags: list[Tag | None] = []
        self.text_after: list[str] = []

    def text(self, element: range) -> str:
        return "".join(map(unescape, self.text_after[element.start : element.stop]))

    def select(self, selector: str) -> list[range]:
        """Return the elements matching a descendant selector; an empty one selects the cell."""
        cell = range(len(self.tags))
        steps = SELECTOR_STEPS[selector]
        if not steps:
            return [cell]
        # Stacks tracking each open element's name, start index and count of matched ancestor steps.
        open_names, starts, match_counts = [], [], [0]
        ends = {}
        for index in cell[1:]:
            tag = self.tags[index]
            if tag is None:
                continue
            if not tag.is_end:
                matches = steps[match_counts[-1]] <= tag.traits
                is_last = match_counts[-1] == len(steps) - 1
                if matches and is_last:
                    ends[index] = index if tag.name in VOID_TAGS else cell.stop
                if tag.name not in VOID_TAGS:
                    open_names.append(tag.name)
                    starts.append(index)
                    match_counts.append(match_counts[-1] + (matches and not is_last))
            elif tag.name in open_names:
                closed_name = None
                while closed_name != tag.name:
                    closed_name, start, _ = (
                        open_names.pop(),
                        starts.pop(),
                        match_counts.pop(),
                    )
                    if start in ends:
                        ends[start] = index
        return [range(start, end) for start, end in ends.items()]


def _pieces(html: str) -> Iterator[tuple[Tag | None, bool, str]]:
    """Tokenize HTML into (tag, is_structural, trailing text) tuples.

    A tag is structural if it defines the layout of the sales table rather than a nested table.
    """
    parse_tag = lru_cache(TAG_CACHE_SIZE)(read_tag)
    tag, is_structural, end, depth = None, False, 0, 0
    for markup in MARKUP.finditer(html):
        yield tag, is_structural, html[end : markup.start()]
        tag = parse_tag(markup[0])
        is_structural = False
        end = markup.end()
        if tag is None or tag.name not in TABLE_TAGS:
            continue
        if tag.name == "table" and not tag.is_end:
            depth += bool(depth or tag.attributes.get("id") == TABLE_ID)
        elif depth:
            is_structural = depth == 1
            depth -= tag.name == "table"
    yield tag, is_structural, html[end:]
    yield parse_tag("</table>"), True, ""


def _parse_body_rows(html: str) -> Iterator[list[Cell]]:
    """Yield the cells of each body row in the sales table. End tags are optional."""
    cells, cell, in_body = None, None, True
    for tag, is_structural, text in _pieces(html):
        if is_structural:
            cell = None
            if tag.name not in ("td", "th"):
                if cells is not None:
                    yield cells
                if tag.name != "tr":
                    in_body = tag.is_end or tag.name not in ("thead", "tfoot")
                cells = [] if tag.name == "tr" and in_body and not tag.is_end else None
            elif cells is not None and not tag.is_end:
                cells.append(cell := Cell())
        if cell is not None:
            cell.tags.append(tag)
            cell.text_after.append(text)


def _extract_texts(cells: list[Cell], place: tuple[int, str]) -> Iterator[str]:
    cell = cells[place[0] - 1]
    return map(cell.text, cell.select(place[1]))


def parse_listed_sales(html: str) -> Iterator[tuple]:
    """Yield one tuple per complete body row.

    The fields are row number, hash, time, action, price, market, buyer cell text, buyer and label.
    """
    for row_no, cells in enumerate(_parse_body_rows(html), 1):
        if len(cells) < CELL_COUNT:
            continue
        locators = (HASH, TIME, ACTION, PRICE, MARKET, BUYER_CELL)
        texts = [next(_extract_texts(cells, locator), None) for locator in locators]
        buyer_cell = cells[BUYER[0] - 1]
        buyer_tags = (
            buyer_cell.tags[element.start] for element in buyer_cell.select(BUYER[1])
        )
        buyers = (tag.attributes.get(BUYER_ATTRIBUTE) for tag in buyer_tags)
        labels = (text for text in _extract_texts(cells, LABEL) if "#" in text)
        yield row_no, *texts, next(buyers, None), next(labels, None)
