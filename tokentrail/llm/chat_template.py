"""Chat template for rendering typed content parts as a single string and parsing it back.

    <s>[SYS]Be brief.[/SYS][INST]What is this? <image>[/INST][ANS]A cat.</s>

Any other role is written as `[ROLE]tool[SAYS]...[/ROLE]`. In text content, backslashes are doubled
and control tokens are escaped with a backslash after their first character, so the text cannot
inject a turn marker or an attachment placeholder.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}
ROLE = "[ROLE]"
SAYS = "[SAYS]"
END_ROLE = "[/ROLE]"
PLACEHOLDERS = {"image": "<image>", "audio": "<audio>", "document": "<document>"}
TURN_MARKERS = [
    BOS_TOKEN,
    ROLE,
    SAYS,
    END_ROLE,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
]

_CONTROL_TOKEN = re.compile(
    "|".join(map(re.escape, [*TURN_MARKERS, *PLACEHOLDERS.values()]))
)
_TURN_MARKER = re.compile(f"({'|'.join(map(re.escape, TURN_MARKERS))})")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    return _CONTROL_TOKEN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield (role, text) for each turn in `formatted`, leaving attachments as placeholders."""
    role_by_marker = {
        start_marker: role for role, (start_marker, _) in ROLE_MARKERS.items()
    }
    segments = _TURN_MARKER.split(formatted)
    for i in range(1, len(segments), 2):
        if segments[i] in role_by_marker:
            yield role_by_marker[segments[i]], unescape(segments[i + 1])
        elif segments[i] == SAYS:
            yield unescape(segments[i - 1]), unescape(segments[i + 1])


class ContentPart(NamedTuple):
    """Part of a turn. `type` determines which fields apply; unknown types are treated as text."""

    type: str | None = "text"
    text: str | None = None
    uri: str | None = None
    width: int | None = None
    height: int | None = None
    seconds: float | None = None
    pages: int | None = None

    def accept(self, visitor: ConversationFlattener) -> None:
        getattr(visitor, f"visit_{self.type if self.type in PLACEHOLDERS else 'text'}")(
            self
        )


class Attachment(NamedTuple):
    """Media reference and expanded token count for the placeholder at `position`."""

    type: str
    uri: str | None
    position: int
    n_tokens: int


@dataclass(frozen=True)
class TokenExpansion:
    """Model encoder settings that determine the token count of each attachment."""

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256


def _count_units(amount: float | None, unit_size: float = 1.0) -> int:
    """Return `amount / unit_size` rounded up, or 1 if `amount` is missing or out of range."""
    return (
        math.ceil(round(amount / unit_size, 6)) if amount and 0 < amount < 2**31 else 1
    )


class ConversationFlattener:
    """Visitor that renders the content parts of consecutive turns as a single string.

    `texts` holds the segments to tokenize; `fixed_tokens` counts marker and attachment tokens.
    """

    def __init__(self, expansion: TokenExpansion) -> None:
        self.texts: list[str] = []
        self.loss_spans: list[tuple[int, int]] = []
        self.attachments: list[Attachment] = []
        self.length = self.turns = self.fixed_tokens = 0
        self._expansion = expansion
        self._pieces: list[str] = []
        self._unwritten: list[str] = []
        self._in_loss = False
        self._write_marker(BOS_TOKEN)

    def formatted(self) -> str:
        return "".join(self._pieces)

    def add_turn(self, role: str, parts: Iterable[ContentPart]) -> None:
        start_marker, end_marker = ROLE_MARKERS.get(role, (SAYS, END_ROLE))
        if role not in ROLE_MARKERS:
            self._write_marker(ROLE)
            self._unwritten.append(role)
        self._write_marker(start_marker)
        self._in_loss = role == "assistant"
        for part in parts:
            part.accept(self)
        self._write_marker(end_marker)
        self._in_loss = False
        self.turns += 1

    def visit_text(self, part: ContentPart) -> None:
        # Buffer adjacent text parts and escape them together, as a control token could span them.
        self._unwritten.append(part.text or "")

    def visit_image(self, part: ContentPart) -> None:
        patch_size = self._expansion.patch_pixels
        self._attach(
            part,
            _count_units(part.width, patch_size)
            * _count_units(part.height, patch_size),
        )

    def visit_audio(self, part: ContentPart) -> None:
        self._attach(
            part, _count_units(part.seconds, 1 / self._expansion.tokens_per_second)
        )

    def visit_document(self, part: ContentPart) -> None:
        self._attach(part, _count_units(part.pages) * self._expansion.tokens_per_page)

    def _attach(self, part: ContentPart, n_tokens: int) -> None:
        position = self._write_marker(PLACEHOLDERS[part.type], n_tokens)
        self.attachments.append(Attachment(part.type, part.uri, position, n_tokens))

    def _write_marker(self, marker: str, n_tokens: int = 1) -> int:
        """Flush the buffered text, append `marker` and return the marker's start offset."""
        text = escape("".join(self._unwritten))
        self._unwritten.clear()
        position = self.length + len(text)
        if text:
            self.texts.append(text)
            if self._in_loss:
                self.loss_spans.append((self.length, position))
        self._pieces += [text, marker]
        self.length = position + len(marker)
        self.fixed_tokens += n_tokens
        return position
