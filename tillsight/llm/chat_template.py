"""Chat template for formatting and parsing turns.

A turn consists of ``<|im_start|>role``, a newline, the content, ``<|im_end|>`` and a newline. Attachments appear as
the placeholders ``<|image|>``, ``<|audio|>`` and ``<|document|>``. Text is escaped by inserting a backslash between
the characters of every ``<|``, including pairs already separated by backslashes. This prevents special token
injection and is fully reversible.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from math import ceil, isfinite
from urllib.parse import quote, unquote

from tillsight.llm.content_parts import Audio, Document, Image, Part, Text

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TRAINED_ROLE = "assistant"

_TURN_PATTERN = re.compile(
    rf"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)


@dataclass(frozen=True)
class TokenCosts:
    """Token costs of attachments. An attachment of unknown size counts as one tile, second or page."""

    tile_pixels: int = 448
    per_tile: int = 256
    per_second: int = 25
    per_page: int = 1024


@dataclass
class FormattedTurn:
    """A formatted turn, with code point offsets into ``text``.

    ``n_tokens`` counts each turn delimiter as one token and each attachment at its full token cost.
    """

    text: str = ""
    loss_spans: list[tuple[int, int]] = field(default_factory=list)
    attachments: list[tuple[str, str | None, int, int]] = field(default_factory=list)
    n_tokens: int = 0


def escape(text: str) -> str:
    """Escape sequences that could be parsed as special tokens."""
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def format_turn(
    role: str,
    parts: Iterable[Part],
    count_tokens: Callable[[str], int],
    costs: TokenCosts,
) -> FormattedTurn:
    """Format a single turn. Loss spans cover only assistant text."""
    formatter = _TurnFormatter(role, count_tokens, costs)
    for part in parts:
        part.accept(formatter)
    return formatter.finish()


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the unescaped role and content of each turn. Attachments remain as placeholders."""
    return (
        (unquote(match[1]), unescape(match[2]))
        for match in _TURN_PATTERN.finditer(formatted)
    )


class _TurnFormatter:
    """Visitor that formats a turn. Adjacent text parts are escaped together, as a special token could span them."""

    def __init__(
        self, role: str, count_tokens: Callable[[str], int], costs: TokenCosts
    ):
        self._turn, self._texts = FormattedTurn(), []
        self._is_trained = role == TRAINED_ROLE
        self._count_tokens = count_tokens
        self._costs = costs
        self._write(TURN_START, 1)
        self._write_plain(quote(role, safe="") + "\n")

    def visit_text(self, part: Text) -> None:
        self._texts.append(part.text)

    def visit_image(self, part: Image) -> None:
        n_cols, n_rows = (
            ceil(_positive_or_one(side) / self._costs.tile_pixels)
            for side in (part.width, part.height)
        )
        self._attach("image", part.uri, n_cols * n_rows * self._costs.per_tile)

    def visit_audio(self, part: Audio) -> None:
        self._attach(
            "audio",
            part.uri,
            ceil(_positive_or_one(part.seconds) * self._costs.per_second),
        )

    def visit_document(self, part: Document) -> None:
        self._attach(
            "document", part.uri, _positive_or_one(part.pages) * self._costs.per_page
        )

    def finish(self) -> FormattedTurn:
        self._write_texts()
        self._write(TURN_END, 1)
        self._write_plain("\n")
        return self._turn

    def _attach(self, kind: str, uri: str | None, n_tokens: int) -> None:
        self._write_texts()
        self._turn.attachments.append((kind, uri, len(self._turn.text), n_tokens))
        self._write(f"<|{kind}|>", n_tokens)

    def _write_texts(self) -> None:
        text = escape("".join(self._texts))
        start = len(self._turn.text)
        self._texts.clear()
        if text and self._is_trained:
            self._turn.loss_spans.append((start, start + len(text)))
        self._write_plain(text)

    def _write_plain(self, text: str) -> None:
        self._write(text, self._count_tokens(text))

    def _write(self, text: str, n_tokens: int) -> None:
        self._turn.text += text
        self._turn.n_tokens += n_tokens


def _positive_or_one(size: float | None) -> float:
    return size if size is not None and isfinite(size) and size > 0 else 1
