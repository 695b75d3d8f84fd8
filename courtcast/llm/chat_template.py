"""Chat template: typed content parts, a visitor that flattens them to text, and a parser for that text.

A turn is written as `<turn>role<content>body</turn>` followed by a newline. In the body, each attachment is a
placeholder such as `<image/>`. A control string inside a role or text is escaped by inserting a backslash after
its `<`, even if it is already escaped. No other character changes, and text cannot inject a turn or an attachment.
"""

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

TURN = "<turn>"
CONTENT = "<content>"
END = "</turn>"
PLACEHOLDERS = {"image": "<image/>", "audio": "<audio/>", "document": "<document/>"}
PART_SCHEMA = "struct<type string, text string, uri string, width int, height int, seconds double, pages int>"

_CONTROL_LOOKAHEAD = rf"(?=\\*(?:{'|'.join(control[1:] for control in (TURN, CONTENT, END, *PLACEHOLDERS.values()))}))"
_NEEDS_ESCAPE = re.compile(f"<{_CONTROL_LOOKAHEAD}")
_ESCAPED = re.compile(rf"<\\{_CONTROL_LOOKAHEAD}")
_TURN_PATTERN = re.compile(f"{TURN}(.*?){CONTENT}(.*?){END}\n", re.DOTALL)
_PLACEHOLDER_PATTERN = re.compile("|".join(PLACEHOLDERS.values()))


def escape(text: str) -> str:
    """Escape every control string in `text`."""
    return _NEEDS_ESCAPE.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return _ESCAPED.sub("<", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield `(role, text)` for each turn of a formatted conversation, with attachment placeholders removed."""
    for role, body in _TURN_PATTERN.findall(formatted):
        yield unescape(role), "".join(map(unescape, _PLACEHOLDER_PATTERN.split(body)))


@dataclass(frozen=True)
class TokenCosts:
    """Token costs of attachment placeholders. A missing or out-of-range size defaults to `default_side`, 1 s or 1 page."""

    patch_pixels: int = 28
    default_side: int = 448
    per_second: int = 25
    per_page: int = 512


@dataclass(frozen=True)
class Text:
    """Plain text."""

    text: str

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    """An image attachment, with its dimensions in pixels."""

    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    """An audio attachment."""

    uri: str | None
    seconds: float | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    """A document attachment."""

    uri: str | None
    pages: int | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document


def parse_part(fields: dict) -> Part:
    """Build a part from `PART_SCHEMA` fields. An unknown type is parsed as a document if it has a URI, else as text."""
    kind, uri = fields.get("type"), fields.get("uri")
    if kind == "image":
        return Image(uri, fields.get("width"), fields.get("height"))
    if kind == "audio":
        return Audio(uri, fields.get("seconds"))
    if kind == "document" or (kind != "text" and uri):
        return Document(uri, fields.get("pages"))
    return Text(fields.get("text") or "")


@dataclass
class Flattener:
    """Visitor that accumulates the formatted text, loss mask, attachments and token count of consecutive turns.

    Offsets are in code points of the formatted text. Each of a turn's three markers counts as one token.
    """

    count_tokens: Callable[[str], int]
    costs: TokenCosts = TokenCosts()
    n_turns: int = 0
    n_chars: int = 0
    n_tokens: int = 0
    pieces: list[str] = field(default_factory=list)
    loss_spans: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    _pending: list[str] = field(default_factory=list)
    _is_learnt: bool = False

    def add_turn(self, role: str, parts: list[Part], include_in_loss: bool) -> None:
        """Append a turn. If `include_in_loss`, add its text to the loss spans, excluding markers and placeholders."""
        self._is_learnt = include_in_loss
        self._write(
            f"{TURN}{escape(role)}{CONTENT}", 2 + self.count_tokens(escape(role))
        )
        for part in parts:
            part.accept(self)
        self._flush_text()
        self._write(f"{END}\n", 1)
        self.n_turns += 1

    def visit_text(self, part: Text) -> None:
        # Adjacent text parts are escaped together, since a control string could span them.
        self._pending.append(part.text)

    def visit_image(self, part: Image) -> None:
        sides = [
            _known(side, self.costs.default_side) for side in (part.width, part.height)
        ]
        self._attach(
            "image",
            part.uri,
            math.prod(math.ceil(side / self.costs.patch_pixels) for side in sides),
        )

    def visit_audio(self, part: Audio) -> None:
        self._attach(
            "audio",
            part.uri,
            math.ceil(_known(part.seconds, 1) * self.costs.per_second),
        )

    def visit_document(self, part: Document) -> None:
        self._attach("document", part.uri, _known(part.pages, 1) * self.costs.per_page)

    def _attach(self, kind: str, uri: str | None, token_count: int) -> None:
        self._flush_text()
        self.attachments.append(
            {
                "kind": kind,
                "uri": uri,
                "start": self.n_chars,
                "first_token": self.n_tokens,
                "tokens": token_count,
            }
        )
        self._write(PLACEHOLDERS[kind], token_count)

    def _flush_text(self) -> None:
        text, self._pending = escape("".join(self._pending)), []
        if text and self._is_learnt:
            self.loss_spans.append(
                {"start": self.n_chars, "end": self.n_chars + len(text)}
            )
        self._write(text, self.count_tokens(text))

    def _write(self, piece: str, token_count: int) -> None:
        self.pieces.append(piece)
        self.n_chars += len(piece)
        self.n_tokens += token_count


def _known(size: float | None, default: int) -> float:
    return size if size is not None and 0 < size < 2**31 else default
