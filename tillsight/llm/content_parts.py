"""Typed content parts of a chat message, and the visitor interface used to render them."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

# Storage schema of a content part. Fields that don't apply to its type may be null or absent.
PART_TYPE = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"


class PartVisitor(Protocol):
    """Visitor applied to each content part of a message, in order."""

    def visit_text(self, part: "Text") -> None: ...

    def visit_image(self, part: "Image") -> None: ...

    def visit_audio(self, part: "Audio") -> None: ...

    def visit_document(self, part: "Document") -> None: ...


@dataclass(frozen=True)
class Text:
    """Plain text content."""

    text: str

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    """An image attachment with optional dimensions in pixels."""

    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    """An audio attachment with an optional duration."""

    uri: str | None
    seconds: float | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    """A file attachment with an optional page count."""

    uri: str | None
    pages: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document


def parse_part(row: Mapping | None) -> Part:
    """Parse a row into a content part. An unknown type becomes a document if it has a URI, and text otherwise."""
    row = row or {}
    part_type, uri = row.get("type"), row.get("uri")
    if part_type == "image":
        return Image(uri, row.get("width"), row.get("height"))
    if part_type == "audio":
        return Audio(uri, row.get("seconds"))
    if part_type == "document" or (part_type != "text" and uri):
        return Document(uri, row.get("pages"))
    return Text(row.get("text") or "")
