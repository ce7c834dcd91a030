"""Decode UTF-8, UTF-16 or Latin-1 XML files, in full or by byte range."""

import codecs
import re

from authsift.sources.locations import Storage

DECLARATION_BYTES = 1024
MAX_CHAR_BYTES = 4
BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16-le",
    codecs.BOM_UTF16_BE: "utf-16-be",
}
LATIN_1_DECLARATION = re.compile(
    rb"""<\?xml\s[^>]*encoding\s*=\s*["'](?i:iso-8859-1)["']"""
)


def decode(content: str | bytes | None, lenient: bool = False) -> str:
    """Decode file content. Invalid bytes raise ``UnicodeError`` or, if ``lenient``, are replaced with NUL.

    XML forbids NUL, so a fragment with invalid bytes fails to parse instead of being silently altered.
    """
    if not isinstance(content, bytes):
        return content or ""
    return content.decode(
        detect_encoding(content), _get_error_handler(lenient)
    ).removeprefix("\ufeff")


def decode_range(
    storage: Storage, location: str, start: int, end: int, size: int
) -> str:
    """Decode the characters ending within a byte range of a ``size``-byte file. Invalid bytes are replaced with NUL."""
    encoding = detect_encoding(storage.read(location, 0, min(size, DECLARATION_BYTES)))
    return decode_chunk(
        storage.read(location, max(start - MAX_CHAR_BYTES, 0), end),
        encoding,
        start,
        end == size,
    )


def decode_chunk(content: bytes, encoding: str, start: int, is_last: bool) -> str:
    """Like ``decode_range``, for ``content`` that begins up to ``MAX_CHAR_BYTES`` bytes before ``start``."""
    decoder = codecs.getincrementaldecoder(encoding)("ignore")
    overlap = min(start, MAX_CHAR_BYTES)
    decoder.decode(content[:overlap])
    decoder.errors = _get_error_handler(lenient=True)
    text = decoder.decode(content[overlap:], final=is_last)
    return text if start else text.removeprefix("\ufeff")


def detect_encoding(header: bytes) -> str:
    bom_encodings = (
        encoding for bom, encoding in BYTE_ORDER_MARKS.items() if header.startswith(bom)
    )
    return next(
        bom_encodings, "latin-1" if LATIN_1_DECLARATION.match(header) else "utf-8"
    )


def _get_error_handler(lenient: bool) -> str:
    """Return a codec error handler name. Ours is registered on use, since a task may never import this module."""
    if not lenient:
        return "strict"
    codecs.register_error("authsift-nul", lambda error: ("\0", error.end))
    return "authsift-nul"
