"""Decode text one encoding layer at a time, tracking each character's source offset."""

from __future__ import annotations

import binascii
import bz2
import html
import lzma
import math
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import zstandard

_URL_ESCAPE = "%[0-9A-Fa-f]{2}"
# Form encoding uses "+" for a space. When "+" is next to an escape, try both interpretations.
_FORM_SPACE = rf"\+{_URL_ESCAPE}|{_URL_ESCAPE}\+"
# Full-width ASCII and invisible characters, including the NULs that pad ASCII in UTF-16.
_OBFUSCATED_CHARS = "[\uff01-\uff5e\x00\xad\u200b-\u200d\u2060\ufeff]"
# Their UTF-8 bytes read as Latin-1, as they appear after decoding URL escapes or binary data.
_OBFUSCATED_BYTES = "\xef\xbc[\x81-\xbf]|\xef\xbd[\x80-\x9e]|\xc2\xad|\xe2\x80[\x8b-\x8d]|\xe2\x81\xa0|\xef\xbb\xbf"
_UNICODE_ESCAPE = "|".join(
    [
        r"[\\%]u[0-9A-Fa-f]{4}|\\U00[0-9A-Fa-f]{6}|\\u\{[0-9A-Fa-f]{1,6}\}",
        r"\\x[0-9A-Fa-f]{2}|\\[\\/\"'nr]",
        "&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};|&(?:amp|quot|apos|equals|colon);",
        _OBFUSCATED_BYTES,
        _OBFUSCATED_CHARS,
    ]
)
# Shorter runs decode to fewer than 16 bytes, the minimum secret length.
_BASE64_RUN = "[A-Za-z0-9+/_-]{22,}"
_BASE64_WRAPPED = _BASE64_RUN + r"(?:(?<=[A-Za-z0-9+/]{60})\r?\n[A-Za-z0-9+/]+)*={0,2}"
_FULL_WIDTH_OFFSET = 0xFEE0
_COMPRESSED_CHUNK_BYTES = 4096


@dataclass(frozen=True)
class _Compression:
    # Regex for the magic bytes at the start of a stream.
    signature: str
    new_unpacker: Callable[[], Any]
    # Maps the input bytes and signature offset to the offset where decompression starts.
    data_start: Callable[[bytes, int], int] = lambda _, start: start
    # Recover partial output on error. Short signatures can match by chance and would yield noise.
    salvage: bool = True

    def unpack(
        self,
        compressed: bytes,
        start: int,
        max_bytes: int,
        damaged_from: float = math.inf,
    ) -> tuple[bytearray, int]:
        """Decompress the stream at `start` up to any corruption; return the data and end offset."""
        decompressor = self.new_unpacker()
        data = bytearray()
        end = self.data_start(compressed, start)
        while end < len(compressed) and not decompressor.eof and len(data) <= max_bytes:
            chunk = compressed[
                end : end + (_COMPRESSED_CHUNK_BYTES if end < damaged_from else 1)
            ]
            try:
                data += decompressor.decompress(chunk, max_bytes + 1)
            except (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
                # A failed call discards all its output, so retry this chunk one byte at a time.
                if self.salvage and len(chunk) > 1:
                    return self.unpack(compressed, start, max_bytes, damaged_from=end)
                break
            end += len(chunk) - len(decompressor.unused_data)
        return data, end


_COMPRESSIONS = {
    "gzip": _Compression("\x1f\x8b\x08", lambda: zlib.decompressobj(wbits=31)),
    "zlib": _Compression("\x78[\x01\x5e\x9c\xda]", zlib.decompressobj, salvage=False),
    "bzip2": _Compression("BZh[1-9]1AY&SY", bz2.BZ2Decompressor),
    "xz": _Compression(
        "\xfd7zXZ\x00", lambda: lzma.LZMADecompressor(memlimit=128 << 20)
    ),
    "zstd": _Compression("[(]\xb5/\xfd", lambda: _ZstdDecompressor()),
    "zip": _Compression(
        "PK\x03\x04[\x00-\xff]{4}\x08\x00",
        lambda: zlib.decompressobj(wbits=-15),
        lambda compressed, start: _skip_zip_header(compressed, start),
    ),
}

# Text that does not match this pattern has nothing to decode.
ANY_ENCODING = "|".join(
    [
        _URL_ESCAPE,
        _UNICODE_ESCAPE,
        _BASE64_RUN,
        *(c.signature for c in _COMPRESSIONS.values()),
    ]
)


@dataclass(frozen=True)
class Layer:
    """A document, or a decoded part of one."""

    text: str
    # Source span in the document, and the encodings decoded so far, outermost first.
    start: int
    end: int
    encodings: tuple[str, ...] = ()
    # Document offset of each character, plus the end offset. None after base64 decoding or
    # decompression, where all output maps to the whole source span.
    places: np.ndarray | range | None = None

    @classmethod
    def of(cls, document: str) -> Layer:
        return cls(document, 0, len(document), places=range(len(document) + 1))

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of this layer to its span in the original document."""
        if self.places is None:
            return self.start, self.end
        return int(self.places[start]), int(self.places[end])

    def unwrap(self, max_chars: int) -> Iterator[Layer]:
        """Yield each directly nested layer. Decompression stops shortly after `max_chars`."""
        yield from self._unescaped("url", _URL_ESCAPE, _decode_numeric_escape)
        yield from self._unescaped(
            "form", rf"{_URL_ESCAPE}|\+", _decode_form_escape, _FORM_SPACE
        )
        yield from self._unescaped("unicode", _UNICODE_ESCAPE, _decode_unicode_escape)
        for match in re.finditer(_BASE64_WRAPPED, self.text):
            for data in _decode_base64_alignments(match[0]):
                yield Layer(
                    _decode_text(data),
                    *self.origin(*match.span()),
                    (*self.encodings, "base64"),
                )
        yield from self._unpacked(max_chars)

    def _unescaped(
        self,
        encoding: str,
        escape: str,
        decode: Callable[[str], str],
        trigger: str | None = None,
    ) -> Iterator[Layer]:
        """Decode whole lines matching `trigger` (or `escape`), as secrets may be partly escaped."""
        escape_re = re.compile(escape)
        trigger_re = re.compile(trigger or escape)
        end = 0
        while trigger_match := trigger_re.search(self.text, end):
            start = cursor = self.text.rfind("\n", 0, trigger_match.start()) + 1
            end = self.text.find("\n", trigger_match.end()) + 1 or len(self.text)
            pieces = []
            keep_mask = np.ones(end - start + 1, bool)
            for match in escape_re.finditer(self.text, start, end):
                pieces += [
                    self.text[cursor : match.start()],
                    character := decode(match[0]),
                ]
                cursor = match.end()
                keep_mask[match.start() - start + len(character) : cursor - start] = (
                    False
                )
            offsets = (
                None
                if self.places is None
                else np.array(self.places[start : end + 1])[keep_mask]
            )
            text = "".join(pieces) + self.text[cursor:end]
            yield Layer(
                text, *self.origin(start, end), (*self.encodings, encoding), offsets
            )

    def _unpacked(self, max_bytes: int) -> Iterator[Layer]:
        """Yield a decompressed layer for each compressed stream in the text."""
        compressed = self.text.encode("latin-1", "replace")
        for name, compression in _COMPRESSIONS.items():
            for match in re.finditer(compression.signature, self.text):
                data, end = compression.unpack(compressed, match.start(), max_bytes)
                if data:
                    span = self.origin(match.start(), end)
                    yield Layer(_decode_text(data), *span, (*self.encodings, name))


class _ZstdDecompressor:
    """Adds an output limit to zstd by feeding it small chunks, as 4 bytes can expand to 128 KB."""

    def __init__(self) -> None:
        self._stream = zstandard.ZstdDecompressor().decompressobj()
        self.eof, self.unused_data = False, b""

    def decompress(self, compressed: bytes, max_bytes: int) -> bytearray:
        data = bytearray()
        while compressed and not self._stream.eof and len(data) < max_bytes:
            data += self._stream.decompress(compressed[:64])
            compressed = compressed[64:]
        self.eof, self.unused_data = (
            self._stream.eof,
            self._stream.unused_data + compressed,
        )
        return data


def _skip_zip_header(compressed: bytes, start: int) -> int:
    """Return the offset past a ZIP entry's 30-byte header, file name and extra field."""
    lengths = (compressed[start + offset : start + offset + 2] for offset in (26, 28))
    return start + 30 + sum(int.from_bytes(length, "little") for length in lengths)


def _decode_form_escape(escape: str) -> str:
    return " " if escape == "+" else _decode_numeric_escape(escape)


def _decode_numeric_escape(escape: str) -> str:
    code_point = int(escape.strip("\\%uUx{}"), 16)
    return chr(code_point) if code_point <= 0x10FFFF else ""


def _decode_unicode_escape(escape: str) -> str:
    """Decode an escape sequence or obfuscated character to one character or an empty string."""
    if len(escape) > 1 and not escape.isascii():
        escape = escape.encode("latin-1").decode()
    if len(escape) == 1:
        return (
            chr(ord(escape) - _FULL_WIDTH_OFFSET)
            if "\uff01" <= escape <= "\uff5e"
            else ""
        )
    if len(escape) == 2:
        return {"n": "\n", "r": "\r"}.get(escape[1], escape[1])
    return html.unescape(escape) if escape[0] == "&" else _decode_numeric_escape(escape)


def _decode_base64_alignments(encoded: str) -> Iterator[bytes]:
    """Decode base64 at all four alignments, since the match may start with unrelated text."""
    digits = encoded.translate(str.maketrans("-_", "+/", "=\r\n"))
    for offset in range(4):
        aligned = digits[offset : len(digits) - ((len(digits) - offset) % 4 == 1)]
        yield binascii.a2b_base64(aligned + "==")


def _decode_text(data: bytes) -> str:
    """Decode bytes as UTF-8, falling back to Latin-1 (one character per byte)."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode("latin-1")
