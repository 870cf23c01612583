"""Decode nested encodings in text while mapping decoded characters back to their source offsets."""

from __future__ import annotations

import binascii
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote, unquote_plus, unquote_to_bytes

import zstandard

SpanMapper = Callable[[int, int], tuple[int, int]]
"""Maps a span of decoded text to the corresponding span of its source."""

CONTEXT = 256
"""Minimum number of characters rescanned on each side of an escape sequence."""

_MIN_GAP = 4 * CONTEXT


class Layer(NamedTuple):
    """The result of decoding one `encoding`. `text` is None if it is too large to decompress."""

    encoding: str
    text: str | None
    locate: SpanMapper


_HEX = "[0-9A-Fa-f]"
_PERCENT = re.compile(rf"%[C-Fc-f]{_HEX}(?:%[89ABab]{_HEX}){{1,3}}|%{_HEX}{{2}}")
_FORM_SPACE = re.compile(rf"\+(?:(?=%{_HEX}{{2}})|(?<=%{_HEX}{{2}}\+))")
_BACKSLASH = re.compile(rf"\\(?:u{_HEX}{{4}}|U000{_HEX}{{5}}|x{_HEX}{{2}}|[\\/\"'nr])")
_ENTITY = re.compile(rf"&(?:#[0-9]{{1,7}}|#[Xx]{_HEX}{{1,6}}|[A-Za-z]{{2,10}});")
# Full-width ASCII variants and zero-width characters.
_LOOKALIKE = re.compile("[\uff01-\uff5e\u3000\u00ad\u200b-\u200d\u2060\ufeff]")
# A run of standard or URL-safe base64, optionally wrapped at 64 or 76 characters per line.
_BASE64 = re.compile(
    r"(?:[\w+/-]{64}(?:[\w+/-]{12})?\r?\n)+[\w+/-]*=*|[\w+/-]{14,}=*", re.ASCII
)
_HEX_RUN = re.compile(rf"(?:{_HEX}{{2}})+")
_READABLE = re.compile(
    rb"(?:[\t\n\r -~]|[\xc2-\xf4][\x80-\xbf]+){8}[\t\n\r -~\x80-\xf4]*"
)
_URL_SAFE = str.maketrans("-_", "+/", "=\r\n")


def _unescape(escape: str) -> str:
    if len(escape) > 2:
        return chr(int(escape[2:], 16))
    return {"n": "\n", "r": "\r"}.get(escape[1], escape[1])


def _normalize_character(character: str) -> str:
    is_invisible = unicodedata.category(character) == "Cf"
    return "" if is_invisible else unicodedata.normalize("NFKC", character)


_ESCAPES = (
    ("url", _PERCENT, unquote),
    ("url", _FORM_SPACE, unquote_plus),
    ("unicode", _BACKSLASH, _unescape),
    ("unicode", _LOOKALIKE, _normalize_character),
    ("entity", _ENTITY, html.unescape),
)

# Magic bytes for each compression format.
_MAGIC = {
    "gzip": (b"\x1f\x8b",),
    "zlib": (b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda"),
    "bzip2": (b"BZh",),
    "xz": (b"\xfd7zXZ",),
    "zstd": (b"\x28\xb5\x2f\xfd",),
}
_ANY_MAGIC = sum(_MAGIC.values(), ())
_WINDOW_BYTES = 128 << 20
_DECOMPRESSORS = {
    "gzip": partial(zlib.decompressobj, 16 + zlib.MAX_WBITS),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": partial(lzma.LZMADecompressor, memlimit=_WINDOW_BYTES),
}
_URL_ENCODED_MAGIC = "|".join(
    "".join(f"(?:{re.escape(chr(byte))}|%(?i:{byte:02x}))" for byte in magic)
    for magic in _ANY_MAGIC
)
_URL_ENCODED_COMPRESSED = re.compile(
    rf"(?:{_URL_ENCODED_MAGIC})[\w%.~/!*'()+-]+", re.ASCII
)


def inner_layers(text: str, max_bytes: int) -> Iterator[Layer]:
    """Yield all layers from one decoding step on `text`, decompressing at most `max_bytes` each.

    Escapes are decoded in place with their context, since a secret may be only partly escaped.
    Each base64 run, hexadecimal run or URL-encoded compressed payload is a separate layer.
    """
    for encoding, pattern, decode in _ESCAPES:
        for span in _find_escape_spans(text, pattern):
            yield _decode_escapes(encoding, text, span, pattern, decode)
    for match in _BASE64.finditer(text):
        yield from _decode_run(match, max_bytes)
    for match in (
        _URL_ENCODED_COMPRESSED.finditer(text) if _PERCENT.search(text) else ()
    ):
        data = unquote_to_bytes(match.group().replace("+", " "))
        yield from _decode_bytes("url", data, match.span(), max_bytes)


def _find_escape_spans(text: str, pattern: re.Pattern) -> Iterator[tuple[int, int]]:
    """Yield spans covering all escapes and their `CONTEXT`, split at spaces to keep runs intact.

    Nested escapes can be decoded in many orders, and each would otherwise copy the whole text.
    Spans separated by short gaps are merged so that different orders produce the same layer.
    """
    start = end = 0
    for escape in pattern.finditer(text):
        boundary = text.rfind(" ", end + _MIN_GAP, max(escape.start() - CONTEXT, 0))
        if boundary >= 0:
            if end:
                yield start, end
            start = boundary
        if escape.end() + CONTEXT > end:
            end = text.find(" ", escape.end() + CONTEXT) + 1 or len(text)
    if end:
        yield start, end if end + _MIN_GAP < len(text) else len(text)


def _decode_escapes(
    encoding: str,
    text: str,
    span: tuple[int, int],
    pattern: re.Pattern,
    decode: Callable[[str], str],
) -> Layer:
    # Segments alternate between literal text (even indices) and decoded escapes (odd indices).
    segments = []
    decoded_offsets = [0]
    source_offsets = [span[0]]
    for escape in pattern.finditer(text, *span):
        for segment in (
            text[source_offsets[-1] : escape.start()],
            decode(escape.group()),
        ):
            segments.append(segment)
            decoded_offsets.append(decoded_offsets[-1] + len(segment))
        source_offsets.extend(escape.span())

    def to_source_span(offset: int) -> tuple[int, int]:
        index = bisect_right(decoded_offsets, offset) - 1
        if index % 2:
            return source_offsets[index], source_offsets[index + 1]
        source_start = source_offsets[index] + offset - decoded_offsets[index]
        return source_start, source_start + 1

    decoded = "".join(segments) + text[source_offsets[-1] : span[1]]
    return Layer(
        encoding,
        decoded,
        lambda start, end: (to_source_span(start)[0], to_source_span(end - 1)[1]),
    )


def _decode_run(match: re.Match, max_bytes: int) -> Iterator[Layer]:
    """Yield the layers in a base64 or hex run. Every decoded span maps back to the whole run."""
    encoded = match.group().translate(_URL_SAFE)
    span = match.span()
    if encoded.isalpha() and (encoded[1:].islower() or encoded.isupper()):
        return
    if _HEX_RUN.fullmatch(encoded):
        candidates = [("hex", bytes.fromhex(encoded))]
    else:
        # Try all four alignments, as the match may include an unencoded prefix such as a path.
        candidates = [
            ("base64", _decode_base64(encoded[offset:])) for offset in range(4)
        ]
    for encoding, data in candidates:
        yield from _decode_bytes(encoding, data, span, max_bytes)


def _decode_bytes(
    encoding: str, data: bytes, span: tuple[int, int], max_bytes: int
) -> Iterator[Layer]:
    """Yield the layer for the bytes decoded from `span`, decompressing any nested formats."""
    seen = set()
    while data and data.startswith(_ANY_MAGIC) and data not in seen:
        seen.add(data)
        codec = next(name for name, magic in _MAGIC.items() if data.startswith(magic))
        encoding = f"{encoding}>{codec}"
        data = _decompress(codec, data, max_bytes - sum(map(len, seen)))
    if data is None:
        yield Layer(encoding, None, lambda *_: span)
    elif text := _extract_readable_text(data):
        yield Layer(encoding, text, lambda *_: span)


def _decode_base64(encoded: str) -> bytes:
    trimmed = encoded[:-1] if len(encoded) % 4 == 1 else encoded
    return binascii.a2b_base64(f"{trimmed}==")


def _decompress(form: str, data: bytes, max_bytes: int) -> bytes | None:
    """Decompress `data` up to any corruption. Return None if the output exceeds `max_bytes`."""
    limit = max(max_bytes, 0) + 1
    read = partial(_read_members, form, data)
    content = read(limit)
    if content is None:
        # A read that hits corrupt data returns no output, so search for the longest valid prefix.
        valid_size = bisect_left(
            range(1, limit), True, key=lambda size: read(size) is None
        )
        content = read(valid_size) or b""
    return content if len(content) < limit else None


def _read_members(form: str, data: bytes, size: int) -> bytes | None:
    """Decompress up to `size` bytes across the members of `data`. Return None on corruption."""
    try:
        if form == "zstd":
            reader = zstandard.ZstdDecompressor().stream_reader(
                data, read_across_frames=True
            )
            return reader.read(size)
        content = bytearray()
        while len(content) < size and data.startswith(_MAGIC[form]):
            decompressor = _DECOMPRESSORS[form]()
            content += decompressor.decompress(data, size - len(content))
            data = decompressor.unused_data.lstrip(b"\0")
        return bytes(content)
    except (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
        return None


def _extract_readable_text(data: bytes) -> str:
    """Return the printable strings in `data`, one per line, dropping NUL bytes to handle UTF-16."""
    return b"\n".join(_READABLE.findall(data.replace(b"\0", b""))).decode(
        errors="replace"
    )
