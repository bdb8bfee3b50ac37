"""Decoders for encodings that can hide a secret, with offset mappings back to the source text.

Layers are always text. Bytes that are not valid UTF-8 are preserved as lone surrogates (``surrogateescape``), so
a compressed stream can be detected whether it was base64-encoded or percent-encoded.
"""

import base64
import bz2
import html
import json
import lzma
import re
import struct
import unicodedata
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import zstandard

Span = tuple[int, int]

# Words of context to include on each side of an escape, since a secret may be only partially escaped.
CONTEXT_WORDS = 16

_TRAILING_CONTEXT = re.compile(rf"([^ \n]*)(?: +[^ \n]*){{0,{CONTEXT_WORDS}}}")
_PERCENT_ESCAPE = re.compile(
    r"%(?:[0-7][0-9a-f]|[89a-f][0-9a-f](?:%[89a-f][0-9a-f])*)", re.I | re.A
)
# A plus sign is a space in form data but a literal elsewhere in a URL, so both interpretations are tried.
_FORM_ESCAPE = re.compile(rf"\+|{_PERCENT_ESCAPE.pattern}", _PERCENT_ESCAPE.flags)
# Soft hyphens and zero-width marks, then full-width and mathematical forms of ASCII.
_INVISIBLE_CHARS = "\u00ad\u200b-\u200f\u2060\ufeff"
_OBFUSCATION_CHARS = _INVISIBLE_CHARS + "\uff01-\uff5e\U0001d400-\U0001d7ff"
_UNICODE_ESCAPE = re.compile(
    r"""\\["'\\/nr]|\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"""
    r"|[\\%]u[0-9a-fA-F]{4}|\\U[0-9a-fA-F]{8}|\\u\{[0-9a-fA-F]{1,6}\}|\\x[0-9a-fA-F]{2}"
    rf"|&#[0-9]{{1,7}};|&#[xX][0-9a-fA-F]{{1,6}};|&[a-z]{{2,8}};|[{_OBFUSCATION_CHARS}]"
)
# 16 characters encode 12 bytes, the minimum secret length. Long runs may have MIME-style line wrapping.
_BASE64 = re.compile(
    r"(?:[A-Za-z0-9+/]{60,}\r?\n)+[A-Za-z0-9+/]+={0,2}|[A-Za-z0-9+/_-]{16,}={0,2}"
)
_MIN_MIME_LINE_WIDTH = 60
_BASE64_CHAR = "[A-Za-z0-9+/_-]"
_LINE_BREAK = r"[ \t\r]*\n[ \t]*"
_BASE64_RUN = re.compile(f"{_BASE64_CHAR}+")
_BASE64_LINES = re.compile(
    rf"(?<!{_BASE64_CHAR}){_BASE64_CHAR}++(?:{_LINE_BREAK}{_BASE64_CHAR}++)++"
)
_BASE64_PADDING = re.compile(rf"(?:(?:{_LINE_BREAK})?=){{0,2}}")
_WORD = re.compile(r"[A-Z]?[a-z]+")
# More base64 characters on the next line, possibly after quotes or comment markers.
_BASE64_CONTINUATION = re.compile(rf"[^\w\n]*\n[^\w\n]*{_BASE64_CHAR}{{2}}")
_MIN_SECRET_LENGTH = 12
_PRINTABLE_RUN = re.compile(rf"[\t\n\r\x20-\x7e]{{{_MIN_SECRET_LENGTH}}}")
_UTF16 = re.compile(r"(?:[\t\n\r\x20-\x7e]\x00){11,}[\x20-\x7e]?")
# Magic bytes for gzip, zlib, bzip2, xz and Zstandard streams, and the header of a deflated ZIP member.
_MAGIC = re.compile(
    rb"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9])|(?P<xz>\xfd7zXZ\x00)"
    rb"|(?P<zstd>\x28\xb5\x2f\xfd)|(?P<zip>PK\x03\x04.{4}\x08\x00.{20})",
    re.S,
)
# A ZIP member's header ends with the lengths of the name and the extra field that follow it.
_ZIP_HEADER = "<26xHH"
_DECOMPRESSORS = {
    "gzip": lambda: zlib.decompressobj(zlib.MAX_WBITS + 16),
    "zlib": zlib.decompressobj,
    "deflate": lambda: zlib.decompressobj(-zlib.MAX_WBITS),
    "bzip2": bz2.BZ2Decompressor,
    "xz": lambda: lzma.LZMADecompressor(memlimit=2**27),
    "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
}
# The Zstandard decompressor has no output limit, but a chunk of this size expands to at most 8 MB.
_STEP_BYTES = 256
# Random bytes can resemble the start of a stream, especially in these formats, but rarely for this many bytes.
_WEAK_SIGNATURE_FORMATS = frozenset({"deflate", "zlib"})
_MIN_GENUINE_STREAM_BYTES = 48
_REPEATS = re.compile(rb"(.{1,8}?)\1{2,}", re.S)

# Text that does not match this pattern has no encoded layers.
ENCODED_PATTERN = f"%[0-9a-fA-F]{{2}}|(?:{_BASE64_CHAR}(?:{_LINE_BREAK})?){{16}}|\\x00|{_UNICODE_ESCAPE.pattern}"


@dataclass(frozen=True, eq=False)
class Layer:
    """A source document, or the text decoded from part of a parent layer.

    ``excerpt`` marks a layer decoded from part of a base64 block that is also decoded in full. ``continued`` means
    the base64 input may continue on the next line. ``unfinished`` marks partial output from a truncated stream.
    """

    text: str
    encoding: str = ""
    parent: "Layer | None" = None
    to_parent: Callable[[int, int], Span] | None = None
    excerpt: bool = False
    continued: bool = False
    unfinished: bool = False

    def locate(self, start: int, end: int) -> Span:
        """Map a span in this layer to the corresponding span in the source document."""
        layer = self
        while layer.parent:
            start, end = layer.to_parent(start, end)
            layer = layer.parent
        return start, end

    def encodings(self) -> list[str]:
        """Return the chain of encodings decoded to reach this layer, outermost first."""
        names, layer = [], self
        while layer.parent:
            names.append(layer.encoding)
            layer = layer.parent
        return names[::-1]

    def in_excerpt(self) -> bool:
        """Return whether this layer or any ancestor is an excerpt."""
        layer = self
        while layer.parent and not layer.excerpt:
            layer = layer.parent
        return layer.excerpt


class _DecompressionResult(NamedTuple):
    """The decompressed content, the number of input bytes consumed, and whether end of stream was reached."""

    content: bytes
    size: int
    ended: bool


def unwrap(layer: Layer, max_bytes: int) -> Iterator[Layer]:
    """Decode one level and yield the child layers. Decompressed output is capped at ``max_bytes`` per stream."""
    for span in _find_escaped_spans(layer.text, _PERCENT_ESCAPE):
        yield _unescape(layer, span, "url", _PERCENT_ESCAPE, _decode_url_escape)
        if layer.text.find("+", *span) >= 0:
            yield _unescape(layer, span, "form", _FORM_ESCAPE, _decode_url_escape)
    for span in _find_escaped_spans(layer.text, _UNICODE_ESCAPE):
        yield _unescape(layer, span, "unicode", _UNICODE_ESCAPE, _decode_unicode_escape)
    yield from _decode_utf16(layer)
    yield from _decode_base64(layer, max_bytes)
    yield from _decompress_layer(layer, max_bytes)


def as_bytes(text: str) -> bytes:
    """Encode a layer's text as UTF-8, restoring any surrogate-escaped bytes."""
    return text.encode("utf-8", "surrogateescape")


def _as_text(data: bytes | memoryview) -> str:
    return str(data, "utf-8", "surrogateescape")


def _decode_url_escape(escape: str) -> str:
    return " " if escape == "+" else _as_text(bytes.fromhex(escape.replace("%", "")))


def _decode_unicode_escape(escape: str) -> str:
    if len(escape) == 1:
        return (
            ""
            if unicodedata.category(escape) == "Cf"
            else unicodedata.normalize("NFKC", escape)
        )
    if escape[0] == "&":
        return html.unescape(escape)
    if len(escape) == 2:
        return {"n": "\n", "r": "\r"}.get(escape[1], escape[1])
    if escape.count("\\u") == 2:
        return _decode_unicode_escape(json.loads(f'"{escape}"'))
    code_point = int(escape[2:].strip("{}"), 16)
    if escape[1] == "x":
        return _as_text(bytes([code_point]))
    return (
        "\ufffd"
        if code_point > 0x10FFFF or 0xD800 <= code_point <= 0xDFFF
        else chr(code_point)
    )


def _find_escaped_spans(text: str, pattern: re.Pattern) -> Iterator[Span]:
    """Yield spans of escaped words and their same-line context, merging adjacent or overlapping spans."""
    start = end = pos = 0
    while escape := pattern.search(text, pos):
        context_start = max(pos, text.rfind("\n", pos, escape.start()) + 1)
        leading_words = text[context_start : escape.end()].rsplit(
            None, CONTEXT_WORDS + 1
        )
        if len(leading_words) > CONTEXT_WORDS + 1:
            context_start += len(leading_words[0])
        if context_start > end:
            if end:
                yield start, end
            start = context_start
        trailing_context = _TRAILING_CONTEXT.match(text, escape.end())
        pos = trailing_context.end(1)
        end = trailing_context.end()
    if end:
        yield start, end


def _unescape(
    layer: Layer,
    span: Span,
    encoding: str,
    pattern: re.Pattern,
    decode: Callable[[str], str],
) -> Layer:
    text, (pos, stop) = layer.text, span
    pieces = []
    decoded_offsets = array("q", [0])
    source_offsets = array("q", [pos])
    for escape in pattern.finditer(text, pos, stop):
        for piece, end in (
            (text[pos : escape.start()], escape.start()),
            (decode(escape[0]), escape.end()),
        ):
            pieces.append(piece)
            decoded_offsets.append(decoded_offsets[-1] + len(piece))
            source_offsets.append(end)
        pos = escape.end()
    return Layer(
        "".join(pieces) + text[pos:stop],
        encoding,
        layer,
        partial(_map_unescaped_span, decoded_offsets, source_offsets),
    )


def _map_unescaped_span(inner: array, outer: array, start: int, end: int) -> Span:
    """Map a span of unescaped text back to the parent layer.

    ``inner`` and ``outer`` hold each piece's start offset in the unescaped and parent text, respectively.
    Literal and decoded pieces alternate.
    """
    first = bisect_right(inner, start) - 1
    last = bisect_right(inner, end - 1) - 1
    return (
        outer[first] if first % 2 else outer[first] + start - inner[first],
        outer[last + 1] if last % 2 else outer[last] + end - inner[last],
    )


def _decode_utf16(layer: Layer) -> Iterator[Layer]:
    if "\0" in layer.text:
        for run in _UTF16.finditer(layer.text):
            yield Layer(
                run[0][::2], "utf-16", layer, partial(_map_utf16_span, run.span())
            )


def _map_utf16_span(run: Span, start: int, end: int) -> Span:
    return run[0] + 2 * start, min(run[0] + 2 * end, run[1])


def _find_wrapped_blocks(text: str) -> Iterator[Span]:
    """Yield spans of line-wrapped base64.

    A block's lines have equal width or all meet the minimum MIME width, apart from an optional shorter last line.
    """
    for run in _BASE64_LINES.finditer(text):
        lines = (line.span() for line in _BASE64_RUN.finditer(text, *run.span()))
        groups = [
            list(group)
            for _, group in groupby(
                lines, lambda line: min(line[1] - line[0], _MIN_MIME_LINE_WIDTH)
            )
        ]
        for index, block in enumerate(groups):
            if index + 1 < len(groups) and _is_last_line(
                text, block, groups[index + 1][0]
            ):
                block = [*block, groups[index + 1][0]]
            end = _BASE64_PADDING.match(text, block[-1][1]).end()
            if len(block) > 1:
                yield block[0][0], end
            # When a block starts after a key name, its first line has a different width.
            if index and not _WORD.fullmatch(text, *groups[index - 1][-1]):
                yield groups[index - 1][-1][0], end


def _is_last_line(text: str, block: list[Span], line: Span) -> bool:
    """Return whether ``line`` ends the base64 block, rather than being the next key or word in the text."""
    widths = [end - start for start, end in (*block, line)]
    is_word = (
        sum(widths) % 4
        and _WORD.fullmatch(text, *line)
        and not text.startswith("=", line[1])
    )
    return widths[-1] < widths[-2] and not is_word and not text.startswith(":", line[1])


def _find_base64_runs(text: str) -> Iterator[tuple[Span, bool]]:
    """Yield each base64 run's span and whether it is nested in another run.

    Nested runs are included because lines that look like one block may be separate values.
    """
    runs = {
        *_find_wrapped_blocks(text),
        *(run.span() for run in _BASE64.finditer(text)),
    }
    max_end = 0
    for start, end in sorted(runs, key=lambda run: (run[0], -run[1])):
        yield (start, end), end <= max_end
        max_end = max(max_end, end)


def _decode_base64(layer: Layer, max_bytes: int) -> Iterator[Layer]:
    """Decode each base64 run at all four alignments, since it may be prefixed by a path or name."""
    for (start, end), is_excerpt in _find_base64_runs(layer.text):
        run = layer.text[start:end]
        encoded = "".join(run.split()).rstrip("=")
        for alignment in range(min(4, len(encoded) - 15)):
            has_extra_char = (len(encoded) - alignment) % 4 == 1
            data = base64.urlsafe_b64decode(
                encoded[alignment : len(encoded) - has_extra_char] + "=="
            )
            if _may_contain_secret(data) or _is_raw_deflate(data, max_bytes):
                text = _as_text(data)
                may_continue = run[-1] != "=" and bool(
                    _BASE64_CONTINUATION.match(layer.text, end)
                )
                offset_map = _Base64OffsetMap(
                    run[:-1] if is_excerpt and has_extra_char else run,
                    start,
                    alignment,
                    text,
                )
                yield Layer(text, "base64", layer, offset_map, is_excerpt, may_continue)


class _Base64OffsetMap:
    """Maps decoded characters to the base64 characters that encode them."""

    def __init__(self, run: str, start: int, alignment: int, text: str):
        code_points = np.frombuffer(
            text.encode("utf-32-le", "surrogatepass"), np.uint32
        )
        byte_widths = np.where(
            (code_points >= 0xDC80) & (code_points <= 0xDCFF),
            1,
            np.digitize(code_points, [0, 0x80, 0x800, 0x10000]),
        )
        self._bytes_before = np.concatenate([[0], np.cumsum(byte_widths)])
        self._digits = (
            np.flatnonzero(np.frombuffer(run.encode(), np.uint8) > 32)[alignment:]
            + start
        )
        self._end = start + len(run)

    def __call__(self, start: int, end: int) -> Span:
        source_start = int(self._digits[self._bytes_before[start] * 8 // 6])
        if end == len(self._bytes_before) - 1:
            return source_start, self._end
        return (
            source_start,
            int(self._digits[(self._bytes_before[end] * 8 - 1) // 6]) + 1,
        )


def _may_contain_secret(data: bytes) -> bool:
    text = _as_text(data)
    return bool(
        text
        and text.isprintable()
        or _PRINTABLE_RUN.search(text)
        or _UTF16.search(text)
        or _MAGIC.search(data)
    )


def _is_raw_deflate(data: bytes | memoryview, max_bytes: int) -> bool:
    """Detect headerless DEFLATE data, as used in SSO URLs, by checking whether it decompresses to readable output.

    A stream that reaches ``max_bytes`` is accepted, since readable content may follow. Random data tends to
    produce repeated patterns and then fail, so repeats are collapsed before checking a stream that fails early.
    """
    content, bytes_read, reached_eof = _decompress_stream("deflate", data, max_bytes)
    if len(content) == max_bytes:
        return True
    if not reached_eof and bytes_read < min(len(data), _STEP_BYTES):
        content = _REPEATS.sub(rb"\1", content)
    return len(content) >= _MIN_SECRET_LENGTH and _may_contain_secret(content)


def _decompress_layer(layer: Layer, max_bytes: int) -> Iterator[Layer]:
    """Decompress each stream in the layer. Any span of the output maps back to the entire compressed stream."""
    data = memoryview(as_bytes(layer.text) if layer.parent else b"")
    raw_streams = (
        [("deflate", 0)]
        if layer.encoding == "base64" and _is_raw_deflate(data, max_bytes)
        else []
    )
    byte_pos = char_pos = 0
    for codec, stream_start in chain(
        raw_streams,
        ((magic.lastgroup, magic.start()) for magic in _MAGIC.finditer(data)),
    ):
        if stream_start < byte_pos:
            continue
        result = _decompress_stream(codec, data[stream_start:], max_bytes)
        start = char_pos + len(_as_text(data[byte_pos:stream_start]))
        end = len(layer.text)
        # An unterminated stream may be a false positive, so keep scanning inside it.
        byte_pos, char_pos = stream_start, start
        if result.ended:
            byte_pos += result.size
            end = char_pos = start + len(_as_text(data[stream_start:byte_pos]))
        elif len(result.content) == max_bytes:
            byte_pos = len(data)
        span = min(start, len(layer.text) - 1), min(end, len(layer.text))
        is_truncated = _is_truncated(
            codec, data[stream_start:], result, layer.continued
        )
        yield Layer(
            _as_text(result.content),
            codec,
            layer,
            lambda start, end, span=span: span,
            unfinished=is_truncated,
        )


def _is_truncated(
    codec: str, data: memoryview, result: _DecompressionResult, may_continue: bool
) -> bool:
    """Return whether the data is a genuine but truncated stream, rather than an accidental signature match."""
    if result.ended:
        return False
    meets_min_length = (
        min(result.size, len(result.content)) >= _MIN_GENUINE_STREAM_BYTES
    )
    if codec not in _WEAK_SIGNATURE_FORMATS:
        return meets_min_length or may_continue and result.size >= len(data)
    # A short repeating pattern can decompress indefinitely, but real compressed data has many distinct bytes.
    has_varied_bytes = 2 * len(set(data[:_STEP_BYTES])) >= _MIN_GENUINE_STREAM_BYTES
    return meets_min_length and has_varied_bytes and _is_mostly_text(result.content)


def _is_mostly_text(data: bytes) -> bool:
    """Return whether the data is mostly text, counting each run of a repeated character once.

    Random data tends to decompress to runs of a single byte, which could otherwise pass as text.
    """
    code_points = np.frombuffer(
        _as_text(data).encode("utf-32-le", "surrogatepass"), np.uint32
    )
    code_points = code_points[np.append(True, code_points[1:] != code_points[:-1])]
    return bool(
        ((code_points < 9) | (code_points >= 0xDC80) & (code_points <= 0xDCFF)).mean()
        < 0.05
    )


def _decompress_stream(
    codec: str,
    data: bytes | memoryview,
    max_bytes: int,
    failed_chunk_offset: int | None = None,
) -> _DecompressionResult:
    """Decompress the stream at the start of ``data`` until it ends, fails or produces ``max_bytes``.

    A failed chunk loses its output, so decompression is retried, feeding that chunk one byte at a time.
    """
    decompressor = _DECOMPRESSORS["deflate" if codec == "zip" else codec]()
    content = bytearray()
    pos = 0
    if codec == "zip":
        pos = struct.calcsize(_ZIP_HEADER) + sum(struct.unpack_from(_ZIP_HEADER, data))
    while pos < len(data) and len(content) < max_bytes and not decompressor.eof:
        chunk = data[
            pos : pos
            + (
                _STEP_BYTES
                if failed_chunk_offset is None or pos < failed_chunk_offset
                else 1
            )
        ]
        limit_args = [] if codec == "zstd" else [max_bytes - len(content)]
        try:
            content += decompressor.decompress(chunk, *limit_args)
        except (OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError):
            if failed_chunk_offset is None:
                return _decompress_stream(codec, data, max_bytes, pos)
            break
        pos += len(chunk)
    return _DecompressionResult(
        bytes(content[:max_bytes]),
        pos - len(decompressor.unused_data),
        decompressor.eof,
    )
