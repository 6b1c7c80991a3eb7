"""Find credentials in texts, and keys and signed tokens confirmed by their structure.

Three kinds are found by their shape: assignments to secret-like names, access
key ids and long hex strings. Long Base64 and hex strings are also decoded; they
are reported as keys only if what they hold parses as a private key's encoding
whose nested lengths add up, and as signed tokens only if the header is one.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column

from rivulet.llm.texts import struct, text_function

#: Kinds of spans in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "key", "signed")

SHORTEST_VALUE, SHORTEST_KEY = 6, 32

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_NAMES = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{24,}")
# Line breaks may be escaped, as in JSON and settings files, and followed by indentation. So may slashes.
_BREAK = r"(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*"
_LINE_BREAK = re.compile(_BREAK)
# Group 1 leaves out a short last line: it may be the end of a key or an ordinary word.
_ENCODED = re.compile(
    r"(?:(?<![A-Za-z0-9+/_-])(?!(?<=\\)[nrt])|(?<=\\[nrt]))(?=[A-Za-z0-9+/_-]{8})"
    r"((?:[A-Za-z0-9+/_-]|\\+/){%d,}+(?:%s(?:[A-Za-z0-9+/]|\\+/){16,}+)*+)(?:%s(?:[A-Za-z0-9+/]|\\+/){1,15})?={0,2}"
    % (SHORTEST_KEY, _BREAK, _BREAK)
)
_LAYOUT = re.compile(r"\\+[nrt]|[\\\s]+")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+")

# ASN.1 tags that keys are made of: integer, bit string, octet string, null,
# object identifier, sequence and the explicit context tags 0 to 3.
_TAGS = {0x02, 0x03, 0x04, 0x05, 0x06, 0x30, 0xA0, 0xA1, 0xA2, 0xA3}

_SSH_OPENING = b"openssh-key-v1\0"

_STANDARD = str.maketrans("-_", "+/")

#: Private keys have about ten fields; what claims to have more than this is none.
MOST_FIELDS = 64


def _plain_base64(text: str) -> str:
    """The text without layout and padding, in the standard alphabet."""
    return _LAYOUT.sub("", text).rstrip("=").translate(_STANDARD)


def _decoded(text: str) -> bytes | None:
    """Base64 in either alphabet, with or without padding."""
    text = _plain_base64(text)
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return None


class _Decoded:
    """The bytes of a stretch of Base64 text, decoded only where they are read."""

    def __init__(self, text: str, start: int, end: int):
        self.text, self.start, self.size = text, start, (end - start) * 3 // 4

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, place: int | slice) -> int | bytes:
        first, last = (place.start or 0, min(place.stop, self.size)) if isinstance(place, slice) else (place, place + 1)
        if first >= last:
            return b""
        part = self.text[self.start + first // 3 * 4 : self.start + -(-last // 3) * 4]
        found = base64.b64decode(part + "=" * (-len(part) % 4))[first % 3 :][: last - first]
        return found if isinstance(place, slice) else found[0]


def _elements(data: bytes | _Decoded, at: int, end: int) -> list[tuple[int, int, int]] | None:
    """Tag, start and end of the ASN.1 elements that fill ``data`` from ``at`` to ``end`` exactly, or None."""
    found = []
    while at < end:
        if at + 2 > end or data[at] not in _TAGS or len(found) == MOST_FIELDS:
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            digits = size & 0x7F
            if not 1 <= digits <= 4 or at + digits > end:
                return None
            size, at = int.from_bytes(data[at : at + digits]), at + digits
        if at + size > end:
            return None
        found.append((tag, at, at + size))
        at += size
    return found


def _is_asn1_key(data: bytes | _Decoded) -> bool:
    """One sequence that opens with a version number, or holds an algorithm and an encrypted key.

    Public keys and certificates open otherwise.
    """
    outer = _elements(data, 0, len(data)) if data[:1] == b"\x30" else None
    if not outer or len(outer) != 1:
        return False
    inner = _elements(data, *outer[0][1:])
    if not inner or len(inner) < 2:
        return False
    tag, start, end = inner[0]
    versioned = tag == 0x02 and end - start == 1
    encrypted = [tag for tag, *_ in inner] == [0x30, 0x04]
    return (versioned or encrypted) and all(_elements(data, *body) is not None for tag, *body in inner if tag == 0x30)


def _is_ssh_key(data: bytes | _Decoded) -> bool:
    """An OpenSSH private key: three fields, the number of keys, and fields that fill the rest."""
    if data[: len(_SSH_OPENING)] != _SSH_OPENING:
        return False
    at, fields = len(_SSH_OPENING), 0
    while at < len(data) and fields <= MOST_FIELDS:
        at += 4 + int.from_bytes(data[at : at + 4])
        fields += 1
        if fields == 3:
            at += 4
    return at == len(data) and fields > 4


def _is_key(data: bytes | _Decoded | None) -> bool:
    return data is not None and (_is_asn1_key(data) or _is_ssh_key(data))


def _is_hex_key(text: str) -> bool:
    return len(text) % 2 == 0 and _is_key(bytes.fromhex(text))


def _claimed_size(data: _Decoded) -> int | None:
    """The number of bytes that a key has by the lengths at its opening, if ``data`` may open one."""
    if data[:1] == b"\x30" and len(data) > 5:
        digits = data[1] & 0x7F if data[1] >= 0x80 else 0
        return 2 + digits + (int.from_bytes(data[2 : 2 + digits]) if digits else data[1]) if digits <= 4 else None
    if data[: len(_SSH_OPENING)] != _SSH_OPENING:
        return None
    at, left = len(_SSH_OPENING), 3
    for keys in (False, True):
        for _ in range(left):
            if at >= len(data):
                return None
            at += 4 + int.from_bytes(data[at : at + 4])
        if not keys:
            left, at = int.from_bytes(data[at : at + 4]) + 1, at + 4
            if left > MOST_FIELDS:
                return None
    return at


def _keys_among_lines(text: str) -> Iterator[tuple[int, int]]:
    """Keys that fill some of the lines of an encoded text, with other lines before or after them.

    Of each line that may open a key only the lengths of its fields are decoded,
    so the time grows with the text and not with what its lines claim to open.
    """
    breaks = [match.span() for match in _LINE_BREAK.finditer(text)]
    starts, ends = [0, *(end for _, end in breaks)], [*(start for start, _ in breaks), len(text)]
    lines = [_plain_base64(text[start:end]) for start, end in zip(starts, ends)]
    joined, totals = "".join(lines), [0, *accumulate(map(len, lines))]
    first = 0
    while first < len(lines):
        last = first
        if lines[first].startswith(("M", "b3BlbnNzaC1rZXktdjE")):  # the openings of both encodings
            size = _claimed_size(_Decoded(joined, totals[first], len(joined)))
            # Four characters hold three bytes; a key ends where a line ends.
            end = totals[first] + -(-(size or 0) * 4 // 3)
            last = bisect_left(totals, end, first + 1) if size else first
            if first < last < len(totals) and totals[last] == end and _is_key(_Decoded(joined, totals[first], end)):
                yield starts[first], ends[last - 1]
            else:
                last = first
        first = max(last, first + 1)


def _encoded_keys(text: str) -> Iterator[tuple[int, int]]:
    for match in _ENCODED.finditer(text):
        for group in (0, 1):
            if _is_key(_decoded(match[group])):
                yield match.start(), match.end(group)
                break
        else:
            if _LINE_BREAK.search(match[0]):
                for start, end in _keys_among_lines(match[0]):
                    yield match.start() + start, match.start() + end


def _is_signed_header(text: str) -> bool:
    """A JSON object that names its signature algorithm."""
    try:
        header = json.loads(_decoded(text) or b"")
    except ValueError:
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str) -> Iterator[tuple[int, str, int]]:
    """All spans of a text as start, kind and end, in code points."""
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        for match in _ASSIGN.finditer(text):
            if len(match[1]) >= SHORTEST_VALUE:
                yield match.start(), "assign", match.end()
    for match in _ACCESS.finditer(text):
        yield match.start(), "access", match.end()
    for match in _HEX.finditer(text):
        yield match.start(), "hex", match.end()
    keys = {match.span() for pattern in (_HEX, _HEX_KEY) for match in pattern.finditer(text) if _is_hex_key(match[0])}
    for start, end in keys.union(_encoded_keys(text)):
        yield start, "key", end
    if "eyJ" in text:
        for match in _SIGNED.finditer(text):
            if _is_signed_header(match[1]):
                yield match.start(), "signed", match.end()


def _scan(texts: list[str]) -> pa.StructArray:
    order = {kind: i for i, kind in enumerate(KINDS)}
    found = [
        [
            {"kind": kind, "start": start, "end": end}
            for start, kind, end in sorted(find_secrets(text), key=lambda x: (x[0], order[x[1]], x[2]))
        ]
        for text in texts
    ]
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    return struct(spans=pa.array(found, type=pa.list_(span)))


def secrets(text: Column | str) -> Column:
    """All secrets of a text column as a struct with ``spans``.

    Spans have a kind and code points, the end exclusive, sorted by start and
    then kind. Kinds are found independently, so spans of different kinds may
    overlap. Null and empty texts have none.
    """
    return text_function("spans array<struct<kind string, start int, end int>>", lambda: _scan)(text)
