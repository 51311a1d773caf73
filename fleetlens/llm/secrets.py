"""Secrets in texts: patterns propose, decoding confirms.

Assignments, access ids and long hexadecimal runs are reported as they stand.
Other candidates are reported only if their structure holds: a signed token's
header must decode to JSON that names an algorithm; base64 and hexadecimal runs
must decode to a key whose nested lengths add up: in distinguished encoding (a
sequence whose elements fill it exactly), in the length-prefixed form of
remote-shell keys, or in OpenSSH's form of private keys. The lengths also tell at
which line a key ends, whatever text follows. Lines may be indented, as in
configuration files, or end in escaped line breaks, as in JSON.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.corpus import portions, whole_text


class Finding(NamedTuple):
    start: int
    kind: str
    end: int


#: Kinds in the order that findings at one place are listed in.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "signed_token", "key")

ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
#: How a base64 sequence, length prefix or OpenSSH private key starts.
BASE64_START = r"(?:M[A-P]|AAAA|b3BlbnNzaC1rZXktdjE)[A-Za-z0-9+/]{30,}"
BASE64_KEY = re.compile(BASE64_START)
#: A line break, also an escaped one (a backslash and a letter), and the next line's indentation.
BREAK = r"(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*+"
#: Such a line and all that follow it directly, as a wrapped key's do.
BASE64_LINES = re.compile(
    rf"(?:(?<![A-Za-z0-9+/])|(?<=\\n)){BASE64_START}(?:{BREAK}[A-Za-z0-9+/]+)*={{0,2}}"
)
BASE64_LINE = re.compile(rf"(?:{BREAK})?([A-Za-z0-9+/]+)")
#: Hexadecimal digits of either case, where keys are looked for.
ANY_HEX = re.compile(r"[0-9A-Fa-f]{24,}")

OPENSSH = b"openssh-key-v1\0"
KEY_TYPE = re.compile(rb"(ssh|ecdsa|sk)-[a-z0-9@.-]+")
#: OpenSSH's own ciphers append a tag of so many bytes to the private part.
CIPHER_TAG = 16

INTEGER, BIT_STRING, OCTET_STRING, NULL, OBJECT_ID, SEQUENCE, SET = 0x02, 0x03, 0x04, 0x05, 0x06, 0x30, 0x31
#: Outer tags of the numbered optional parts of a key.
NUMBERED = range(0xA0, 0xA4)
KEY_TAGS = {INTEGER, BIT_STRING, OCTET_STRING, NULL, OBJECT_ID, SEQUENCE, SET, *NUMBERED}
MAX_DEPTH = 16


def _elements(data: bytes, at: int, end: int) -> list[tuple[int, int, int]] | None:
    """Tag, start and end of the elements that fill data[at:end] exactly, or None if they do not."""
    found = []
    while at < end:
        if at + 2 > end or data[at] not in KEY_TAGS:
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size & 0x80:
            more = size & 0x7F
            if not 1 <= more <= 4 or at + more > end:
                return None
            size = int.from_bytes(data[at : at + more], "big")
            at += more
        if at + size > end:
            return None
        found.append((tag, at, at + size))
        at += size
    return found


def _well_formed(data: bytes, at: int, end: int, depth: int = 0) -> bool:
    parts = _elements(data, at, end)
    if parts is None or depth > MAX_DEPTH:
        return False
    return all(
        tag not in (SEQUENCE, SET, *NUMBERED) or _well_formed(data, start, stop, depth + 1) for tag, start, stop in parts
    )


def _key_ends(read: Callable[[int, int], bytes]) -> Iterator[int]:
    """Where a key may end by the lengths that it states. ``read`` returns the bytes from a place on, up to a number."""

    def after(at: int) -> int:
        return at + 4 + int.from_bytes(read(at, 4), "big")

    if read(0, 1) == bytes([SEQUENCE]):
        size = read(1, 5)
        more = size[0] & 0x7F if size and size[0] & 0x80 else 0
        yield 2 + more + int.from_bytes(size[1 : 1 + more] if more else size[:1], "big")
    elif read(0, len(OPENSSH)) == OPENSSH:
        cipher = after(len(OPENSSH))
        count = after(after(cipher))
        if read(count, 4) == (1).to_bytes(4, "big"):
            tagged = read(cipher - 12, 12) == b"@openssh.com"
            yield after(after(count + 4)) + CIPHER_TAG * tagged
    elif KEY_TYPE.fullmatch(read(4, after(0) - 4)):
        at = after(0)
        while len(read(at, 4)) == 4:
            at = after(at)
            yield at


def is_key(data: bytes) -> bool:
    """Whether the bytes are one key: a sequence of several well-formed parts, an OpenSSH private key, or fields after a key type."""
    if len(data) not in _key_ends(lambda at, size: data[at : at + size]):
        return False
    if data[0] != SEQUENCE:
        return True
    outer = _elements(data, 0, len(data))
    if not outer or len(outer) != 1:
        return False
    _, start, end = outer[0]
    return len(_elements(data, start, end) or ()) >= 2 and _well_formed(data, start, end)


def _base64_keys(text: str) -> Iterator[Finding]:
    """Keys in base64 that begin and end with a line's run of base64 characters."""
    for run in BASE64_LINES.finditer(text):
        lines = list(BASE64_LINE.finditer(text, run.start(), run.end()))
        plain = "".join(line[1] for line in lines)
        ends, at = {}, 0
        for line in lines:
            at += len(line[1])
            ends[at] = line.end()
        ends[at] = run.end()  # with the padding
        at = done = 0
        for line in lines:
            if at >= done and BASE64_KEY.match(line[1]):

                def read(start: int, size: int, at: int = at) -> bytes:
                    part = plain[at + start // 3 * 4 : at + -(-(start + size) // 3) * 4]
                    part = part[:-1] if len(part) % 4 == 1 else part
                    return base64.b64decode(part + "=" * (-len(part) % 4))[start % 3 : start % 3 + size]

                for size in _key_ends(read):
                    end = at + -(-size * 4 // 3)
                    if end in ends and is_key(read(0, size)):
                        yield Finding(line.start(1), "key", ends[end])
                        done = end
                        break
            at += len(line[1])


def _hex_keys(text: str) -> Iterator[Finding]:
    """Keys in hexadecimal: whole runs of digits, or else the lower-case runs within them."""
    for run in ANY_HEX.finditer(text):
        for m in (run, *HEX.finditer(text, run.start(), run.end())):
            if len(m[0]) % 2 == 0 and is_key(bytes.fromhex(m[0])):
                yield Finding(m.start(), "key", m.end())
                if m is run:
                    break


def _decoded(text: str) -> bytes:
    """Bytes of a base64 text in either alphabet, or none if it is not one."""
    plain = "".join(text.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except binascii.Error:
        return b""


def is_token_header(text: str) -> bool:
    """Whether the text decodes to a JSON object that names an algorithm."""
    try:
        header = json.loads(_decoded(text))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_in_text(text: str) -> list[Finding]:
    """All findings of one text, by start and then by kind."""
    found = [Finding(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [Finding(m.start(), "access", m.end()) for m in ACCESS.finditer(text)]
    found += [Finding(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    found += _hex_keys(text)
    if "eyJ" in text:
        found += [Finding(m.start(), "signed_token", m.end()) for m in SIGNED_TOKEN.finditer(text) if is_token_header(m[1])]
    found += _base64_keys(text)
    return sorted(found, key=lambda f: (f.start, KINDS.index(f.kind)))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find secrets in every whole text: ``doc_id`` and ``findings``.

    A finding has ``kind``, ``start`` and ``end`` in characters (end exclusive).
    Findings of one kind do not overlap, those of different kinds may. NULL and
    empty texts have none. Repeated rows get a row each, an empty table gives none,
    and other columns are not read, whatever their names.
    """
    finding = T.StructType(
        [T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]
    )
    schema = T.StructType(
        [T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("findings", T.ArrayType(finding))]
    )
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            found = [[f._asdict() for f in find_in_text(t.as_py())] for t in batch.column("content")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, arrow)], names=schema.names)

    return docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("content")).mapInArrow(rows, schema)
