"""Find secrets in texts, confirming encoded keys by their structure.

Three patterns report by form alone: assignments to password-like names, access
key ids and long hex strings. Encoded material is decoded first and reported only
if it parses: private keys as nested DER lengths, OpenSSH keys by their header and
length-prefixed fields, signed tokens by the JSON of their header.

Null text has no secrets. Offsets count code points, ends exclusive.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.chunks import text_chunks, texts_of
from basketlens.llm.documents import read_documents, unused_name

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "token", "key")
BASE_KINDS = KINDS[:3]

NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
SIGNED = re.compile(r"(?<![A-Za-z0-9_.-])([A-Za-z0-9_-]{10,})\.([A-Za-z0-9_-]{2,})\.([A-Za-z0-9_-]*)(?!\.*[A-Za-z0-9_-])")
ARMOURED = re.compile(r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----((?:[A-Za-z0-9+/=\s]|\\+[nr])+)-----END (?:[A-Z]+ )*PRIVATE KEY-----")
#: Line breaks as JSON files write them.
ESCAPED_BREAK = re.compile(r"\\+[nr]")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{40,}={0,2}")
ANY_HEX = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){30,}(?![0-9A-Fa-f])")

Span = tuple[int, int, int]  # start, place in KINDS, end


def decode_base64(text: str) -> bytes:
    """The bytes of standard or URL-safe base64, padded or not; empty if it isn't."""
    text = "".join(text.split()).rstrip("=").translate(str.maketrans("-_", "+/"))
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of DER items that fill ``data`` exactly, else None."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length & 0x80:
            size = length & 0x7F
            if not 0 < size <= 4 or at + size > len(data):
                return None
            length, at = int.from_bytes(data[at:at + size], "big"), at + size
        if at + length > len(data):
            return None
        items.append((tag, data[at:at + length]))
        at += length
    return items


def is_private_key(data: bytes) -> bool:
    """Whether the bytes are a private key: DER (PKCS #1, PKCS #8, SEC 1) or OpenSSH."""
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):  # cipher, key derivation and its options
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        return at + 4 <= len(data)
    outer = der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = der_items(outer[0][1]) or []
    tags = [tag for tag, _ in inner]
    if not tags or tags[0] != 0x02 or len(inner[0][1]) != 1:
        return False
    rsa = len(tags) >= 9 and tags[:9] == [0x02] * 9
    wrapped = tags[1:3] == [0x30, 0x04] and (der_items(inner[1][1]) or [(0, b"")])[0][0] == 0x06
    curve = tags[1:2] == [0x04] and len(inner[1][1]) >= 16
    return rsa or wrapped or curve


def is_signed_token(header: str, claims: str) -> bool:
    """Whether the first part is a JSON header naming an algorithm, the second a JSON object."""
    try:
        head, body = (json.loads(decode_base64(part)) for part in (header, claims))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(body, dict)


def find_secrets(text: str) -> list[Span]:
    """All spans by start, then kind."""
    found: list[Span] = []
    raw = text.encode("utf-8", "surrogatepass")
    lower = raw.lower()
    if any(name in lower for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if b"PRIVATE KEY-----" in raw:
        found += [(m.start(), 4, m.end()) for m in ARMOURED.finditer(text)
                  if is_private_key(decode_base64(ESCAPED_BREAK.sub("", m[1])))]
    longest = max(map(len, raw.split()), default=0)
    if longest >= 20:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    if longest >= 24:
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
        if b"eyJ" in raw or b"ey" in raw and b"." in raw:
            found += [(m.start(), 3, m.end()) for m in SIGNED.finditer(text) if is_signed_token(m[1], m[2])]
    if longest >= 40:
        armoured = [(a, b) for a, kind, b in found if kind == 4]
        for pattern, decode in ((BASE64, decode_base64), (ANY_HEX, bytes.fromhex)):
            found += [(m.start(), 4, m.end()) for m in pattern.finditer(text)
                      if is_private_key(decode(m[0])) and not any(a <= m.start() < b for a, b in armoured)]
    return sorted(set(found))


def listed(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, comma-joined."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: counts of the base kinds, a digest of their spans, and all spans."""
    schema = pa.schema([("doc_id", pa.int64()), *[(f"n_{k}", pa.int64()) for k in BASE_KINDS],
                        ("base_sha256", pa.string()), ("spans", pa.string())])

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            found = [find_secrets(t) for t in texts_of(batch)]
            base = [[s for s in spans if s[1] < len(BASE_KINDS)] for spans in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 *[pa.array([sum(s[1] == k for s in spans) for spans in base], pa.int64())
                   for k in range(len(BASE_KINDS))],
                 pa.array([hashlib.sha256(listed(spans).encode()).hexdigest() for spans in base], pa.string()),
                 pa.array([listed(spans) for spans in found], pa.string())], schema=schema)

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(rows, "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, "
                              "base_sha256 string, spans string"))


def mask_secrets(text: str, mask: str = "[secret]") -> str:
    """The text with each secret replaced; overlapping ones by one mask."""
    parts, at = [], 0
    for start, _, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join(parts) + text[at:]


def secrets_table(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document."""
    return scan_secrets(read_documents(spark, folder))


def mask_document_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked in ``text`` and ``n_chars`` counted anew where one was."""

    @F.arrow_udf("string")
    def masked(column: pa.Array) -> pa.Array:
        return pa.array([t and mask_secrets(t) for t in column.to_pylist()], pa.string())

    name = unused_name(docs, "masked")
    out = docs.withColumn(name, masked(F.col("text").cast("string")))
    changed = F.col(name) != F.col("text")
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(changed, F.char_length(name).cast("bigint")).otherwise(F.col("n_chars")))
    return out.withColumn("text", F.col(name)).drop(name)
