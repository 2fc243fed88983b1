"""Find secrets in texts: passwords and keys by their form, and encoded keys by their structure.

Patterns find assignments, cloud access keys and long hexadecimal strings.  Strings that could be
encoded keys are decoded and parsed, and count only if they are what they seem: every nested
length of a key must fit, and a signed token must have a readable header.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from shelfmark.tables import read_table

#: Kinds found by pattern alone, and those confirmed by decoding, in the order of reports.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "private_key", "signed_token")
SPANS = ArrayType(
    StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])
)

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: A line end with the indentation of the next line; in quoted strings it is escaped, perhaps repeatedly.
LINE_END = r"[ \t]*(?:\r?\n|(?:\\+r)?\\+n)[ \t]*"
LINE_ENDS = re.compile(LINE_END)
#: Where a key in base64 can start: with M or b, at the start of a word or after an escaped character.
KEY_START = re.compile(r"[Mb](?:(?<![A-Za-z0-9+/].)|(?<=\\[nrt].))[A-Za-z0-9+/]{39}")
#: Base64 on one line or wrapped over several, the last of which can be short.
BASE64_RUN = re.compile(rf"[A-Za-z0-9+/]+(?:{LINE_END}[A-Za-z0-9+/]+)*")
PADDING = re.compile(rf"(?:(?:{LINE_END})?={{1,2}})?")
HEX_RUN = re.compile(r"(?:[0-9A-Fa-f]{2}){40,}")
SIGNED_TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{2,}\.[A-Za-z0-9_-]*")

INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30
#: Start of the object ids of password-based encryption, which mark an encrypted key.
ENCRYPTED = bytes.fromhex("2a864886f70d0105")
OPENSSH = b"openssh-key-v1\0"


def _item(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the DER value at ``at``, or None if its length doesn't fit."""
    if at + 2 > len(data):
        return None
    tag, length, start = data[at], data[at + 1], at + 2
    if length >= 0x80:
        size = length & 0x7F
        if not 1 <= size <= 4 or start + size > len(data):
            return None
        length, start = int.from_bytes(data[start : start + size]), start + size
    return (tag, start, start + length) if start + length <= len(data) else None


def _parts(data: bytes, start: int, end: int) -> list[tuple[int, int, int]]:
    """The DER values that fill ``start`` to ``end`` exactly; none if they don't."""
    found = []
    while start < end:
        item = _item(data, start)
        if item is None or item[2] > end:
            return []
        found.append(item)
        start = item[2]
    return found


def _der_key_length(data: bytes) -> int:
    """Length of the private key in DER at the start of ``data``, or 0."""
    top = _item(data, 0)
    if top is None or top[0] != SEQUENCE:
        return 0
    parts = _parts(data, *top[1:])
    tags = [tag for tag, _, _ in parts]
    algorithm = next((_parts(data, *p[1:]) for p in parts if p[0] == SEQUENCE), [])
    named = bool(algorithm) and algorithm[0][0] == OBJECT_ID
    is_key = (
        (len(tags) in (6, 9) and set(tags) == {INTEGER})  # DSA and RSA numbers
        or (tags[:3] == [INTEGER, SEQUENCE, OCTETS] and named)  # a key of a named algorithm
        or (tags[:2] == [INTEGER, OCTETS] and len(tags) > 2)  # an elliptic-curve key with its curve
        or (tags == [SEQUENCE, OCTETS] and named and data[algorithm[0][1] :].startswith(ENCRYPTED))
    )
    return top[2] if is_key else 0


def _openssh_key_length(data: bytes) -> int:
    """Length of the OpenSSH private key at the start of ``data``, or 0."""
    if not data.startswith(OPENSSH):
        return 0
    at, number_of_keys = len(OPENSSH), 1
    for field in ("cipher", "derivation", "options", "count", "public", "private"):
        if at + 4 > len(data):
            return 0
        value, at = int.from_bytes(data[at : at + 4]), at + 4
        if field == "count":
            number_of_keys = value
        else:
            at += value
    return at if number_of_keys == 1 and at <= len(data) else 0


def key_length(data: bytes) -> int:
    """How many bytes at the start of ``data`` are a private key; 0 if they are none."""
    return _der_key_length(data) or _openssh_key_length(data)


def _may_start_key(head: bytes) -> bool:
    """Whether a first few bytes can start a private key, which spares decoding all of other data."""
    size = head[1] & 0x7F if head[1] >= 0x80 else 0
    return head.startswith(OPENSSH) or (head[0] == SEQUENCE and size <= 4 and head[2 + size] in (INTEGER, SEQUENCE))


def _encoded_keys(text: str) -> Iterator[tuple[int, int]]:
    at = 0
    while found := KEY_START.search(text, at):
        start, at = found.span()
        if not _may_start_key(base64.b64decode(found.group())):
            continue
        run = BASE64_RUN.match(text, start).group()
        digits = LINE_ENDS.sub("", run)
        digits = digits[: len(digits) - (len(digits) % 4 == 1)]
        length = key_length(base64.b64decode(digits + "=" * (-len(digits) % 4)))
        if length:
            left, last = -(-length * 4 // 3), start
            for line_end in LINE_ENDS.finditer(run):
                on_line = start + line_end.start() - last
                if left <= on_line:
                    break
                left, last = left - on_line, start + line_end.end()
            at = PADDING.match(text, last + left).end()
            yield start, at
    for found in HEX_RUN.finditer(text):
        length = key_length(bytes.fromhex(found.group()))
        if length:
            yield found.start(), found.start() + 2 * length


def _json_object(part: str) -> dict:
    try:
        value = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (ValueError, RecursionError, binascii.Error):
        return {}
    return value if isinstance(value, dict) else {}


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end (in code points, end exclusive) of each secret, by start and kind.

    A null text has none.  Spans of one kind don't overlap; those of different kinds may.
    """
    if not text:
        return []
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    spans += [("private_key", *span) for span in _encoded_keys(text)]
    spans += [
        ("signed_token", *m.span())
        for m in SIGNED_TOKEN.finditer(text)
        if "alg" in _json_object(m.group().split(".")[0])
    ]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


@F.pandas_udf(SPANS)
def secret_spans(texts: pd.Series) -> pd.Series:
    """The secrets of each text."""
    return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t)] for t in texts])


@F.pandas_udf(StringType())
def without_secrets(texts: pd.Series) -> pd.Series:
    """Each text with its secrets replaced by ``[secret]``; a null text stays null."""

    def masked(text: str | None) -> str | None:
        spans = find_secrets(text)
        if not spans:
            return text
        parts, at = [], 0
        for _, start, end in spans:
            if start >= at:
                parts += [text[at:start], "[secret]"]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    return pd.Series([masked(t) for t in texts], dtype=object)


def scan_secrets(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, its secrets (an empty list if it has none)."""
    return documents.select("doc_id", secret_spans("text").alias("spans"))


def _of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s.kind.isin(*kinds))


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and locate the secrets in every text of ``documents``.

    ``base_sha256`` is a digest of the spans found by pattern, for comparing two runs.
    """
    found = scan_secrets(read_table(spark, tables_dir, "documents"))
    counts = [F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERN_KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(_of_kinds(*PATTERN_KINDS)), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )
