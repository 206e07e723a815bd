"""Secret scan: a keyword automaton finds where credentials may stand, regular expressions run only there.

Three base kinds are reported wherever they occur: ``assign`` (a password-like
name, a separator and a value), ``access`` (cloud access key ids) and ``hex``
(long lower-case hexadecimal strings). Two further kinds, ``github`` and
``npm`` tokens, carry a checksum in their last six characters and count only
when it is right, so look-alikes are left alone.

A hexadecimal string holds no keyword; its stand-in is a plain search for
sixteen characters of that class in a row.

Null and empty texts have no secrets. Repeated rows are scanned alike.
"""

from __future__ import annotations

import re
import zlib
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "github", "npm")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]+")
CHECKED = re.compile("(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")

MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 12, 18, 16

KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "github": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    "npm": ("npm_",),
}

_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_HEX_CLASS = bytes(ord("h") if chr(b) in "0123456789abcdef" else ord("-") for b in range(256))
_HEX_RUN = b"h" * MIN_HEX

SPAN_TYPE = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                      T.StructField("end", T.IntegerType())]))
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


@cache
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def checksum_of(payload: str) -> str:
    """The six base-62 digits that end a token: the CRC-32 of the characters before them."""
    value, digits = zlib.crc32(payload.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits


def _accepted(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= MIN_ASSIGNED
    if kind == "access":
        return len(match[0]) >= MIN_ACCESS
    return checksum_of(match[1]) == match[2]


def _hex_spans(text: str, data: bytes) -> list[tuple[int, int, str]]:
    found, classes, at, chars = [], data.translate(_HEX_CLASS), 0, 0
    while (hit := classes.find(_HEX_RUN, at)) >= 0:
        chars += len(data[at:hit].decode())
        end = HEX.match(text, chars).end()
        found.append((chars, end, "hex"))
        at, chars = hit + end - chars, end
    return found


def secret_spans(text: str | None) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, in code points, ordered by start and then by kind as listed."""
    if not text:
        return []
    data = text.encode()
    found = _hex_spans(text, data)
    patterns = {"assign": ASSIGN, "access": ACCESS, "github": CHECKED, "npm": CHECKED}
    free_from = dict.fromkeys(patterns, 0)
    # bytes.lower changes A-Z only, so positions stay those of the text.
    for last, (kind, length) in _automaton().iter(data.lower().decode()):
        start = last - length + 1
        if start >= free_from[kind] and (match := patterns[kind].match(text, start)):
            free_from[kind] = match.end()
            if _accepted(kind, match):
                found.append((start, match.end(), kind))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def redacted(text: str | None, placeholder: str) -> str | None:
    """The text with each stretch of secrets replaced by the placeholder."""
    spans = secret_spans(text)
    if not spans:
        return text
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], placeholder]
        at = max(at, end)
    return "".join([*parts, text[at:]])


@F.arrow_udf(SPAN_TYPE)
def find_secrets(texts: pa.Array) -> pa.Array:
    """Spans of all secrets in each text; an empty list where there are none."""
    return pa.array([[{"kind": kind, "start": start, "end": end} for start, end, kind in secret_spans(text.as_py())]
                     for text in texts], _ARROW_SPANS)


def redact_secrets(text: Column, placeholder: str = "[secret]") -> Column:
    """The text column with secrets replaced; null stays null."""
    @F.arrow_udf("string")
    def replace(texts: pa.Array) -> pa.Array:
        return pa.array([redacted(value.as_py(), placeholder) for value in texts], pa.string())

    return replace(text)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many secrets of each base kind it holds, a digest of their places, and all spans."""
    found = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", find_secrets("text").alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s.kind.isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(_joined(base), 256).alias("base_sha256"),
                        _joined(F.col("found")).alias("spans"))
