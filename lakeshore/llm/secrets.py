"""Scan texts for credentials, and link weak parts of credentials that stand close together.

Three patterns are reported wherever they match: assignments to names such as ``password``, access
key identifiers and long hexadecimal strings.  User names, addresses and random-looking strings are
everywhere, so they count only as parts: an interval join keeps those that have complementary parts
within the same scope, a stretch of text around them.

A string looks random if its letters, and the places where lower case, upper case and digits meet, are
likelier under even chances than in names made of words.  Parts of an address aren't secrets, except
what stands before its host.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import pairwise
from math import log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import ship_package
from lakeshore.sources.tables import read_table

#: Kinds reported on their own, then kinds reported only when linked; spans at one place keep this order.
ALONE = ["assign", "access", "hex"]
LINKED = ["identifier", "secret", "endpoint"]

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
IDENTIFIER = re.compile(r"""(?:user|login|account|client_id|access_key_id)(?:name)?["']?\x20?[:=]\x20?["']?[\w.@+-]{3,}""", re.I | re.A)
ENDPOINT = re.compile(r"""(?:https?|ftps?|jdbc|postgres(?:ql)?|mysql|mongodb|redis|amqps?|s3)://[^\s"'<>]+""", re.I | re.A)
RANDOM = re.compile(r"[A-Za-z0-9+/_-]{20,}")
CREDENTIALS = re.compile(r"[^/?#@]*@")

#: How often each letter, a to z, stands in English texts, in percent.
LETTERS = dict(zip("abcdefghijklmnopqrstuvwxyz", [
    8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.77, 4.0, 2.4, 6.7, 7.5, 1.9, 0.095, 6.0, 6.3, 9.1, 2.8, 0.98, 2.4, 0.15, 2.0, 0.074], strict=True))

#: Share of neighbouring characters that are of different kinds, in random strings and in names made of words.
MIXED_RANDOM, MIXED_NAMES = 0.62, 0.36

#: Code points between two parts of one credential, at most.
REACH = 200

SPANS = "array<struct<kind:string,start:int,end:int>>"
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


class Span(NamedTuple):
    start: int
    end: int
    kind: str


class _Places:
    """Answers whether any of some intervals comes within reach of a span."""

    def __init__(self, spans: list[Span], reach: int):
        self.starts, self.ends, self.reach = sorted(s.start for s in spans), sorted(s.end for s in spans), reach

    def near(self, span: Span) -> bool:
        return bisect_right(self.starts, span.end + self.reach) > bisect_left(self.ends, span.start - self.reach)


def looks_random(text: str) -> bool:
    """Whether a string of ASCII characters is likelier drawn at random than made of words."""
    kinds = ["a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "-" for c in text]
    if not {"a", "A", "0"} <= set(kinds):
        return False
    mixed = sum(a != b for a, b in pairwise(kinds))
    letters = sum(log(100 / 26 / LETTERS[c]) for c in text.lower() if c in LETTERS)
    return letters + mixed * log(MIXED_RANDOM / MIXED_NAMES) + (len(text) - 1 - mixed) * log((1 - MIXED_RANDOM) / (1 - MIXED_NAMES)) > 0


def _locations(endpoints: list[Span], text: str) -> list[Span]:
    """The addresses without the credentials before their hosts."""
    starts = [text.index("://", s.start) + 3 for s in endpoints]
    return [Span(m.end() if (m := CREDENTIALS.match(text, start, s.end)) else s.start, s.end, s.kind) for start, s in zip(starts, endpoints, strict=True)]


def _matches(pattern: re.Pattern, text: str, kind: str) -> list[Span]:
    return [Span(*m.span(), kind) for m in pattern.finditer(text)]


def scan(text: str, reach: int = REACH) -> list[Span]:
    """All reported spans of one text in order; offsets are code points, the end is exclusive."""
    assign = [Span(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8] if ":" in text or "=" in text else []
    access = [s for s in _matches(ACCESS, text, "access") if s.end - s.start >= 16]
    hexes = _matches(HEX, text, "hex")
    alone = assign + access + hexes
    taken = _Places(alone, -1)
    identifiers = [s for s in _matches(IDENTIFIER, text, "identifier") if not taken.near(s)]
    linked: list[Span] = []
    if identifiers or access:
        addresses = _matches(ENDPOINT, text, "endpoint")
        located = _Places(_locations(addresses, text), -1)
        secrets = [s for s in _matches(RANDOM, text, "secret") if not taken.near(s) and not located.near(s) and looks_random(text[s.start:s.end])]
        names, keys = _Places(identifiers + access, reach), _Places(secrets + assign + hexes, reach)
        endpoints = [s for s in addresses if names.near(s) and keys.near(s) and not taken.near(s)]
        linked = [s for s in identifiers if keys.near(s)] + [s for s in secrets if names.near(s)] + endpoints
    order = {kind: i for i, kind in enumerate(ALONE + LINKED)}
    return sorted(alone + linked, key=lambda s: (s.start, order[s.kind], s.end))


def secret_spans(text: Column, reach: int = REACH) -> Column:
    """The reported spans of each text as an array of (kind, start, end); null counts as empty."""

    @F.arrow_udf(SPANS)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [[{"kind": s.kind, "start": s.start, "end": s.end} for s in scan(text, reach)] if text else []
                     for text in batch.to_pylist()]
            yield pa.array(found, pa.list_(_SPAN))

    return find(text)


def _of_kinds(kinds: list[str]) -> Column:
    return F.filter("found", lambda s: s.kind.isin(kinds))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def secret_scan_job(spark: SparkSession, base: str) -> DataFrame:
    """Credentials in every document.

    Columns: ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex`` count the kinds reported alone;
    ``base_sha256`` digests their spans, written as kind:start:end and joined by commas; ``spans``
    lists all spans, linked parts included, in the same form.
    """
    ship_package(spark)
    found = read_table(spark, base, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    counts = [F.size(_of_kinds([kind])).cast("long").alias(f"n_{kind}") for kind in ALONE]
    return found.select("doc_id", *counts, F.sha2(_written(_of_kinds(ALONE)).cast("binary"), 256).alias("base_sha256"),
                        _written(F.col("found")).alias("spans"))
