"""Embedding of text columns, as documents and queries are stored."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshore.functions.vectors import to_bfloat16

# Instruction prepended to search queries (not to documents) by the retrieval encoder.
QUERY_PREFIX = "Represent this sentence for searching relevant passages: "


def embed_column(text: Column, encode: Callable[[Column], Column], prefix: str = "") -> Column:
    """Embed a text column into a float array of bfloat16 precision.

    ``encode`` turns a column of texts into one of vectors; NULL text counts as empty.
    """
    return to_bfloat16(encode(F.concat(F.lit(prefix), F.coalesce(text, F.lit("")))))
