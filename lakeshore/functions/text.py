"""Text analysis and feed-record helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is a maximal run of Unicode letters and digits; everything else
# (spaces, punctuation, emoji) separates terms.  No stemming, accent folding or
# stop words are applied.
TERM_PATTERN = r"[\p{L}\p{N}]+"


def terms(text: Column) -> Column:
    """Array of lower-cased terms in order, repeats kept.  NULL text gives NULL."""
    return F.transform(F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0), lambda t: F.lower(t))


def term_count(text: Column) -> Column:
    """Number of terms in a field; 0 for NULL or term-less text."""
    return F.coalesce(F.size(terms(text)), F.lit(0)).cast("long")


def combine_text(*cols: Column) -> Column:
    """Join fields with single spaces; a NULL field becomes the empty string.

    Nothing is trimmed, so a NULL in the middle leaves two adjacent spaces.
    """
    return F.concat_ws(" ", *[F.coalesce(c, F.lit("")) for c in cols])


def document_put_id(doc_id: Column, namespace: str, doc_type: str = "doc") -> Column:
    """Feed put id ``id:<namespace>:<doc_type>::<doc_id>``."""
    if not namespace or ":" in namespace:
        raise ValueError("namespace must be a non-empty string without ':'")
    return F.concat(F.lit(f"id:{namespace}:{doc_type}::"), doc_id)


def pack_fields(**cols: Column) -> Column:
    """Nest named columns into one struct, in the given order."""
    return F.struct(*[c.alias(name) for name, c in cols.items()])
