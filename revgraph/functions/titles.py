"""Title cleaning: white space, underscores, namespace prefixes and list kinds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space as a title list or listing may carry it.
_EDGE_SPACE = r"^\s+|\s+$"
CATEGORY_PREFIX = "Category:"

# Kind a line gets when it has no prefix, by the list it comes from.
LIST_DEFAULT_KIND = {
    "categories": "category",
    "batch": "category",
    "users": "user",
    "mixed": "article",
    "exclusions": "article",
}
EXCLUSION_LISTS = ("exclusions",)


def strip_space(col: Column) -> Column:
    """Remove surrounding spaces, tabs, CR and LF (``trim`` keeps tabs and CR)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def fold_category_prefix(col: Column) -> Column:
    """Rewrite a ``category:`` prefix in any case as ``Category:``."""
    return F.regexp_replace(col, r"^(?i)category:", CATEGORY_PREFIX)


def normalize_title(col: Column) -> Column:
    """Canonical form of a page or category title as stored in listings.

    Strips surrounding white space, turns underscores into spaces and folds the
    case of a ``Category:`` prefix; everything else keeps its case.
    """
    return fold_category_prefix(F.translate(strip_space(col), "_", " "))


def has_prefix(col: Column, prefix: str) -> Column:
    """Case-insensitive prefix test."""
    return F.lower(F.substring(col, 1, len(prefix))) == prefix.lower()
