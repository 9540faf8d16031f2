"""Title lists: seed categories, articles, editors and exclusions, cleaned."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revgraph.functions.titles import (
    CATEGORY_PREFIX, EXCLUSION_LISTS, LIST_DEFAULT_KIND, has_prefix, strip_space,
)

USER_PREFIX = "User:"


def prepare_titles(lines: DataFrame, default_kind: str = "article",
                   keep: Iterable[str] = ()) -> DataFrame:
    """Clean raw list lines into ``(list_name, title, kind, excluded)`` rows.

    Per line: strip white space; a leading ``-`` marks an exclusion and is
    removed; underscores become spaces; a ``category:`` prefix (any case) gives
    kind ``category`` and is written ``Category:``; a ``user:`` prefix gives
    kind ``user`` and is removed; otherwise the list's default kind applies and
    category titles get their ``Category:`` prefix.  Blank titles are dropped
    and repeated titles collapse.  ``keep`` names extra columns carried along
    (and part of the distinct row).
    """
    kinds = F.create_map(*[F.lit(x) for pair in LIST_DEFAULT_KIND.items() for x in pair])
    text = strip_space(F.col("value"))
    marked = F.startswith(text, F.lit("-"))
    text = F.when(marked, strip_space(F.substring(text, 2, 1 << 30))).otherwise(text)
    text = F.translate(text, "_", " ")
    is_category = has_prefix(text, CATEGORY_PREFIX)
    is_user = has_prefix(text, USER_PREFIX)
    kind = (F.when(is_category, "category").when(is_user, "user")
             .otherwise(F.coalesce(kinds[F.col("list_name")], F.lit(default_kind))))
    body = (F.when(is_category, F.substring(text, len(CATEGORY_PREFIX) + 1, 1 << 30))
             .when(is_user, F.substring(text, len(USER_PREFIX) + 1, 1 << 30))
             .otherwise(text))
    title = F.when(kind == "category", F.concat(F.lit(CATEGORY_PREFIX), body)).otherwise(body)
    excluded = marked | F.col("list_name").isin(*EXCLUSION_LISTS)
    return (lines.select("list_name", body.alias("_body"), title.alias("title"),
                         kind.alias("kind"), excluded.alias("excluded"), *keep)
                 .where(F.length(strip_space(F.col("_body"))) > 0)
                 .drop("_body")
                 .distinct())


def seed_titles(prepared: DataFrame, list_name: str, kinds: Iterable[str] | None = None) -> DataFrame:
    """The non-excluded titles of one list as ``(seed, kind)``."""
    rows = prepared.where((F.col("list_name") == list_name) & ~F.col("excluded"))
    if kinds is not None:
        rows = rows.where(F.col("kind").isin(*kinds))
    return rows.select(F.col("title").alias("seed"), "kind").distinct()


def exclusion_titles(prepared: DataFrame, list_names: Iterable[str]) -> DataFrame:
    """Titles marked excluded in any of the given lists, as ``(title)``."""
    return (prepared.where(F.col("list_name").isin(*list_names) & F.col("excluded"))
                    .select("title").distinct())


def editor_names(prepared: DataFrame, list_name: str = "users") -> DataFrame:
    """The editor names of a list (``User:`` removed), as ``(editor)``."""
    return (prepared.where((F.col("list_name") == list_name) & ~F.col("excluded")
                           & (F.col("kind") == "user"))
                    .select(F.col("title").alias("editor")).distinct())
