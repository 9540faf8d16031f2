"""Explicit schemas of the landed tables and of the frames the jobs produce."""

from pyspark.sql.types import (
    BooleanType, DateType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype(), True) for name, dtype in fields])


WIKI_PAGES = _schema(("page_id", LongType), ("page_title", StringType), ("ns", IntegerType),
                     ("is_redirect", BooleanType))

CATEGORY_LINKS = _schema(("category", StringType), ("member_type", StringType),
                         ("member_id", LongType), ("member_title", StringType),
                         ("fetched_at", TimestampType))

RAW_REVISIONS = _schema(
    ("page_id", LongType), ("page_title", StringType), ("rev_id", LongType),
    ("parent_id", LongType), ("iso_ts", StringType), ("user_name", StringType),
    ("raw_user_id", LongType), ("anon", StringType), ("userhidden", StringType),
    ("size", LongType), ("ns", IntegerType), ("comment", StringType),
    ("content", StringType), ("diff", StringType), ("landed_at", TimestampType))

CONTRIBUTIONS = _schema(
    ("page_id", LongType), ("user_id", LongType), ("page_title", StringType),
    ("user_name", StringType), ("iso_ts", StringType), ("rev_id", LongType),
    ("size", LongType), ("ns", IntegerType), ("comment", StringType),
    ("anon", StringType), ("userhidden", StringType))

SYNC_TARGETS = _schema(("page_id", LongType), ("url", StringType))

REVISION_STORE = _schema(
    ("store_id", LongType), ("page_id", LongType), ("page_title", StringType),
    ("editor_id", LongType), ("editor_name", StringType), ("rev_id", LongType),
    ("parent_id", LongType), ("ts", TimestampType), ("comment", StringType),
    ("diff", StringType))

STORE_DIFFS = _schema(("store_id", LongType), ("diff", StringType))

EDGE_LINES = _schema(("file", StringType), ("line_no", LongType), ("line", StringType))

TITLE_LISTS = _schema(("list_name", StringType), ("line_no", IntegerType), ("value", StringType))

CATEGORY_TEMPLATES = _schema(("topic", StringType), ("template", StringType))

LANDED_TABLES = {
    "wiki_pages": WIKI_PAGES,
    "category_links": CATEGORY_LINKS,
    "raw_revisions": RAW_REVISIONS,
    "contributions": CONTRIBUTIONS,
    "sync_targets": SYNC_TARGETS,
    "revision_store": REVISION_STORE,
    "store_diffs": STORE_DIFFS,
    "edge_lines": EDGE_LINES,
    "title_lists": TITLE_LISTS,
    "category_templates": CATEGORY_TEMPLATES,
}

# Store rows as a sync run writes them (the surrogate store_id is added on append).
STORE_ROW = _schema(
    ("page_id", LongType), ("page_title", StringType), ("editor_id", LongType),
    ("editor_name", StringType), ("rev_id", LongType), ("parent_id", LongType),
    ("ts", TimestampType), ("comment", StringType), ("diff", StringType))

__all__ = [name for name in dir() if name.isupper()] + ["DateType"]
