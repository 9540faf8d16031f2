"""Readers for landed API responses, one call per JSON line.

Each line is ``{"request": {...}, "response": {"query": {...}}}``: the
request parameters say which category or member type was asked for, the
response holds the listing.  The readers take a fixed schema (no inference),
flatten the nested listings with ``inline``/``explode`` and return the same
columns as the landed tables, so every job can start from either.  A record
that cannot be used (no listing, a page without revisions) is skipped, or
returned alone with ``rejects=True``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, IntegerType, LongType, MapType, StringType, StructField, StructType,
)


def _envelope(query: StructType) -> StructType:
    return StructType([
        StructField("request", MapType(StringType(), StringType())),
        StructField("response", StructType([StructField("query", query)])),
    ])


CATEGORY_MEMBER = StructType([StructField("pageid", LongType()), StructField("title", StringType())])
CATEGORY_MEMBERS_RESPONSE = _envelope(StructType([
    StructField("categorymembers", ArrayType(CATEGORY_MEMBER))]))

REVISION = StructType([
    StructField("revid", LongType()), StructField("parentid", LongType()),
    StructField("timestamp", StringType()), StructField("user", StringType()),
    StructField("userid", LongType()), StructField("size", LongType()),
    StructField("anon", StringType()), StructField("userhidden", StringType()),
    StructField("comment", StringType()), StructField("*", StringType()),
    StructField("diff", MapType(StringType(), StringType())),
])
PAGE = StructType([StructField("title", StringType()), StructField("ns", IntegerType()),
                   StructField("revisions", ArrayType(REVISION))])
REVISIONS_RESPONSE = _envelope(StructType([StructField("pages", MapType(StringType(), PAGE))]))

CONTRIBUTION = StructType([
    StructField("pageid", LongType()), StructField("userid", LongType()),
    StructField("title", StringType()), StructField("user", StringType()),
    StructField("timestamp", StringType()), StructField("revid", LongType()),
    StructField("size", LongType()), StructField("ns", IntegerType()),
    StructField("comment", StringType()), StructField("anon", StringType()),
    StructField("userhidden", StringType()),
])
CONTRIBUTIONS_RESPONSE = _envelope(StructType([
    StructField("usercontribs", ArrayType(CONTRIBUTION))]))


def read_category_links(spark: SparkSession, path: str) -> DataFrame:
    """``(category, member_type, member_id, member_title)`` from category-member calls.

    The category and member type come from the request (``cmtitle`` and
    ``cmtype``); an absent or empty listing gives no rows.
    """
    calls = spark.read.schema(CATEGORY_MEMBERS_RESPONSE).json(path)
    return calls.select(
        F.col("request")["cmtitle"].alias("category"),
        F.col("request")["cmtype"].alias("member_type"),
        F.inline(F.col("response.query.categorymembers"))).select(
        "category", "member_type", F.col("pageid").alias("member_id"),
        F.col("title").alias("member_title"))


def _pages(spark: SparkSession, path: str) -> DataFrame:
    calls = spark.read.schema(REVISIONS_RESPONSE).json(path)
    return calls.select(F.explode(F.col("response.query.pages")).alias("page_key", "page"))


def read_revisions(spark: SparkSession, path: str, rejects: bool = False) -> DataFrame:
    """One row per revision, stamped with its page's id and title.

    Columns as the landed revision records: ``page_id, page_title, rev_id,
    parent_id, iso_ts, user_name, raw_user_id, anon, userhidden, size, ns,
    comment, content, diff`` (``diff`` is the HTML under the response's
    ``*`` key).  With ``rejects=True`` returns ``(page_id, page_title)`` of
    pages whose response holds no revision instead.
    """
    pages = _pages(spark, path)
    page_id = F.col("page_key").cast("bigint")
    if rejects:
        return (pages.where(F.coalesce(F.size(F.col("page.revisions")), F.lit(0)) <= 0)
                     .select(page_id.alias("page_id"), F.col("page.title").alias("page_title")))
    revs = pages.select(page_id.alias("page_id"), F.col("page.title").alias("page_title"),
                        F.col("page.ns").alias("ns"),
                        F.explode(F.col("page.revisions")).alias("r"))
    return revs.select(
        "page_id", "page_title", F.col("r.revid").alias("rev_id"),
        F.col("r.parentid").alias("parent_id"), F.col("r.timestamp").alias("iso_ts"),
        F.col("r.user").alias("user_name"), F.col("r.userid").alias("raw_user_id"),
        F.col("r.anon").alias("anon"), F.col("r.userhidden").alias("userhidden"),
        F.col("r.size").alias("size"), "ns", F.col("r.comment").alias("comment"),
        F.col("r.`*`").alias("content"), F.try_element_at(F.col("r.diff"), F.lit("*"))
        .alias("diff"))


def read_contributions(spark: SparkSession, path: str) -> DataFrame:
    """One row per listed contribution, with the landed contribution columns."""
    calls = spark.read.schema(CONTRIBUTIONS_RESPONSE).json(path)
    rows = calls.select(F.inline(F.col("response.query.usercontribs")))
    return rows.select(
        F.col("pageid").alias("page_id"), F.col("userid").alias("user_id"),
        F.col("title").alias("page_title"), F.col("user").alias("user_name"),
        F.col("timestamp").alias("iso_ts"), F.col("revid").alias("rev_id"), "size", "ns",
        "comment", "anon", "userhidden")


def read_revision_diffs(spark: SparkSession, path: str, rejects: bool = False) -> DataFrame:
    """Revisions with parent, comment, content and the server's diff, for a store sync.

    The same responses as :func:`read_revisions`, asked for with content and
    a diff to the parent; pages whose response holds no revision are
    skipped, or returned alone with ``rejects=True`` so a sync can report
    them.
    """
    return read_revisions(spark, path, rejects)
