"""What a page's past texts tell: who wrote its lines, and which categories it was in.

Past texts are the revisions with a content and a readable time, in page order: by time,
then by revision id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revgraph.operators.landing import text_digest
from revgraph.operators.sequence import bucketed_row_number, count_up_to, time_bucket
from revgraph.session import cut_lineage

# A category link: [[Category:Name]] or [[Category:Name|sort key]]; group 1 is the name.
CATEGORY_LINK = r"\[\[[ \t]*(?i:category)[ \t]*:([^\[\]|\r\n]*)(?:\|[^\[\]\r\n]*)?\]\]"


def past_texts(revisions: DataFrame) -> DataFrame:
    """Cleaned revisions that have a content and a time."""
    return revisions.where(F.col("content").isNotNull() & F.col("ts").isNotNull())


def text_authorship(texts: DataFrame) -> DataFrame:
    """Lines and characters of each page's current text per editor who first wrote them.

    A line is credited to the page's earliest revision that contains it, wherever it stood
    and however often it was removed and restored since.  One aggregation finds each line's
    first and last revision; the line is in the current text if that last one is the page's.
    Only digests and lengths of lines are moved and compared, not the lines.
    """
    # The empty line is added to every revision, so its last revision is the page's last.
    lines = F.explode(F.array_union(F.split("content", "\n", -1), F.array(F.lit(""))))
    revision = F.struct("ts", "rev_id", "editor_kind", "user_id", "user_name")
    spans = (texts.select("page_id", revision.alias("revision"), lines.alias("line"))
             .groupBy("page_id", F.unhex(text_digest(F.col("line"))).alias("digest"),
                      F.length("line").alias("chars"))
             .agg(F.min("revision").alias("first"),
                  F.max(F.struct("revision.ts", "revision.rev_id")).alias("last")))
    # With a rank, tasks leave out most lines of the past before lines are brought to their page.
    latest = Window.partitionBy("page_id").orderBy(F.desc("last"))
    current = spans.withColumn("rank", F.rank().over(latest)).where("rank = 1 AND chars > 0")
    per_editor = cut_lineage(
        current.groupBy("page_id", "first.editor_kind", "first.user_id", "first.user_name")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sum(F.col("chars").cast("bigint")).alias("n_chars")))
    totals = per_editor.groupBy("page_id").agg(F.sum("n_chars").alias("_total"))
    return (per_editor.join(totals, "page_id")
            .withColumn("share", F.col("n_chars") / F.col("_total")).drop("_total"))


def linked_categories(content: Column) -> Column:
    """The distinct categories that a text links to, as clean titles."""
    names = F.transform(F.regexp_extract_all(content, F.lit(CATEGORY_LINK), 1),
                        lambda name: F.regexp_replace(F.translate(name, "_", " "),
                                                      r"^[ \t]+|[ \t]+$", ""))
    return F.transform(F.array_distinct(F.filter(names, lambda name: name != "")),
                       lambda name: F.concat(F.lit("Category:"), name))


def category_membership_history(texts: DataFrame) -> DataFrame:
    """One row per unbroken run of a page's revisions that all link to a category.

    Each revision is compared with the one before it, and only the categories that come or go
    are kept.  A run lasts from a coming to the next going, so what has to be sorted per page
    and category are its changes, not its revisions.
    """
    numbered = cut_lineage(bucketed_row_number(
        texts.select("page_id", "rev_id", "ts", linked_categories(F.col("content"))
                     .alias("categories")),
        ["page_id"], time_bucket(F.col("ts"), F.col("rev_id")), [F.col("ts"), F.col("rev_id")]))
    before = numbered.select("page_id", (F.col("seq") + 1).alias("seq"),
                             F.col("categories").alias("held"))
    held = F.coalesce("held", F.array().cast("array<string>"))

    def change(categories: Column, entered: bool) -> Column:
        return F.transform(categories, lambda c: F.struct(c.alias("category"),
                                                          F.lit(entered).alias("entered")))

    changes = numbered.join(before, ["page_id", "seq"], "left").select(
        "page_id", F.struct("seq", "rev_id", "ts").alias("at"), F.inline(F.concat(
            change(F.array_except("categories", held), True),
            change(F.array_except(held, "categories"), False))))
    following = Window.partitionBy("page_id", "category").orderBy("at.seq")
    runs = changes.withColumn("end", F.lead("at").over(following)).where("entered")
    last = numbered.groupBy("page_id").agg(F.max("seq").alias("last"))
    return runs.join(last, "page_id").select(
        "page_id", "category", F.col("at.rev_id").alias("added_rev_id"),
        F.col("at.ts").alias("added_ts"), F.col("end.rev_id").alias("removed_rev_id"),
        F.col("end.ts").alias("removed_ts"),
        (F.coalesce("end.seq", F.col("last") + 1) - F.col("at.seq")).alias("n_revisions"))


def topics_at_edits(edits: DataFrame, memberships: DataFrame) -> DataFrame:
    """Each edit with the categories that its page was in at that moment.

    ``edits`` holds ``rev_id``, ``page_id`` and ``ts``; ``memberships`` comes from
    :func:`category_membership_history`.  The moments at which a page's categories change cut
    its past into stretches.  An edit belongs to one stretch and a membership covers a few, so
    the two meet by equal stretch.  An edit without a category, or without a time, keeps one row.
    """
    moments = memberships.select("page_id", F.explode(F.array("added_ts", "removed_ts")).alias("ts"))
    moments = cut_lineage(moments.where("ts IS NOT NULL").distinct())
    in_order = Window.partitionBy("page_id").orderBy("ts")
    stretches = moments.withColumn("stretch", F.row_number().over(in_order))
    start = stretches.select("page_id", F.col("ts").alias("added_ts"), F.col("stretch").alias("_from"))
    end = stretches.select("page_id", F.col("ts").alias("removed_ts"), F.col("stretch").alias("_to"))
    last = moments.groupBy("page_id").agg((F.count(F.lit(1)) + 1).alias("_open"))
    covered = (memberships.where("removed_ts IS NULL OR removed_ts > added_ts")
               .join(start, ["page_id", "added_ts"]).join(end, ["page_id", "removed_ts"], "left")
               .join(last, "page_id")
               .select("page_id", "category", F.col("added_ts").alias("since_ts"), F.explode(
                   F.sequence(F.col("_from").cast("bigint"), F.coalesce("_to", "_open") - 1))
                   .alias("stretch")))
    placed = count_up_to(edits, moments, ["page_id"], "ts", "stretch")
    found = placed.join(covered, ["page_id", "stretch"], "left").drop("stretch")
    return found.unionByName(edits.where("ts IS NULL"), allowMissingColumns=True)
