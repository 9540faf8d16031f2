"""Changes between revisions: line diffs, size changes, chain coverage and server diffs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from revgraph.functions.timestamps import utc_date


def history_coverage(revisions: DataFrame) -> DataFrame:
    """Per page: revisions, gaps in the parent chain, completeness and where to resume.

    A gap is a positive ``parent_id`` that is not a landed revision of the
    same page.  The chain is complete with no gap and a first revision
    (``parent_id`` 0); fetching resumes from the largest absent parent.
    """
    keys = revisions.select("page_id", "rev_id", "parent_id").distinct()
    revs = keys.select("page_id", "rev_id").distinct()
    parents = (keys.where(F.col("parent_id") > 0)
                   .select("page_id", F.col("parent_id").alias("rev_id")).distinct())
    gaps = parents.join(revs, ["page_id", "rev_id"], "left_anti").groupBy("page_id").agg(
        F.count(F.lit(1)).alias("n_gaps"), F.max("rev_id").alias("resume_rev_id"))
    per_page = keys.groupBy("page_id").agg(
        F.count_distinct("rev_id").alias("n_revisions"),
        F.max((F.col("parent_id") == 0).cast("int")).alias("_has_first"))
    out = per_page.join(gaps, "page_id", "left")
    n_gaps = F.coalesce(F.col("n_gaps"), F.lit(0).cast("bigint"))
    return out.select("page_id", "n_revisions", n_gaps.alias("n_gaps"),
                      ((n_gaps == 0) & (F.coalesce(F.col("_has_first"), F.lit(0)) == 1))
                      .alias("is_complete"),
                      "resume_rev_id")


def diffable_revisions(landing: DataFrame) -> DataFrame:
    """``(page_id, rev_id, parent_id)`` of revisions with a known predecessor state.

    A first revision (parent 0) diffs against nothing; otherwise the parent
    must be a landed revision of the same page.
    """
    keys = landing.select("page_id", "rev_id", "parent_id")
    present = keys.select("page_id", F.col("rev_id").alias("parent_id"))
    with_parent = keys.where(F.col("parent_id") > 0).join(present, ["page_id", "parent_id"],
                                                          "left_semi")
    return keys.where(F.col("parent_id") == 0).unionByName(with_parent)


def revision_line_diffs(landing: DataFrame) -> DataFrame:
    """``(page_id, rev_id, line, delta)``: line count in the revision minus in its parent.

    Each text moves once as a child, to the task that holds its parent's text.  There the
    lines of both are counted, with a plus sign for the revision and a minus sign for its
    parent, and only changes leave that task; moves and order are ignored.  ``landing`` has one
    row per ``rev_id``.  Null content has no lines; an empty content is one empty line.

    ``content`` may also hold an array of line digests.  Then ``line`` is a digest, and no text
    moves.
    """
    digested = isinstance(landing.schema["content"].dataType, ArrayType)
    # A row without an id is left out on both sides, so that both read the same moved texts.
    landing = landing.where("rev_id IS NOT NULL")
    # First revisions have no parent to meet; their own ids keep them spread over tasks.
    base = F.when(F.col("parent_id") > 0, F.col("parent_id")).otherwise(-F.col("rev_id"))
    children = landing.where("parent_id >= 0").select(
        "page_id", "rev_id", "parent_id", "content", base.alias("_base"))
    parents = landing.select(F.col("rev_id").alias("_base"), F.col("page_id").alias("_page"),
                             F.col("content").alias("_before"))
    first = F.col("parent_id") == 0
    met = (children.join(parents.hint("merge"), "_base", "left")
           .where(first | (F.col("page_id") == F.col("_page"))))

    def sorted_lines(content: Column) -> Column:
        lines = content if digested else F.split(content, "\n", -1)
        return F.sort_array(F.coalesce(lines, F.array()))

    def repeats(lines: Column) -> Column:
        following = F.slice(lines, 2, F.size(lines))
        return F.array_compact(F.zip_with(lines, following, lambda a, b: F.when(a == b, a)))

    def signed(lines: Column, sign: int) -> Column:
        return F.transform(lines, lambda line: F.struct(line.alias("line"), F.lit(sign).alias("n")))

    # Lines that stay are most of a text.  Where both texts have a line, one occurrence in each
    # cancels out; so only lines of one text, and repeats, are left to be counted.
    new, old = F.col("_new"), F.col("_old")
    lines = F.concat(signed(F.array_except(new, old), 1), signed(repeats(new), 1),
                     signed(F.array_except(old, new), -1), signed(repeats(old), -1))
    # Equal texts have no changes.
    return (met.where(first | ~F.equal_null("content", "_before"))
            .select("_base", "page_id", "rev_id", sorted_lines(F.col("content")).alias("_new"),
                    sorted_lines(F.when(~first, F.col("_before"))).alias("_old"))
            .select("_base", "page_id", "rev_id", F.inline(lines))
            .groupBy("_base", "page_id", "rev_id", "line")
            .agg(F.sum("n").cast("bigint").alias("delta"))
            .where(F.col("delta") != 0).drop("_base"))


def revision_change_sizes(landing: DataFrame, line_diffs: DataFrame) -> DataFrame:
    """Per diffable revision: lines added and removed, and the byte-size change."""
    eligible = diffable_revisions(landing)
    sizes = landing.select("page_id", "rev_id",
                           F.coalesce(F.col("size"), F.lit(0).cast("bigint")).alias("size"))
    parent_sizes = sizes.select("page_id", F.col("rev_id").alias("parent_id"),
                                F.col("size").alias("parent_size"))
    per_rev = line_diffs.groupBy("page_id", "rev_id").agg(
        F.sum(F.when(F.col("delta") > 0, F.col("delta"))).alias("lines_added"),
        F.sum(F.when(F.col("delta") < 0, -F.col("delta"))).alias("lines_removed"))
    zero = F.lit(0).cast("bigint")
    return (eligible.join(sizes, ["page_id", "rev_id"])
                    .join(parent_sizes, ["page_id", "parent_id"], "left")
                    .join(per_rev, ["page_id", "rev_id"], "left")
                    .select("page_id", "rev_id",
                            F.coalesce("lines_added", zero).cast("bigint").alias("lines_added"),
                            F.coalesce("lines_removed", zero).cast("bigint")
                             .alias("lines_removed"),
                            (F.col("size") - F.coalesce("parent_size", zero)).alias("size_delta")))


# One changed line of a server-rendered diff table: a class of the cell says whether the line
# was added or deleted.  An empty line is written as a line break.
_DIFF_CELL = r'(?s)<td\b[^>]*\bdiff-(?:added|deleted)line\b[^>]*>.*?</td>'
_ADDED_CELL = r'^<td\b[^>]*\bdiff-addedline\b'
# Character references the diff renderer writes for markup characters.
_ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#039;", "'"), ("&#39;", "'"),
             ("&nbsp;", " "), ("&amp;", "&"))


def _unescape(col):
    for entity, char in _ENTITIES:
        col = F.replace(col, F.lit(entity), F.lit(char))
    return col


def server_diff_lines(store: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Added and removed lines recovered from stored server-rendered HTML diffs.

    Returns ``(store_id, page_id, rev_id, position, change, line)`` with
    ``change`` 'added' or 'removed' and ``position`` the 0-based order of
    the changed line in the diff.  Inline change markup inside a line is
    dropped and character references are decoded.  ``keep`` names further columns to keep.
    """
    cells = store.where(F.col("diff").isNotNull()).select(
        "store_id", "page_id", "rev_id", *keep,
        F.posexplode(F.regexp_extract_all(F.col("diff"), F.lit(_DIFF_CELL), 0))
         .alias("position", "cell"))
    text = F.regexp_replace("cell", "<[^>]*>", "")
    return cells.select("store_id", "page_id", "rev_id", *keep, F.col("position").cast("bigint")
                        .alias("position"),
                        F.when(F.col("cell").rlike(_ADDED_CELL), "added").otherwise("removed").alias("change"),
                        _unescape(text).alias("line"))


# Letters, marks and numbers of any script.
_WORD = r"[\p{L}\p{M}\p{N}]+"


def daily_word_changes(store: DataFrame) -> DataFrame:
    """Words that entered or left each page on each UTC day, from the diffs in ``store``.

    Returns ``(page_id, day, word, n_added, n_removed)`` where the two counts differ, so words
    that merely stay in a changed line cancel out.  Rows without a time are left out.  Counts
    are added up before rows move, so a day's common words cost a row per task.
    """
    timed = store.where("ts IS NOT NULL")
    lines = server_diff_lines(timed, keep=("ts",))
    words = F.explode(F.regexp_extract_all("line", F.lit(_WORD), 0))
    return (lines.select("page_id", utc_date(F.col("ts")).alias("day"), "change", words.alias("word"))
            .groupBy("page_id", "day", F.lower("word").alias("word"))
            .agg(F.count_if(F.col("change") == "added").alias("n_added"),
                 F.count_if(F.col("change") == "removed").alias("n_removed"))
            .where("n_added != n_removed"))
