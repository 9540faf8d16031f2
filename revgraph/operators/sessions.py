"""Working sessions of editors: edits with only short pauses between them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revgraph.functions.timestamps import utc_date

PAUSE = timedelta(hours=1)


def edit_sessions(edits: DataFrame, pause: timedelta = PAUSE) -> DataFrame:
    """One row per session of ``edits`` (``editor``, ``ts``, ``page_id``).

    An edit belongs to the session of the editor's edit before it unless more than ``pause``
    lies between them.  A session may be of any length, and a busy account may hold a large
    share of all edits.  So each day of an editor is sorted for itself, and only its first and
    last times and its last session start are carried over to the next days.
    """
    day = Window.partitionBy("editor", "day").orderBy("ts")
    days = Window.partitionBy("editor").orderBy("day")
    edits = edits.withColumn("day", utc_date(F.col("ts")))
    bounds = edits.groupBy("editor", "day").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    before = bounds.select("editor", "day", F.lag("last").over(days).alias("before"))

    since = F.unix_micros("ts") - F.unix_micros(F.coalesce(F.lag("ts").over(day), "before"))
    begins = since.isNull() | (since > pause // timedelta(microseconds=1))
    marked = (edits.join(before, ["editor", "day"])
              .withColumn("start", F.when(begins, F.col("ts"))))
    carried = marked.groupBy("editor", "day").agg(F.max("start").alias("start")).select(
        "editor", "day", F.max("start").over(days.rowsBetween(Window.unboundedPreceding, -1))
        .alias("carried"))
    in_day = F.max("start").over(day.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (marked.withColumn("start", in_day).join(carried, ["editor", "day"])
            .groupBy("editor", F.coalesce("start", "carried").alias("first_ts"))
            .agg(F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n_edits"),
                 F.count_distinct("page_id").alias("n_pages")))
