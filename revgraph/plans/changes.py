"""Change jobs: chain coverage, line diffs, size changes and server diff lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revgraph.operators import diffs as df_ops
from revgraph.operators.store import compact_store
from revgraph.plans.common import Inputs
from revgraph.session import write_step


def history_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: completeness of the landed chain, its gaps and where to resume."""
    return df_ops.history_coverage(Inputs.of(spark, tables_dir).tables.raw_revisions)


def revision_line_diffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines added and removed by each revision against its parent."""
    return df_ops.revision_line_diffs(Inputs.of(spark, tables_dir).landing(
        ["page_id", "rev_id", "parent_id", "content"]))


def revision_change_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per revision: line counts added and removed and the size change."""
    # Counting changed lines takes digests of them only, so no text moves.
    landing = write_step(Inputs.of(spark, tables_dir).landing_lines(
        ["page_id", "rev_id", "parent_id", "size", "content"]))
    return df_ops.revision_change_sizes(landing, df_ops.revision_line_diffs(landing))


def server_diff_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed lines recovered from the HTML diffs kept in the store."""
    return df_ops.server_diff_lines(Inputs.of(spark, tables_dir).tables.revision_store)


def story_word_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which words entered or left the synced pages on each day, from the stored full diffs."""
    tables = Inputs.of(spark, tables_dir).tables
    return df_ops.daily_word_changes(compact_store(tables.revision_store, tables.store_diffs))
