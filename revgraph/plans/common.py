"""Shared inputs of the jobs: landed tables and the frames most jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revgraph.operators import categories as cat
from revgraph.operators import landing as land
from revgraph.operators import titles as tl
from revgraph.sources.tables import LandedTables

DEFAULT_DEPTH = 10


class Inputs:
    """The landed tables of one folder plus cleaned lists and the category graph.

    Jobs take a folder or an ``Inputs``.  With ``landing_table``, a table written by
    :func:`write_revision_landing` from the same folder, they scan that table
    instead of choosing each revision's earliest copy again.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, landing_table: str | None = None):
        self.spark = spark
        self.tables = LandedTables(spark, tables_dir)
        self.landing_table = landing_table

    @classmethod
    def of(cls, spark: SparkSession, tables: str | Inputs) -> Inputs:
        return tables if isinstance(tables, cls) else cls(spark, tables)

    def titles(self) -> DataFrame:
        return tl.prepare_titles(self.tables.title_lists)

    def members(self) -> DataFrame:
        return cat.category_members(self.tables.category_links)

    def landing(self, columns=None) -> DataFrame:
        """One row per revision (its earliest landed copy), limited to ``columns``."""
        if self.landing_table:
            table = self.spark.read.parquet(self.landing_table)
            return table.select(*(land.LANDING_COLUMNS if columns is None else columns))
        return land.revision_landing(self.tables.raw_revisions, columns)

    def landing_lines(self, columns) -> DataFrame:
        """:meth:`landing`, where ``content`` holds a digest of each line instead of the text."""
        if self.landing_table:
            return self.landing(columns).withColumn("content", land.line_digests(F.col("content")))
        return land.landing_digests(self.tables.raw_revisions, columns, land.line_digests)

    def seeds(self, list_name: str, kinds=("category",)) -> DataFrame:
        return tl.seed_titles(self.titles(), list_name, kinds)

    def exclusions(self, seed_list: str | None = None) -> DataFrame:
        """Excluded titles; of the seed lists only ``mixed`` marks its own with ``-``."""
        names = ["exclusions", *(["mixed"] if seed_list == "mixed" else [])]
        return tl.exclusion_titles(self.titles(), names)

    def cleaned(self, columns, salt: str = "", digests: bool = False) -> DataFrame:
        """Landed revisions, normalised and with resolved editors.

        With ``digests``, ``content`` holds digests, for jobs that only ask which texts are equal.
        """
        needed = sorted(set(columns) | {"rev_id", "iso_ts", "size", "user_name", "raw_user_id",
                                        "is_anon", "is_hidden"},
                        key=land.LANDING_COLUMNS.index)
        rows = (land.landing_digests(self.tables.raw_revisions, needed)
                if digests and not self.landing_table else self.landing(needed))
        return land.resolve_editors(land.normalize_revisions(rows), salt)


def write_revision_landing(spark: SparkSession, tables_dir: str, path: str,
                           mode: str = "overwrite") -> None:
    """Write the revision landing table once, clustered by page for later joins.

    Rows are range-partitioned on ``(page_id, rev_id)`` so a heavily edited
    page spreads over several files, and sorted inside each file, which keeps
    Parquet row-group statistics tight for page filters.
    """
    rows = land.revision_landing(LandedTables(spark, tables_dir).raw_revisions)
    (rows.repartitionByRange("page_id", "rev_id").sortWithinPartitions("page_id", "rev_id")
         .write.mode(mode).parquet(path))
