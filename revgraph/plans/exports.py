"""Export jobs: the CSV and quoted text layouts and per-seed outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revgraph.functions.timestamps import parse_iso_instant
from revgraph.operators import landing as land
from revgraph.plans.common import Inputs
from revgraph.plans.history import category_revision_export
from revgraph.session import scratch_path
from revgraph.sinks import exports as ex


def history_csv_export(spark: SparkSession, tables_dir: str, header: bool = True,
                       salt: str = "") -> DataFrame:
    """The revisions7 CSV text of all landed revisions, as numbered lines.

    Revisions are ordered by page, parsed time (nulls first) and revision id.
    """
    landing = Inputs.of(spark, tables_dir).landing(
        ["page_id", "page_title", "rev_id", "iso_ts", "user_name", "raw_user_id", "is_anon",
         "is_hidden", "size"])
    rows = land.resolve_editors(landing, salt).select(
        "page_id", "user_id", "page_title", "user_name", F.col("iso_ts").alias("timestamp"),
        "rev_id", "size", parse_iso_instant(F.col("iso_ts")).alias("ts"))
    order = [F.col("page_id"), F.col("ts").asc_nulls_first(), F.col("rev_id")]
    return ex.csv_lines(rows, "revisions7", order, header)


def contribution_rows(inp: Inputs, salt: str = "") -> DataFrame:
    """Landed contributions, normalised and with resolved editors, in export names."""
    contribs = land.contribution_landing(inp.tables.contributions)
    return (land.resolve_editors(land.normalize_revisions(contribs), salt)
                .withColumnRenamed("iso_ts", "timestamp"))


def quoted_export(spark: SparkSession, tables_dir: str, layout: str = "contribs9",
                  all_fields: bool = False) -> DataFrame:
    """Legacy quoted lines of all landed contributions, one per revision."""
    rows = contribution_rows(Inputs.of(spark, tables_dir))
    return ex.quoted_lines(rows, layout, all_fields)


def seed_partitioned_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            mode: str = "overwrite") -> DataFrame:
    """Write the category revision export as one output per seed and count what was written.

    Each output folder is named after its seed with ':' replaced by '-'.
    Returns ``(output_name, n_rows)`` read back from the written outputs.
    """
    out_dir = out_dir or scratch_path(spark, "seed-export")
    rows = category_revision_export(spark, tables_dir).withColumn(
        "output_name", ex.output_name(F.col("seed")))
    ex.write_partitioned(rows, out_dir, "output_name", mode=mode,
                         order=[F.col("page_id"), F.col("ts").asc_nulls_first(),
                                F.col("rev_id")])
    schema = rows.schema
    return (spark.read.schema(schema).parquet(out_dir).groupBy("output_name")
                 .agg(F.count(F.lit(1)).alias("n_rows")))


def _ordered(*cols):
    return [F.col(c) if c != "ts" else F.col("ts").asc_nulls_first() for c in cols]


def write_category_revision_export(spark: SparkSession, tables_dir: str, out_dir: str,
                                   mode: str = "overwrite", fmt: str = "csv",
                                   seed_list: str = "categories", depth: int = 10,
                                   salt: str = "") -> DataFrame:
    """Write the per-seed revision export and report rows whose time could not be read.

    One output folder per seed, named after it with ':' replaced by '-';
    rows are ordered by page, time and revision inside each output.  Rows
    without a readable time are written too; the returned table counts them
    per output.
    """
    rows = category_revision_export(spark, tables_dir, seed_list, depth, salt).withColumn(
        "output_name", ex.output_name(F.col("seed")))
    ex.write_partitioned(rows, out_dir, "output_name", fmt=fmt, mode=mode,
                         order=_ordered("page_id", "ts", "rev_id"))
    return (rows.where(F.col("ts").isNull()).groupBy("output_name")
                .agg(F.count(F.lit(1)).alias("n_unparsed_ts")))


def write_category_depth_export(spark: SparkSession, tables_dir: str, out_dir: str,
                                mode: str = "overwrite", seed_list: str = "batch",
                                depths=(0, 1, 2)) -> None:
    """One headerless Excel CSV (CRLF) per seed and depth, in ``<seed>/depth=<d>`` folders."""
    from revgraph.plans.history import category_depth_export

    rows = category_depth_export(spark, tables_dir, seed_list, depths).withColumn(
        "output_name", ex.output_name(F.col("seed")))
    order = ["output_name", "depth", "page_id", "iso_ts", "rev_id"]
    out = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    (out.drop("seed").write.mode(mode).option("partitionOverwriteMode", "dynamic")
        .partitionBy("output_name", "depth")
        .option("header", False).option("quote", '"').option("escape", '"')
        .option("lineSep", ex.CRLF).option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(out_dir))


def write_title_history_export(spark: SparkSession, tables_dir: str, path: str,
                               title: str | None = None, depth: int = 1, header: bool = False,
                               mode: str = "append") -> None:
    """Append one title's history to a revisions7 CSV: pages by id, then time and revision.

    A range repartition orders the part files, so reading them in name order gives
    the export order; a page with many revisions spreads over several files.
    """
    from revgraph.plans.history import title_history_export

    rows = title_history_export(spark, tables_dir, title, depth).withColumn(
        "ts", parse_iso_instant(F.col("timestamp")))
    order = _ordered("page_id", "ts", "rev_id")
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ex.write_csv(ordered, path, "revisions7", header=header, mode=mode)


def write_editor_contribution_export(spark: SparkSession, tables_dir: str, out_dir: str,
                                     mode: str = "overwrite", quoted: bool = False) -> None:
    """One output per listed editor, rows in time order; legacy quoted text on request."""
    from revgraph.plans.history import editor_contribution_export

    rows = editor_contribution_export(spark, tables_dir).withColumn(
        "output_name", ex.output_name(F.col("editor")))
    if quoted:
        lines = (rows.join(land.contribution_landing(Inputs.of(spark, tables_dir).tables
                                                     .contributions)
                           .select("rev_id", F.col("iso_ts").alias("timestamp")), "rev_id")
                     .withColumn("line", ex.quoted_line("contribs9")))
        order = _ordered("output_name", "ts", "rev_id")
        out = lines.repartitionByRange(*order).sortWithinPartitions(*order)
        (out.select("output_name", "line").write.mode(mode)
            .option("partitionOverwriteMode", "dynamic").partitionBy("output_name")
            .option("lineSep", ex.CRLF).text(out_dir))
        return
    ex.write_partitioned(rows, out_dir, "output_name", fmt="parquet", mode=mode,
                         order=_ordered("ts", "rev_id"))


def write_cohort_revision_export(spark: SparkSession, tables_dir: str, out_dir: str,
                                 mode: str = "overwrite") -> None:
    """One output per topic and era of the cohort revision export."""
    from revgraph.plans.history import cohort_revision_export

    rows = cohort_revision_export(spark, tables_dir)
    order = _ordered("topic", "era", "year", "page_id", "ts", "rev_id")
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
         .write.mode(mode).option("partitionOverwriteMode", "dynamic")
         .partitionBy("topic", "era").parquet(out_dir))
