"""Export layouts and writers: Excel CSV, the legacy quoted text, per-seed outputs.

The text of each line is built with built-in column expressions, so the
same code serves the writers and the line tables used to check them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revgraph.operators.sequence import global_row_number

# Field orders of the export layouts.
LAYOUTS = {
    "revisions7": ("page_id", "user_id", "page_title", "user_name", "timestamp", "rev_id",
                   "size"),
    "revisions6": ("page_id", "user_id", "page_title", "user_name", "timestamp", "rev_id"),
    "quoted7": ("page_id", "user_id", "page_title", "user_name", "timestamp", "rev_id", "size"),
    "contribs9": ("page_id", "user_id", "page_title", "user_name", "timestamp", "rev_id", "size",
                  "ns", "comment"),
}
# Separator written after every quoted field of the legacy layouts.
QUOTED_SEPARATOR = {"quoted7": ",", "contribs9": "\t"}
CRLF = "\r\n"


def excel_field(col: Column) -> Column:
    """One field as Excel-dialect CSV writes it: quoted only when it must be.

    A value holding a comma, a double quote, CR or LF is wrapped in quotes
    with inner quotes doubled; null is empty.
    """
    text = col.cast("string")
    needs_quotes = text.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit(""))


def excel_line(cols: Sequence[str]) -> Column:
    """The CSV line (without its CRLF) of the given columns."""
    return F.concat_ws(",", *[excel_field(F.col(c)) for c in cols])


def csv_lines(df: DataFrame, layout: str, order: Sequence[Column], header: bool = True
              ) -> DataFrame:
    """``(line_no, line)``: the CSV text of ``df`` in ``layout``, line by line.

    Rows are numbered in ``order`` (a total order) across the cluster, after
    the header line when there is one.
    """
    cols = LAYOUTS[layout]
    offset = 1 if header else 0
    body = global_row_number(df.select(*cols), order, "_pos").select(
        (F.col("_pos") + offset).alias("line_no"), excel_line(cols).alias("line"))
    if not header:
        return body
    head = df.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("line_no"),
                                           F.lit(",".join(cols)).alias("line"))
    return head.unionByName(body)


def write_csv(df: DataFrame, path: str, layout: str, header: bool = False,
              mode: str = "append", sort: Sequence[Column] = ()) -> None:
    """Write UTF-8 Excel-dialect CSV (CRLF, minimal quoting) in a fixed column order."""
    out = df.select(*LAYOUTS[layout])
    if sort:
        out = out.sortWithinPartitions(*sort)
    (out.write.mode(mode)
        .option("header", header).option("sep", ",").option("quote", '"').option("escape", '"')
        .option("lineSep", CRLF).option("emptyValue", "").option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path))


def read_csv(spark, path: str, layout: str, header: bool = False) -> DataFrame:
    """Read an export written by :func:`write_csv` back with its types as text."""
    schema = ", ".join(f"`{c}` string" for c in LAYOUTS[layout])
    return (spark.read.schema(schema).option("header", header).option("quote", '"')
                 .option("escape", '"').option("multiLine", True).option("lineSep", CRLF)
                 .option("ignoreLeadingWhiteSpace", False)
                 .option("ignoreTrailingWhiteSpace", False)
                 .csv(path))


def quoted_line(layout: str, all_fields: Sequence[str] = ()) -> Column:
    """The legacy layout: every field quoted, each followed by separator and space.

    Quotes inside values are not escaped, so the text cannot always be read
    back.  ``all_fields`` appends further columns after the layout's.
    """
    sep = QUOTED_SEPARATOR[layout]
    cols = [*LAYOUTS[layout], *all_fields]
    parts = []
    for c in cols:
        parts += [F.lit('"'), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(f'"{sep} ')]
    return F.concat(*parts)


def quoted_lines(df: DataFrame, layout: str, all_fields: bool = False,
                 key: str = "rev_id") -> DataFrame:
    """``(key, line)``: one legacy quoted line per row; extra columns in name order."""
    extras = sorted(c for c in df.columns if c not in LAYOUTS[layout]) if all_fields else []
    return df.select(key, quoted_line(layout, extras).alias("line"))


def write_text_lines(lines: DataFrame, path: str, mode: str = "append") -> None:
    """Write a ``line`` column as text files with CRLF line ends."""
    lines.select("line").write.mode(mode).option("lineSep", CRLF).text(path)


def output_name(col: Column) -> Column:
    """The output name of a seed or editor: every ':' replaced by '-'."""
    return F.replace(col, F.lit(":"), F.lit("-"))


def write_partitioned(df: DataFrame, path: str, key: str, fmt: str = "parquet",
                      mode: str = "overwrite", order: Sequence[Column] = ()) -> None:
    """One output folder per value of ``key``; overwriting replaces only touched keys.

    Rows are range-partitioned by key and order, so several tasks write an output that
    holds many rows, each an ordered stretch of it in a file of its own.
    """
    within = order or [F.xxhash64(*df.columns)]
    out = df.repartitionByRange(F.col(key), *within).sortWithinPartitions(F.col(key), *within)
    writer = (out.write.mode(mode).option("partitionOverwriteMode", "dynamic")
                 .partitionBy(key).format(fmt))
    if fmt == "csv":
        writer = (writer.option("header", False).option("quote", '"').option("escape", '"')
                        .option("lineSep", CRLF).option("emptyValue", "")
                        .option("ignoreLeadingWhiteSpace", False)
                        .option("ignoreTrailingWhiteSpace", False))
    writer.save(path)


def merge_exports(exports: Sequence[DataFrame], layout: str = "revisions7",
                  key: str = "rev_id") -> DataFrame:
    """Combine exports into one row per ``key``: the fullest copy wins.

    Exports are united by column name (missing columns null).  Of the copies
    of a key the one with the fewest nulls is kept, ties going to the
    greatest values compared column by column in layout order, nulls lowest;
    one aggregation per key, combined map-side.
    """
    cols = LAYOUTS[layout]
    merged = exports[0]
    for other in exports[1:]:
        merged = merged.unionByName(other, allowMissingColumns=True)
    merged = merged.select(*[F.col(c) if c in merged.columns else F.lit(None).alias(c)
                             for c in cols])
    nulls = sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))
    best = merged.groupBy(key).agg(
        F.max(F.struct((-nulls).alias("_full"), *[F.col(c) for c in cols])).alias("_b"))
    return best.select(*[F.col(f"_b.{c}").alias(c) for c in cols])
