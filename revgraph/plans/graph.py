"""Graph jobs: edge-list files and the page-editor network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revgraph.functions.editors import SURROGATE_KINDS
from revgraph.operators import centrality as ce
from revgraph.operators import communities as cm
from revgraph.operators import edges as eg
from revgraph.operators import network as nw
from revgraph.operators import reverts as rv
from revgraph.operators.sequence import global_row_number
from revgraph.plans.common import DEFAULT_DEPTH, Inputs
from revgraph.plans.history import export_frame
from revgraph.session import cut_lineage


def edge_list_parse(spark: SparkSession, tables_dir: str, rejects: bool = False) -> DataFrame:
    """Ordered pairs from the landed edge-list lines (or the rejected lines)."""
    return eg.parse_edge_lines(Inputs.of(spark, tables_dir).tables.edge_lines, rejects)


def weighted_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered pairs with count and first and last position."""
    return eg.weighted_edges(edge_list_parse(spark, tables_dir))


def undirected_graph_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undirected edge-file graph, both directions summed."""
    return eg.undirected_graph(weighted_edges(spark, tables_dir), "sum")


def undirected_graph_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undirected edge-file graph, the later direction winning."""
    return eg.undirected_graph(weighted_edges(spark, tables_dir), "last")


def graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertex list of the undirected edge-file graph."""
    return eg.graph_vertices(undirected_graph_sum(spark, tables_dir))


def edge_file_graph(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                    ) -> DataFrame:
    """Edge files to an undirected weighted graph; optionally written with vertices and rejects.

    With ``out_dir`` the job writes ``graph``, ``vertices`` and ``rejects``
    Parquet folders there and returns the graph read back.
    """
    lines = Inputs.of(spark, tables_dir).tables.edge_lines
    graph = eg.undirected_graph(eg.weighted_edges(eg.parse_edge_lines(lines)), "sum")
    if out_dir is None:
        return graph
    from revgraph.sinks.files import write_parquet

    write_parquet(graph, f"{out_dir}/graph")
    written = spark.read.parquet(f"{out_dir}/graph")
    write_parquet(eg.graph_vertices(written), f"{out_dir}/vertices")
    write_parquet(eg.parse_edge_lines(lines, rejects=True), f"{out_dir}/rejects")
    return written


def edge_text_graph(spark: SparkSession, path: str) -> DataFrame:
    """Undirected weighted graph straight from edge-list text files under ``path``.

    Lines are numbered per file across Spark's splits, then parsed and
    merged exactly as the landed edge lines are.
    """
    from revgraph.sources.text_lines import read_text_lines

    lines = read_text_lines(spark, path)
    return eg.undirected_graph(eg.weighted_edges(eg.parse_edge_lines(lines)), "sum")


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs.of(spark, tables_dir).cleaned(["page_id"])


def page_editor_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted page-editor edges over all landed revisions."""
    return nw.page_editor_edges(_cleaned(spark, tables_dir)).drop("editor_kind")


def vertex_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degree and strength of every page and editor vertex."""
    return nw.vertex_degrees(nw.page_editor_edges(_cleaned(spark, tables_dir)))


def editor_coedit_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Editor pairs who edited the same pages."""
    return nw.coedit_edges(nw.page_editor_edges(_cleaned(spark, tables_dir)))


def network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the page-editor network."""
    edges = nw.page_editor_edges(_cleaned(spark, tables_dir))
    return nw.connected_components(edges.select(F.col("page").alias("src"),
                                                F.col("editor").alias("dst")))


def editor_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of editors who mostly work on the same pages.

    Editors that stand for a single revision, not a person, are left out.
    """
    edges = nw.page_editor_edges(_cleaned(spark, tables_dir))
    return cm.editor_communities(edges.where(~F.col("editor_kind").isin(*SURROGATE_KINDS)))


def network_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much pages and editors matter in the weighted page-editor network."""
    return ce.network_influence(page_editor_edges(spark, tables_dir))


def network_core(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How firmly pages and editors are tied into the page-editor network."""
    return ce.network_core(page_editor_edges(spark, tables_dir))


def editor_page_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long and how often each editor edited each page."""
    return nw.editor_page_tenure(_cleaned(spark, tables_dir))


def seed_page_editor_network(spark: SparkSession, tables_dir: str,
                             seed_list: str = "categories", depth: int = DEFAULT_DEPTH
                             ) -> DataFrame:
    """A page-editor network per seed of the category export."""
    inp = Inputs.of(spark, tables_dir)
    frame = export_frame(inp, inp.seeds(seed_list), inp.exclusions(seed_list), depth)
    return nw.page_editor_edges(frame, keys=("seed",)).select(
        "seed", "page", "editor", "weight", "first_ts", "last_ts")


def page_editor_network_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              seed_list: str = "categories", depth: int = DEFAULT_DEPTH
                              ) -> DataFrame:
    """From the category export to an undirected weighted page-editor graph.

    Each export row is an edge at its position in the export order (seed,
    page, time with nulls first, revision).  With ``out_dir`` the edge list,
    the vertex table and the graph are written there as Parquet folders.
    """
    inp = Inputs.of(spark, tables_dir)
    frame = nw.with_vertices(export_frame(inp, inp.seeds(seed_list), inp.exclusions(seed_list),
                                          depth))
    ordered = global_row_number(
        frame.select("seed", "page_id", "ts", "rev_id", "page", "editor"),
        [F.col("seed"), F.col("page_id"), F.col("ts").asc_nulls_first(), F.col("rev_id")], "pos")
    edge_list = ordered.select(F.col("page").alias("src"), F.col("editor").alias("dst"), "pos")
    graph = eg.undirected_graph(eg.weighted_edges(edge_list), "sum")
    if out_dir is None:
        return graph
    from revgraph.sinks.files import write_parquet

    write_parquet(edge_list, f"{out_dir}/edges")
    write_parquet(graph, f"{out_dir}/graph")
    written = spark.read.parquet(f"{out_dir}/graph")
    write_parquet(eg.graph_vertices(written), f"{out_dir}/vertices")
    return written


def revert_network(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Who undoes whose edits, from revisions that restore an earlier text of their page.

    With ``out_dir`` the list of reverts, each with the revision that it restores, and
    the network's edges are written there.
    """
    from revgraph.sinks.files import write_parquet

    revisions = Inputs.of(spark, tables_dir).cleaned(["page_id", "content"], digests=True)
    numbered = cut_lineage(rv.numbered_texts(revisions))
    reverts = rv.find_reverts(numbered)
    edges = rv.revert_edges(reverts, numbered)
    if out_dir is None:
        return edges
    write_parquet(reverts.select("page_id", "rev_id", "restored_rev_id", "editor", "ts"),
                  f"{out_dir}/reverts")
    write_parquet(edges, f"{out_dir}/edges")
    return spark.read.parquet(f"{out_dir}/edges")
