"""Every job with an equivalent SQL statement returns exactly the rows the SQL returns.

Run on the smallest scale and on the small tables full of nulls, repeated
rows and repeated keys.
"""

import pytest

from revgraph.plans import changes, crawl, exports, graph, history, landing, profiles, sync, texts
from revgraph.plans import equivalent_sql as rs
from revgraph.testing import compare, duckdb_connection

JOBS = {
    "revision_landing": (landing.revision_landing, rs.REVISION_LANDING_SQL),
    "contribution_landing": (landing.contribution_landing, rs.CONTRIBUTION_LANDING_SQL),
    "revision_normalize": (landing.revision_normalize, rs.REVISION_NORMALIZE_SQL),
    "editor_resolution": (landing.editor_resolution, rs.EDITOR_RESOLUTION_SQL),
    "editor_resolution_pooled": (landing.editor_resolution_pooled,
                                 rs.EDITOR_RESOLUTION_POOLED_SQL),
    "store_rows": (landing.store_rows, rs.STORE_ROWS_SQL),
    "landing_rejects": (landing.landing_rejects, rs.LANDING_REJECTS_SQL),
    "landing_replays": (landing.landing_replays, rs.LANDING_REPLAYS_SQL),
    "late_landings": (landing.late_landings, rs.LATE_LANDINGS_SQL),
    "field_presence_counts": (landing.field_presence_counts, rs.FIELD_PRESENCE_COUNTS_SQL),
    "editor_value_counts": (landing.editor_value_counts, rs.EDITOR_VALUE_COUNTS_SQL),
    "contribution_consistency": (landing.contribution_consistency,
                                 rs.CONTRIBUTION_CONSISTENCY_SQL),
    "revision_diff_landing": (landing.revision_diff_landing, rs.REVISION_DIFF_LANDING_SQL),
    "ordered_history": (landing.ordered_history, rs.ORDERED_HISTORY_SQL),
    "title_preparation": (crawl.title_preparation, rs.TITLE_PREPARATION_SQL),
    "category_members": (crawl.category_members, rs.CATEGORY_MEMBERS_SQL),
    "exclusion_filter": (crawl.exclusion_filter, rs.EXCLUSION_FILTER_SQL),
    "category_closure": (crawl.category_closure, rs.CATEGORY_CLOSURE_SQL),
    "category_articles": (crawl.category_articles, rs.CATEGORY_ARTICLES_SQL),
    "article_path_counts": (crawl.article_path_counts, rs.ARTICLE_PATH_COUNTS_SQL),
    "unrepeated_articles": (crawl.unrepeated_articles, rs.UNREPEATED_ARTICLES_SQL),
    "category_cycles": (crawl.category_cycles, rs.CATEGORY_CYCLES_SQL),
    "category_loop_groups": (crawl.category_loop_groups, rs.CATEGORY_LOOP_GROUPS_SQL),
    "category_depth_profile": (crawl.category_depth_profile, rs.CATEGORY_DEPTH_PROFILE_SQL),
    "seed_overlap": (crawl.seed_overlap, rs.SEED_OVERLAP_SQL),
    "category_cohorts": (crawl.category_cohorts, rs.CATEGORY_COHORTS_SQL),
    "crawl_summary": (crawl.crawl_summary, rs.CRAWL_SUMMARY_SQL),
    "seed_validation": (crawl.seed_validation, rs.SEED_VALIDATION_SQL),
    "revision_history": (history.revision_history, rs.REVISION_HISTORY_SQL),
    "unrepeated_revision_history": (history.unrepeated_revision_history,
                                    rs.UNREPEATED_REVISION_HISTORY_SQL),
    "user_contributions": (history.user_contributions, rs.USER_CONTRIBUTIONS_SQL),
    "category_revision_export": (history.category_revision_export,
                                 rs.CATEGORY_REVISION_EXPORT_SQL),
    "category_depth_export": (history.category_depth_export, rs.CATEGORY_DEPTH_EXPORT_SQL),
    "editor_contribution_export": (history.editor_contribution_export,
                                   rs.EDITOR_CONTRIBUTION_EXPORT_SQL),
    "most_edited_articles": (history.most_edited_articles, rs.MOST_EDITED_ARTICLES_SQL),
    "editor_kind_shares": (history.editor_kind_shares, rs.EDITOR_KIND_SHARES_SQL),
    "monthly_edit_activity": (history.monthly_edit_activity, rs.MONTHLY_EDIT_ACTIVITY_SQL),
    "editor_namespace_counts": (history.editor_namespace_counts, rs.EDITOR_NAMESPACE_COUNTS_SQL),
    "edge_list_parse": (graph.edge_list_parse, rs.EDGE_LIST_PARSE_SQL),
    "weighted_edges": (graph.weighted_edges, rs.WEIGHTED_EDGES_SQL),
    "undirected_graph_sum": (graph.undirected_graph_sum, rs.UNDIRECTED_GRAPH_SUM_SQL),
    "undirected_graph_last": (graph.undirected_graph_last, rs.UNDIRECTED_GRAPH_LAST_SQL),
    "graph_vertices": (graph.graph_vertices, rs.GRAPH_VERTICES_SQL),
    "edge_file_graph": (graph.edge_file_graph, rs.EDGE_FILE_GRAPH_SQL),
    "page_editor_edges": (graph.page_editor_edges, rs.PAGE_EDITOR_EDGES_SQL),
    "vertex_degrees": (graph.vertex_degrees, rs.VERTEX_DEGREES_SQL),
    "editor_coedit_edges": (graph.editor_coedit_edges, rs.EDITOR_COEDIT_EDGES_SQL),
    "network_components": (graph.network_components, rs.NETWORK_COMPONENTS_SQL),
    "editor_page_tenure": (graph.editor_page_tenure, rs.EDITOR_PAGE_TENURE_SQL),
    "seed_page_editor_network": (graph.seed_page_editor_network, rs.SEED_PAGE_EDITOR_NETWORK_SQL),
    "page_editor_network_build": (graph.page_editor_network_build,
                                  rs.PAGE_EDITOR_NETWORK_BUILD_SQL),
    "history_coverage": (changes.history_coverage, rs.HISTORY_COVERAGE_SQL),
    "revision_line_diffs": (changes.revision_line_diffs, rs.REVISION_LINE_DIFFS_SQL),
    "revision_change_sizes": (changes.revision_change_sizes, rs.REVISION_CHANGE_SIZES_SQL),
    "story_word_changes": (changes.story_word_changes, rs.STORY_WORD_CHANGES_SQL),
    "stored_revisions": (sync.stored_revisions, rs.STORED_REVISIONS_SQL),
    "store_duplicates": (sync.store_duplicates, rs.STORE_DUPLICATES_SQL),
    "store_reconcile": (sync.store_reconcile, rs.STORE_RECONCILE_SQL),
    "sync_status": (sync.sync_status, rs.SYNC_STATUS_SQL),
    "diff_store_sync": (sync.diff_store_sync, rs.DIFF_STORE_SYNC_SQL),
    "store_compaction": (sync.store_compaction, rs.STORE_COMPACTION_SQL),
    "diff_store_stream_sync": (sync.diff_store_stream_sync, rs.DIFF_STORE_STREAM_SYNC_SQL),
    "streaming_revision_clean": (sync.streaming_revision_clean, rs.STREAMING_REVISION_CLEAN_SQL),
    "page_history_stats": (profiles.page_history_stats, rs.PAGE_HISTORY_STATS_SQL),
    "running_page_stats": (sync.running_page_stats, rs.PAGE_HISTORY_STATS_SQL),
    "newcomer_months": (profiles.newcomer_months, rs.NEWCOMER_MONTHS_SQL),
    "history_csv_export": (exports.history_csv_export, rs.HISTORY_CSV_EXPORT_SQL),
    "quoted_export": (exports.quoted_export, rs.QUOTED_EXPORT_SQL),
    "seed_partitioned_export": (exports.seed_partitioned_export, rs.SEED_PARTITIONED_EXPORT_SQL),
    "cohort_revision_export": (history.cohort_revision_export, rs.COHORT_REVISION_EXPORT_SQL),
    "cohort_activity": (history.cohort_activity, rs.COHORT_ACTIVITY_SQL),
    "exclusion_impact": (crawl.exclusion_impact, rs.EXCLUSION_IMPACT_SQL),
    "title_history_export": (history.title_history_export, rs.TITLE_HISTORY_EXPORT_SQL),
    "text_authorship": (texts.text_authorship, rs.TEXT_AUTHORSHIP_SQL),
    "category_membership_history": (texts.category_membership_history,
                                    rs.CATEGORY_MEMBERSHIP_HISTORY_SQL),
    "contribution_topics": (texts.contribution_topics, rs.CONTRIBUTION_TOPICS_SQL),
    "edit_sessions": (texts.edit_sessions, rs.EDIT_SESSIONS_SQL),
    "editor_return_gaps": (profiles.editor_return_gaps, rs.EDITOR_RETURN_GAPS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    job, sql = JOBS[name]
    con = duckdb_connection(tables)
    ok, msg = compare(job(spark, tables), con, sql)
    assert ok, msg
