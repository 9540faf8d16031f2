"""The jobs restated as plain SQL (DuckDB dialect) over the landed tables as views.

Each constant computes the same rows as the job of the same name with its
default parameters; the test suite runs both and compares.  The SQL is a
second, independent statement of the rules, written for clarity, not speed:
traversals are recursive queries and every helper step is a CTE.
"""

from __future__ import annotations

DEFAULT_DEPTH = 10

# ---------------------------------------------------------------- shared steps

# Surrounding white space as titles and list lines carry it.
_STRIP = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"


def _strip(expr: str) -> str:
    return _STRIP.format(expr)


def _norm_title(expr: str) -> str:
    return f"regexp_replace(replace({_strip(expr)}, '_', ' '), '^(?i)category:', 'Category:')"


# Landed time as an instant: strict ISO-8601 with 'Z' or a numeric offset.
def _ts(expr: str = "iso_ts") -> str:
    return (f"CASE WHEN regexp_full_match({expr}, "
            "'\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(Z|[+-]\\d{2}:?\\d{2})') "
            f"AND substr({expr}, 1, 4) <> '0000' THEN try_cast({expr} AS TIMESTAMPTZ) END")


_RAW_COLS = ("page_id", "page_title", "parent_id", "iso_ts", "user_name", "raw_user_id", "anon",
             "userhidden", "size", "ns", "comment", "content", "diff")

LANDING_CTE = (
    "landing AS (SELECT page_id, page_title, rev_id, parent_id, iso_ts, user_name, raw_user_id,"
    " anon IS NOT NULL AS is_anon, userhidden IS NOT NULL AS is_hidden, size, ns, comment,"
    " content, diff, landed_at FROM (SELECT *, row_number() OVER (PARTITION BY rev_id ORDER BY"
    " landed_at ASC, " + ", ".join(f"{c} DESC NULLS LAST" for c in _RAW_COLS)
    + ") AS _rn FROM raw_revisions) WHERE _rn = 1)")


def _surrogate(kind: str, width: int) -> str:
    digest = f"md5('' || ':{kind}:' || CAST(rev_id AS VARCHAR))"
    value = f"CAST(('0x' || substr({digest}, 1, 15)) AS BIGINT)"
    return f"lpad(CAST(({value} % {10 ** width}) AS VARCHAR), {width}, '0')"


_PADDED = ("array_to_string(list_transform(string_split(user_name, '.'), lambda x: CASE WHEN"
           " length(x) < 3 THEN repeat('0', 3 - length(x)) || x ELSE x END), '')")

_KIND = ("CASE WHEN is_hidden THEN 'hidden'"
         " WHEN is_anon AND user_name = 'Conversion script' THEN 'conversion'"
         " WHEN is_anon AND regexp_matches(user_name, '^(\\p{Nd}{1,3}\\.){3}\\p{Nd}{1,3}')"
         " THEN 'ipv4'"
         " WHEN is_anon AND regexp_matches(user_name,"
         " '^((\\p{Nd}{1,3}|[xX]{1,3})\\.){3}(\\p{Nd}{1,3}|[xX]{1,3})') THEN 'masked_ip'"
         " WHEN is_anon THEN 'other_anon' ELSE 'registered' END")

_RESOLVED_ID = ("CASE editor_kind WHEN 'hidden' THEN " + _surrogate("hidden", 15)
                + " WHEN 'conversion' THEN " + _surrogate("conversion", 14)
                + " WHEN 'masked_ip' THEN " + _surrogate("masked_ip", 13)
                + " WHEN 'ipv4' THEN " + _PADDED
                + " WHEN 'other_anon' THEN '0' ELSE CAST(raw_user_id AS VARCHAR) END")
_RESOLVED_NAME = ("CASE WHEN editor_kind IN ('hidden', 'conversion', 'masked_ip') THEN "
                  + _RESOLVED_ID + " ELSE user_name END")


def _cleaned_cte(source: str = "landing", name: str = "cleaned") -> str:
    """Normalised time and size plus resolved editors over ``source``."""
    return (f"{name}_k AS (SELECT *, {_KIND} AS editor_kind FROM {source}), "
            f"{name} AS (SELECT * REPLACE ({_RESOLVED_NAME} AS user_name, "
            f"coalesce(size, 0) AS size), {_RESOLVED_ID} AS user_id, {_ts()} AS ts, "
            f"CAST(floor(epoch({_ts()})) AS BIGINT) AS epoch FROM {name}_k)")


def _editor_key(prefix: str = "") -> str:
    return (f"CASE WHEN {prefix}editor_kind = 'other_anon' THEN {prefix}user_name"
            f" ELSE {prefix}user_id END")


def _titles_cte(source: str = "title_lists", keep: str = "", name: str = "titles") -> str:
    """Title-list cleaning over ``source`` (``list_name``, ``value`` and ``keep`` columns)."""
    k = f"{keep}, " if keep else ""
    return (
        f"{name}_0 AS (SELECT {k}list_name, " + _strip("value") + f" AS v FROM {source}), "
        f"{name}_1 AS (SELECT {k}list_name, starts_with(v, '-') AS marked, replace(CASE WHEN"
        " starts_with(v, '-') THEN " + _strip("substr(v, 2)") + " ELSE v END, '_', ' ') AS v"
        f" FROM {name}_0), "
        f"{name}_2 AS (SELECT {k}list_name, marked, CASE WHEN lower(substr(v, 1, 9)) ="
        " 'category:' THEN 'category' WHEN lower(substr(v, 1, 5)) = 'user:' THEN 'user' WHEN"
        " list_name IN ('categories', 'batch') THEN 'category' WHEN list_name = 'users' THEN"
        " 'user' ELSE 'article' END AS kind, CASE WHEN lower(substr(v, 1, 9)) = 'category:' THEN"
        " substr(v, 10) WHEN lower(substr(v, 1, 5)) = 'user:' THEN substr(v, 6) ELSE v END AS"
        f" body FROM {name}_1), "
        f"{name} AS (SELECT DISTINCT {k}list_name, CASE WHEN kind = 'category' THEN 'Category:'"
        " || body ELSE body END AS title, kind, marked OR list_name = 'exclusions' AS excluded"
        f" FROM {name}_2 WHERE length(" + _strip("body") + ") > 0)")


TITLES_CTE = _titles_cte()

MEMBERS_CTE = (
    "members AS (SELECT category, member_type, max(member_id) AS member_id, member_title FROM"
    " (SELECT " + _norm_title("category") + " AS category, member_type, member_id, "
    + _norm_title("member_title") + " AS member_title FROM category_links)"
    " GROUP BY category, member_type, member_title)")


def _graph_ctes(seed_list: str, depth: int, exclusions: bool = True,
                kinds: str = "('category')", base: bool = True, suffix: str = "",
                seeds_sql: str | None = None) -> str:
    """Seeds, exclusions, the filtered graph, closure and articles of one seed list.

    ``suffix`` renames the derived steps so two selections can share a query;
    ``base=False`` leaves out the title and member steps they share;
    ``seeds_sql`` replaces the seed list by any query returning ``seed``.
    """
    x = suffix
    if exclusions:
        excl = (f"excl{x} AS (SELECT DISTINCT title FROM titles"
                f" WHERE list_name IN ('exclusions', '{seed_list}') AND excluded)")
    else:
        excl = f"excl{x} AS (SELECT CAST(NULL AS VARCHAR) AS title WHERE false)"
    if seeds_sql is None:
        seeds_sql = (f"SELECT DISTINCT title AS seed FROM titles WHERE"
                     f" list_name = '{seed_list}' AND NOT excluded AND kind IN {kinds}")
    head = f"{TITLES_CTE}, {MEMBERS_CTE}, " if base else ""
    return (
        f"{head}{excl}, "
        f"seeds{x} AS (SELECT DISTINCT seed FROM ({seeds_sql}) WHERE seed NOT IN (SELECT title"
        f" FROM excl{x})), "
        f"filtered{x} AS (SELECT * FROM members WHERE category NOT IN (SELECT title FROM"
        f" excl{x}) AND member_title NOT IN (SELECT title FROM excl{x})), "
        f"edges{x} AS (SELECT DISTINCT category AS parent, member_title AS child FROM"
        f" filtered{x} WHERE member_type = 'subcat'), "
        f"pages{x} AS (SELECT category, member_id AS page_id, member_title AS page_title FROM"
        f" filtered{x} WHERE member_type = 'page' AND member_id IS NOT NULL), "
        f"walk{x}(seed, category, d) AS (SELECT seed, seed, 0 FROM seeds{x} UNION SELECT w.seed,"
        f" e.child, w.d + 1 FROM walk{x} w JOIN edges{x} e ON e.parent = w.category"
        f" WHERE w.d < {depth}), "
        f"closure{x} AS (SELECT seed, category, CAST(min(d) AS INTEGER) AS min_depth FROM"
        f" walk{x} GROUP BY seed, category), "
        f"articles{x} AS (SELECT c.seed, p.page_id, max(p.page_title) AS page_title,"
        f" CAST(min(c.min_depth) AS INTEGER) AS min_depth FROM closure{x} c JOIN pages{x} p"
        " ON p.category = c.category GROUP BY c.seed, p.page_id)")


def _with(*ctes: str) -> str:
    return "WITH RECURSIVE " + ", ".join(ctes) + " "


# ---------------------------------------------------------------- landing

REVISION_LANDING_SQL = _with(LANDING_CTE) + "SELECT * FROM landing"

_CONTRIB_COLS = ("page_id", "user_id", "page_title", "user_name", "iso_ts", "size", "ns",
                 "comment", "anon", "userhidden")
CONTRIBUTION_LANDING_SQL = (
    "SELECT page_id, page_title, rev_id, iso_ts, user_name, user_id AS raw_user_id,"
    " anon IS NOT NULL AS is_anon, userhidden IS NOT NULL AS is_hidden, size, ns, comment"
    " FROM (SELECT *, row_number() OVER (PARTITION BY rev_id ORDER BY "
    + ", ".join(f"{c} DESC NULLS LAST" for c in _CONTRIB_COLS) + ") AS _rn FROM contributions)"
    " WHERE _rn = 1")

REVISION_NORMALIZE_SQL = (
    _with(LANDING_CTE) + f"SELECT rev_id, page_id, iso_ts, {_ts()} AS ts,"
    f" CAST(floor(epoch({_ts()})) AS BIGINT) AS epoch, coalesce(size, 0) AS size FROM landing")

EDITOR_RESOLUTION_SQL = (
    _with(LANDING_CTE, _cleaned_cte()) + "SELECT rev_id, editor_kind, user_id, user_name"
    " FROM cleaned")

EDITOR_RESOLUTION_POOLED_SQL = (
    _with(LANDING_CTE) + f"SELECT rev_id, {_KIND} AS editor_kind, CASE WHEN is_hidden THEN ''"
    f" WHEN raw_user_id = 0 THEN {_PADDED} || '0000000000' ELSE CAST(raw_user_id AS VARCHAR)"
    " END AS user_id, CASE WHEN is_hidden THEN 'userhidden' ELSE user_name END AS user_name"
    " FROM landing")

_STORE_PROJECTION = (
    "page_id, page_title, coalesce(raw_user_id, -1) AS editor_id, coalesce(user_name,"
    f" 'userhidden') AS editor_name, rev_id, coalesce(parent_id, -1) AS parent_id, {_ts()} AS ts,"
    " coalesce(comment, '') AS comment, diff")

STORE_ROWS_SQL = _with(LANDING_CTE) + f"SELECT {_STORE_PROJECTION} FROM landing"

LANDING_REJECTS_SQL = (
    _with(LANDING_CTE) + f"SELECT rev_id, page_id, iso_ts, CASE WHEN ({_ts()}) IS NULL THEN"
    " 'bad_timestamp' ELSE 'no_content' END AS reason FROM landing WHERE"
    f" ({_ts()}) IS NULL OR content IS NULL")

LANDING_REPLAYS_SQL = (
    "SELECT rev_id, count(*) AS n_copies, min(landed_at) AS first_landed_at, max(landed_at) AS"
    " last_landed_at, count(DISTINCT (" + ", ".join(_RAW_COLS) + ")) = 1 AS same_content"
    " FROM raw_revisions GROUP BY rev_id HAVING count(*) >= 2")

LATE_LANDINGS_SQL = (
    _with(LANDING_CTE) + "SELECT page_id, CAST(date_trunc('month', landed_at) AS DATE) AS"
    " landed_month, count(*) AS n_late, min(ts) AS oldest_ts FROM (SELECT page_id, landed_at,"
    f" {_ts()} AS ts FROM landing) WHERE ts IS NOT NULL AND landed_at - ts > INTERVAL 30 DAY"
    " GROUP BY ALL")

FIELD_PRESENCE_COUNTS_SQL = (
    "SELECT field, n_present, n_rows FROM (UNPIVOT (SELECT count(*) AS n_rows, "
    + ", ".join(f"count({c}) AS {c}" for c in
                ("page_id", "page_title", "rev_id", *_RAW_COLS[2:], "landed_at"))
    + " FROM raw_revisions) ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME field VALUE n_present)")

EDITOR_VALUE_COUNTS_SQL = (
    _with(LANDING_CTE, _cleaned_cte()) + "SELECT editor_kind, user_id, user_name, count(*) AS n"
    " FROM cleaned GROUP BY ALL")

_COMPARED = ("comment", "iso_ts", "ns", "page_id", "page_title", "raw_user_id", "size",
             "user_name")
CONTRIBUTION_CONSISTENCY_SQL = (
    _with(LANDING_CTE, f"c AS ({CONTRIBUTION_LANDING_SQL})")
    + "SELECT rev_id, diff_fields FROM (SELECT l.rev_id, list_filter(["
    + ", ".join(f"CASE WHEN l.{f} IS DISTINCT FROM c.{f} THEN '{f}' END" for f in _COMPARED)
    + "], lambda x: x IS NOT NULL) AS diff_fields FROM landing l JOIN c ON l.rev_id = c.rev_id)"
    " WHERE len(diff_fields) > 0")

# Earliest copy per (page_id, rev_id) among the revisions of sync-target pages.
TARGET_LANDING_CTE = (
    "landing AS (SELECT page_id, page_title, rev_id, parent_id, iso_ts, user_name, raw_user_id,"
    " anon IS NOT NULL AS is_anon, userhidden IS NOT NULL AS is_hidden, size, ns, comment,"
    " content, diff, landed_at FROM (SELECT *, row_number() OVER (PARTITION BY page_id, rev_id"
    " ORDER BY landed_at ASC, " + ", ".join(f"{c} DESC NULLS LAST" for c in _RAW_COLS)
    + ") AS _rn FROM raw_revisions WHERE page_id IN (SELECT page_id FROM sync_targets))"
    " WHERE _rn = 1)")

REVISION_DIFF_LANDING_SQL = (
    _with(TARGET_LANDING_CTE, "t AS (SELECT DISTINCT page_id FROM sync_targets)")
    + "SELECT t.page_id, l.rev_id IS NOT NULL AS has_revisions, l.page_title, l.rev_id,"
    " l.parent_id, l.iso_ts, l.user_name, l.raw_user_id, l.comment, l.content, l.diff FROM t"
    " LEFT JOIN landing l ON l.page_id = t.page_id")

ORDERED_HISTORY_SQL = (
    _with(LANDING_CTE, _cleaned_cte()) + "SELECT rev_id, CAST(page_id AS VARCHAR) AS group_key,"
    " ts, row_number() OVER (PARTITION BY page_id ORDER BY ts ASC NULLS LAST, rev_id) AS seq"
    " FROM cleaned")

# ---------------------------------------------------------------- category graph

TITLE_PREPARATION_SQL = _with(TITLES_CTE) + "SELECT * FROM titles"

CATEGORY_MEMBERS_SQL = (_with(MEMBERS_CTE)
                        + "SELECT category, member_type, member_id, member_title FROM members")

EXCLUSION_FILTER_SQL = (
    _with(_graph_ctes("categories", 0))
    + "SELECT category, member_type, member_id, member_title FROM filtered")

CATEGORY_CLOSURE_SQL = (_with(_graph_ctes("categories", DEFAULT_DEPTH))
                        + "SELECT seed, category, min_depth FROM closure")

CATEGORY_ARTICLES_SQL = (_with(_graph_ctes("categories", DEFAULT_DEPTH))
                         + "SELECT seed, page_id, page_title, min_depth FROM articles")


def _path_counts(depth: int) -> str:
    levels = ["w0 AS (SELECT seed, seed AS category, CAST(1 AS HUGEINT) AS n FROM seeds)"]
    for i in range(1, depth + 1):
        levels.append(f"w{i} AS (SELECT w.seed, e.child AS category, sum(w.n) AS n FROM w{i - 1}"
                      " w JOIN edges e ON e.parent = w.category GROUP BY w.seed, e.child)")
    union = " UNION ALL ".join(f"SELECT * FROM w{i}" for i in range(depth + 1))
    return (_with(_graph_ctes("categories", depth), *levels,
                  f"walks AS (SELECT seed, category, sum(n) AS n FROM ({union}) GROUP BY ALL)",
                  "pc AS (SELECT category, page_id, count(*) AS copies, max(page_title) AS"
                  " page_title FROM pages GROUP BY ALL)")
            + "SELECT w.seed, p.page_id, max(p.page_title) AS page_title,"
            " CAST(sum(w.n * p.copies) AS DECIMAL(38, 0)) AS n_paths FROM walks w JOIN pc p"
            " ON p.category = w.category GROUP BY w.seed, p.page_id")


ARTICLE_PATH_COUNTS_SQL = _path_counts(3)


def _unrepeated(depth: int) -> str:
    levels = ["u0 AS (SELECT DISTINCT category, page_id FROM pages)"]
    for r in range(1, depth + 1):
        levels.append(
            f"u{r} AS (SELECT category, page_id FROM (SELECT category, page_id FROM u0 UNION ALL"
            f" SELECT e.parent AS category, u.page_id FROM edges e JOIN u{r - 1} u"
            " ON u.category = e.child) GROUP BY category, page_id HAVING count(*) = 1)")
    return (_with(_graph_ctes("categories", depth), *levels)
            + f"SELECT s.seed, u.page_id, a.page_title FROM seeds s JOIN u{depth} u ON"
            " u.category = s.seed JOIN articles a ON a.seed = s.seed AND a.page_id = u.page_id")


UNREPEATED_ARTICLES_SQL = _unrepeated(DEFAULT_DEPTH)

CATEGORY_CYCLES_SQL = (
    _with(MEMBERS_CTE, "edges AS (SELECT DISTINCT category AS parent, member_title AS child FROM"
          " members WHERE member_type = 'subcat')",
          "reach(src, node, d) AS (SELECT parent, child, 1 FROM edges UNION SELECT r.src,"
          " e.child, r.d + 1 FROM reach r JOIN edges e ON e.parent = r.node WHERE r.src <> r.node"
          " AND r.d < (SELECT count(DISTINCT parent) FROM edges))")
    + "SELECT src AS category, CAST(min(d) AS INTEGER) AS cycle_length FROM reach WHERE"
    " src = node GROUP BY src")

CATEGORY_LOOP_GROUPS_SQL = (
    _with(MEMBERS_CTE, "edges AS (SELECT DISTINCT category AS parent, member_title AS child FROM"
          " members WHERE member_type = 'subcat')",
          "reach(a, b) AS (SELECT parent, child FROM edges UNION SELECT r.a, e.child FROM reach r"
          " JOIN edges e ON e.parent = r.b)",
          "g AS (SELECT r.a AS category, min(r.b) AS loop_group FROM reach r JOIN reach s ON"
          " s.a = r.b AND s.b = r.a GROUP BY r.a)",
          "l AS (SELECT p.loop_group, count(*) AS n_links FROM edges e JOIN g p ON p.category ="
          " e.parent JOIN g c ON c.category = e.child AND c.loop_group = p.loop_group GROUP BY ALL)")
    + "SELECT category, loop_group, count(*) OVER (PARTITION BY loop_group) AS n_categories, n_links"
    " FROM g JOIN l USING (loop_group)")

CATEGORY_DEPTH_PROFILE_SQL = (
    _with(_graph_ctes("categories", DEFAULT_DEPTH),
          "c AS (SELECT seed, min_depth AS level, count(*) AS n FROM closure GROUP BY ALL)",
          "a AS (SELECT seed, min_depth AS level, count(*) AS n FROM articles GROUP BY ALL)")
    + "SELECT coalesce(c.seed, a.seed) AS seed, coalesce(c.level, a.level) AS level,"
    " coalesce(c.n, 0) AS n_categories, coalesce(a.n, 0) AS n_articles FROM c FULL JOIN a"
    " ON a.seed = c.seed AND a.level = c.level")

SEED_OVERLAP_SQL = (
    _with(_graph_ctes("categories", DEFAULT_DEPTH))
    + "SELECT page_id, count(DISTINCT seed) AS n_seeds, list_sort(list(DISTINCT seed)) AS seeds"
    " FROM articles GROUP BY page_id HAVING count(DISTINCT seed) >= 2")

CATEGORY_COHORTS_SQL = (
    _with(MEMBERS_CTE, "known AS (SELECT category AS t FROM members UNION SELECT member_title"
          " FROM members WHERE member_type = 'subcat')",
          "y AS (SELECT CAST(range AS INTEGER) AS year FROM range(1990, 2011))")
    + "SELECT topic, year, CASE WHEN year <= 2000 THEN 'pre' ELSE 'post' END AS era,"
    " replace(replace(template, '{0}', CAST(year AS VARCHAR)), '_', ' ') AS category,"
    " replace(replace(template, '{0}', CAST(year AS VARCHAR)), '_', ' ') IN (SELECT t FROM known)"
    " AS in_graph FROM category_templates, y")

CRAWL_SUMMARY_SQL = (
    _with(_graph_ctes("categories", DEFAULT_DEPTH), LANDING_CTE,
          "pc AS (SELECT category, count(DISTINCT member_title) FILTER (WHERE member_type ="
          " 'page') AS pages, count(DISTINCT member_title) FILTER (WHERE member_type = 'subcat')"
          " AS subcats FROM filtered GROUP BY category)",
          "rv AS (SELECT page_id, count(DISTINCT rev_id) AS n FROM raw_revisions GROUP BY ALL)")
    + "SELECT c.seed, c.category AS title, 'pages' AS metric, coalesce(pc.pages, 0) AS n FROM"
    " closure c LEFT JOIN pc ON pc.category = c.category UNION ALL SELECT c.seed, c.category,"
    " 'subcats', coalesce(pc.subcats, 0) FROM closure c LEFT JOIN pc ON pc.category = c.category"
    " UNION ALL SELECT a.seed, a.page_title, 'revisions', coalesce(rv.n, 0) FROM articles a"
    " LEFT JOIN rv ON rv.page_id = a.page_id")

SEED_VALIDATION_SQL = (
    _with(TITLES_CTE, MEMBERS_CTE)
    + "SELECT list_name, title, kind, excluded, CASE kind WHEN 'category' THEN title IN (SELECT"
    " category FROM members UNION SELECT member_title FROM members WHERE member_type = 'subcat')"
    " WHEN 'article' THEN title IN (SELECT page_title FROM raw_revisions) WHEN 'user' THEN title"
    " IN (SELECT user_name FROM raw_revisions WHERE user_name IS NOT NULL) ELSE false END AS"
    " found, CASE kind WHEN 'category' THEN (SELECT count(*) FROM members m WHERE m.category ="
    " t.title) WHEN 'article' THEN (SELECT count(DISTINCT page_id) FROM raw_revisions r WHERE"
    " r.page_title = t.title) WHEN 'user' THEN (SELECT count(DISTINCT rev_id) FROM raw_revisions"
    " r WHERE r.user_name = t.title) ELSE 0 END AS n_hits FROM titles t")

# ---------------------------------------------------------------- histories

_HISTORY_COLS = ("page_id, page_title, rev_id, parent_id, iso_ts, user_name, raw_user_id,"
                 " is_anon, is_hidden, size, ns, comment")


def _history(seed_list: str, depth: int) -> str:
    return (_with(_graph_ctes(seed_list, depth), LANDING_CTE,
                  f"aseeds AS (SELECT DISTINCT title AS seed FROM titles WHERE list_name ="
                  f" '{seed_list}' AND NOT excluded AND kind = 'article')",
                  "sel AS (SELECT seed, page_id FROM articles UNION SELECT s.seed, l.page_id"
                  " FROM aseeds s JOIN (SELECT DISTINCT page_id, page_title FROM landing) l"
                  " ON l.page_title = s.seed)")
            + "SELECT s.seed, " + ", ".join(f"l.{c.strip()}" for c in _HISTORY_COLS.split(","))
            + " FROM sel s JOIN landing l ON l.page_id = s.page_id")


REVISION_HISTORY_SQL = _history("mixed", DEFAULT_DEPTH)

UNREPEATED_REVISION_HISTORY_SQL = (
    "WITH u AS (" + _unrepeated(DEFAULT_DEPTH) + "), "
    + LANDING_CTE + " SELECT u.seed, " + ", ".join(f"l.{c.strip()}"
                                                    for c in _HISTORY_COLS.split(","))
    + " FROM u JOIN landing l ON l.page_id = u.page_id")

USER_CONTRIBUTIONS_SQL = (
    _with(TITLES_CTE, LANDING_CTE)
    + "SELECT t.title AS editor, l.page_id, l.page_title, l.rev_id, l.iso_ts, l.raw_user_id,"
    " l.size, l.ns, l.comment FROM (SELECT DISTINCT title FROM titles WHERE list_name = 'users'"
    " AND NOT excluded AND kind = 'user') t JOIN landing l ON l.user_name = t.title")

CATEGORY_REVISION_EXPORT_SQL = (
    _with(_graph_ctes("categories", DEFAULT_DEPTH), LANDING_CTE, _cleaned_cte())
    + "SELECT a.seed, c.page_id, c.user_id, c.page_title, c.user_name, c.ts, c.rev_id, c.size"
    " FROM articles a JOIN cleaned c ON c.page_id = a.page_id")

CATEGORY_DEPTH_EXPORT_SQL = (
    _with(_graph_ctes("batch", 2, exclusions=False), LANDING_CTE,
          "d AS (SELECT CAST(range AS INTEGER) AS depth FROM range(0, 3))")
    + "SELECT a.seed, d.depth, l.page_id, CASE WHEN l.is_hidden THEN '' WHEN l.raw_user_id = 0"
    f" THEN {_PADDED.replace('user_name', 'l.user_name')} || '0000000000' ELSE"
    " CAST(l.raw_user_id AS VARCHAR) END AS user_id, l.page_title, CASE WHEN l.is_hidden THEN"
    " 'userhidden' ELSE l.user_name END AS user_name, l.iso_ts, l.rev_id, coalesce(l.size, 0)"
    " AS size FROM articles a JOIN d ON a.min_depth <= d.depth JOIN landing l"
    " ON l.page_id = a.page_id")

# Contributions keep their raw name for matching; cleaning replaces user_name.
EDITOR_CONTRIBUTION_EXPORT_SQL = (
    _with(TITLES_CTE, f"cl0 AS ({CONTRIBUTION_LANDING_SQL})",
          "cl AS (SELECT *, user_name AS user_name_raw FROM cl0)", _cleaned_cte("cl"))
    + "SELECT t.title AS editor, c.page_id, c.user_id, c.page_title, c.user_name, c.ts,"
    " c.rev_id, c.size, c.ns, coalesce(c.comment, '') AS comment FROM (SELECT DISTINCT title"
    " FROM titles WHERE list_name = 'users' AND NOT excluded AND kind = 'user') t"
    " JOIN cleaned c ON c.user_name_raw = t.title")

MOST_EDITED_ARTICLES_SQL = (
    "WITH h AS (" + REVISION_HISTORY_SQL + "), p AS (SELECT seed, page_id, arg_max(page_title,"
    " rev_id) AS page_title, count(DISTINCT rev_id) AS n_revisions FROM h GROUP BY ALL)"
    " SELECT seed, CAST(rank AS INTEGER) AS rank, page_id, page_title, n_revisions FROM (SELECT"
    " *, row_number() OVER (PARTITION BY seed ORDER BY n_revisions DESC, page_id) AS rank FROM"
    " p) WHERE rank <= 10")

EDITOR_KIND_SHARES_SQL = (
    "WITH h AS (" + REVISION_HISTORY_SQL + "), k AS (SELECT seed, " + _KIND + " AS editor_kind"
    " FROM h) SELECT seed, editor_kind, count(*) AS n, count(*) / sum(count(*)) OVER"
    " (PARTITION BY seed) AS share FROM k GROUP BY seed, editor_kind")

MONTHLY_EDIT_ACTIVITY_SQL = (
    _with(_graph_ctes("categories", DEFAULT_DEPTH), LANDING_CTE, _cleaned_cte(),
          "x AS (SELECT a.seed, c.*, CAST(date_trunc('month', c.ts) AS DATE) AS month FROM"
          " articles a JOIN cleaned c ON c.page_id = a.page_id WHERE c.ts IS NOT NULL)",
          "f AS (SELECT seed, CAST(date_trunc('month', min(ts)) AS DATE) AS month, page_id FROM x"
          " GROUP BY seed, page_id)")
    + "SELECT seed, month, count(*) AS n_revisions, count(DISTINCT " + _editor_key()
    + ") AS n_editors, (SELECT count(*) FROM f WHERE f.seed = x.seed AND f.month = x.month) AS"
    " n_new_pages FROM x GROUP BY seed, month")

EDITOR_NAMESPACE_COUNTS_SQL = (
    "WITH e AS (" + EDITOR_CONTRIBUTION_EXPORT_SQL + ") SELECT editor, ns, count(DISTINCT rev_id)"
    " AS n_edits, count(DISTINCT page_id) AS n_pages, min(ts) AS first_ts, max(ts) AS last_ts"
    " FROM e GROUP BY ALL")

# ---------------------------------------------------------------- edge files and networks

EDGE_LIST_PARSE_SQL = (
    "WITH n AS (SELECT *, row_number() OVER (ORDER BY file, line_no) - 1 AS pos, string_split("
    "regexp_replace(line, '\\s+$', ''), CASE WHEN suffix(file, '.tsv') THEN chr(9) ELSE ','"
    " END) AS f FROM edge_lines) SELECT f[1] AS src, f[2] AS dst, pos FROM n WHERE len(f) >= 2")

WEIGHTED_EDGES_SQL = (
    "WITH e AS (" + EDGE_LIST_PARSE_SQL + ") SELECT src, dst, count(*) AS weight, min(pos) AS"
    " first_pos, max(pos) AS last_pos FROM e GROUP BY src, dst")

UNDIRECTED_GRAPH_SUM_SQL = (
    "WITH w AS (" + WEIGHTED_EDGES_SQL + ") SELECT least(src, dst) AS src, greatest(src, dst) AS"
    " dst, CAST(sum(weight) AS BIGINT) AS weight, min(first_pos) AS first_pos, max(last_pos) AS"
    " last_pos FROM w GROUP BY ALL")

UNDIRECTED_GRAPH_LAST_SQL = (
    "WITH w AS (" + WEIGHTED_EDGES_SQL + ") SELECT least(src, dst) AS src, greatest(src, dst) AS"
    " dst, arg_max(weight, last_pos) AS weight, arg_max(first_pos, last_pos) AS first_pos,"
    " max(last_pos) AS last_pos FROM w GROUP BY ALL")

GRAPH_VERTICES_SQL = (
    "WITH g AS (" + UNDIRECTED_GRAPH_SUM_SQL + ") SELECT src AS id FROM g UNION SELECT dst FROM g")

EDGE_FILE_GRAPH_SQL = UNDIRECTED_GRAPH_SUM_SQL

_PE = ("SELECT 'p:' || CAST(page_id AS VARCHAR) AS page, 'u:' || " + _editor_key()
       + " AS editor, count(*) AS weight, min(ts) AS first_ts, max(ts) AS last_ts, min(rev_id) AS"
       " first_rev_id, max(rev_id) AS last_rev_id, max(editor_kind) AS editor_kind FROM cleaned"
       " GROUP BY ALL")

PAGE_EDITOR_EDGES_SQL = (
    _with(LANDING_CTE, _cleaned_cte(), f"pe AS ({_PE})")
    + "SELECT page, editor, weight, first_ts, last_ts, first_rev_id, last_rev_id FROM pe")

VERTEX_DEGREES_SQL = (
    _with(LANDING_CTE, _cleaned_cte(), f"pe AS ({_PE})")
    + "SELECT page AS vertex, 'page' AS kind, count(DISTINCT editor) AS degree,"
    " CAST(sum(weight) AS BIGINT) AS strength FROM pe GROUP BY page UNION ALL SELECT editor,"
    " 'editor', count(DISTINCT page), CAST(sum(weight) AS BIGINT) FROM pe GROUP BY editor")

EDITOR_COEDIT_EDGES_SQL = (
    _with(LANDING_CTE, _cleaned_cte(), f"pe AS ({_PE})",
          "r AS (SELECT * FROM pe WHERE editor_kind NOT IN ('hidden', 'conversion',"
          " 'masked_ip'))")
    + "SELECT a.editor AS editor_a, b.editor AS editor_b, count(*) AS shared_pages,"
    " CAST(sum(least(a.weight, b.weight)) AS BIGINT) AS min_weight_sum FROM r a JOIN r b"
    " ON a.page = b.page AND a.editor < b.editor GROUP BY ALL")

NETWORK_COMPONENTS_SQL = (
    _with(LANDING_CTE, _cleaned_cte(), f"pe AS ({_PE})",
          "e AS (SELECT page AS a, editor AS b FROM pe WHERE editor IS NOT NULL UNION SELECT"
          " editor, page FROM pe WHERE editor IS NOT NULL)",
          "v AS (SELECT page AS vertex FROM pe UNION SELECT editor FROM pe)",
          "lab(vertex, label) AS (SELECT vertex, vertex FROM v UNION SELECT e.b, l.label FROM lab"
          " l JOIN e ON e.a = l.vertex)",
          "c AS (SELECT vertex, min(label) AS component FROM lab GROUP BY vertex)")
    + "SELECT vertex, component, count(*) OVER (PARTITION BY component) AS size FROM c")

EDITOR_PAGE_TENURE_SQL = (
    _with(LANDING_CTE, _cleaned_cte())
    + "SELECT page_id, editor_kind, user_id, count(*) AS n_edits, min(ts) AS first_ts,"
    " max(ts) AS last_ts, count(DISTINCT CAST(ts AS DATE)) AS active_days,"
    " CAST(floor((epoch(max(ts)) - epoch(min(ts))) / 86400) AS BIGINT) AS tenure_days FROM"
    " cleaned WHERE ts IS NOT NULL AND editor_kind IN ('registered', 'ipv4') GROUP BY ALL")

SEED_PAGE_EDITOR_NETWORK_SQL = (
    "WITH x AS (SELECT e.*, r.editor_kind FROM (" + CATEGORY_REVISION_EXPORT_SQL + ") e JOIN ("
    + EDITOR_RESOLUTION_SQL + ") r ON r.rev_id = e.rev_id) SELECT seed, 'p:' ||"
    " CAST(page_id AS VARCHAR) AS page, 'u:' || " + _editor_key() + " AS editor, count(*) AS"
    " weight, min(ts) AS first_ts, max(ts) AS last_ts FROM x GROUP BY ALL")

PAGE_EDITOR_NETWORK_BUILD_SQL = (
    "WITH x AS (SELECT e.*, r.editor_kind FROM (" + CATEGORY_REVISION_EXPORT_SQL + ") e JOIN ("
    + EDITOR_RESOLUTION_SQL + ") r ON r.rev_id = e.rev_id), p AS (SELECT 'p:' ||"
    " CAST(page_id AS VARCHAR) AS a, 'u:' || " + _editor_key() + " AS b, row_number() OVER"
    " (ORDER BY seed, page_id, ts NULLS FIRST, rev_id) - 1 AS pos FROM x) SELECT least(a, b) AS"
    " src, greatest(a, b) AS dst, count(*) AS weight, min(pos) AS first_pos, max(pos) AS"
    " last_pos FROM p GROUP BY ALL")

# ---------------------------------------------------------------- changes and store

HISTORY_COVERAGE_SQL = (
    "WITH k AS (SELECT DISTINCT page_id, rev_id, parent_id FROM raw_revisions), g AS (SELECT"
    " DISTINCT page_id, parent_id FROM k WHERE parent_id > 0 AND (page_id, parent_id) NOT IN"
    " (SELECT (page_id, rev_id) FROM k)) SELECT page_id, count(DISTINCT rev_id) AS n_revisions,"
    " (SELECT count(*) FROM g WHERE g.page_id = k.page_id) AS n_gaps, (SELECT count(*) FROM g"
    " WHERE g.page_id = k.page_id) = 0 AND bool_or(parent_id = 0) IS TRUE AS is_complete,"
    " (SELECT max(parent_id) FROM g WHERE g.page_id = k.page_id) AS resume_rev_id FROM k"
    " GROUP BY page_id")

_DIFFABLE = ("el AS (SELECT page_id, rev_id, parent_id FROM landing l WHERE parent_id = 0 OR"
             " EXISTS (SELECT 1 FROM landing p WHERE p.page_id = l.page_id AND p.rev_id ="
             " l.parent_id))")
_LINES = ("lc AS (SELECT page_id, rev_id, line, count(*) AS n FROM (SELECT page_id, rev_id,"
          " unnest(string_split(content, chr(10))) AS line FROM landing WHERE content IS NOT"
          " NULL) GROUP BY ALL)")
_DELTAS = ("ld AS (SELECT page_id, rev_id, line, CAST(sum(n) AS BIGINT) AS delta FROM (SELECT"
           " lc.page_id, lc.rev_id, lc.line, lc.n FROM lc JOIN el ON el.page_id = lc.page_id AND"
           " el.rev_id = lc.rev_id UNION ALL SELECT el.page_id, el.rev_id, lc.line, -lc.n FROM el"
           " JOIN lc ON lc.page_id = el.page_id AND lc.rev_id = el.parent_id WHERE el.parent_id >"
           " 0) GROUP BY ALL HAVING sum(n) <> 0)")

REVISION_LINE_DIFFS_SQL = (_with(LANDING_CTE, _DIFFABLE, _LINES, _DELTAS)
                           + "SELECT page_id, rev_id, line, delta FROM ld")

REVISION_CHANGE_SIZES_SQL = (
    _with(LANDING_CTE, _DIFFABLE, _LINES, _DELTAS)
    + "SELECT el.page_id, el.rev_id, coalesce((SELECT sum(delta) FROM ld WHERE ld.page_id ="
    " el.page_id AND ld.rev_id = el.rev_id AND delta > 0), 0) AS lines_added,"
    " coalesce((SELECT -sum(delta) FROM ld WHERE ld.page_id = el.page_id AND ld.rev_id ="
    " el.rev_id AND delta < 0), 0) AS lines_removed, coalesce(c.size, 0) - coalesce(p.size, 0)"
    " AS size_delta FROM el JOIN landing c ON c.rev_id = el.rev_id LEFT JOIN landing p ON"
    " p.page_id = el.page_id AND p.rev_id = el.parent_id")

STORED_REVISIONS_SQL = (
    "SELECT * FROM revision_store WHERE page_id IN (SELECT page_id FROM sync_targets)")

STORE_DUPLICATES_SQL = (
    "SELECT page_id, rev_id, count(*) AS n_copies, list_sort(list(store_id)) AS store_ids,"
    " min(store_id) AS keep_store_id FROM revision_store GROUP BY ALL HAVING count(*) >= 2")

_KEYS = ("s AS (SELECT DISTINCT page_id, rev_id FROM raw_revisions WHERE page_id IN (SELECT"
         " page_id FROM sync_targets)), d AS (SELECT DISTINCT page_id, rev_id FROM revision_store"
         " WHERE page_id IN (SELECT page_id FROM sync_targets))")

STORE_RECONCILE_SQL = (
    "WITH " + _KEYS + " SELECT page_id, rev_id, 'missing' AS status FROM (SELECT * FROM s EXCEPT"
    " SELECT * FROM d) UNION ALL SELECT page_id, rev_id, 'orphaned' FROM (SELECT * FROM d EXCEPT"
    " SELECT * FROM s)")

SYNC_STATUS_SQL = (
    "SELECT *, n_missing + n_orphaned AS n_pending FROM (WITH " + _KEYS + ", m AS (SELECT * FROM s EXCEPT SELECT * FROM d), o AS (SELECT * FROM d"
    " EXCEPT SELECT * FROM s) SELECT t.page_id, (SELECT count(*) FROM s WHERE s.page_id ="
    " t.page_id) AS n_source, (SELECT count(*) FROM d WHERE d.page_id = t.page_id) AS n_stored,"
    " (SELECT count(*) FROM m WHERE m.page_id = t.page_id) AS n_missing, (SELECT count(*) FROM o"
    " WHERE o.page_id = t.page_id) AS n_orphaned FROM (SELECT DISTINCT page_id FROM"
    " sync_targets) t)")

DIFF_STORE_SYNC_SQL = (
    _with(TARGET_LANDING_CTE) + f"SELECT {_STORE_PROJECTION} FROM landing l WHERE NOT EXISTS"
    " (SELECT 1 FROM revision_store s WHERE s.page_id = l.page_id AND s.rev_id = l.rev_id)")

DIFF_STORE_STREAM_SYNC_SQL = DIFF_STORE_SYNC_SQL

STREAMING_REVISION_CLEAN_SQL = (
    _with(LANDING_CTE, _cleaned_cte())
    + "SELECT rev_id, page_id, page_title, parent_id, ts, epoch, editor_kind, user_id,"
    " user_name, size, ns, comment FROM cleaned")

# ---------------------------------------------------------------- profiles and exports

PAGE_HISTORY_STATS_SQL = (
    _with(LANDING_CTE, _cleaned_cte())
    + "SELECT page_id, arg_max(page_title, rev_id) AS page_title, count(*) AS n_revisions,"
    " count(DISTINCT (editor_kind, " + _editor_key() + ")) AS n_editors,"
    " count(*) FILTER (WHERE editor_kind IN ('ipv4', 'masked_ip', 'other_anon', 'conversion'))"
    " AS n_anon, count(*) FILTER (WHERE editor_kind = 'hidden') AS n_hidden, min(ts) AS"
    " first_ts, max(ts) AS last_ts, min(size) AS min_size, max(size) AS max_size FROM cleaned"
    " GROUP BY page_id")

NEWCOMER_MONTHS_SQL = (
    _with(LANDING_CTE, _cleaned_cte(),
          "a AS (SELECT DISTINCT editor_kind, user_id, CAST(date_trunc('month', ts) AS DATE) AS"
          " month FROM cleaned WHERE ts IS NOT NULL AND editor_kind IN ('registered', 'ipv4'))",
          "f AS (SELECT editor_kind, user_id, min(month) AS month FROM a GROUP BY ALL)")
    + "SELECT month, editor_kind, (SELECT count(*) FROM f WHERE f.month = a.month AND"
    " f.editor_kind = a.editor_kind) AS n_new, count(*) AS n_active FROM a GROUP BY ALL")

HISTORY_CSV_EXPORT_SQL = (
    _with(LANDING_CTE, _cleaned_cte(),
          "r AS (SELECT c.page_id, c.user_id, c.page_title, c.user_name, c.iso_ts, c.rev_id,"
          " l.size, c.ts FROM cleaned c JOIN landing l ON l.rev_id = c.rev_id)")
    + "SELECT 0 AS line_no, 'page_id,user_id,page_title,user_name,timestamp,rev_id,size' AS line"
    " UNION ALL SELECT row_number() OVER (ORDER BY page_id, ts NULLS FIRST, rev_id) AS line_no,"
    " concat_ws(',', " + ", ".join(
        f"coalesce(CASE WHEN regexp_matches(CAST({c} AS VARCHAR), '[,\"\\r\\n]') THEN '\"' ||"
        f" replace(CAST({c} AS VARCHAR), '\"', '\"\"') || '\"' ELSE CAST({c} AS VARCHAR) END, '')"
        for c in ("page_id", "user_id", "page_title", "user_name", "iso_ts", "rev_id", "size"))
    + ") FROM r")

QUOTED_EXPORT_SQL = (
    _with(f"cl AS ({CONTRIBUTION_LANDING_SQL})", _cleaned_cte("cl"))
    + "SELECT rev_id, " + " || ".join(
        f"'\"' || coalesce(CAST({c} AS VARCHAR), '') || '\"' || chr(9) || ' '"
        for c in ("page_id", "user_id", "page_title", "user_name", "iso_ts", "rev_id", "size",
                  "ns", "comment")) + " AS line FROM cleaned")

SEED_PARTITIONED_EXPORT_SQL = (
    "SELECT replace(seed, ':', '-') AS output_name, count(*) AS n_rows FROM ("
    + CATEGORY_REVISION_EXPORT_SQL + ") GROUP BY ALL")

_COHORTS = (
    "known AS (SELECT category AS t FROM members UNION SELECT member_title FROM members WHERE"
    " member_type = 'subcat'), y AS (SELECT CAST(range AS INTEGER) AS year FROM range(1990,"
    " 2011)), cohorts AS (SELECT topic, year, CASE WHEN year <= 2000 THEN 'pre' ELSE 'post' END"
    " AS era, replace(replace(template, '{0}', CAST(year AS VARCHAR)), '_', ' ') AS category"
    " FROM category_templates, y), "
    "cohort_lines AS (SELECT topic, year, era, 'categories' AS list_name, category AS value"
    " FROM cohorts), "
    + _titles_cte("cohort_lines", "topic, year, era", "cohort_titles"))

COHORT_REVISION_EXPORT_SQL = (
    _with(TITLES_CTE, MEMBERS_CTE, _COHORTS,
          _graph_ctes("categories", 1, exclusions=False, base=False,
                      seeds_sql="SELECT title AS seed FROM cohort_titles"),
          LANDING_CTE, _cleaned_cte())
    + "SELECT t.topic, t.year, t.era, t.title AS category, c.page_id, c.user_id, c.user_name,"
    " c.ts, c.rev_id FROM cohort_titles t JOIN articles a ON a.seed = t.title JOIN cleaned c"
    " ON c.page_id = a.page_id")

COHORT_ACTIVITY_SQL = (
    _with(TITLES_CTE, MEMBERS_CTE, _COHORTS,
          _graph_ctes("categories", 1, exclusions=False, base=False,
                      seeds_sql="SELECT title AS seed FROM cohort_titles"),
          LANDING_CTE, _cleaned_cte(),
          "x AS (SELECT t.topic, t.year, c.page_id, c.rev_id, " + _editor_key("c.")
          + " AS editor FROM cohort_titles t JOIN articles a ON a.seed = t.title JOIN cleaned c"
          " ON c.page_id = a.page_id)",
          "s AS (SELECT topic, year, count(DISTINCT page_id) AS n_articles, count(DISTINCT"
          " rev_id) AS n_revisions, count(DISTINCT editor) AS n_editors FROM x GROUP BY ALL)")
    + "SELECT c.topic, c.year, c.era, c.category IN (SELECT t FROM known) AS in_graph,"
    " coalesce(s.n_articles, 0) AS n_articles, coalesce(s.n_revisions, 0) AS n_revisions,"
    " coalesce(s.n_editors, 0) AS n_editors FROM cohorts c LEFT JOIN s ON s.topic = c.topic AND"
    " s.year = c.year")

EXCLUSION_IMPACT_SQL = (
    _with(_graph_ctes("categories", DEFAULT_DEPTH),
          _graph_ctes("categories", DEFAULT_DEPTH, exclusions=False, base=False, suffix="_all",
                      seeds_sql=f"SELECT DISTINCT title AS seed FROM titles"
                                " WHERE list_name = 'categories' AND NOT excluded AND kind ="
                                " 'category'"),
          "rv AS (SELECT page_id, count(DISTINCT rev_id) AS n FROM raw_revisions GROUP BY ALL)")
    + "SELECT a.seed, a.page_id, CASE WHEN a.seed IN (SELECT title FROM excl) THEN 'unreachable'"
    " WHEN a.page_title IN (SELECT title FROM excl) THEN 'excluded_title' ELSE 'unreachable' END"
    " AS reason, coalesce(rv.n, 0) AS n_revisions FROM articles_all a LEFT JOIN rv ON"
    " rv.page_id = a.page_id WHERE NOT EXISTS (SELECT 1 FROM articles b WHERE b.seed = a.seed"
    " AND b.page_id = a.page_id)")

TITLE_HISTORY_EXPORT_SQL = (
    _with("first_line AS (SELECT 'title' AS list_name, arg_min(value, line_no) AS value FROM"
          " title_lists WHERE list_name = 'categories' AND length(trim(value)) > 0)",
          _titles_cte("first_line", name="wanted"), MEMBERS_CTE,
          "titles AS (SELECT * FROM wanted)",
          _graph_ctes("title", 1, exclusions=False, base=False,
                      seeds_sql="SELECT title AS seed FROM wanted WHERE kind = 'category'"),
          LANDING_CTE,
          "sel AS (SELECT page_id FROM articles UNION SELECT page_id FROM (SELECT page_id,"
          " page_title FROM wiki_pages UNION SELECT page_id, page_title FROM landing) p WHERE"
          " p.page_title IN (SELECT title FROM wanted WHERE kind = 'article'))")
    + "SELECT l.page_id, CASE WHEN l.is_hidden THEN '' WHEN l.raw_user_id = 0 THEN "
    + _PADDED.replace("user_name", "l.user_name") + " || '0000000000' ELSE"
    " CAST(l.raw_user_id AS VARCHAR) END AS user_id, l.page_title, CASE WHEN l.is_hidden THEN"
    " 'userhidden' ELSE l.user_name END AS user_name, l.iso_ts AS timestamp, l.rev_id,"
    " coalesce(l.size, 0) AS size FROM landing l WHERE l.page_id IN (SELECT page_id FROM sel)")

# A return is a pause of more than 30 days: 2,592,000,000,000 microseconds.
EDITOR_RETURN_GAPS_SQL = (
    _with(LANDING_CTE, _cleaned_cte(),
          "r AS (SELECT page_id, editor_kind, user_id, epoch_us(ts) AS t FROM cleaned WHERE ts IS"
          " NOT NULL AND editor_kind IN ('registered', 'ipv4') AND user_id IS NOT NULL)",
          "g AS (SELECT *, t - lag(t) OVER (PARTITION BY page_id, editor_kind, user_id ORDER BY"
          " t) AS gap FROM r)")
    + "SELECT page_id, editor_kind, user_id, count(*) AS n_edits, CAST(max(gap) // 1000000 AS"
    " BIGINT) AS longest_gap_seconds, count(*) FILTER (WHERE gap > CAST(2592000000000 AS"
    " BIGINT)) AS n_returns FROM g GROUP BY ALL")

# ---------------------------------------------------------------- past texts and sessions

_PAST_TEXTS = ("texts AS (SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY ts, rev_id) AS"
               " seq FROM cleaned WHERE content IS NOT NULL AND ts IS NOT NULL)")

TEXT_AUTHORSHIP_SQL = (
    _with(LANDING_CTE, _cleaned_cte(), _PAST_TEXTS,
          "lines AS (SELECT DISTINCT page_id, seq, editor_kind, user_id, user_name,"
          " unnest(string_split(content, chr(10))) AS line FROM texts)",
          "now AS (SELECT page_id, max(seq) AS seq FROM texts GROUP BY page_id)",
          "credit AS (SELECT a.* FROM lines a JOIN (SELECT page_id, line, min(seq) AS seq FROM lines"
          " GROUP BY ALL) b USING (page_id, line, seq) WHERE line <> '' AND (page_id, line) IN"
          " (SELECT (page_id, line) FROM lines JOIN now USING (page_id, seq)))")
    + "SELECT *, n_chars / sum(n_chars) OVER (PARTITION BY page_id) AS share FROM (SELECT page_id,"
    " editor_kind, user_id, user_name, count(*) AS n_lines, CAST(sum(length(line)) AS BIGINT) AS"
    " n_chars FROM credit GROUP BY ALL)")

_MEMBERSHIP_CTES = (
    "links AS (SELECT DISTINCT page_id, seq, rev_id, ts, trim(replace(unnest(regexp_extract_all("
    "content, '\\[\\[[ \\t]*(?i:category)[ \\t]*:([^\\[\\]|\\r\\n]*)(\\|[^\\[\\]\\r\\n]*)?\\]\\]',"
    " 1)), '_', ' '), ' ' || chr(9)) AS name FROM texts)",
    "islands AS (SELECT *, seq - row_number() OVER (PARTITION BY page_id, name ORDER BY seq) AS"
    " island FROM links WHERE name <> '')",
    "runs AS (SELECT page_id, 'Category:' || name AS category, min(seq) AS a, max(seq) AS z,"
    " count(*) AS n_revisions FROM islands GROUP BY page_id, name, island)",
    "memberships AS (SELECT r.page_id, r.category, f.rev_id AS added_rev_id, f.ts AS added_ts,"
    " t.rev_id AS removed_rev_id, t.ts AS removed_ts, r.n_revisions FROM runs r JOIN texts f ON"
    " f.page_id = r.page_id AND f.seq = r.a LEFT JOIN texts t ON t.page_id = r.page_id AND"
    " t.seq = r.z + 1)")

CATEGORY_MEMBERSHIP_HISTORY_SQL = (
    _with(LANDING_CTE, _cleaned_cte(), _PAST_TEXTS, *_MEMBERSHIP_CTES) + "SELECT * FROM memberships")

CONTRIBUTION_TOPICS_SQL = (
    _with(LANDING_CTE, _cleaned_cte(), _PAST_TEXTS, *_MEMBERSHIP_CTES,
          f"edits AS (SELECT *, {_ts()} AS ts FROM ({CONTRIBUTION_LANDING_SQL}))")
    + "SELECT e.rev_id, m.category, e.page_id, e.user_name, e.ts, m.added_ts AS since_ts FROM edits e"
    " LEFT JOIN memberships m ON m.page_id = e.page_id AND m.added_ts <= e.ts AND"
    " (m.removed_ts > e.ts OR m.removed_ts IS NULL)")

EDIT_SESSIONS_SQL = (
    _with(LANDING_CTE,
          "edits AS (SELECT page_id, rev_id, iso_ts, user_name, raw_user_id, is_anon, is_hidden, size"
          " FROM landing UNION ALL SELECT page_id, rev_id, iso_ts, user_name, raw_user_id, is_anon,"
          f" is_hidden, size FROM ({CONTRIBUTION_LANDING_SQL}) WHERE rev_id NOT IN (SELECT rev_id FROM"
          " landing))", _cleaned_cte("edits"),
          "named AS (SELECT 'u:' || " + _editor_key() + " AS editor, ts, page_id FROM cleaned WHERE ts"
          " IS NOT NULL AND editor_kind NOT IN ('hidden', 'conversion', 'masked_ip'))",
          "marked AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY editor ORDER BY ts) >"
          " INTERVAL 1 HOUR, true) AS begins FROM named WHERE editor IS NOT NULL)",
          "numbered AS (SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY editor ORDER BY ts"
          " RANGE UNBOUNDED PRECEDING) AS session FROM marked)")
    + "SELECT editor, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_edits,"
    " count(DISTINCT page_id) AS n_pages FROM numbered GROUP BY editor, session")

STORE_COMPACTION_SQL = (
    "WITH s AS (SELECT s.*, d.diff AS full_diff, row_number() OVER (PARTITION BY page_id, rev_id ORDER"
    " BY s.store_id) AS copy FROM revision_store s LEFT JOIN store_diffs d ON d.store_id = s.store_id),"
    " f AS (SELECT page_id, rev_id, arg_min(full_diff, store_id) FILTER (full_diff IS NOT NULL) AS"
    " full_diff FROM s GROUP BY ALL) SELECT store_id, page_id, page_title, editor_id, editor_name,"
    " rev_id, parent_id, ts, comment, coalesce(f.full_diff, diff) AS diff FROM s JOIN f USING"
    " (page_id, rev_id) WHERE copy = 1")

_UNESCAPED = "regexp_replace(cell, '<[^>]*>', '', 'g')"
for _entity, _sign in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#039;", "''"), ("&#39;", "''"),
                       ("&nbsp;", " "), ("&#160;", " "), ("&amp;", "&")):
    _UNESCAPED = f"replace({_UNESCAPED}, '{_entity}', '{_sign}')"

STORY_WORD_CHANGES_SQL = (
    f"WITH store AS ({STORE_COMPACTION_SQL}), cells AS (SELECT page_id, CAST(ts AS DATE) AS day,"
    " unnest(string_split(diff, '</td>')) AS cell FROM store WHERE ts IS NOT NULL AND diff IS NOT NULL),"
    " lines AS (SELECT page_id, day, regexp_matches(cell, '<td[^>]*diff-addedline') AS added, "
    + _UNESCAPED + " AS line FROM cells WHERE regexp_matches(cell, '<td[^>]*diff-(added|deleted)line')),"
    " words AS (SELECT page_id, day, added, lower(unnest(regexp_extract_all("
    "line, '[\\p{L}\\p{M}\\p{N}]+'))) AS word FROM lines) SELECT page_id, day, word, count(*) FILTER"
    " (added) AS n_added, count(*) FILTER (NOT added) AS n_removed FROM words GROUP BY ALL HAVING"
    " count(*) FILTER (added) <> count(*) FILTER (NOT added)")
