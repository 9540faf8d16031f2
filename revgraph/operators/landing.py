"""From landed revision records to typed, deduplicated, cleaned revision tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revgraph.functions import editors as ed
from revgraph.functions.timestamps import epoch_seconds, parse_iso_instant, utc_month
from revgraph.session import write_step

# Columns of landed revision records, in table order (the tie-break order).
RAW_REVISION_COLUMNS = ("page_id", "page_title", "rev_id", "parent_id", "iso_ts", "user_name",
                        "raw_user_id", "anon", "userhidden", "size", "ns", "comment", "content",
                        "diff", "landed_at")
LANDING_COLUMNS = ("page_id", "page_title", "rev_id", "parent_id", "iso_ts", "user_name",
                   "raw_user_id", "is_anon", "is_hidden", "size", "ns", "comment", "content",
                   "diff", "landed_at")
_FLAG_SOURCE = {"is_anon": "anon", "is_hidden": "userhidden"}


def revision_landing(raw: DataFrame, columns: Iterable[str] | None = None,
                     key: tuple[str, ...] = ("rev_id",)) -> DataFrame:
    """One row per ``rev_id``: its earliest landed copy, presence flags as booleans.

    ``key`` may widen the grain, for example to ``(page_id, rev_id)`` where a
    revision id landed under two pages must be kept under each.

    Copies tied on ``landed_at`` resolve to the greatest row compared column by
    column in table order, nulls lowest.  The choice is one aggregation keyed
    by ``rev_id`` (partial aggregation collapses exact repeats map-side).

    ``columns`` limits the output.  The ordering struct then holds only the
    table columns up to the last one needed: two copies equal on that prefix
    agree on every needed column, so the result is the same as with all
    columns, while wide text such as ``content`` is never shuffled unless asked.
    """
    wanted = list(LANDING_COLUMNS if columns is None else columns)
    unknown = set(wanted) - set(LANDING_COLUMNS)
    if unknown:
        raise ValueError(f"not landing columns: {sorted(unknown)}")
    # landed_at leads the ordering, so tied copies share it: it never widens the prefix.
    sources = ({_FLAG_SOURCE.get(c, c) for c in wanted} | set(key)) - {"landed_at"}
    last = max(RAW_REVISION_COLUMNS.index(c) for c in sources)
    prefix = [c for c in RAW_REVISION_COLUMNS[: last + 1] if c != "landed_at"]
    order = F.struct(
        (-F.unix_micros(F.col("landed_at"))).alias("_arrival"),
        *[F.col(c) for c in prefix],
        F.col("landed_at"),
    )
    best = raw.groupBy(*key).agg(F.max(order).alias("_best"))
    out = []
    for c in wanted:
        if c in _FLAG_SOURCE:
            out.append(F.col(f"_best.{_FLAG_SOURCE[c]}").isNotNull().alias(c))
        elif c in key:
            out.append(F.col(c))
        else:
            out.append(F.col(f"_best.{c}").alias(c))
    return best.select(*out)


def text_digest(text: Column) -> Column:
    """The MD5 digest of a text, for jobs that only ask which texts are equal."""
    return F.md5(text.cast("binary"))


def line_digests(text: Column) -> Column:
    """A 64-bit digest of each line of a text, for jobs that only ask which lines are equal."""
    return F.transform(F.split(text, "\n", -1), lambda line: F.xxhash64(line))


def landing_digests(raw: DataFrame, columns: Iterable[str],
                    digest: Callable[[Column], Column] = text_digest) -> DataFrame:
    """:func:`revision_landing` with the ``digest`` of each text in its place.

    Texts are not moved.  The exception are revisions whose copies differ in their texts:
    there the texts may decide which copy is taken, so they are compared themselves.
    """
    wanted = list(columns)
    made = digest(F.col("content"))
    short = F.xxhash64("content")
    texts = raw.groupBy("rev_id").agg(F.min(short).alias("low"), F.max(short).alias("high"))
    unlike = write_step(texts.where("low != high").select("rev_id"))
    alike = revision_landing(raw.withColumn("content", made), wanted).join(
        unlike, "rev_id", "left_anti")
    compared = revision_landing(raw.join(unlike, "rev_id", "left_semi"), wanted)
    return alike.select(wanted).unionByName(compared.withColumn("content", made).select(wanted))


CONTRIBUTION_LANDING_COLUMNS = ("page_id", "page_title", "rev_id", "iso_ts", "user_name",
                                "raw_user_id", "is_anon", "is_hidden", "size", "ns", "comment")


def contribution_landing(contributions: DataFrame) -> DataFrame:
    """One row per contribution ``rev_id`` in the revision schema.

    Exact repeats collapse; should two differing records share a ``rev_id``
    the greatest one in table order is kept, so the key stays unique.
    """
    order = F.struct(*[F.col(c) for c in contributions.columns if c != "rev_id"])
    best = contributions.groupBy("rev_id").agg(F.max(order).alias("_b"))
    return best.select(
        F.col("_b.page_id").alias("page_id"), F.col("_b.page_title").alias("page_title"),
        "rev_id", F.col("_b.iso_ts").alias("iso_ts"), F.col("_b.user_name").alias("user_name"),
        F.col("_b.user_id").alias("raw_user_id"), F.col("_b.anon").isNotNull().alias("is_anon"),
        F.col("_b.userhidden").isNotNull().alias("is_hidden"), F.col("_b.size").alias("size"),
        F.col("_b.ns").alias("ns"), F.col("_b.comment").alias("comment"))


def normalize_revisions(df: DataFrame) -> DataFrame:
    """Add ``ts`` (ISO time honouring offsets) and ``epoch``; a missing size becomes 0."""
    ts = parse_iso_instant(F.col("iso_ts"))
    out = df.withColumn("ts", ts).withColumn("epoch", epoch_seconds(F.col("ts")))
    if "size" in df.columns:
        out = out.withColumn("size", F.coalesce(F.col("size"), F.lit(0).cast("bigint")))
    return out


def resolve_editors(df: DataFrame, salt: str = "") -> DataFrame:
    """Add ``editor_kind`` and ``user_id`` and rewrite ``user_name`` (resolved scheme).

    Needs ``rev_id``, ``user_name``, ``raw_user_id``, ``is_anon`` and ``is_hidden``.
    """
    kind = ed.editor_kind(F.col("is_hidden"), F.col("is_anon"), F.col("user_name"))
    df = df.withColumn("editor_kind", kind)
    user_id, user_name = ed.resolved_identity(F.col("editor_kind"), F.col("user_name"),
                                              F.col("raw_user_id"), F.col("rev_id"), salt)
    return df.withColumn("user_id", user_id).withColumn("user_name", user_name)


def resolve_editors_pooled(df: DataFrame) -> DataFrame:
    """Add ``editor_kind`` and ``user_id`` and rewrite ``user_name`` (pooled scheme)."""
    kind = ed.editor_kind(F.col("is_hidden"), F.col("is_anon"), F.col("user_name"))
    df = df.withColumn("editor_kind", kind)
    user_id, user_name = ed.pooled_identity(F.col("is_hidden"), F.col("user_name"),
                                            F.col("raw_user_id"))
    return df.withColumn("user_id", user_id).withColumn("user_name", user_name)


def to_store_rows(landing: DataFrame) -> DataFrame:
    """Project landed revisions to the store schema with the store's defaults."""
    return landing.select(
        "page_id", "page_title",
        F.coalesce("raw_user_id", F.lit(-1).cast("bigint")).alias("editor_id"),
        F.coalesce("user_name", F.lit(ed.POOLED_HIDDEN_NAME)).alias("editor_name"),
        "rev_id",
        F.coalesce("parent_id", F.lit(-1).cast("bigint")).alias("parent_id"),
        parse_iso_instant(F.col("iso_ts")).alias("ts"),
        F.coalesce("comment", F.lit("")).alias("comment"),
        "diff")


def landing_rejects(raw: DataFrame) -> DataFrame:
    """Revisions set aside as unusable: unreadable time first, then missing content."""
    # Only whether there is content matters, so the text itself is not shuffled.
    marked = raw.withColumn("content", F.when(F.col("content").isNotNull(), ""))
    landing = revision_landing(marked, ["rev_id", "page_id", "iso_ts", "content"])
    reason = (F.when(parse_iso_instant(F.col("iso_ts")).isNull(), "bad_timestamp")
               .when(F.col("content").isNull(), "no_content"))
    return (landing.select("rev_id", "page_id", "iso_ts", reason.alias("reason"))
                   .where(F.col("reason").isNotNull()))


def landing_replays(raw: DataFrame) -> DataFrame:
    """Revisions landed more than once, with first and last arrival.

    ``same_content`` compares every column except ``landed_at``: the copies
    agree exactly when the smallest and greatest row of the group are equal.
    Ids are counted first, so only repeated revisions carry their text along.
    """
    body = [c for c in RAW_REVISION_COLUMNS if c != "landed_at"]
    repeated = raw.groupBy("rev_id").count().where("count > 1").select("rev_id")
    return (raw.join(repeated, "rev_id", "left_semi").groupBy("rev_id")
               .agg(F.count(F.lit(1)).alias("n_copies"),
                    F.min("landed_at").alias("first_landed_at"),
                    F.max("landed_at").alias("last_landed_at"),
                    F.min(F.struct(*body)).alias("_lo"),
                    F.max(F.struct(*body)).alias("_hi"))
               .where(F.col("n_copies") >= 2)
               .select("rev_id", "n_copies", "first_landed_at", "last_landed_at",
                       F.equal_null(F.col("_lo"), F.col("_hi")).alias("same_content")))


def late_landings(raw: DataFrame, lag_days: float = 30) -> DataFrame:
    """Back-filled revisions per page and landing month: landed over ``lag`` after made."""
    rows = normalize_revisions(revision_landing(raw, ["rev_id", "page_id", "iso_ts",
                                                       "landed_at"]))
    lag_seconds = int(lag_days * 86400)
    late = rows.where(F.col("ts").isNotNull()
                      & ((F.unix_micros("landed_at") - F.unix_micros("ts")) > lag_seconds * 10**6))
    return (late.groupBy("page_id", utc_month(F.col("landed_at")).alias("landed_month"))
                .agg(F.count(F.lit(1)).alias("n_late"), F.min("ts").alias("oldest_ts")))


def field_presence_counts(raw: DataFrame) -> DataFrame:
    """For each column of the landed records, how many rows carry a value.

    One pass: a ``count(col)`` per column, then the wide row is unpivoted.
    An empty string is a value, as for the presence flags.
    """
    counts = raw.agg(F.count(F.lit(1)).alias("_n"),
                     *[F.count(F.col(c)).alias(c) for c in raw.columns])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).alias("n_present")) for c in raw.columns]))
    return counts.select(stacked.alias("_f"), "_n").select(
        F.col("_f.field").alias("field"), F.col("_f.n_present").alias("n_present"),
        F.col("_n").alias("n_rows"))
