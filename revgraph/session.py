"""Spark session helpers: a configured local session and reliable lineage cuts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "revgraph",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    The jobs compute calendar dates from epoch seconds, so they do not depend
    on the session time zone; UTC only makes displayed timestamps readable.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, configuring it from the session.

    On a cluster the folder must be shared storage named by
    ``spark.checkpoint.dir``.  Only a local-mode session without that setting
    gets a fresh private folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="revgraph-ckpt-"))
    else:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder: iterative jobs cut "
            "their lineage with reliable checkpoints")
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and return the copy.

    Used at every level of the iterative graph walks so that plans stay small
    and a lost executor recomputes from the last level, not from the start.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint folder for intermediate tables."""
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{os.urandom(6).hex()}"


def write_step(df: DataFrame) -> DataFrame:
    """Write ``df`` to a table of its own in the checkpoint folder and return that table.

    For loops of many steps.  A checkpoint keeps the size that the planner estimated for
    ``df``, and such estimates multiply from step to step; a table has its true size, by which
    the planner knows what it may broadcast.
    """
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class StepTables:
    """Materialises the per-step tables of an iterative job.

    Steps are reliable checkpoints in the shared checkpoint folder, so plans
    stay small and a lost executor never recomputes far back.  With
    ``every=n`` only every n-th step is cut, for loops whose step refers to
    the previous one once (the lineage then grows by at most n steps).
    ``add`` also reports whether the step holds any row, which ends a loop
    early; loops of fixed length skip that check.
    """

    def __init__(self, every: int = 1):
        self.every = every
        self.steps = 0

    def add(self, df: DataFrame, check_empty: bool = True) -> tuple[DataFrame, bool]:
        self.steps += 1
        out = cut_lineage(df) if self.steps % self.every == 0 else df
        return out, (not out.isEmpty()) if check_empty else True
