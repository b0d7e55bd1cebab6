"""Session construction and the shared working folder for written tables, models and stream state."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tabulon", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and UTC as the session time zone."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``; every job writes its durable state below it."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return value.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``work_path(spark, 'reports', 'sales')``."""
    return "/".join([shared_dir(spark), "tabulon", *parts])


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the shared folder (one per run), for outputs that must not collide."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def cut_lineage(spark: SparkSession, df, name: str):
    """Materialise ``df`` as Parquet in the shared folder and read it back.

    Used between expensive stages and inside loops: the plan below the cut is not recomputed, and the written
    files survive the loss of any executor (unlike cached blocks).
    """
    path = fresh_work_path(spark, "stages", name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def is_finished(spark: SparkSession, path: str) -> bool:
    """Whether ``mark_finished`` was called for the outputs in ``path``."""
    try:
        spark.read.parquet(path + "/finished")
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def mark_finished(spark: SparkSession, path: str) -> None:
    """State that all outputs in ``path`` are written; a job that was cut short leaves no such mark."""
    spark.range(1).write.mode("overwrite").parquet(path + "/finished")


def broadcast_few(df, rows: int, most: int = 100_000):
    """``df``, sent whole to every task in a join if its known number of ``rows`` is small enough."""
    return F.broadcast(df) if rows <= most else df
