"""Session helpers: the settings every job relies on, and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs depend on for correct results (UTC session zone) and for
# good plans at scale (adaptive execution re-plans joins and skewed partitions
# from runtime statistics).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
}

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "dockflow", **conf: str) -> SparkSession:
    """Create (or get) a session with the settings the jobs expect.

    Without ``master`` the one given to ``spark-submit`` holds.  Extra keyword settings use underscores for dots, e.g.
    ``spark_sql_shuffle_partitions="8"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**RECOMMENDED_CONF, **REQUIRED_CONF, "spark.ui.enabled": "false"}
    settings.update({k.replace("_", "."): v for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC.

    Days, minute buckets and wall-clock labels are defined on UTC instants;
    ``date_trunc``, ``to_date`` and casts to ``timestamp_ntz`` go through the
    session zone, so every job sets it before building a plan.
    """
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Jobs that write intermediate tables, streaming checkpoints or exports put
    them here, so that they survive the loss of an executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        base = tempfile.mkdtemp(prefix="dockflow-")  # one machine: its temporary folder is shared by all tasks
        spark.sparkContext.setCheckpointDir(base)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder (for example "
            "on HDFS or object storage) before running jobs that write"
        )
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/dockflow/{label}-{uuid.uuid4().hex[:12]}"


def saved(rows: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """Write the rows to ``path``, or a new work folder, and return the table there.

    Later steps read the written table, so the loss of an executor doesn't cost earlier work.
    """
    path = path or new_work_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
