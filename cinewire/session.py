"""Session construction and the locations jobs write to.

Jobs that persist results (upserts, run logs, splits, quarantine tables)
write under one output root.  The root is, in order of preference:

1. the session setting ``spark.cinewire.outputDir``;
2. a ``cinewire`` folder under ``spark.checkpoint.dir`` (the shared folder a
   cluster names for checkpoints);
3. in local mode only, a fresh temporary folder, which is then also set as
   ``spark.checkpoint.dir`` so that ``checkpoint()`` works in tests.

On a cluster without either setting the jobs refuse to run rather than
write to a machine-local folder that other executors cannot see.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.cinewire.outputDir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "cinewire",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    Adaptive execution stays on so that shuffle partitions coalesce, skewed
    join partitions split and small sides become broadcasts at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def output_root(spark: SparkSession) -> str:
    """The folder under which jobs write their tables (see module doc)."""
    explicit = spark.conf.get(OUTPUT_DIR_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not checkpoint:
        checkpoint = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if checkpoint:
        return checkpoint.rstrip("/") + "/cinewire"
    if not _is_local(spark):
        raise RuntimeError(
            f"set {OUTPUT_DIR_KEY} or {CHECKPOINT_DIR_KEY} to a shared folder "
            "before running jobs that write tables")
    local = tempfile.mkdtemp(prefix="cinewire-")
    spark.conf.set(OUTPUT_DIR_KEY, local)
    spark.sparkContext.setCheckpointDir(local + "/checkpoints")
    return local


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, preferring the cluster's setting."""
    if spark.sparkContext.getCheckpointDir():
        return
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return
    spark.sparkContext.setCheckpointDir(output_root(spark) + "/checkpoints")


def new_run_id() -> str:
    """A sortable, unique name for one job run's output folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:12]}"


def table_root(spark: SparkSession, table: str) -> str:
    """The folder holding every version of ``table``."""
    return f"{output_root(spark)}/{table}"


def run_path(spark: SparkSession, table: str, run_id: str | None = None) -> str:
    """A new folder for one version of ``table``; never an existing one."""
    return f"{table_root(spark, table)}/run={run_id or new_run_id()}"
