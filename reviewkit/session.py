"""Session helpers: a configured SparkSession and shared-folder lookups."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: UTC for every instant, adaptive execution for
# shuffle sizing, skew splitting and runtime join choice.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "reviewkit",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, result tables and lineage cuts live under it, so
    that every executor and a restarted driver see the same files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A local-mode session runs on one machine, so a local folder is shared
        # by all its tasks; register it so later lookups agree.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reviewkit-checkpoint-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/reviewkit/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder under the checkpoint folder and read back.

    What follows starts from these files: it repeats none of the work, is
    planned from real sizes (so skewed joins with an aggregate can be split),
    and survives the loss of executors.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` saved in the shared checkpoint folder, for jobs of many rounds.

    A lost executor recomputes from the saved files instead of from the first
    round.  The next round is planned from their real sizes as well; Spark's own
    checkpoints keep estimates, which joins multiply round by round until the
    numbers themselves fill the driver's memory.
    """
    return written(df, "round")
