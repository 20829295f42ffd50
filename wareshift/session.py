"""Session helpers: a tuned local session and the shared work folder.

Jobs that write tables (snapshots, quarantine, streaming sinks and their
checkpoints) place them under the folder named by ``spark.checkpoint.dir``,
which on a cluster is a shared file system path.  The same folder backs
``DataFrame.checkpoint()``, used to cut lineage in iterative jobs.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
MERGE_CACHED_KEY = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "wareshift",
                  checkpoint_dir: str | None = None, extra: dict | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with adaptive execution and a UTC clock."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")  # once nothing refers to them
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_KEY, checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    ``spark.checkpoint.dir`` when the session names one; otherwise a folder
    under the session's warehouse directory, which is shared storage on a
    cluster, and the setting is filled in with it.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/wareshift-work"
        spark.conf.set(CHECKPOINT_KEY, root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared work folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{work_root(spark)}/rdd-checkpoints")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/wareshift-runs/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


def cut_lineage(df):
    """Write ``df`` to the shared checkpoint folder and return the re-read plan.

    The input is persisted first, because a reliable checkpoint otherwise
    computes it twice (once for the action, once for the file write).
    """
    ensure_checkpoint_dir(df.sparkSession)
    kept = df.persist()
    out = kept.checkpoint()
    kept.unpersist()
    return out


def cut_lineage_sized(df):
    """``cut_lineage`` into parts that follow the size of the rows, not the number of shuffle partitions.

    Spark keeps every shuffle partition of a cached table by default, however few rows it holds, and each then
    costs a task and a file.  Steps that follow one another many times spend most of their time on that.
    """
    conf = df.sparkSession.conf
    before = conf.get(MERGE_CACHED_KEY)
    conf.set(MERGE_CACHED_KEY, "true")
    try:
        return cut_lineage(df)
    finally:
        conf.set(MERGE_CACHED_KEY, before)
