"""Session helpers: the settings every job assumes, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library relies on. Times are compared in UTC, adaptive execution
# re-plans joins and splits skewed partitions at run time, and Arrow carries the
# few grouped Python steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoints cut the lineage of sliced operators; remove their files once
    # nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "tallyspark",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings.

    On a cluster, leave ``master`` unset so the launcher decides; locally pass
    ``"local[*]"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage, stage results or keep streaming state write below it.
    On a cluster it must be a shared file system and must be configured: the
    library never falls back to a machine-local folder there. Only a session
    with a local master, where every task runs on this machine, gets a fresh
    temporary folder when the setting is absent.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "before running this job on a cluster")
        root = use_checkpoint_dir(spark, tempfile.mkdtemp(prefix="tallyspark-"))
    return root


def use_checkpoint_dir(spark: SparkSession, folder: str) -> str:
    """Set the checkpoint folder only where the session has none (local runs, tests)."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def use_small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Have the session hand at most ``rows`` rows at a time to Python; a lower setting stays.

    A batch is held by Spark and by the Python process it goes to, whole texts included, and stages
    run several of these processes side by side.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, str(rows))


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex}"


def ensure_spark_checkpoint(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write below the configured shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)


def cut_lineage(df):
    """Checkpoint ``df`` to the shared folder, computing it once.

    ``checkpoint()`` writes the files in a second job after the one that
    materialises the rows; keeping the rows cached in between stops that
    second job from computing them again. The cache is released once the
    checkpoint is written, and later reads use the checkpoint files.
    """
    from pyspark import StorageLevel
    ensure_spark_checkpoint(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
