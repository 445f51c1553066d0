"""Session helpers: a sensible local session and the shared output folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_ROOT_CONF = "spark.traycount.outputRoot"


def local_session(cores: int = 8, partitions: int | None = None, app: str = "traycount") -> SparkSession:
    """A local session tuned like the cluster settings the jobs expect.

    AQE is on so joins against growing dimension tables become broadcasts only
    when their measured size is below the threshold, and skewed join partitions
    are split at run time.
    """
    parts = partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Only dimension-sized sides are broadcast at run time; fact-to-fact
        # joins stay partitioned so they use every core.
        .config("spark.sql.adaptive.autoBroadcastJoinThreshold", "2MB")
        .config("spark.sql.autoBroadcastJoinThreshold", "2MB")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "no shared output folder: set spark.checkpoint.dir (or "
                f"{OUTPUT_ROOT_CONF}) to a folder every executor can reach"
            )
        # A single-machine session may use a private scratch folder.
        root = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Root for written job outputs; defaults to a folder under the checkpoint dir."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/traycount-output"


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, so a job never writes over what it reads."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
