"""Session helpers: a tuned SparkSession and the shared work folder.

Jobs that have to write (round trips, upserts, stream checkpoints, lineage cuts)
write below the folder the cluster names in ``spark.checkpoint.dir``.  It is read
from the session; only a local-mode session without one gets a fresh private
folder, so tests and laptops work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# Settings that matter at any scale: adaptive execution (coalescing, skew-join
# splitting, broadcast decisions at runtime) and UTC as the session time zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Each task holds a batch or two in Spark and once more in Python, and ten thousand long
# texts, Spark's usual batch, are tens of megabytes.
ARROW_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def build_session(master: str | None = None, app_name: str = "marquee",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses ``spark.checkpoint.dir`` when the cluster sets it.  A local-mode session
    without it gets a new private folder (and it becomes the checkpoint dir); on a
    cluster a missing setting is an error, because a machine-local folder would not
    be visible to the executors.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="marquee-")
    sc.setCheckpointDir(folder)
    return folder


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path below the checkpoint root (not created yet)."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{checkpoint_root(spark)}/{purpose}/{stamp}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame, purpose: str = "lineage") -> tuple[DataFrame, str]:
    """Write ``df`` as a new Parquet table below the checkpoint folder; return it read back and its path."""
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    with sql_conf(spark, ARROW_BATCHES):
        df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a table this process wrote with :func:`materialize` once nothing reads it any more."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table below the checkpoint folder and return it read back.

    Iterative jobs call this each round so plans stay short and a lost executor
    only recomputes one round, never the whole chain.  Writing a table computes
    ``df`` once; an eager ``checkpoint()`` would compute it a second time to save
    it unless it were cached first.
    """
    return materialize(df)[0]


@contextmanager
def sql_conf(spark: SparkSession, settings: dict[str, str]):
    """Apply SQL settings for the duration of a block, then restore the previous values.

    Only eager work inside the block (a write, an action) sees the settings; a
    lazy DataFrame is planned when it runs.
    """
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
