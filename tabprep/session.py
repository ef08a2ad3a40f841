"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, app: str = "tabprep", driver_memory: str = "8g"
) -> SparkSession:
    """Build (or reuse) a local session with the settings the library expects.

    Recording where in the code each column was made is off: cleaning and indexing a wide
    table makes tens of thousands of them.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir``.  When none is configured and
    the session runs in local mode, a fresh temporary folder is used; on a
    cluster a machine-local folder would not be shared, so an unset value is
    an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabprep-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` to the checkpoint folder and return a DataFrame that reads it back.

    Used where several aggregates derive from one intermediate table: the
    raw table is scanned once, every branch reads the (much smaller) written
    table, and the lineage is cut so a lost executor does not force a rescan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def per_core(df):
    """``df`` in at most one partition for each core.

    For fits that pass over the same rows hundreds of times: every partition sends its statistics
    to the others on each pass, so that traffic then depends on the cores and not on the rows.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() > cores else df
