"""Session helpers: building a session and finding shared scratch space.

Jobs that write intermediate or output tables put them under the folder the
session names in ``spark.checkpoint.dir``. On a cluster that folder is shared
storage (HDFS, object store), so written tables and checkpoints survive the
loss of any executor. The library never invents a machine-local folder on a
cluster; only a ``local[...]`` session without the setting gets a fresh
temporary folder, which is what tests and notebooks on one machine need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "panelcast",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE stays on so that shuffle partitions coalesce and skewed joins split at
    run time; the session time zone is UTC so that calendar days never depend
    on where the job runs (timestamps are read as TIMESTAMP_NTZ anyway). A
    local session gets 8 shuffle partitions; on a cluster the number stays as
    configured there unless it is given.
    """
    if shuffle_partitions is None and master.startswith("local"):
        shuffle_partitions = 8
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if needed.

    Reads ``spark.checkpoint.dir`` (or the folder already given to the
    SparkContext). When neither is set, a local-mode session gets a fresh
    temporary folder; any other master raises, because a machine-local folder
    is not reachable from the executors of a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "reachable by every executor")
        configured = tempfile.mkdtemp(prefix="panelcast-ckpt-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def shared_path(spark: SparkSession, name: str) -> str:
    """A path that later sessions with the same ``spark.checkpoint.dir`` find
    again. Without that setting it lasts as long as the session's own folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/panelcast/{name}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder for one job run."""
    return f"{checkpoint_dir(spark)}/panelcast/{name}-{uuid.uuid4().hex[:12]}"
