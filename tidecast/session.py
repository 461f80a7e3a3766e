"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "tidecast") -> SparkSession:
    """A local-mode session with the settings the library is tuned for.

    On a cluster, build the session with the cluster's own launcher instead and keep
    ``spark.sql.adaptive.enabled`` on; only the checkpoint folder is required.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream progress and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory). When
    neither is set and the session runs in local mode, a fresh folder is created and
    registered, since a local session lives on one machine. On a cluster an unset
    folder is an error: a machine-local path would be lost with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidecast-ckpt-"))
        return sc.getCheckpointDir()
    raise ValueError("set spark.checkpoint.dir to a folder shared by the whole cluster")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder under the shared checkpoint folder."""
    import uuid

    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def ship_code(spark: SparkSession) -> None:
    """Make this package's Python functions travel with the tasks that run them.

    Grouped-map and stateful kernels are pickled by value, so executors need not
    have the package installed or on their path, whatever the working directory
    of the Spark driver is."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["tidecast"])
