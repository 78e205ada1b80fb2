"""Session-level helpers: where jobs may write, and how to load a table folder.

Jobs that write intermediate or final tables put them under the shared folder
named by ``spark.checkpoint.dir``.  On a cluster that setting must point at
storage every executor can reach; only a local-mode session without the setting
gets a private temporary folder, so tests and notebooks still work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    conf_value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_value:
        return conf_value
    try:
        runtime_value = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        runtime_value = None
    if runtime_value:
        return runtime_value
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir``.  When it is unset and Spark runs in local
    mode, a private temporary folder is created and registered as the
    checkpoint directory; a cluster session without the setting is an error,
    because a machine-local folder would not be visible to other executors.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
        )
    folder = tempfile.mkdtemp(prefix="lakeshore-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under :func:`work_dir` for one job run."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def read_named(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def local_session(app_name: str = "lakeshore", cores: int | str = "*", shuffle_partitions: int = 8):
    """A local-mode session configured the way the library expects.

    Adaptive execution stays on (skew-join splitting, partition coalescing and
    runtime broadcast conversion), the UI stays off and the session time zone
    is UTC.  A fresh checkpoint folder is registered because local mode has no
    shared storage setting.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    work_dir(spark)
    return spark
