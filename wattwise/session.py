"""Session helpers: a local session for development and tests, and the shared
work folder that jobs use to cut lineage and to publish tables.

On a cluster the work folder is the one named by ``spark.checkpoint.dir``; it
must be a shared file system (HDFS, object store).  Only a local-mode session
with no such setting gets a folder of its own, created once per session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_DIRS: dict[str, str] = {}


def local_session(cores: int = 8, partitions: int = 8, app: str = "wattwise") -> SparkSession:
    """A local session with the settings the jobs are written for."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting a private one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS or an object store) before running wattwise jobs on a cluster"
        )
    key = sc.applicationId
    if key not in _LOCAL_DIRS:
        _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="wattwise-")
    sc.setCheckpointDir(_LOCAL_DIRS[key])
    return sc.getCheckpointDir() or _LOCAL_DIRS[key]


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared work area, for materialised tables and logs."""
    root = ensure_checkpoint_dir(spark)
    base = root.rsplit("/", 1)[0] if _is_spark_uuid_dir(root) else root
    return "/".join([base.rstrip("/"), "wattwise", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under the work area (one per run)."""
    return work_dir(spark, *parts, uuid.uuid4().hex[:12])


def _is_spark_uuid_dir(path: str) -> bool:
    # setCheckpointDir appends a per-application UUID folder
    last = path.rstrip("/").rsplit("/", 1)[-1]
    return len(last) == 36 and last.count("-") == 4


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

