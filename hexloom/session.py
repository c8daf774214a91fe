"""Session settings and shared storage for jobs.

Jobs that store intermediate levels, windows or outputs write below the
folder named by ``spark.checkpoint.dir``: on a cluster that is shared storage
every executor can reach.  A local session without that setting gets a fresh
temporary folder; a cluster session without it is an error, because a
machine-local folder would lose data when executors move.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark import SparkContext
from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A session with the settings these jobs are tuned for."""
    b = SparkSession.builder.master(master).config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if a local session lacks one."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stored jobs")
    root = tempfile.mkdtemp(prefix="hexloom-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, below the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/hexloom-{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """``df`` written once to a new Parquet folder below the shared checkpoint folder, read back.

    This cuts the lineage like a checkpoint and survives executor loss, but in
    a single job: the plan is not run a second time to fill checkpoint files.
    """
    spark = df.sparkSession
    path = work_dir(spark, "step")
    df.write.parquet(path)
    return spark.read.parquet(path)


def ship_package() -> None:
    """Make this package importable on executors of the active session (once per context)."""
    sc = SparkContext._active_spark_context
    if sc is None:
        return
    key = sc.applicationId
    if key in _SHIPPED:
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    pkg = os.path.join(root, "hexloom")
    fd, path = tempfile.mkstemp(prefix="hexloom-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for d, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(d, f)
                    z.write(full, os.path.relpath(full, root))
    sc.addPyFile(path)
    _SHIPPED.add(key)
