"""Session settings and the shared working folder.

Jobs that write intermediate tables or stream checkpoints put them under the folder
the cluster names in ``spark.checkpoint.dir``. Only a local session without that
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ledgerline") -> SparkSession:
    """A local session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; set to a fresh folder only for local runs."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="ledgerline-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_path(spark: SparkSession, *parts: str) -> str:
    """A new path under the shared folder for output of this run."""
    base = shared_dir(spark)
    return os.path.join(base, *parts) if parts else os.path.join(base, uuid.uuid4().hex)


def job_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder that is the same in every session, so that a job
    finds what its earlier runs left there. Spark's own checkpoint folder is new in each
    session, so the setting itself is taken where there is one."""
    return os.path.join(spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark), "jobs", *parts)


def materialize(df, label: str = "table"):
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Used where one intermediate result feeds several consumers (counts and rows of a
    numbering, body and total of a book): each consumer then scans the written table
    instead of recomputing the ledger scans and joins behind it. The written table
    also cuts the lineage, so a lost executor recomputes from it, not from the source.
    """
    spark = df.sparkSession
    path = work_path(spark, f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.parquet(path)
