"""Session helpers: local sessions for tests and command-line runs, the shared
work folder, and lineage cutting."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings a job on this library expects; callers on a cluster set their own sizes.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# The most rows of a few short columns that go to every task.
SENT_ROWS = 4_000_000

# Session setting naming the shared folder where jobs write their tables.
WORK_DIR_CONF = "basketlens.work.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app: str = "basketlens") -> SparkSession:
    """A ``local[cores]`` session with the library's defaults, for tests and laptops."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    builder = (builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder that all executors share, as spark.checkpoint.dir names it.

    A session on a single machine gets a fresh folder if none is set; on a cluster a
    missing setting raises.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            root = tempfile.mkdtemp(prefix="run-")
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs: the ``basketlens.work.dir`` setting,
    else a folder beside the session's checkpoints."""
    return spark.conf.get(WORK_DIR_CONF, None) or os.path.join(
        os.path.dirname(checkpoint_dir(spark).rstrip("/")), "basketlens-work")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique output folder for one run of ``job`` under the work folder."""
    return os.path.join(work_dir(spark), job, f"run-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute a reused intermediate once and keep it in the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def sent_if_small(df: DataFrame) -> DataFrame:
    """Compute a table of a few short columns once. If it has at most ``SENT_ROWS`` rows, a
    join sends it to every task, so the rows on the other side aren't shuffled."""
    df = materialize(df)
    return F.broadcast(df) if df.count() <= SENT_ROWS else df
