"""Where jobs keep checkpoints and scratch tables.

Jobs never pick a machine-local folder: state goes under the shared folder
the cluster names in ``spark.checkpoint.dir`` (or the context's checkpoint
directory).  Each run takes a new sub-folder, so nothing is ever cleaned up
by deleting paths.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    A cluster must name one in ``spark.checkpoint.dir``.  Only a local-mode
    session without one, where driver and executors share a machine, gets a
    fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or _context_checkpoint_dir(spark)
    if not root:
        if not _master(spark).startswith("local"):
            raise RuntimeError(
                "no checkpoint folder: set spark.checkpoint.dir to a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="feedlane-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def _master(spark: SparkSession) -> str:
    try:
        return spark.sparkContext.master
    except Exception:
        return spark.conf.get("spark.master", "")


def ensure_reliable_checkpoints(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() write under the configured shared folder."""
    root = checkpoint_root(spark)
    if not _context_checkpoint_dir(spark):
        try:
            spark.sparkContext.setCheckpointDir(root)
        except Exception:
            # Spark Connect servers read spark.checkpoint.dir themselves.
            pass
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    root = ensure_reliable_checkpoints(spark)
    return f"{root}/feedlane/{name}-{uuid.uuid4().hex[:12]}"


def spread(df, *keys: str):
    """``df`` dealt into a part for each core, where it comes in fewer: by ``keys``, or else evenly.

    For rows that take long beside their bytes, such as JSON to parse: a few files
    or a small shuffle would leave them to a few tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, *keys) if df.rdd.getNumPartitions() < cores else df


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where a narrowed intermediate feeds several branches of a plan, so
    the scan, decode and shuffle behind it run once; the written copy also
    survives the loss of executors.
    """
    ensure_reliable_checkpoints(df.sparkSession)
    return df.checkpoint()
