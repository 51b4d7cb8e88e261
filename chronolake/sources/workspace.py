"""Job folders under the cluster's shared checkpoint directory.

Jobs that need somewhere to write intermediate tables (staging, quarantine,
stream checkpoints) take it from ``spark.checkpoint.dir``, which on a
cluster names shared storage every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``).

    A session on a cluster must name shared storage. Only a local-mode
    session (one machine, one executor process) without the setting gets a
    fresh folder of its own, which is then set as its checkpoint directory.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="chronolake-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return root.rstrip("/")


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path for one run of a job (not created until written)."""
    return f"{shared_root(spark)}/chronolake/{name}-{uuid.uuid4().hex[:12]}"
