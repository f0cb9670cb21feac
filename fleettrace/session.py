"""Where jobs keep their files.

Jobs write tables and checkpoints below the shared folder the cluster names
in ``spark.checkpoint.dir``. Each run takes a fresh sub-folder, so nothing a
run writes ever has to be deleted by the library.
"""

import time
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the context's checkpoint folder when that was set with
    ``SparkContext.setCheckpointDir``; an error when neither is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder below the work root for one run of ``label``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/fleettrace/{label}/{stamp}-{uuid.uuid4().hex[:12]}"
