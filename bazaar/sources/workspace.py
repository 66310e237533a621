"""Where jobs keep intermediate and output data.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``;
it is read from the session and never invented. Only a ``local[...]`` session
without that setting (tests, a laptop) gets a fresh temporary folder, since
there every task runs on the same machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, setting a local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CONF, None) or sc.getConf().get(_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="bazaar-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    return checkpoint_root(spark)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system ``path`` names."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found))


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/bazaar-{purpose}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps start from files, not from its plan."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(stored: DataFrame, row_bytes: int, limit: int = 32 << 20) -> DataFrame:
    """A stored table marked for broadcast if its rows, ``row_bytes`` each, fit ``limit``; else as it is."""
    return F.broadcast(stored) if stored.count() * row_bytes <= limit else stored
