"""Where jobs keep the tables they write, and small helpers that look at the session.

Stored tables live under the shared folder the cluster names in ``spark.checkpoint.dir``.
The library never invents a machine-local folder: a session without that setting is an
error, and the caller decides where the folder is.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def job_folder(spark: SparkSession, source: str, job: str) -> str:
    """Where ``job`` publishes what it makes from the input folder ``source``, the same for every run."""
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/metricwatch/{digest}/{job}"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (replacing what is there) and read it back.

    Cuts the lineage at a table in the shared folder: a lost executor re-reads the stored
    rows instead of recomputing them, and reusing one path per purpose keeps the folder from
    growing with every micro-batch.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return df.sparkSession.read.parquet(path)
