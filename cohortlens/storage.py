"""Where intermediate and output tables live, and how lineage is cut.

Intermediate tables that are read more than once, or whose size must be known before a
join strategy is chosen, are checkpointed into the folder the session names in
``spark.checkpoint.dir``: a shared, fault-tolerant location on a cluster. Nothing here
uses a machine-local folder, and nothing deletes a folder it did not create in this run.
"""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

#: The folder of each table that ``materialize`` wrote in this run.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, or None when it has none."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def output_root(spark: SparkSession) -> str:
    """Where jobs put outputs that were given no folder: the checkpoint folder, else the
    session's warehouse folder (both are shared storage on a configured cluster)."""
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir", None)
    if not base:
        raise ValueError("no output folder given and the session names no checkpoint or "
                         "warehouse folder")
    return base


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Compute ``df`` once, write it as Parquet under the shared checkpoint folder and
    return the written table. This cuts the lineage in one job, and the planner then knows
    the table's true size.

    Without a checkpoint folder the plan is returned unchanged and recomputed where used,
    which is slower but still survives the loss of an executor.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark) is None:
        return df
    path = scratch_path(spark, label)
    df.write.parquet(path)
    written = spark.read.parquet(path)
    _written[written] = path
    return written


def discard(*tables: DataFrame) -> None:
    """Remove the files of tables that ``materialize`` returned, once everything computed from
    them has been written itself. Other tables are left alone."""
    for table in tables:
        path = _written.pop(table, None)
        if path is not None:
            spark = table.sparkSession
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder name for this run's outputs (see ``output_root``)."""
    return f"{output_root(spark).rstrip('/')}/cohortlens-out/{label}-{uuid.uuid4().hex}"
