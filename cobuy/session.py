"""Session-level helpers: shared storage for materialised data and job outputs.

Intermediate results that must not be recomputed (for example an ID
dictionary built from sampled range bounds) are cut from their lineage with a
reliable checkpoint in the folder the session names in ``spark.checkpoint.dir``.
On a cluster that folder must be shared storage; a machine-local temporary
folder is only used when the session runs in local mode and names none.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.cobuy.output.dir"

# Tables written inside each open temporary_tables() block, innermost last.
_written: list[list[str]] = []


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting it from the session conf."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cobuy-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set: name a folder on shared storage so that "
        "materialised intermediates survive the loss of an executor"
    )


def materialize(df: DataFrame, name: str = "table", keep: bool = False) -> DataFrame:
    """Compute ``df`` once, write it under the checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the plan a
    single time (an unpersisted checkpoint computes it twice) and the result is
    a plain parquet table, read back with column pruning. With ``keep`` the table
    outlives the :func:`temporary_tables` block it was written in.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/cobuy-tables/{name}-{uuid.uuid4().hex}"
    if _written and not keep:
        _written[-1].append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that :func:`materialize` writes within this block when it ends.

    Only for blocks that have written down their result, as DataFrames over those
    tables can't be read afterwards.
    """
    _written.append([])
    try:
        yield
    finally:
        for path in _written.pop():
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs called without an explicit output path write."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/cobuy-output"


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under :func:`output_root`."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"


def cluster_conf(shuffle_partitions: int = 4000) -> dict[str, str]:
    """Session settings the jobs are designed for on a large cluster.

    Adaptive execution re-plans joins from runtime sizes (broadcasting only
    sides it has measured) and splits skewed join partitions; the partition
    sizes keep shuffle blocks and scan splits within executor memory.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 << 20),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(256 << 20),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.session.timeZone": "UTC",
    }
