"""Idempotent table writers.

Tables are Parquet datasets partitioned by a coarse column. An upsert reads
the stored rows of the partitions the new rows touch, keeps the newest row per
key, cuts the lineage with ``checkpoint()`` (so the write no longer reads its
own target), and overwrites only those partitions. Spark's file committer
publishes a job's files at commit, so a stopped run leaves the previous table
and a rerun with the same input writes the same rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.session import checkpoint_dir, shared_dir


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _file_system(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def ensure_checkpoint_dir(spark: SparkSession, default: str | None = None) -> str:
    """The session's checkpoint folder; ``default`` is used only when none is set."""
    current = checkpoint_dir(spark)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    if default is None:
        raise ValueError("spark.checkpoint.dir is not set; pass a shared folder as default")
    spark.sparkContext.setCheckpointDir(default)
    return default


def upsert(
    spark: SparkSession,
    new_rows: DataFrame,
    path: str,
    key: list[str],
    newest: list[str],
    partition_by: str,
) -> DataFrame:
    """Merge ``new_rows`` into the table at ``path``; return what was written.

    ``newest`` orders the versions of a key; the largest wins. The stored
    partitions are read only where ``new_rows`` has rows.
    """
    ensure_checkpoint_dir(spark)
    merged = new_rows
    if path_exists(spark, path):
        stored = spark.read.parquet(path)
        touched = new_rows.select(partition_by).distinct()
        stored = stored.join(touched, partition_by, "left_semi").select(*new_rows.columns)
        merged = new_rows.unionByName(stored)
    payload = F.struct(*[F.col(c) for c in merged.columns if c not in key])
    order = F.struct(*[F.col(c) for c in newest])
    latest = (
        merged.groupBy(*key)
        .agg(F.max_by(payload, order).alias("_v"))
        .select(*key, "_v.*")
        .select(*new_rows.columns)
    )
    latest = latest.checkpoint(eager=True)
    latest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(path)
    return latest


def overwrite_partitions(spark: SparkSession, rows: DataFrame, path: str, partition_by: str) -> None:
    """Replace the partitions present in ``rows``; others stay as they are."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(path)


def write_new(spark: SparkSession, rows: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Write ``rows`` as the table ``name`` below ``out_dir`` and return that table.

    Without ``out_dir``, a new folder on the session's shared storage is used. A table that is already there is
    never touched: Spark raises an error instead, so a rerun can neither repeat rows nor lose any.
    """
    path = os.path.join(out_dir or os.path.join(shared_dir(spark), f"tables-{uuid.uuid4().hex}"), name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def append_only(rows: DataFrame, path: str) -> None:
    rows.write.mode("append").parquet(path)


def table_dir(root: str, name: str) -> str:
    return os.path.join(root, name)
