"""Intermediate tables on storage that all executors share.

A job that needs a result twice, or that must not recompute a long lineage when an executor is
lost, writes it as Parquet below the folder named by ``spark.checkpoint.dir`` and reads it back.
The tables stay there until the folder's own retention removes them, since a lazily returned
result may still read them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from barlytics.session import shared_dir


def new_path(spark: SparkSession, label: str) -> str:
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to shared storage and read back, with its lineage cut."""
    path = new_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
