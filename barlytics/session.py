"""Session settings the library is written for.

All timestamps are UTC instants. Time bucketing in the library uses epoch
arithmetic and does not depend on the session time zone; the zone is still set
to UTC so that displayed and collected values read as UTC.
"""

from __future__ import annotations

import re
import tempfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "barlytics", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def keep(df: DataFrame) -> DataFrame:
    """Cache ``df`` in as many partitions as its rows fill.

    Unless told otherwise, Spark caches every shuffle partition of a plan, also the empty ones, and each later
    pass over the rows pays for a task per partition.
    """
    df.sparkSession.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder. Only a single-process session may do without the setting."""
    folder = checkpoint_dir(spark)
    if folder is None:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="barlytics-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")
