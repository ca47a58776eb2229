"""Row positions and skew-safe segments for per-series window work.

Indicators are defined on row positions within a series ("the close 7 bars
earlier", "the mean of the last 200 closes"). Two steps give every row what it
needs without putting a whole series into one task:

``number_rows``
    Adds ``seq``, the 0-based position of each row within its series. Rows are
    first grouped into fixed time buckets; bucket sizes are counted, turned into
    offsets by a running sum over the (much smaller) bucket table, and a
    ``row_number`` inside each bucket finishes the job. No task ever sorts more
    than one bucket of one series.

``segment``
    Cuts each series into chunks of ``chunk_rows`` positions. Each chunk also
    receives copies of the ``back`` rows before it and the ``ahead`` rows after
    it (flagged ``own = false``). Windows partitioned by (series, chunk) then
    see the full history they need for every owned row, and a long series is
    spread over many tasks. After the window work, ``own_rows`` drops the
    copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bucket width for numbering rows: 32 days, so a daily series has at most 32
# rows per bucket and an hourly one at most 768.
BUCKET_MICROS = 32 * 86_400_000_000

# Positions per chunk. A chunk is also the unit of the grouped pass, so
# this bounds the rows one Python worker holds at once.
CHUNK_ROWS = 1 << 17


def number_rows(df: DataFrame, keys: list[str], order: list[str] | str = "ts", name: str = "seq") -> DataFrame:
    """Add ``name``: the 0-based position of each row within ``keys`` in ``order`` order.

    ``order`` must be unique within a series for the numbering to be
    deterministic; its first column must be a timestamp.
    """
    order = [order] if isinstance(order, str) else list(order)
    bucket = F.floor(F.unix_micros(F.col(order[0])) / F.lit(BUCKET_MICROS))
    rows = df.withColumn("_bucket", bucket).repartition(*keys, "_bucket")
    counts = rows.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    return (
        rows.join(offsets, [*keys, "_bucket"])
        .withColumn(name, (F.col("_offset") + F.row_number().over(within) - 1).cast("long"))
        .drop("_bucket", "_offset")
    )


def segment(
    df: DataFrame,
    back: int,
    ahead: int = 0,
    chunk_rows: int = CHUNK_ROWS,
    seq: str = "seq",
) -> DataFrame:
    """Add ``chunk`` and ``own``; copy boundary rows into neighbouring chunks.

    A row at position ``s`` belongs to chunk ``s div chunk_rows``. It is also
    copied, with ``own = false``, into every later chunk whose first position
    lies within ``back`` rows after it, and into every earlier chunk whose last
    position lies within ``ahead`` rows before it.
    """
    s = F.col(seq)

    def chunk_of(position):
        return F.floor(position / F.lit(chunk_rows)).cast("long")

    first, last = F.greatest(chunk_of(s - F.lit(ahead)), F.lit(0).cast("long")), chunk_of(s + F.lit(back))
    return df.select("*", F.explode(F.sequence(first, last)).alias("chunk")).withColumn("own", F.col("chunk") == chunk_of(s))


def own_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("own")).drop("chunk", "own")
