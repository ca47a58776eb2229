"""Exact de-duplication by most-significant-byte-first radix partitioning.

All documents start in one group. Each pass splits every open group by the next stretch of bytes;
a group closes when one document is left in it or when its texts have ended. Texts are compared by
their bytes throughout, so equality needs no digest. Stretches grow sixteenfold from pass to pass,
which keeps the number of passes logarithmic in the length of the longest repeated text.

Only groups with several members are written between passes, and only their documents are carried
on. Group sizes are combined before the shuffle, and the join that hands them back to the documents
can be split by Spark where one group holds a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.storage import stored

FIRST_BYTES = 256
GROWTH = 16


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``keep_id``, ``group_size`` and ``kept`` added; one output row per input row.

    Texts are equal when all bytes are; NULL counts as empty. Of equal texts the row with the largest
    id is kept, and every row with that id if it is repeated. Rows with a NULL id are kept only if
    their whole group has none. Other columns pass through; columns that already carry one of the three
    names are replaced.
    """
    out = [c for c in docs.columns if c not in ("keep_id", "group_size", "kept")]
    payload = F.struct(*[F.col(f"`{c}`") for c in out]).alias("row")
    body = F.coalesce(F.col(f"row.`{text_col}`").cast("binary"), F.lit("").cast("binary"))
    rows = docs.select(payload, F.lit(0).cast("long").alias("bucket"))
    closed, offset, length = [], 0, FIRST_BYTES
    while True:
        keyed = rows.withColumn("piece", F.substring(body, offset + 1, length))
        several = (
            keyed.select("bucket", "piece", F.col(f"row.`{id_col}`").alias("id"), F.monotonically_increasing_id().alias("mark"))
            .groupBy("bucket", "piece")
            .agg(F.count(F.lit(1)).alias("size"), F.max("id").alias("last"), F.min("mark").alias("next"))
            .where("size > 1")
        )
        # The groups grow with the documents, so they are never broadcast.
        split = keyed.join(stored(several, "radix-groups").hint("merge"), ["bucket", "piece"], "left")
        still_open = F.col("size").isNotNull() & (F.octet_length("piece") == length)
        closed.append(split.where(~still_open).select("row", "size", "last"))
        rows = stored(split.where(still_open).select("row", F.col("next").alias("bucket")), "radix-open")
        if rows.isEmpty():
            break
        offset, length = offset + length, length * GROWTH
    result = closed[0]
    for part in closed[1:]:
        result = result.unionByName(part)
    own = F.col(f"row.`{id_col}`")
    return result.select(
        "row.*",
        F.when(F.col("size").isNull(), own).otherwise(F.col("last")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.when(F.col("size").isNull(), F.lit(True)).otherwise(own.eqNullSafe(F.col("last"))).alias("kept"),
    )
