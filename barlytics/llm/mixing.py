"""Mixes sources to target weights by Poisson replication.

A source's repetition rate is the number of rows it should have in the mix, divided by the number it
has. Each document is repeated as often as a Poisson distribution with that mean says, inverted at a
uniform number hashed from a seed and the document's id, or its text if it has no id. The expected mix
meets the weights, documents are drawn independently of each other, and the same seed gives the same mix
on any cluster. The mix is then dealt to partitions and ordered within them by a second hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.storage import stored

#: Target weights are source sizes to this power: 1 keeps the present mix, 0 makes all sources equal.
SMOOTHING = 0.5


def poisson_table(rate: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2 and more events, to beyond ten standard deviations."""
    steps = F.sequence(F.lit(0), F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int"))
    start = F.struct(F.lit(0.0).alias("log"), F.lit(0.0).alias("sum"), F.array().cast("array<double>").alias("all"))

    def add(state: Column, k: Column) -> Column:
        log = F.when(k == 0, -rate).otherwise(state["log"] + F.log(rate / k))
        total = state["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(state["all"], F.array(total)).alias("all"))

    return F.when(rate > 0, F.aggregate(steps, start, add, lambda s: s["all"])).otherwise(F.array(F.lit(1.0)))


def uniform(*parts: Column) -> Column:
    """A number from 0 up to 1, hashed from the parts."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def repetition_rates(docs: DataFrame, source_col: str, weights: dict[str, float] | None, smoothing: float, size: float) -> DataFrame:
    """(``source``, ``rate``): target rows per present row. Sources missing in ``weights`` have weight zero."""
    counts = stored(docs.groupBy(F.col(f"`{source_col}`").alias("source")).agg(F.count(F.lit(1)).alias("rows")), "source-sizes")
    if weights is None:
        counts = counts.withColumn("weight", F.pow("rows", F.lit(smoothing)))
    else:
        table = docs.sparkSession.createDataFrame([(s, float(w)) for s, w in weights.items()], "source string, weight double")
        counts = counts.join(table, "source", "left").fillna(0.0, ["weight"])
    total = counts.agg(F.sum("rows").alias("all_rows"), F.sum("weight").alias("all_weights")).first()
    if not total["all_weights"]:
        return counts.select("source", F.lit(0.0).alias("rate"))
    return counts.select("source", (F.col("weight") * (size * total["all_rows"] / total["all_weights"]) / F.col("rows")).alias("rate"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    weights: dict[str, float] | None = None,
    smoothing: float = SMOOTHING,
    size: float = 1.0,
    seed: int = 7,
    text_col: str = "text",
) -> DataFrame:
    """``docs`` repeated to the target weights, with the number of each copy in ``copy``, in random order.

    ``weights`` maps sources to their shares of the mix, in any unit; without it, shares are source
    sizes to the power ``smoothing``. ``size`` is the size of the mix relative to ``docs``. Rows without a
    source form a source of their own, with weight zero under given ``weights``. Rows with equal ids are
    repeated equally often, and so are rows without an id that have equal texts. A column named ``copy`` is replaced.
    """
    keep = [c for c in docs.columns if c != "copy"]
    rates = repetition_rates(docs, source_col, weights, smoothing, size)
    table = stored(rates.select("source", poisson_table(F.col("rate")).alias("table")), "repetition-rates")
    by_text = F.when(F.col(f"`{id_col}`").isNull(), F.xxhash64(F.col(f"`{text_col}`")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), by_text.alias("by_text"))
    rows = rows.join(table, F.col(f"row.`{source_col}`").eqNullSafe(F.col("source")))
    name = [F.col(f"row.`{id_col}`"), F.col("by_text")]  # one of them is NULL, which the hash skips
    times = F.size(F.filter("table", lambda p: p <= uniform(*name, F.lit(seed))))
    copies = rows.withColumn("times", times).where("times > 0").select("row", "by_text", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
    order = F.xxhash64(*name, F.col("copy"), F.lit(seed + 1))
    return copies.withColumn("order", order).repartition("order").sortWithinPartitions("order").select("row.*", "copy")
