"""Turns raw documents into a training mix, stage by stage.

Each stage takes the session, the documents the stage before it kept, and the folder of the raw tables.
All stages but the last return the columns of ``documents``. Every stage is written as Parquet to shared
storage and read back, so a lost executor repeats no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlytics.llm import decontaminate, language, lines, mixing, simhash
from barlytics.llm.storage import stored
from barlytics.sources.tables import read_table

#: Cosine with the nearest language below which a text is no prose of any known language. It is lower in proportion
#: for texts with fewer trigrams than the second number: the profile of a few words is far from any language's.
MIN_LANGUAGE_SCORE = 0.15
JUDGED_TRIGRAMS = 50


def keyed(docs: DataFrame) -> DataFrame:
    """(``id``, ``text``, ``row``): each document with what names it.

    A document without an id goes by its text, under a number above all ids.
    """
    by_text = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    return docs.select(F.coalesce("doc_id", by_text).alias("id"), "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those unlike every language of the labelled documents.

    NULL and empty texts have no letters. If no document has a language, nothing can be told apart and all stay.
    """
    prototypes = language.learn_prototypes(docs)
    if not prototypes:
        return docs
    found = language.predicted_language(F.col("text"), prototypes)
    trigrams = F.length(F.trim(F.regexp_replace("row.text", r"\P{L}+", " ")))
    unlike_all = F.col("found.score") < MIN_LANGUAGE_SCORE * F.least(F.lit(1.0), trigrams / JUDGED_TRIGRAMS)
    judged = keyed(docs).select("row", found.alias("found"))
    return judged.where((F.col("found.lang") != language.UNDETERMINED) & ~unlike_all).select("row.*")


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out lines that a source repeats on many documents, and documents that held nothing else.

    Documents with a NULL or empty text stay as they are.
    """
    rows = docs.select("doc_id", "text", "source", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    rest = lines.drop_boilerplate_lines(rows).where((F.col("lines_dropped") == 0) | F.col("text").rlike(r"[^ \n]"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return rest.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates, and of repeated rows only one.

    NULL and blank texts are copies of each other.
    """
    rows = keyed(docs).withColumn("content", F.xxhash64("text"))
    first = simhash.near_duplicates(rows, "id", shingle_words=4).where("id = component_id").select("id").distinct()
    repeat = F.row_number().over(Window.partitionBy("id", "content").orderBy("id"))
    return rows.join(first, "id", "left_semi").select("row", repeat.alias("repeat")).where("repeat = 1").select("row.*")


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark, unless it is so short that it occurs by chance.

    NULL and empty texts hold no item and stay.
    """
    rows = keyed(docs)
    leaks = decontaminate.find_test_items(rows, read_table(spark, sf_dir, "benchmark", ["item_id", "text"]), id_col="id")
    leaks = leaks.where(F.col("item_chars") >= decontaminate.MIN_CHARS)
    return rows.join(leaks.select(F.col("doc_id").alias("id")).distinct(), "id", "left_anti").select("row.*")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents to the target shares of their sources, in random order, whatever their text."""
    return mixing.mix_sources(docs)


STAGES = [
    ("known language", known_language),
    ("boilerplate lines", without_boilerplate),
    ("near duplicates", one_of_near_duplicates),
    ("test items", without_test_items),
    ("source mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
