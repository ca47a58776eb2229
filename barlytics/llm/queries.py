"""Corpus jobs over the raw text tables. Each reads whole tables below ``root`` and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm import bpe, decontaminate, exact, jaccard, language, lines, mixing, pii, simhash, substrings, warc, whitening
from barlytics.llm.storage import new_path
from barlytics.sources.tables import read_table

TOKEN_LIMIT = 2048


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, chosen by their id, is kept from training."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from labelled ones that are not held out."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "lang"])
    prototypes = language.learn_prototypes(docs.where(~F.coalesce(held_out(F.col("doc_id")), F.lit(False))))
    found = docs.select("doc_id", language.predicted_language(F.col("text"), prototypes).alias("found"))
    return found.select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score"
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read_table(spark, root, "documents", ["doc_id", "text"]), shingle_words=4)
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return found.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), "component_id")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold an item of the benchmark table, with the items."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return decontaminate.find_test_items(docs, read_table(spark, root, "benchmark", ["item_id", "text"]))


def document_tokens(spark: SparkSession, root: str, vocabulary_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence.

    The vocabulary defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = docs.select("doc_id", size.alias("n_bytes"), bpe.token_count(spark, F.col("text"), path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def archived_pages(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Writes all pages to web archives in a new folder and lists the records read back from there."""
    path = path or new_path(spark, "archives")
    warc.write_archives(read_table(spark, root, "pages", ["page_id", "url", "html"]), path)
    return warc.resolve_revisits(warc.read_headers(spark, path))


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the copy that stays, the number of copies, and the text's digest."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    docs = docs.withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    return exact.exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents, repeated so that source shares follow the square root of source sizes, in random order."""
    return mixing.mix_sources(read_table(spark, root, "documents"))


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, those removed as repeated, and the digest of the rest."""
    kept = substrings.drop_repeated_passages(read_table(spark, root, "documents", ["doc_id", "text"]), width=13)
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts, places and scores of the personal data in every document."""
    found = pii.find_personal_data(read_table(spark, root, "documents", ["doc_id", "text"]))
    names = [k.name for k in pii.KINDS]
    base = [names.index(n) for n in ("email", "ip", "card", "phone")]
    label = F.array(*[F.lit(n) for n in names])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(label, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{names[kind]}")

    return found.select(
        "doc_id",
        *[count(k) for k in base],
        F.sha2(listed(F.filter("personal_data", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("personal_data")).alias("spans"),
        F.col("personal_data.score").alias("scores"),
    )


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that its source repeats on many documents."""
    return lines.drop_boilerplate_lines(read_table(spark, root, "documents"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number of shingles of every document, and the component of those that share nine tenths of them."""
    found = jaccard.similar_documents(read_table(spark, root, "documents", ["doc_id", "text"]))
    return found.withColumnRenamed("id", "doc_id")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding along the eight main components of all embeddings, with the quality of the fit."""
    rows, spectrum = whitening.whiten(read_table(spark, root, "embeddings", ["vec_id", "embedding"]), components=8)
    values = [] if spectrum is None else spectrum.values.tolist()
    explained = F.array(*[F.lit(v / spectrum.total) for v in values]).cast("array<double>")
    return rows.select("id", "deviation", F.posexplode("whitened").alias("position", "whitened")).select(
        F.col("id").alias("vec_id"),
        (F.col("position") + 1).alias("component"),
        F.lit(0 if spectrum is None else spectrum.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("position")).alias("explained"),
        F.lit(whitening.identity_error(rows, len(values))).alias("identity_error"),
    )
