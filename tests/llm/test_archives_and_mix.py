"""Web archives as an exact round trip, source mixing by its expectations, and the pipeline."""

from __future__ import annotations

import glob
import hashlib
import math
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from barlytics.llm import warc
from barlytics.llm.mixing import mix_sources, poisson_table
from tests.llm.conftest import odd_texts


def test_archives_round_trip(spark, tmp_path):
    texts = [*odd_texts(), "x" * 99, "x" * 99, "é" * 50, "é" * 50, "WARC/1.1\r\n\r\n" * 20, "\r\n\r\n"]
    urls = [None, "http://a.example/\r\nInjected: 1", "http://a.example/ü"]
    ids = [*range(len(texts))][::-1]
    pages = spark.createDataFrame([(i, urls[i % 3], t, "x") for i, t in zip(ids, texts)], "page_id long, url string, html string, digest string")
    pages = pages.unionByName(pages.limit(2)).unionByName(pages.where("page_id = 9").withColumn("page_id", F.lit(None).cast("long"))).repartition(4)
    path = str(tmp_path / "archives")
    warc.write_archives(pages, path)
    rows = [(r.page_id, (r.html or "").encode()) for r in pages.collect()]
    first = defaultdict(set)
    for i, payload in rows:
        first[payload].add(i)
    expected = []
    for i, payload in rows:
        least = min((x for x in first[payload] if x is not None), default=None)
        revisit = len(payload) >= 100 and len(first[payload] - {None}) > 1 and i != least
        expected.append((i, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", least if revisit else None))
    got = warc.resolve_revisits(warc.read_headers(spark, path)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    payloads = Counter()
    for file in glob.glob(os.path.join(path, "part-*")):
        with open(file, "rb") as f:
            payloads.update(p for h, p in warc.parse_archive(f.read()) if h["WARC-Type"] == "response")
    assert set(payloads) == set(first)
    warc.write_archives(pages.limit(0), path + "-empty")
    assert warc.resolve_revisits(warc.read_headers(spark, path + "-empty")).count() == 0


def test_poisson_table_equals_its_formula(spark):
    for rate in (0.0, 0.3, 4.0, 900.0):
        table = spark.range(1).select(poisson_table(F.lit(rate))).first()[0]
        total = 0.0
        for k, value in enumerate(table):
            total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate else float(k == 0)
            assert abs(value - total) < 1e-9
        assert value > 1 - 1e-12


def test_mix_meets_target_weights(make):
    n = {"a": 6000, "b": 1500, None: 500}
    docs = make(["t"] * 8000, source=[s for s, k in n.items() for _ in range(k)]).withColumn("copy", F.lit("clash"))
    got = mix_sources(docs, weights={"a": 1, "b": 3}, size=2.0)
    shares = Counter(r.source for r in got.collect())
    assert set(shares) == {"a", "b"}
    assert abs(shares["a"] - 4000) < 5 * 4000**0.5 and abs(shares["b"] - 12000) < 5 * (12000 * 1.0) ** 0.5
    copies = got.groupBy("doc_id").agg(F.max("copy").alias("last"), F.count("*").alias("n"))
    assert copies.where("last != n").count() == 0
    smoothed = Counter(r.source for r in mix_sources(docs, smoothing=0.5).collect())
    roots = {s: k**0.5 for s, k in n.items()}
    for s in n:
        target = 8000 * roots[s] / sum(roots.values())
        assert abs(smoothed[s] - target) < 5 * target**0.5
    assert sorted(map(str, mix_sources(docs).collect())) == sorted(map(str, mix_sources(docs.repartition(3)).collect()))
    assert mix_sources(docs.limit(0)).count() == 0
    assert mix_sources(docs, weights={}).count() == 0
    assert mix_sources(make([None, "", "x", "x"], doc_id=[1, 1, None, 2])).columns[-1] == "copy"


def test_documents_without_id_are_drawn_one_by_one(make):
    docs = make([f"text {i}" for i in range(4000)], doc_id=[None] * 4000)
    for size in (0.5, 1.0, 3.0):
        got = mix_sources(docs, size=size)
        texts = Counter(r.text for r in got.collect())
        assert abs(sum(texts.values()) - 4000 * size) < 5 * (4000 * size) ** 0.5
        assert abs(len(texts) - 4000 * (1 - math.exp(-size))) < 5 * 4000**0.5


def test_pipeline_stages_keep_the_columns_of_documents(spark, make):
    import corpus_pipeline
    from tests.conftest import data_dir

    root = data_dir("sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for at, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, root)
        assert stage(spark, docs.limit(0), root).count() == 0
        assert out.columns[: len(docs.columns)] == docs.columns
        if at < len(corpus_pipeline.STAGES) - 1:
            assert out.schema.names == docs.schema.names and 0 < out.count() <= docs.count()
            docs = out


def test_pipeline_stages_on_rows_without_id_repeats_and_clashing_columns(spark, make):
    import corpus_pipeline
    from tests.conftest import data_dir

    root = data_dir("sf0.001")
    item = spark.read.parquet(f"{root}/benchmark.parquet").where("length(text) > 60").orderBy("item_id").first()["text"]
    docs = spark.read.parquet(f"{root}/documents.parquet").where("text is not null and length(text) > 200").orderBy("doc_id").limit(40)
    leak = docs.limit(1).withColumns({"doc_id": F.lit(None).cast("long"), "text": F.concat("text", F.lit(" " + item))})
    nameless = docs.where(F.length("text") > 400).limit(1).withColumns({"doc_id": F.lit(None).cast("long"), "text": F.reverse("text")})
    docs = docs.unionByName(docs.limit(3)).unionByName(nameless).unionByName(nameless).unionByName(leak)
    for name in ("found", "row", "id", "content", "repeat", "page", "copy"):
        docs = docs.withColumn(name, F.lit(name))
    docs = spark.createDataFrame(docs.collect(), docs.schema)
    stages = dict(corpus_pipeline.STAGES)

    known = stages["known language"](spark, docs, root)
    assert known.columns == docs.columns and {r["found"] for r in known.collect()} == {"found"}

    first = stages["near duplicates"](spark, docs, root)
    kept = Counter(first.select("doc_id", "text").collect())
    assert first.columns == docs.columns and set(kept.values()) == {1}
    assert nameless.select("doc_id", "text").first() in kept

    clean = stages["test items"](spark, docs, root).collect()
    assert not [r for r in clean if item in r["text"]]
    assert sum(r["doc_id"] is None for r in clean) == 2


def test_pipeline_drops_documents_of_boilerplate_only(spark, make):
    import corpus_pipeline

    docs = make([*[f"Home\nstory {i}\n\nImprint" for i in range(20)], "Home\n\nImprint", "", None])
    out = corpus_pipeline.without_boilerplate(spark, docs, "")
    assert {r.doc_id: r.text for r in out.collect()} == {**{i: f"story {i}\n" for i in range(20)}, 21: "", 22: None}


def test_pipeline_without_language_labels_keeps_documents(spark, make):
    import corpus_pipeline

    docs = make(["some plain words", "more plain words"], lang=[None, None])
    assert corpus_pipeline.known_language(spark, docs, "").count() == 2


def test_pipeline_leaves_further_columns_of_documents_alone(spark, make):
    import corpus_pipeline

    texts = [f"Menu of the site\nstory {i} is here" for i in range(10)]
    docs = make(texts).selectExpr("*", "'mine' as lines_dropped", "1 as `a.b`")
    rows = corpus_pipeline.without_boilerplate(spark, docs, "").collect()
    assert {r.text for r in rows} == {f"story {i} is here" for i in range(10)}
    assert {(r["lines_dropped"], r["a.b"]) for r in rows} == {("mine", 1)}


def test_pipeline_judges_short_texts_by_their_trigrams(spark):
    import corpus_pipeline
    from tests.conftest import data_dir

    root = data_dir("sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    short = docs.where("length(text) < 50 and text rlike '[a-z]'")
    foreign = ["Погода сегодня очень хорошая.", "Ο καιρός είναι καλός σήμερα."]
    added = short.limit(1).select(*[F.explode(F.array(*map(F.lit, foreign))).alias(c) if c == "text" else F.lit(None).cast(t).alias(c) for c, t in docs.dtypes])
    kept = Counter(r.text for r in corpus_pipeline.known_language(spark, docs.unionByName(added), root).where("length(text) < 50").collect())
    assert not set(foreign) & set(kept)
    assert short.count() > 5 and all(r.text in kept for r in short.collect())
