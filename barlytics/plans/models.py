"""Direction classifiers of the seven-bar outcome, trained and evaluated with MLlib.

One model is fitted across all symbols at once, so training itself is a
distributed MLlib job. Features are the 54 full-profile columns, scaled with
statistics learned from the training rows only. Candidates mirror the usual
settings: a 200-tree random forest, two 200-round boosted-tree presets and an
L2 logistic regression.
"""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.operators import drift
from barlytics.operators import metrics as mt
from barlytics.operators import splits as sp
from barlytics.plans.features import FULL_FEATURES, feature_table
from barlytics.plans.ingest import clean_bar_table
from barlytics.session import keep, shared_dir
from barlytics.plans.signals import predicted
from barlytics.sources.bars import OHLCV
from barlytics.sources.sinks import write_new

SEED = 42
ROWS_PER_FIT_TASK = 50_000
#: The same where many fits run side by side: few tasks a fit send fewer statistics, and other fits keep the cores busy.
ROWS_PER_FOLD_TASK = 250_000
#: Tasks for each core at most, however many rows there are.
FIT_TASKS_PER_CORE = 2
#: Fits that run at once at most; each keeps its growing model on the driver.
MAX_PARALLEL_FITS = 16
FEATURES = list(FULL_FEATURES)


MODEL_CLASSES = {
    "random_forest": RandomForestClassificationModel,
    "gradient_boosting": GBTClassificationModel,
    "gradient_boosting_deep": GBTClassificationModel,
    "logistic_regression": LogisticRegressionModel,
}


@dataclass(frozen=True)
class Candidate:
    """A named classifier factory; ``make(n_train)`` builds the estimator."""

    name: str
    order: int
    make: Callable[[int], object]
    has_importances: bool


def _forest(n: int) -> RandomForestClassifier:
    # A node needs 10 rows to split: with both children at least 5 rows, no smaller node is split.
    # With cached node ids a level need not walk every row down all trees from their roots again.
    return RandomForestClassifier(
        numTrees=200, maxDepth=10, minInstancesPerNode=5, featureSubsetStrategy="sqrt", seed=SEED, cacheNodeIds=True,
        maxMemoryInMB=32,  # several fits may share a heap
        featuresCol="features", labelCol="label",
    )


def _boosted(depth: int) -> Callable[[int], GBTClassifier]:
    def make(n: int) -> GBTClassifier:
        return GBTClassifier(maxIter=200, maxDepth=depth, stepSize=0.1, seed=SEED, featuresCol="features", labelCol="label")

    return make


def _logistic(n: int) -> LogisticRegression:
    # C = 1 on the sum of row losses equals regParam = 1/n on MLlib's mean loss.
    return LogisticRegression(
        maxIter=1000, regParam=1.0 / max(n, 1), elasticNetParam=0.0, standardization=False,
        featuresCol="features", labelCol="label",
    )


CANDIDATES = {
    "random_forest": Candidate("random_forest", 1, _forest, True),
    "gradient_boosting": Candidate("gradient_boosting", 2, _boosted(5), True),
    "logistic_regression": Candidate("logistic_regression", 3, _logistic, False),
    "gradient_boosting_deep": Candidate("gradient_boosting_deep", 4, _boosted(6), True),
}
DEFAULT_CANDIDATES = ["random_forest", "gradient_boosting", "logistic_regression"]


def clean_rows(spark: SparkSession, root: str) -> DataFrame:
    """Full-profile feature rows with a label and no missing feature, with their position."""
    return rows_of_bars(clean_bar_table(spark, root, OHLCV))


def rows_of_bars(bars: DataFrame) -> DataFrame:
    """As :func:`clean_rows`, from given clean bars alone: warm-up starts at each symbol's first of them."""
    return sp.complete_rows(feature_table(bars, "full", keep_position=True), FEATURES)


def design(df: DataFrame, stats) -> DataFrame:
    """Key, label and the standardized feature vector."""
    scaled = df.select("symbol", "ts", F.col("target").cast("double").alias("label"), *sp.standardized(df, stats))
    return VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="error").transform(scaled).select(
        "symbol", "ts", "label", "features"
    )


def score_rows(model: Model, stats, name: str, rows: DataFrame) -> DataFrame:
    """Class, ``p_up`` and confidence of ``rows`` under a fitted model and its scaling."""
    scored = model.transform(design(rows, stats))
    p_up = vector_to_array(F.col("probability"))[1]
    pred, conf = predicted(F.col("p_up"))
    out = scored.select(F.lit(name).alias("model"), "symbol", "ts", p_up.alias("p_up"), F.col("label").cast("int").alias("target"))
    return out.withColumns({"prediction": pred, "confidence": conf}).select(
        "model", "symbol", "ts", "p_up", "prediction", "confidence", "target"
    )


def fit_tasks(rows: int, cores: int, rows_per_task: int = ROWS_PER_FIT_TASK) -> int:
    """Partitions of a fit on ``rows`` rows.

    Every tree level is a pass over the rows in which each partition sends statistics of all open nodes, often
    far more than its rows. So small tables get few partitions, and large ones no more than keep all cores busy.
    """
    return max(1, min(math.ceil(rows / rows_per_task), FIT_TASKS_PER_CORE * cores))


def fit(train: DataFrame, candidates: list[Candidate], rows_per_task: int = ROWS_PER_FIT_TASK) -> dict[str, tuple[Model, list]]:
    """Fit each candidate on ``train``, scaled with its own statistics; return the models by name, with those statistics.

    Candidates are fitted side by side: small tables fill one task a fit, and boosting is a long row of short jobs. They share
    one cached copy of the scaled rows.
    """
    stats = sp.scaling_stats(train, FEATURES)
    n = train.count()
    tasks = fit_tasks(n, train.sparkSession.sparkContext.defaultParallelism, rows_per_task)
    rows = design(train, stats).coalesce(tasks).persist()
    with ThreadPoolExecutor(max_workers=len(candidates)) as pool:
        models = list(pool.map(lambda c: c.make(n).fit(rows), candidates))
    rows.unpersist()
    return {c.name: (model, stats) for c, model in zip(candidates, models)}


def fit_and_score(
    train: DataFrame, test: DataFrame, cand: Candidate, rows_per_task: int = ROWS_PER_FIT_TASK
) -> tuple[Model, DataFrame, list]:
    """Fit on ``train`` and score ``test`` under the same scaling."""
    model, stats = fit(train, [cand], rows_per_task)[cand.name]
    return model, score_rows(model, stats, cand.name, test), stats


def holdout(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Train and test rows of the time-ordered holdout split.

    The clean rows are persisted once, with no more columns than fits and scores
    read: the split, the scaling statistics and the fits read them again.
    """
    rows = sp.holdout_split(keep(clean_rows(spark, root).select("symbol", "ts", "target", *FEATURES)))
    return rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")


def _holdout_scores(spark: SparkSession, root: str, name: str) -> DataFrame:
    train, test = holdout(spark, root)
    return fit_and_score(train, test, CANDIDATES[name])[1]


def random_forest(spark: SparkSession, root: str) -> DataFrame:
    return _holdout_scores(spark, root, "random_forest")


def gradient_boosting(spark: SparkSession, root: str) -> DataFrame:
    return _holdout_scores(spark, root, "gradient_boosting")


def logistic_regression(spark: SparkSession, root: str) -> DataFrame:
    return _holdout_scores(spark, root, "logistic_regression")


def gradient_boosting_deep(spark: SparkSession, root: str) -> DataFrame:
    return _holdout_scores(spark, root, "gradient_boosting_deep")


def compare(train: DataFrame, test: DataFrame, names: list[str]):
    """Fit every candidate; return metrics, the union of scores and the fitted models."""
    models = fit(train, [CANDIDATES[name] for name in names])
    allscores = keep(reduce(DataFrame.unionByName, [score_rows(*models[name], name, test) for name in names]))
    metrics = mt.classification_metrics(allscores, ["model"]).join(mt.roc_auc(allscores, ["model"]), "model")
    order = F.create_map(*[x for n in names for x in (F.lit(n), F.lit(CANDIDATES[n].order))])
    metrics = metrics.withColumn("model_order", order[F.col("model")])
    best = (
        metrics.filter(F.col("roc_auc").isNotNull())
        .orderBy(F.col("roc_auc").desc(), "model_order")
        .select("model")
        .limit(1)
        .collect()
    )
    best_name = best[0]["model"] if best else None
    metrics = metrics.withColumn("is_best", F.col("model") == F.lit(best_name) if best_name else F.lit(False))
    return metrics, allscores, models, best_name


def compare_models(spark: SparkSession, root: str, names: list[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Fit each candidate on the holdout split and rank them by test metrics.

    Writes the test scores of all candidates and the chosen model with its scaling to ``out_dir``, by default
    a new folder on the session's shared storage. A rerun replaces both.
    """
    train, test = holdout(spark, root)
    metrics, scores, models, best = compare(train, test, names or DEFAULT_CANDIDATES)
    out_dir = out_dir or os.path.join(shared_dir(spark), f"models-{uuid.uuid4().hex}")
    scores.write.mode("overwrite").partitionBy("model").parquet(os.path.join(out_dir, "scores"))
    if best:
        save_model(spark, *models[best], best, out_dir)
    return metrics.select("model", "model_order", "accuracy", "roc_auc", "precision", "recall", "f1_score", "is_best")


def save_model(spark: SparkSession, model: Model, stats: list, name: str, out_dir: str) -> None:
    """Keep a fitted model and its scaling, replacing one saved there before."""
    model.write().overwrite().save(os.path.join(out_dir, "model"))
    scaling = spark.createDataFrame([(name, *row) for row in stats], "model string, feature string, mean double, scale double")
    scaling.coalesce(1).write.mode("overwrite").parquet(os.path.join(out_dir, "scaling"))


def load_model(spark: SparkSession, out_dir: str) -> tuple[Model, list, str]:
    """A model kept by :func:`save_model`: the model, its scaling in feature order, and its name."""
    rows = {r["feature"]: r for r in spark.read.parquet(os.path.join(out_dir, "scaling")).collect()}
    name = rows[FEATURES[0]]["model"]
    model = MODEL_CLASSES[name].load(os.path.join(out_dir, "model"))
    return model, [(f, rows[f]["mean"], rows[f]["scale"]) for f in FEATURES], name


def importances(spark: SparkSession, model, name: str, k: int = 15) -> DataFrame:
    """The ``k`` largest feature importances of a fitted tree model; ties by name."""
    values = model.featureImportances.toArray().tolist()
    rows = sorted(zip(FEATURES, values), key=lambda r: (-r[1], r[0]))[:k]
    return spark.createDataFrame(
        [(name, i + 1, f, float(v)) for i, (f, v) in enumerate(rows)], "model string, rank int, feature string, importance double"
    )


def top_features(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """The fifteen most important features of each fitted tree model."""
    train, test = holdout(spark, root)
    models = fit(train, [CANDIDATES[name] for name in names or DEFAULT_CANDIDATES if CANDIDATES[name].has_importances])
    return reduce(DataFrame.unionByName, [importances(spark, model, name) for name, (model, _) in models.items()])


def parallel_fits(rows: int, cores: int, rows_per_task: int = ROWS_PER_FIT_TASK) -> int:
    """How many fits on up to ``rows`` rows keep all cores busy.

    Each fit holds its rows and their place in every tree in memory, so more fits than that only push each other's rows to disk.
    """
    return min(MAX_PARALLEL_FITS, math.ceil(cores / max(1, math.ceil(rows / rows_per_task))))


WALK_FORWARD_SCHEMA = "model string, symbol string, ts timestamp, fold int, p_up double, prediction int, confidence double, target int"


def walk_forward(
    rows: DataFrame, name: str = "random_forest", every: int = 30, purge: int = 0, parallel: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Refit scaler and classifier per expanding fold; score each fold's decision rows.

    Fold ``k`` trains on positions up to ``t0 + every*k - 1`` (less ``purge``)
    of all symbols that have decision rows in the fold, and scores those rows.
    Folds are independent fits, so up to ``parallel`` of them run at once as
    concurrent Spark jobs, by default as many as it takes to give every core a
    task (see :func:`parallel_fits`); their number is the longest test span divided by
    ``every``, independent of the number of symbols.

    The rows are written once and every fit reads them from there. A fold's scores are written to ``out_dir`` (by default a
    new folder on the session's shared storage) as soon as its fit ends, so no later plan holds a model. Histories too
    short for a decision row give an empty table.
    """
    spark = rows.sparkSession
    numbered = write_new(spark, sp.positions(rows), "clean_rows")
    last = F.col("n") - 1 - sp.HORIZON
    k_max = numbered.where(F.col("t0") <= last).agg(F.max(F.floor((last - F.col("t0")) / every))).first()[0]
    if k_max is None:
        return spark.createDataFrame([], WALK_FORWARD_SCHEMA)
    out_dir = out_dir or os.path.join(shared_dir(spark), f"walk-forward-{uuid.uuid4().hex}")

    def fold(k: int) -> DataFrame:
        start = F.col("t0") + every * k
        taking_part = numbered.where(start <= last)
        train = taking_part.where(F.col("position") <= start - 1 - purge)
        test = taking_part.where((F.col("position") >= start) & (F.col("position") < start + every) & (F.col("position") <= last))
        scores = fit_and_score(train, test, CANDIDATES[name], ROWS_PER_FOLD_TASK)[1].withColumn("fold", F.lit(k))
        return write_new(spark, scores.select(*[F.col(c.split()[0]) for c in WALK_FORWARD_SCHEMA.split(", ")]), f"fold-{k}", out_dir)

    parallel = parallel or parallel_fits(numbered.count(), spark.sparkContext.defaultParallelism, ROWS_PER_FOLD_TASK)
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        list(pool.map(fold, range(int(k_max) + 1)))
    return spark.read.schema(WALK_FORWARD_SCHEMA).parquet(*[os.path.join(out_dir, f"fold-{k}") for k in range(int(k_max) + 1)])


def walk_forward_scores(spark: SparkSession, root: str, name: str = "random_forest", every: int = 30, purge: int = 0) -> DataFrame:
    """Walk-forward scores of the clean rows."""
    return walk_forward(clean_rows(spark, root), name, every, purge)


def clean_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Training-ready rows: past warm-up, labelled, every feature present."""
    return clean_rows(spark, root).select("symbol", "ts", "row_index", "target")


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Clean training rows, positives and percent positive per symbol."""
    g = clean_rows(spark, root).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("target").cast("long").alias("positives")
    )
    return g.withColumn("pct_positive", 100 * F.col("positives") / F.col("rows"))


def row_keys(spark: SparkSession, root: str) -> DataFrame:
    """Symbol and time of the clean rows, kept: splits read them several times, but no feature."""
    return keep(clean_rows(spark, root).select("symbol", "ts"))


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """'train' or 'test' per clean row; test is the latest fifth of distinct bar times."""
    return sp.holdout_split(row_keys(spark, root))


def split_summary(spark: SparkSession, root: str) -> DataFrame:
    return holdout_split(spark, root).groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and feature, how far the newest fifth of bar times has moved from the rows that models are trained on."""
    return drift.feature_drift(sp.holdout_split(keep(clean_rows(spark, root))), FEATURES, ["symbol"])


def walk_forward_folds(spark: SparkSession, root: str) -> DataFrame:
    """Decision rows of the expanding-window test with fold and training range."""
    return sp.walk_forward_folds(row_keys(spark, root)).select(
        "symbol", "ts", "position", "fold", "train_rows", "train_end_ts"
    )


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population deviation (1 for a constant) of each feature over the holdout train rows."""
    rows = sp.holdout_split(keep(clean_rows(spark, root).select("ts", *FEATURES)))
    stats = sp.scaling_stats(rows.where("split = 'train'"), FEATURES)
    return spark.createDataFrame(stats, "feature string, mean double, scale double")


def design_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Feature arrays in a fixed order, with their names and the label, per clean row."""
    rows = clean_rows(spark, root)
    return rows.select(
        "symbol",
        "ts",
        F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"),
        F.array(*[F.lit(c) for c in FEATURES]).alias("feature_names"),
        F.col("target").cast("int").alias("target"),
    )
