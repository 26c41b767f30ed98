"""A quality classifier that learns from two views of a document.

One model sees the text (its words and how it is written), the other only what
the page says of itself (source, language, size). Both start from the labelled documents. Over some rounds each
labels the documents that it is sure of, among all that have no label, for the
other to learn from. Their scores are then calibrated on labelled documents
that neither has learned from, and added up.

Both models are Spark ML logistic regressions, fitted where the rows are.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelake.llm.tables import stored

ROUNDS = 2
SURE = 0.98  # probability from which a view's guess serves the other as a label
PSEUDO_WEIGHT = 0.3  # of a guessed label beside a given one
KEPT_FROM = 0.5
LABELLED = 200_000  # given labels to learn from, at most
HASHED = 64  # places for sources and languages
WORDS = 512  # places for words

VIEWS = ("content", "page")


def _share(text: Column, char: str) -> Column:
    """Root of a character's share in a text, so that few still show."""
    return F.sqrt((F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))) / (F.length(text) + 1))


def _matches(text: Column, pattern: str) -> Column:
    """Root of a pattern's matches per character. Meant for what is rare in most texts."""
    return F.sqrt(F.regexp_count(text, F.lit(pattern)) / (F.length(text) + 1))


#: What the content view knows of a text beside its words.
CONTENT: dict[str, Callable[[Column], Column]] = {
    "symbols": lambda text: _matches(text, r"[#*$%&<>@^~=_{}\\]"),
    "bars": lambda text: _share(text, "|"),
    "shouts": lambda text: _share(text, "!"),
    "digits": lambda text: _matches(text, "[0-9]"),
    "capitals": lambda text: _matches(text, r"\p{Lu}{2}"),
    "stutter": lambda text: _matches(text, r"(?<!\S)(\S++)\s\1(?!\S)"),
    "spaces": lambda text: _share(text, " "),
    "lines": lambda text: _share(text, "\n"),
}


#: What is stored of a document. Counts of words take far less room than the vectors made of them.
MEASURES = (*CONTENT, "size", "source", "lang", "counts")


def measures(docs: DataFrame, *columns: str) -> DataFrame:
    """The documents (all columns, or those named) as a struct ``doc`` beside
    what the views are made of.
    Nulls count as empty text, an unnamed source or language, and size 0."""
    text = F.coalesce("text", F.lit(""))
    named = docs.select(
        F.struct(*columns or "*").alias("doc"), *[feature(text).alias(name) for name, feature in CONTENT.items()],
        F.log1p(F.greatest(F.coalesce("n_chars", F.lit(0)), F.lit(0)).cast("double")).alias("size"),
        F.coalesce("source", F.lit("")).alias("source"), F.coalesce("lang", F.lit("")).alias("lang"),
        F.split(F.lower(text), r"[^\p{L}\p{N}]+").alias("words"))
    return HashingTF(inputCol="words", outputCol="counts", numFeatures=WORDS).transform(named).drop("words")


def views(measured: DataFrame) -> DataFrame:
    """The features of each view in place of the measures."""
    # Of length 1, so that a long text's words weigh no more than a short one's.
    worded = Normalizer(inputCol="counts", outputCol="vocabulary").transform(measured)
    content = VectorAssembler(inputCols=[*CONTENT, "vocabulary"], outputCol="content").transform(worded)
    return FeatureHasher(inputCols=["size", "source", "lang"], outputCol="page",
                         numFeatures=HASHED).transform(content).drop(*MEASURES, "vocabulary")


def _logit(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-9)), F.lit(1e-9))
    return F.log(p / (1 - p))


@dataclass(frozen=True)
class QualityModel:
    """Two fitted views with the line (slope, offset) that calibrates each, and
    the log odds of good quality among the labelled documents."""

    models: dict[str, LogisticRegressionModel]
    lines: dict[str, tuple[float, float]]
    prior: float

    def score(self, table: DataFrame) -> DataFrame:
        """``table`` with each view's calibrated probability of good quality
        (``p_content``, ``p_page``) and both together (``quality``)."""
        for view in VIEWS:
            slope, offset = self.lines[view]
            table = _probability(table, self.models[view], view).withColumn(
                f"odds_{view}", _logit(F.col(f"p_{view}")) * slope + offset)
        both = sum(F.col(f"odds_{view}") for view in VIEWS) - (len(VIEWS) - 1) * self.prior
        logistic = lambda odds: 1 / (1 + F.exp(-odds))
        return (table.withColumns({f"p_{view}": logistic(F.col(f"odds_{view}")) for view in VIEWS})
                .withColumn("quality", logistic(both)).drop(*[f"odds_{view}" for view in VIEWS]))


def _probability(table: DataFrame, model: LogisticRegressionModel, view: str) -> DataFrame:
    """``table`` with the model's probability of good quality as ``p_<view>``."""
    scored = model.setFeaturesCol(view).setProbabilityCol("_p").setRawPredictionCol("").setPredictionCol("").transform(table)
    return scored.withColumn(f"p_{view}", vector_to_array("_p")[1]).drop("_p")


def _fit(rows: DataFrame, features: str) -> LogisticRegressionModel:
    return LogisticRegression(featuresCol=features, labelCol="label", weightCol="weight", regParam=1e-4,
                              maxIter=25, family="binomial").fit(rows)


def co_train(measured: DataFrame, labels: DataFrame, rounds: int = ROUNDS) -> QualityModel | None:
    """The model learned from ``measures`` of documents and ``labels`` (``doc_id``,
    ``quality`` 0 or 1). Up to ``LABELLED`` labels, chosen by hash, take part, a fifth of them for
    calibration only; every other document may be labelled by the views. None
    if the labels don't hold both kinds of quality, in either part."""
    given = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
             .groupBy("doc_id").agg(F.min("quality").cast("double").alias("label")))
    if (n := given.count()) > LABELLED:
        chosen = F.pmod(F.xxhash64(F.lit("chosen"), "doc_id"), F.lit(1 << 30))
        given = given.where(chosen < int(0.9 * LABELLED / n * (1 << 30)))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    rows = views(stored(
        measured.select(F.col("doc.doc_id").alias("doc_id"), *MEASURES).join(F.broadcast(given), "doc_id", "left")
        .select(*MEASURES, "label", F.when(F.col("label").isNotNull(), held).alias("held"), F.lit(1.0).alias("weight")),
        "quality-training"))
    counts = {(r["held"], r["label"]): r["count"]
              for r in rows.where("label is not null").groupBy("held", "label").count().collect()}
    if len(counts) < 4:
        return None
    known, unknown = rows.where("not held"), rows.where("label is null")
    models = {view: _fit(known, view) for view in VIEWS}
    for _ in range(rounds):
        guessed = {}
        for view, other in (VIEWS, VIEWS[::-1]):
            p = F.col(f"p_{other}")
            guessed[view] = (_probability(unknown, models[other], other).where((p >= SURE) | (p <= 1 - SURE))
                             .withColumn("label", F.round(p)).withColumn("weight", F.lit(PSEUDO_WEIGHT)).select(known.columns))
        models = {view: _fit(known.unionByName(guessed[view]), view) for view in VIEWS}
    lines = {}
    for view in VIEWS:
        odds = _probability(rows.where("held"), models[view], view).withColumn("odds", _logit(F.col(f"p_{view}")))
        line = _fit(VectorAssembler(inputCols=["odds"], outputCol="own").transform(odds), "own")
        lines[view] = (float(line.coefficients[0]), float(line.intercept))
    good, bad = (sum(n for (_, label), n in counts.items() if label == kind) for kind in (1, 0))
    return QualityModel(models, lines, float(math.log(good / bad)))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc`` (all columns), ``p_content``, ``p_page``, ``quality`` and
    ``kept`` for every document, repeated rows included. Without labels of both
    kinds nothing can be learned: the scores are null and all are kept."""
    measured = stored(measures(docs), "quality-measures")
    return judge(measured, co_train(measured, labels))


def judge(measured: DataFrame, model: QualityModel | None) -> DataFrame:
    """Scores and verdict in place of the measures."""
    if model is None:
        nothing = {name: F.lit(None).cast("double") for name in (*[f"p_{view}" for view in VIEWS], "quality")}
        return measured.withColumns(nothing).withColumn("kept", F.lit(True)).drop(*MEASURES)
    return model.score(views(measured)).withColumn("kept", F.col("quality") >= KEPT_FROM).drop(*VIEWS)
