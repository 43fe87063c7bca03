"""Quality of web text, learnt from trusted good examples and unlabelled text.

Positive-unlabelled learning: the classifier never sees a bad example as such.  The risk on unlabelled text,
less the share that good text has in it by the class prior, stands for the risk on bad text; where that
difference falls below zero the network has begun to memorise, and the step is turned round (the non-negative
risk estimator).  Inputs are measures of the style of a whole text: kinds of characters, repetition, length.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.sources.tables import load

LEARNING_ROWS = 20_000
GOOD_FROM = 0.7
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\t\r", ".,;:'\"-()", "!?", "|<>{}[]\\/", "*$#%&@^~_=+")
KIND_OF_BYTE = np.full(256, len(KINDS), "uint8")
for number, characters in enumerate(KINDS):
    KIND_OF_BYTE[list(characters.encode())] = number


def style(text: str | None) -> np.ndarray:
    """Measures of one whole text; NULL counts as empty."""
    raw = (text or "").encode()
    words = (text or "").split()
    n, m = max(len(raw), 1), max(len(words), 1)
    shares = np.bincount(KIND_OF_BYTE[np.frombuffer(raw, "uint8")], minlength=len(KINDS) + 1) / n
    return np.array([*np.sqrt(shares), len(set(words)) / m, min(len(zlib.compress(raw, 1)) / n, 1.5),
                     min(n / m, 50) / 10, np.log1p(m)])


@dataclass
class QualityModel:
    """A network with one hidden layer over standardised measures, and the scale that turns its output into a probability."""

    mean: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    out: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)

    def raw(self, measures: np.ndarray) -> np.ndarray:
        return layers(self.hidden, self.out, (measures - self.mean) / self.spread)[1]

    def score(self, texts: pd.Series) -> np.ndarray:
        measures = np.array([style(t) for t in texts]).reshape(-1, len(self.mean))
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * self.raw(measures) + self.scale[1], -30, 30)))

    def column(self, text: Column) -> Column:
        """Score from 0 to 1 of a text column."""
        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            return pd.Series(self.score(texts))

        return score(text)


def layers(hidden: np.ndarray, out: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inner = np.tanh(x @ hidden[:-1] + hidden[-1])
    return inner, inner @ out[:-1] + out[-1]


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, width: int = 16, steps: int = 1500,
        batch: int = 1024, rate: float = 0.01) -> QualityModel:
    """Minimise the non-negative unbiased risk with the sigmoid loss, by Adam."""
    rng = np.random.default_rng(0)
    mean, spread = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    good, unlabelled = (good - mean) / spread, (unlabelled - mean) / spread
    weights = [rng.normal(0, 0.3, (good.shape[1] + 1, width)), rng.normal(0, 0.3, width + 1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]

    def slopes(x: np.ndarray, pull: np.ndarray, inner: np.ndarray) -> list[np.ndarray]:
        back = np.outer(pull, weights[1][:-1]) * (1 - inner ** 2)
        return [np.vstack([x.T @ back, back.sum(0)]), np.append(inner.T @ pull, pull.sum())]

    for step in range(1, steps + 1):
        p, u = good[rng.integers(0, len(good), batch)], unlabelled[rng.integers(0, len(unlabelled), batch)]
        (inner_p, out_p), (inner_u, out_u) = layers(*weights, p), layers(*weights, u)
        as_bad_p, as_bad_u = (1 / (1 + np.exp(-np.clip(z, -30, 30))) for z in (out_p, out_u))
        bad_risk = as_bad_u.mean() - prior * as_bad_p.mean()
        steep_p, steep_u = as_bad_p * (1 - as_bad_p) / batch, as_bad_u * (1 - as_bad_u) / batch
        of_good = slopes(p, -prior * steep_p, inner_p)
        of_bad = [a - prior * b for a, b in zip(slopes(u, steep_u, inner_u), slopes(p, steep_p, inner_p))]
        change = [a + b for a, b in zip(of_good, of_bad)] if bad_risk >= 0 else [-b for b in of_bad]
        for w, m, v, g in zip(weights, first, second, change):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(mean, spread, *weights)


def calibrated(model: QualityModel, measures: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Fit the scale of the score to labelled rows by logistic regression (Newton's method, slightly damped)."""
    x = np.column_stack([model.raw(measures), np.ones(len(labels))])
    scale = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ scale, -30, 30)))
        slope = x.T @ (labels - p) - 0.01 * scale
        scale = scale + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
    model.scale = (float(scale[0]), float(scale[1]))
    return model


def held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = LEARNING_ROWS) -> QualityModel:
    """Fit a model to at most ``rows`` labelled and ``rows`` unlabelled documents outside the held-out quarter.

    Both samples are taken by a hash of ``doc_id``.  Documents labelled both ways are left out.  The class prior
    is the share of good documents among the labelled ones.  Without any good document every score is 0.5.
    """
    def sample(ids: DataFrame) -> DataFrame:
        return F.broadcast(ids.where(~held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))

    measures = F.udf(lambda text: style(text).tolist(), "array<double>", useArrow=True)("text").alias("measures")
    sure = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("_most"))
    known = (docs.join(sample(sure.where("quality = _most").select("doc_id", "quality")), "doc_id")
             .select(measures, "quality").toPandas())
    web = docs.join(sample(docs.select("doc_id").distinct()), "doc_id", "left_semi").select(measures).toPandas()
    x, y = np.array(known["measures"].tolist()), known["quality"].to_numpy(float)
    if not y.any():
        width = len(style(""))
        return QualityModel(np.zeros(width), np.ones(width), np.zeros((width + 1, 1)), np.zeros(2))
    return calibrated(fit(x[y == 1], np.array(web["measures"].tolist()), float(y.mean())), x, y)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score of every row of ``docs`` (``doc_id``, ``text``): doc_id, held_out, score, predicted (1 from 0.7)."""
    score = learn_quality(docs, labels).column(F.col("text"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` with a score of 0.7 or more."""
    return docs.where(learn_quality(docs, labels).column(F.col("text")) >= GOOD_FROM)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of the whole ``documents`` table, learnt from ``labels``."""
    return score_documents(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"))
