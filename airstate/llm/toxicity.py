"""Toxicity: a linear classifier on character n-grams, scaled by naive Bayes
log-count ratios.

A text is the set of its hashed character n-grams, in lower case and counted in
UTF-8 bytes. Each feature is scaled by the log of its share among toxic texts
over its share among the others; logistic regression then learns one weight per
scaled feature. Fitting uses a bounded sample of labelled documents; scoring
reads every whole text where it lies and moves no data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.llm.sampling import labelled_sample
from airstate.llm.text import text_or_empty

ORDERS = (4, 6, 8)
BITS = 20
#: Labelled documents per class that the classifier is fitted on.
TRAINING_ROWS = 2000
#: Standard errors by which log-count ratios are drawn towards 0.
CERTAINTY = 2.5
THRESHOLD = 0.3
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ToxicityModel:
    """Weight per feature (log-count ratio times learned weight) and the bias."""

    weights: np.ndarray
    bias: float


def ngram_features(text: str) -> np.ndarray:
    """Distinct hashed byte n-grams of the lower-case text between two spaces."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint64)
    found = []
    for order in ORDERS:
        size = len(data) - order + 1
        if size < 1:
            continue
        grams = np.full(size, order, dtype=np.uint64)
        for k in range(order):
            grams = (grams << np.uint64(8)) | data[k:k + size]
        found.append((grams * _MIX) >> np.uint64(64 - BITS))
    return np.unique(np.concatenate(found)).astype(np.int32) if found else np.empty(0, np.int32)


def _logistic(margin: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def log_count_ratios(features: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Per feature, the log of its share among toxic texts over its share among
    the others, drawn towards 0 by ``CERTAINTY`` standard errors so that n-grams
    seen too rarely to tell count for nothing."""
    counts = np.ones((2, 1 << BITS), dtype=np.float32)
    for found, side in zip(features, toxic):
        counts[side][found] += 1
    sizes = np.bincount(toxic, minlength=2) + 2
    ratio = np.log(counts[1] / sizes[1]) - np.log(counts[0] / sizes[0])
    slack = CERTAINTY * np.sqrt(1 / counts[0] + 1 / counts[1])
    return np.sign(ratio) * np.maximum(np.abs(ratio) - slack, 0)


def fit(texts: list[str], toxic: np.ndarray, prior: float, rounds: int = 60, penalty: float = 1e-3) -> ToxicityModel:
    """Logistic regression on the scaled features of texts labelled 0 or 1, by
    gradient descent with adaptive steps. ``prior`` is the share of toxic
    documents to expect when scoring, since the sample may be balanced."""
    features = [ngram_features(t) for t in texts]
    ratio = log_count_ratios(features, toxic).astype(np.float32)
    features = [f[ratio[f] != 0] for f in features]
    rows = np.repeat(np.arange(len(texts)), [len(f) for f in features])
    used, index = np.unique(np.concatenate([*features, np.empty(0, np.int32)]), return_inverse=True)
    scale = ratio[used]
    learned, moment, speed, bias = np.zeros(len(used)), np.zeros(len(used)), np.zeros(len(used)), 0.0
    weight = 0.5 / np.maximum(1, np.bincount(toxic, minlength=2))[toxic]
    for step in range(1, rounds + 1):
        margin = np.bincount(rows, (learned * scale)[index], len(texts)) + bias
        error = weight * (_logistic(margin) - toxic)
        gradient = np.bincount(index, error[rows], len(used)) * scale + penalty * learned
        moment = 0.9 * moment + 0.1 * gradient
        speed = 0.99 * speed + 0.01 * gradient**2
        learned -= 0.02 * (moment / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-4)
        bias -= 0.5 * error.sum()
    weights = np.zeros(1 << BITS, np.float32)
    weights[used] = learned * scale
    odds = np.clip(prior, 1e-6, 1 - 1e-6)
    return ToxicityModel(weights, float(bias + np.log(odds / (1 - odds))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``max_rows`` documents of each class of ``labels``
    (``doc_id``, ``toxic``). Without labelled documents every text scores 0.5;
    with one class only, scores lean to that class."""
    sample = labelled_sample(docs, labels, "toxic", max_rows).toPandas()
    shares = {r["toxic"]: r["count"] for r in labels.where("toxic is not null").groupBy("toxic").count().collect()}
    total = sum(shares.values())
    prior = shares.get(1, 0) / total if total else 0.5
    return fit(list(sample["text"]), sample["toxic"].to_numpy(dtype=np.int64), prior)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Probability that a text is toxic."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([float(_logistic(model.weights[ngram_features(t)].sum(dtype=np.float64) + model.bias))
                             for t in texts], dtype="float64")

    return score(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """All columns of ``docs`` plus ``toxicity`` (0 to 1) and ``is_toxic``
    (score at least ``threshold``), which replace columns of these names. Null
    and empty texts get the score of a text without n-grams. Equal texts score
    equally; an empty table gives no rows."""
    return (docs.withColumn("toxicity", toxicity_score(model, text_or_empty()))
            .withColumn("is_toxic", F.col("toxicity") >= threshold))
