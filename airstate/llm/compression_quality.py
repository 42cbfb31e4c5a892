"""Quality classifier by compression.

Two zstandard dictionaries are trained on labelled text, one on good and one on
bad documents. A text like the good ones compresses better with the good
dictionary. It is compressed in short blocks, so that its own repetitions do not
hide what it shares with either dictionary. The difference of both compressed
sizes over the size of the text is turned into a probability by logistic
calibration on labelled documents that the dictionaries have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.llm.sampling import labelled_sample

#: Labelled documents per class that the dictionaries and the calibration use.
TRAINING_ROWS = 3000
DICTIONARY_BYTES = 112_640
BLOCK_BYTES = 512
#: Blocks that a dictionary is trained on.
MAX_BLOCKS = 6000
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Dictionary contents and the calibration: probability of good quality is
    the logistic function of ``slope * difference + offset``."""

    good: bytes
    bad: bytes
    slope: float
    offset: float


class SizeDifference:
    """Normalised difference of a text's compressed sizes under two dictionaries."""

    def __init__(self, good: bytes, bad: bytes):
        self.compressors = []
        for content in (good, bad):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(
                dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False))

    def __call__(self, text: str) -> float:
        """Negative for texts like the bad ones, positive for texts like the
        good ones, 0 for an empty text."""
        data = text.encode("utf-8", "replace")
        good, bad = (
            sum(len(c.compress(data[i:i + BLOCK_BYTES])) for i in range(0, len(data), BLOCK_BYTES))
            for c in self.compressors)
        return (bad - good) / len(data) if data else 0.0


def _dictionary(texts: list[str]) -> bytes:
    """A dictionary trained on blocks drawn from the texts, or the blocks
    themselves where there is too little text to train on."""
    encoded = (t.encode("utf-8", "replace") for t in texts)
    blocks = [data[i:i + BLOCK_BYTES] for data in encoded for i in range(0, len(data), BLOCK_BYTES)]
    drawn = [blocks[i] for i in np.random.default_rng(0).permutation(len(blocks))[:MAX_BLOCKS]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, drawn, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(drawn)[:DICTIONARY_BYTES].ljust(8)


def calibrate(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic regression by Newton's method. Both classes
    weigh the same, whatever their numbers."""
    if len(x) == 0:
        return 0.0, 0.0
    design, beta = np.column_stack([x / 0.01, np.ones(len(x))]), np.zeros(2)
    weight = (len(y) / 2 / np.maximum(1, np.bincount(y, minlength=2)))[y]
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = (design * (weight * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        beta += np.clip(np.linalg.solve(hessian, design.T @ (weight * (y - p)) - 0.1 * beta), -2, 2)
    return float(beta[0] / 0.01), float(beta[1])


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on at most ``max_rows`` documents of each class of ``labels``
    (``doc_id``, ``quality``): half for the dictionaries, half for the
    calibration. Without labelled documents every text scores 0.5."""
    sample = labelled_sample(docs, labels, "quality", max_rows).toPandas()
    texts, good = list(sample["text"]), sample["quality"].to_numpy(dtype=np.int64)
    half = np.arange(len(texts)) % 2 == 0
    model = QualityModel(
        _dictionary([t for t, g, h in zip(texts, good, half) if g == 1 and h]),
        _dictionary([t for t, g, h in zip(texts, good, half) if g == 0 and h]), 0.0, 0.0)
    difference = SizeDifference(model.good, model.bad)
    slope, offset = calibrate(np.array([difference(t) for t, h in zip(texts, half) if not h]), good[~half])
    return QualityModel(model.good, model.bad, slope, offset)


def quality_score(model: QualityModel, text: Column) -> Column:
    """Probability that a text is of good quality. Every whole text is read;
    an empty text gets the score of one that resembles neither side."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        difference = SizeDifference(model.good, model.bad)
        for texts in batches:
            margin = np.array([model.slope * difference(t) + model.offset for t in texts], dtype="float64")
            yield pd.Series(1 / (1 + np.exp(-np.clip(margin, -500, 500))))

    return score(text)
