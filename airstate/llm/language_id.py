"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. Three letters in a row are
bound into one vector: the first letter's vector rotated by two places, the
second's rotated by one and the third's as it is, multiplied element by element.
A text's profile bundles (adds) the vectors of all its trigrams; a language's
prototype bundles the profiles of its training texts. A text gets the language
whose prototype has the highest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.llm.sampling import labelled_sample

DIMENSIONS = 1024
#: Training texts per language.
TRAINING_ROWS = 2000
UNKNOWN = "und"
_SYMBOLS = 4096
_NOT_LETTERS = regex.compile(r"\P{L}+")


class Profiler:
    """Computes profiles. Code points share ``_SYMBOLS`` letter vectors, which
    bounds memory for any script."""

    def __init__(self, seed: int = 7):
        letters = np.random.default_rng(seed).integers(0, 2, (_SYMBOLS, DIMENSIONS), dtype=np.int8) * 2 - 1
        self.third = letters.astype(np.int8)
        self.second = np.roll(self.third, 1, axis=1)
        self.first = np.roll(self.third, 2, axis=1)

    def __call__(self, text: str) -> np.ndarray | None:
        """Unit-length profile of all trigrams, or None without a letter. Runs of
        other characters count as one blank; a blank also starts and ends a text."""
        letters = _NOT_LETTERS.sub(" ", text.lower()).strip()
        if not letters:
            return None
        codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.int64) % _SYMBOLS
        grams, counts = np.unique((codes[:-2] * _SYMBOLS + codes[1:-1]) * _SYMBOLS + codes[2:], return_counts=True)
        profile = np.zeros(DIMENSIONS, np.float32)
        for i in range(0, len(grams), 4096):
            part = grams[i:i + 4096]
            bound = self.first[part // _SYMBOLS**2] * self.second[part // _SYMBOLS % _SYMBOLS] * self.third[part % _SYMBOLS]
            profile += counts[i:i + 4096].astype(np.float32) @ bound.astype(np.float32)
        return profile / max(float(np.linalg.norm(profile)), 1e-9)


def fit_languages(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> dict[str, np.ndarray]:
    """Prototype per language of ``labels`` (``doc_id``, ``lang``), from at most
    ``max_rows`` texts each. Profiles are bundled where the texts are; only the
    prototypes reach the driver."""
    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        profiler = Profiler()
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                if (profile := profiler(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + profile
        if sums:
            yield pd.DataFrame({"lang": list(sums), "profile": [v.tolist() for v in sums.values()]})

    parts = labelled_sample(docs, labels, "lang", max_rows).mapInPandas(bundle, "lang string, profile array<double>")
    sums = (parts.select("lang", F.posexplode("profile").alias("place", "value"))
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value")))["value"].alias("profile")))
    bundles = {r["lang"]: np.array(r["profile"]) for r in sums.collect()}
    return {lang: v / max(float(np.linalg.norm(v)), 1e-9) for lang, v in sorted(bundles.items())}


def language(prototypes: dict[str, np.ndarray], text: Column) -> Column:
    """Struct of ``lang_pred`` and ``score`` (the cosine, 0 at least) for every
    whole text. ``und`` with score 0 if the text is null or has no letter, or if
    no language was learned. On equal cosines the first language by name wins."""
    names = list(prototypes)
    table = np.array([prototypes[n] for n in names], dtype=np.float32).reshape(len(names), DIMENSIONS)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        profiler = Profiler()
        for texts in batches:
            found = []
            for text in texts:
                profile = profiler(text) if text and names else None
                if profile is None:
                    found.append((UNKNOWN, 0.0))
                else:
                    cosines = table @ profile
                    best = int(cosines.argmax())
                    found.append((names[best], float(min(1.0, max(0.0, cosines[best])))))
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    return predict(text)
