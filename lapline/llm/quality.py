"""Learn text quality from trusted good texts and unlabelled ones.

Bad web text has no end of kinds, so the model sees none of it as such. It
learns from texts marked good and from a sample of the whole corpus, of which
an estimated share is good too. The risk of calling unlabelled text bad, less
the part that good texts explain, estimates the risk on bad texts; it is kept
from falling below zero, where a model only memorises.

Texts are described by a few ratios, of which the model takes a weighted sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from math import log1p, sqrt
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

#: Most rows of each kind that are brought to the driver to fit the model.
SAMPLE_ROWS = 20_000
#: Weight of the squared weights in the risk.
PENALTY = 1e-6
#: Characters whose share of a text is a feature.
CHARACTERS = {
    "symbols": b"#$%&*=<>{}[]~^_\\",
    "bars": b"|",
    "exclamations": b"!?",
    "digits": b"0123456789",
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "stops": b".,;:",
}
FEATURES = [*CHARACTERS, "word length", "words", "different words", "repeated words"]


def text_features(text: str | None) -> list[float]:
    """Ratios that tell prose from lists, symbols, shouting and repetition; all 0 for an empty text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    shares = [sqrt((len(data) - len(data.translate(None, c))) / len(data)) for c in CHARACTERS.values()]
    repeated = sum(map(eq, words, islice(words, 1, None))) / len(words)
    return [*shares, log1p(len(data) / len(words)), log1p(len(words)), len(set(words)) / len(words), sqrt(repeated)]


@F.arrow_udf(ArrayType(DoubleType()))
def _features(texts: pa.Array) -> pa.Array:
    return pa.array(map(text_features, texts.to_pylist()), pa.list_(pa.float64()))


@dataclass
class QualityModel:
    """A weight for each feature."""

    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Chance of a good text for each row."""
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.bias, -30, 30)))


#: Where there is nothing to learn from, every text scores 0.5.
UNDECIDED = QualityModel(np.zeros(len(FEATURES)), 0.0)


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 3000, rate: float = 0.1) -> QualityModel:
    """Minimise the non-negative risk of a logistic model.

    ``prior`` is the share of good texts among the unlabelled ones. Where the
    estimated risk on bad texts falls below zero, a step goes the other way.
    """
    middle, spread = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    add_one = lambda x: np.column_stack([np.clip((x - middle) / spread, -8, 8), np.ones(len(x))])
    p, u = add_one(good), add_one(unlabelled)
    w, first, second = np.zeros(p.shape[1]), np.zeros(p.shape[1]), np.zeros(p.shape[1])
    chance = lambda x: 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
    for step in range(1, steps + 1):
        of_p, of_u = chance(p), chance(u)
        bad_risk = -np.log1p(-np.minimum(of_u, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(of_p, 1 - 1e-12)).mean()
        bad_slope = of_u @ u / len(u) - prior * (of_p @ p) / len(p)
        slope = -bad_slope if bad_risk < 0 else bad_slope + prior * ((of_p - 1) @ p) / len(p)
        slope = slope + PENALTY * np.append(w[:-1], 0)
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w = w - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    weights = w[:-1] / spread
    return QualityModel(weights, float(w[-1] - weights @ middle))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit the model on ``docs`` (doc_id, text), with ``labels`` (doc_id, quality: 1 is good).

    At most about ``sample_rows`` good texts and as many unlabelled ones are
    used, chosen by a hash of their ids. The share of good texts is estimated
    from the labels. Without good labels or documents there is nothing to learn
    from, and the result is ``UNDECIDED``.
    """
    labels = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    labelled, good = labels.agg(F.count("*"), F.count_if(F.col("quality") == 1)).first()
    documents = docs.count()
    if not good or not documents:
        return UNDECIDED
    drawn = lambda total, salt: F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(1_000_000)) < 1_000_000 * sample_rows / total
    trusted = F.broadcast(labels.where((F.col("quality") == 1) & drawn(good, 1)).select("doc_id", F.lit(True).alias("good")).distinct())
    rows = docs.select("doc_id", "text").join(trusted, "doc_id", "left").withColumn("drawn", drawn(documents, 2)).where("good or drawn")
    sample = rows.select("good", "drawn", _features("text").alias("features")).toPandas()
    features = np.array(sample["features"].tolist(), float)
    is_good, is_drawn = sample["good"].notna().to_numpy(), sample["drawn"].fillna(False).to_numpy(bool)
    if not is_good.any() or not is_drawn.any():
        return UNDECIDED
    return fit(features[is_good], features[is_drawn], good / labelled)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Chance that each text is good; NULL texts score as empty ones."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            features = np.array([text_features(t) for t in texts.to_pylist()], float).reshape(-1, len(FEATURES))
            yield pa.array(model.score(features))

    return score(text)
