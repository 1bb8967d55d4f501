"""Text quality by regularised quadratic discriminant analysis.

Each class of labelled documents is a normal distribution over transformed
text statistics, with a covariance shrunk towards a common, diagonal one.  The
score compares the two log densities, which are squared Mahalanobis distances
taken with cached Cholesky factors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from recordlens.llm.labelled import labelled_sample, measured, scored, sums, word_codes
from recordlens.session import read_table

FOLDS, HELD_OUT, THRESHOLD = 4, 2, 0.7
SAMPLE = 20_000


def _byte_classes() -> np.ndarray:
    """1: capital, 2: digit, 3: sentence punctuation, 4: other symbol, 5: line end."""
    kinds = np.zeros(256, dtype=np.uint8)
    for b in range(33, 127):
        c = chr(b)
        kinds[b] = 1 if c.isupper() else 2 if c.isdigit() else 0 if c.isalpha() else 3 if c in ".,;:?'\"()-" else 4
    kinds[10] = 5
    return kinds


_CLASSES = _byte_classes()


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Per text, as logarithms of smoothed ratios: capitals, digits,
    punctuation, other symbols and line ends by byte, words that repeat the one
    before, words seen earlier in the text; then word length and word count."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    kinds, ends = _CLASSES[data], offsets - offsets[0]
    size = np.diff(ends)
    shares = [np.log((sums(kinds == k, ends) + 0.5) / (size + 50)) for k in range(1, 6)]
    words, codes, starts = word_codes(texts)
    count = np.diff(starts)
    text = np.repeat(np.arange(len(count)), count)
    again = np.zeros(len(codes), dtype=bool)
    again[1:] = (codes[1:] == codes[:-1]) & (text[1:] == text[:-1])
    different = np.bincount(np.unique(text * (len(words) + 1) + codes) // (len(words) + 1), minlength=len(count))
    shares.append(np.log((sums(again, starts) + 0.5) / (count + 10)))
    shares.append(np.log((count - different + 1) / (count + 10)))
    return np.column_stack((*shares, np.log((size + 5) / (count + 1)), np.log(count + 1)))


@dataclass
class Discriminant:
    """Two normal densities over standardised statistics."""

    center: np.ndarray
    scale: np.ndarray
    means: list[np.ndarray]
    factors: list[np.ndarray]
    offsets: list[float]

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, shrinkage: float = 0.1) -> Discriminant:
        center, scale = x.mean(0), x.std(0) + 1e-6
        z = (x - center) / scale
        means, factors, offsets = [], [], []
        for k in (0, 1):
            own = z[y == k]
            mean = own.mean(0)
            spread = (own - mean).T @ (own - mean) / len(own)
            weight = max(shrinkage, z.shape[1] / (z.shape[1] + len(own)))
            factor = np.linalg.cholesky((1 - weight) * spread + weight * np.eye(z.shape[1]) * max(np.trace(spread) / z.shape[1], 1e-3))
            means.append(mean)
            factors.append(np.linalg.inv(factor))
            offsets.append(float(np.log(len(own) / len(z)) - np.log(np.diag(factor)).sum()))
        return cls(center, scale, means, factors, offsets)

    def score(self, x: np.ndarray) -> np.ndarray:
        z = (x - self.center) / self.scale
        density = [o - 0.5 * (((z - m) @ f.T) ** 2).sum(1) for m, f, o in zip(self.means, self.factors, self.offsets)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -30, 30)))


def quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every document; ``predicted`` is 1 (good) from a score of 0.7.

    The densities are fitted to up to ``sample`` documents that ``labels``
    marks in ``quality``, outside the held-out fold.  NULL texts are scored as
    empty ones.  With fewer than two labels of either kind every score is the
    share of good labels, or 0 without labels.
    """
    known = labelled_sample(docs, labels, "quality", FOLDS, HELD_OUT, sample, doc_id, text)
    x, y = measured(known, text_statistics)
    model = Discriminant.fit(x, y) if 2 <= y.sum() <= len(y) - 2 else None
    flat = float(y.mean()) if len(y) else 0.0

    def score(texts: pa.Array) -> np.ndarray:
        return model.score(text_statistics(texts)) if model else np.full(len(texts), flat)

    return scored(docs, score, FOLDS, HELD_OUT, THRESHOLD, doc_id, text)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every row of the table ``documents``, learned from ``labels``."""
    return quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
