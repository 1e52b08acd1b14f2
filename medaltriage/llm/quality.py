"""Text quality classifier learned from trusted positives and unlabelled text.

Positive-unlabelled learning needs no examples of bad text: the risk on negatives is the risk
on unlabelled text less the positives' part of it, which the class prior gives.  That
difference can fall below zero once a model overfits, so it is held at zero (the non-negative
estimator), and steps that would push it lower are undone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medaltriage.llm.shingles import word_hashes

#: Most documents of each kind (trusted positive, unlabelled) that the model is fitted on.
FITTED_ROWS = 10_000
BINS = 12
FEATURES = 15
SYMBOLS = "!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~"


def text_features(text: str | None) -> np.ndarray:
    """How a whole text is written, whatever its language: shares of character classes, word
    and line shapes, and repetition.  An empty text has all zeros."""
    data = (text or "").encode("utf-8", "surrogatepass")
    if not data.strip():
        return np.zeros(FEATURES)
    counts = np.zeros(256, dtype=np.int64)
    for at in range(0, len(data), 1 << 20):
        counts += np.bincount(np.frombuffer(data, np.uint8, min(1 << 20, len(data) - at), at), minlength=256)
    words, lines = word_hashes(data), data.split(b"\n")
    total, number = len(data), max(len(words), 1)
    symbols = counts[[ord(c) for c in SYMBOLS]]
    letters = counts[65:91].sum() + counts[97:123].sum() + counts[128:].sum()
    distinct = len(np.unique(words)) / number
    return np.array([
        np.log1p(number), letters / number, counts[65:91].sum() / max(letters, 1), symbols.sum() / number,
        symbols.max() / number, np.count_nonzero(symbols > 0.02 * number), (counts[44] + counts[46]) / number,
        counts[48:58].sum() / total, counts[128:].sum() / total, distinct, distinct * np.log1p(number),
        len(set(lines)) / len(lines), total / len(lines) ** 0.5 / 100, number / len(lines),
        np.count_nonzero(words[1:] == words[:-1]) / number])


def with_text_column(documents: DataFrame, name: str, kind: str, fn, rows: int = 1_000) -> DataFrame:
    """(doc_id, name): ``fn`` of the stacked features of each slice of texts."""
    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                some = batch.slice(at, rows)
                found = fn(np.stack([text_features(t.as_py()) for t in some.column("text")]))
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), pa.array(list(found))], ["doc_id", name])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(over, f"doc_id long, {name} {kind}")


class QualityModel:
    """An additive model: one weight for each range of each feature."""

    def __init__(self, edges: np.ndarray) -> None:
        self.edges = edges
        self.weights = np.zeros(edges.shape[0] * (BINS + 1) + 1)

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Positions of the weights that apply to each row."""
        ranges = (features[:, :, None] > self.edges).sum(axis=2) + np.arange(len(self.edges)) * (BINS + 1)
        return np.column_stack([ranges, np.full(len(features), len(self.weights) - 1)])

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weights[self.inputs(features)].sum(axis=1), -30, 30)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float,
                            rounds: int = 1_500, rate: float = 0.05) -> QualityModel:
    """Minimises the non-negative risk of the logistic loss with Adam steps on all rows."""
    edges = np.quantile(unlabelled, np.linspace(0, 1, BINS + 2)[1:-1], axis=0).T
    model = QualityModel(edges)
    good, mixed, size = model.inputs(positive), model.inputs(unlabelled), len(model.weights)
    first, second = np.zeros(size), np.zeros(size)
    spread = lambda at, slope: np.bincount(at.ravel(), np.repeat(slope, at.shape[1]), size) / len(at)
    for step in range(1, rounds + 1):
        p, u = (1 / (1 + np.exp(-model.weights[x].sum(axis=1))) for x in (good, mixed))
        on_negatives = prior * np.log1p(-np.minimum(p, 1 - 1e-12)).mean() - np.log1p(-np.minimum(u, 1 - 1e-12)).mean()
        negative = spread(mixed, u) - prior * spread(good, p)
        slope = prior * spread(good, p - 1) + negative if on_negatives >= 0 else -negative
        slope += 1e-5 * model.weights
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        model.weights -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return model


def held_out(doc_id: str) -> Column:
    """The fifth of all ids that takes no part in learning."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def learn_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fits the model on texts whose ``labels.quality`` is 1 and on any other texts, none of
    them held out.

    Both kinds are samples of at most ``FITTED_ROWS`` documents, chosen by a hash of the id.
    The class prior is estimated as the share of 1 among the labels.  Without positives the
    model gives every text 0.5."""
    known, unlabelled = (rows.filter(~F.coalesce(held_out("doc_id"), F.lit(True))) for rows in (labels, documents))
    prior = known.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0] or 0.5
    sampled = lambda rows: F.broadcast(rows.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(FITTED_ROWS))
    features = [np.array([r.features for r in with_text_column(
        documents.join(sampled(rows), "doc_id", "left_semi"), "features", "array<double>", lambda x: x).collect()])
        for rows in (known.filter("quality = 1"), unlabelled)]
    if not all(map(len, features)):
        return QualityModel(np.zeros((FEATURES, BINS)))
    return fit_positive_unlabelled(*features, prior=min(prior, 0.99))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score): how likely each whole text is good.  Null and empty texts have a
    score as well."""
    return with_text_column(documents, "score", "double", model.score)


def keep_good(documents: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """The documents that score ``threshold`` or more, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                features = np.stack([text_features(t.as_py()) for t in batch.column("text")])
                yield batch.filter(pa.array(model.score(features) >= threshold))

    return documents.mapInArrow(keep, documents.schema)


def quality_scores(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Per document: doc_id, held_out, score and predicted (1 from ``threshold`` on).  Nothing
    is learned from held-out documents."""
    scored = score_quality(documents, learn_quality(documents, labels))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
