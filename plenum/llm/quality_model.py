"""Quality scores from a model that learns from good documents and unlabelled text.

Trusted good documents are the positives; everything else is unlabelled web
text, good and bad.  With the share of good documents in it, the class prior, the
risk on the unseen bad ones can be written as the risk of calling all unlabelled
text bad, less what its good part adds to that.  That difference cannot truly be
negative, so where it falls below zero it is raised again instead of fitted.
The prior is estimated first: above some score nearly all text is good, and there
the unlabelled share divided by the share of positives is smallest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from .batches import text_slices

#: About so many good and so many unlabelled documents are learned from, chosen by a hash of their id.
LEARNED_DOCS = 5000
GOOD_SCORE = 0.3
#: Steps of the fit are few and short: an estimated prior that is a little too high would let a longer fit accept everything.
STEPS, RATE, SHRINKAGE = 400, 0.02, 1e-4
#: Share of the positives that must lie above a score for the prior to be read there.
LEAST_ABOVE = 0.2

#: Kinds of bytes: every ASCII sign that marks up, separates or ends text is one of its own.
SIGNS = b" \n\t.,;:!?'\"-()[]{}<>|/\\#$%&*=+_@~^`"
DIGIT, CAPITAL, SMALL, OTHER, CONTROL = range(len(SIGNS), len(SIGNS) + 5)
KINDS = len(SIGNS) + 5


def _kind(byte: int) -> int:
    char = chr(byte)
    if byte >= 128:
        return OTHER
    if byte in SIGNS:
        return SIGNS.index(byte)
    return DIGIT if char.isdigit() else CAPITAL if char.isupper() else SMALL if char.islower() else CONTROL


KIND_OF = np.array([_kind(byte) for byte in range(256)], np.int64)
MEASURES = 4
FEATURES = KINDS * KINDS + MEASURES


def features(text: str) -> np.ndarray:
    """Roots of how often each kind of byte follows each other one, and how varied words, word runs and lines are."""
    data = text.encode("utf-8", "surrogatepass")
    out = np.zeros(FEATURES, np.float32)
    kinds = KIND_OF[np.frombuffer(b"\n" + data + b"\n", np.uint8)]
    out[: KINDS * KINDS] = np.sqrt(np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS) / (len(kinds) - 1))
    words, lines = data.split(), data.split(b"\n")
    runs = max(1, len(words) - 2)
    out[-MEASURES:] = (
        len(set(words)) / max(1, len(words)),
        len(set(zip(words, words[1:], words[2:]))) / runs if len(words) > 2 else 1,
        len(set(lines)) / len(lines),
        1 / (1 + len(words)),
    )
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    weights: np.ndarray
    offset: float
    prior: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(rows @ self.weights + self.offset)

    @staticmethod
    def fit(good: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
        """Estimate the prior with a first model on one half of the rows, then fit the model with it on all."""
        if not len(good) or not len(unlabelled):
            return QualityModel(np.zeros(FEATURES, np.float32), 0.0, 0.5)
        first = _minimised(good[::2], unlabelled[::2], 0.5)
        prior = _class_prior(first.scores(good[1::2]), first.scores(unlabelled[1::2]))
        return _minimised(good, unlabelled, prior)


def _class_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The least ratio, over all scores, of the unlabelled rows to the good rows above it, with room for chance."""
    if not len(good) or not len(unlabelled):
        return 0.5
    cuts = np.sort(good)[: max(1, int(len(good) * (1 - LEAST_ABOVE)))]
    above_good = 1 - np.searchsorted(np.sort(good), cuts) / len(good)
    above_all = 1 - np.searchsorted(np.sort(unlabelled), cuts) / len(unlabelled)
    chance = np.sqrt(1 / len(good)) + np.sqrt(1 / len(unlabelled))
    best = np.argmin((above_all + chance) / above_good)
    return float(np.clip(above_all[best] / above_good[best], 0.01, 0.99))


def _minimised(good: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Least non-negative risk with logistic losses, by gradient steps of adapted length."""
    seen = np.flatnonzero(unlabelled.any(axis=0) | good.any(axis=0))
    center = unlabelled[:, seen].mean(axis=0)
    good, unlabelled = good[:, seen] - center, unlabelled[:, seen] - center
    parameters = np.zeros(len(seen) + 1, np.float32)
    mean, spread = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, STEPS + 1):
        on_good, on_all = (rows @ parameters[:-1] + parameters[-1] for rows in (good, unlabelled))
        bad_risk = np.logaddexp(0, on_all).mean() - prior * np.logaddexp(0, on_good).mean()
        if bad_risk < 0:
            slope = prior * _gradient(good, _sigmoid(on_good)) - _gradient(unlabelled, _sigmoid(on_all))
        else:  # both risks; what the good rows add to them differs by one for each
            slope = _gradient(unlabelled, _sigmoid(on_all)) - prior * _gradient(good, np.ones_like(on_good))
        slope[:-1] += SHRINKAGE * parameters[:-1]
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope**2
        parameters -= (RATE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    weights = np.zeros(FEATURES, np.float32)
    weights[seen] = parameters[:-1]
    return QualityModel(weights, float(parameters[-1] - center @ parameters[:-1]), prior)


def _gradient(rows: np.ndarray, errors: np.ndarray) -> np.ndarray:
    return np.append(errors @ rows, errors.sum()) / len(rows)


def _measured(rows: DataFrame) -> np.ndarray:
    """Features of the rows' texts, measured in tasks and sorted, so that any order of the rows gives the same model."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays([pa.array([features(text).tobytes() for text in texts], pa.binary())], names=["features"])

    found = rows.select("text").mapInArrow(measure, "features binary").toArrow()["features"].to_pylist()
    return np.frombuffer(b"".join(sorted(found)), np.float32).reshape(-1, FEATURES)


def _sampled(rows: DataFrame) -> DataFrame:
    """About ``LEARNED_DOCS`` of the rows, chosen by a hash of doc_id, and never more than twice as many."""
    share = LEARNED_DOCS / max(1, rows.count())
    draw = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)) / 1_000_000
    return rows.where(draw < share).limit(2 * LEARNED_DOCS)


def learn(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """The model of good text from documents (doc_id, text) and their labels (doc_id, quality).

    Documents labelled 1 are the positives; all documents, whatever their
    label, are the unlabelled text.  Rows without an id or text teach nothing.
    Only the features of about ``LEARNED_DOCS`` documents of each kind reach
    the caller's process.  Without good or without any documents every score is 0.5.
    """
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    good = docs.join(labels.where("quality = 1").select("doc_id"), "doc_id", "left_semi")
    return QualityModel.fit(_measured(_sampled(good)), _measured(_sampled(docs)))


def quality_score(text: str, model: QualityModel) -> Column:
    """Score of column ``text``, from 0 to 1; NULL is scored as empty."""
    from pyspark.sql import SparkSession

    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.arrow_udf(DoubleType())
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [shared.value.scores(np.stack([features(text) for text in texts])) for texts in text_slices(column)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score(F.col(text))


def held_out() -> Column:
    """True for the fifth of documents, by a checksum of their id, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of ``GOOD_SCORE``) of every document.

    The model is learned from the documents that are not held out.  Repeated
    rows keep a result row each; NULL and empty texts have the score of an
    empty text, and texts of any length are read whole.
    """
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score("text", learn(docs.where(~held_out()), labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
