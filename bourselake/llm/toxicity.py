"""Toxicity scoring with class-conditional Kneser-Ney language models.

Each text gets a per-token log-likelihood ratio between the toxic and non-toxic models. A logistic calibration, fitted
on out-of-fold ratios, converts it to a probability. The models are trained on a size-limited sample and serialized
with the tasks, so scoring takes a single scan and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourselake.llm.class_models import ClassModels, trigram_novelty
from bourselake.llm.frames import (
    open_corpus_steps,
    unique_column_name,
    with_computed_columns,
)

# Per-class limits on the training sample, in bytes of text and in documents.
SAMPLE_BYTES, SAMPLE_DOCUMENTS = 6 << 20, 20_000

TOXICITY_THRESHOLD = 0.7

# Neutral pseudo-tokens added to each text's length, because the mean over only a few tokens is noisy.
_SMOOTHING_TOKENS = 50
_N_FOLDS = 4
_MIN_NOVELTY = 0.25


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models (None if a class had too few examples) and logistic calibration coefficients."""

    classes: ClassModels | None
    slope: float = 0.0
    intercept: float = 0.0

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        if self.classes is None:
            return np.zeros(len(texts))
        return _sigmoid(
            self.slope * _log_likelihood_ratio(self.classes, texts) + self.intercept
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _log_likelihood_ratio(classes: ClassModels, texts: pa.Array) -> np.ndarray:
    (non_toxic, toxic), n_tokens = classes.log_likelihoods(texts)
    return (toxic - non_toxic) / (n_tokens + _SMOOTHING_TOKENS)


def _calibrate(
    log_ratios: np.ndarray, toxic: np.ndarray, toxic_share: float
) -> tuple[float, float]:
    """Fit a logistic regression by Newton's method, reweighting the classes to their proportions among all labels."""
    weights = np.where(
        toxic, toxic_share / toxic.mean(), (1 - toxic_share) / (1 - toxic.mean())
    )
    scale = log_ratios.std() + 1e-4
    features = np.column_stack([log_ratios / scale, np.ones(len(toxic))])
    ridge = np.diag([0.05, 1e-3])
    coefs = np.zeros(2)
    for _ in range(100):
        probs = _sigmoid(features @ coefs)
        hessian = features.T * (weights * probs * (1 - probs)) @ features + ridge
        step = np.linalg.solve(
            hessian, features.T @ (weights * (toxic - probs)) - ridge @ coefs
        )
        coefs += step / max(1, np.abs(step).max())
    return max(coefs[0], 0) / scale, coefs[1]


def fit_toxicity_model(
    texts: pa.Array, toxic: np.ndarray, toxic_share: float
) -> ToxicityModel:
    """Fit a model on sampled texts; `toxic_share` is the fraction of all labelled texts that are toxic.

    Duplicates and near-duplicates are excluded because they would make all their words look predictive and leak
    across folds.
    """
    is_novel = trigram_novelty(texts) >= _MIN_NOVELTY
    texts = texts.filter(is_novel)
    toxic = toxic[is_novel]
    if min(toxic.sum(), (~toxic).sum()) < 2:
        return ToxicityModel(None)
    folds = np.where(toxic, np.cumsum(toxic), np.cumsum(~toxic)) % _N_FOLDS
    log_ratios = np.zeros(len(toxic))
    for fold in np.unique(folds):
        fold_models = ClassModels.fit(texts.filter(folds != fold), toxic[folds != fold])
        log_ratios[folds == fold] = _log_likelihood_ratio(
            fold_models, texts.filter(folds == fold)
        )
    return ToxicityModel(
        ClassModels.fit(texts, toxic), *_calibrate(log_ratios, toxic, toxic_share)
    )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, sample_bytes: int = SAMPLE_BYTES
) -> ToxicityModel:
    """Train on the documents joined to `labels` by `doc_id`, ignoring `toxic` values other than 0 and 1.

    Whole texts are sampled from each class in id-hash order, up to `sample_bytes` and `SAMPLE_DOCUMENTS`. An id with
    multiple labels is toxic if any label is, and an id with multiple texts uses the lexicographically greatest. If
    either class has fewer than two distinct texts, the model scores every text 0.
    """
    spark = docs.sparkSession
    doc_labels = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    sizes = docs.groupBy("doc_id").agg(
        F.coalesce(F.max(F.octet_length("text")), F.lit(0)).alias("size")
    )
    with open_corpus_steps(docs, "toxicity") as steps:
        labelled = steps.table(
            sizes.where(F.col("size") <= sample_bytes).join(doc_labels, "doc_id")
        )
        toxic_share = labelled.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
        class_samples = []
        for class_filter in ("toxic", "NOT toxic"):
            candidates = (
                labelled.where(class_filter)
                .orderBy(F.xxhash64("doc_id"))
                .limit(SAMPLE_DOCUMENTS)
                .toArrow()
            )
            class_samples.append(
                candidates.filter(
                    np.cumsum(candidates["size"].to_numpy(), dtype=np.int64)
                    <= sample_bytes
                )
            )
    if not all(map(len, class_samples)):
        return ToxicityModel(None)
    sample = (
        docs.select("doc_id", "text")
        .join(
            F.broadcast(spark.createDataFrame(pa.concat_tables(class_samples))),
            "doc_id",
        )
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .toArrow()
        .sort_by("doc_id")
    )
    return fit_toxicity_model(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), toxic_share
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, column: str = "toxicity"
) -> DataFrame:
    """Add a column with the probability, from 0 to 1, that each row's full `text` is toxic. No other column is used.

    A null or empty text scores the same as a text with no evidence for either class. Rows are scored independently
    and are not deduplicated.
    """
    inputs = {"text": F.col("text")}
    return with_computed_columns(
        docs,
        inputs,
        lambda batch: {column: model.scores(batch["text"])},
        f"`{column}` double",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, with their columns unchanged."""
    score_column = unique_column_name(docs, "_toxicity")
    return (
        score_toxicity(docs, model, score_column)
        .where(F.col(score_column) < threshold)
        .drop(score_column)
    )
