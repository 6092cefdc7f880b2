"""Toxicity scores by FTRL-proximal logistic regression over hashed n-grams and skip-grams.

The learner keeps a learning rate per feature and drives the weights of
uninformative features to exactly zero, so the model is a short list of
weights that every task can hold. Scoring reads each text once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.features import SAMPLE_ROWS, SLOTS, sample, score, slot, train_in_one_task
from lectern.llm.words import LETTERS, hash_words, sequences

#: FTRL settings: learning rate, its smoothing, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 10.0, 1.0
EPOCHS = 3


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words, word pairs and pairs that skip a word, per text."""
    words, bounds = hash_words(texts, LETTERS)
    parts = [sequences(words, bounds, gaps) for gaps in ((0,), (0, 1), (0, 2))]
    return np.concatenate([slot(h) for h, _ in parts]), np.concatenate([o for _, o in parts])


def _fit(labels: list[int], examples: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    gradients, squares = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        g = gradients[at]
        shrunk = np.sign(g) * np.maximum(np.abs(g) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(squares[at])) / ALPHA + L2)

    examples = [np.append(np.unique(e), SLOTS) for e in examples]  # the last slot is the bias
    for _ in range(EPOCHS):
        for label, at in zip(labels, examples, strict=True):
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - (label > 0)
            step = (np.sqrt(squares[at] + error * error) - np.sqrt(squares[at])) / ALPHA
            gradients[at] += error - step * w
            squares[at] += error * error
    model = weights(np.arange(SLOTS + 1))
    at = np.flatnonzero(model)
    yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(model[at])], names=["slot", "weight"])


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list:
    """``(slot, weight)`` rows learned from ``labels`` (``doc_id, toxic``) and the texts of ``docs``.

    At most ``sample_rows`` labelled documents are used. Rows without an id or
    label teach nothing; without any usable row the model is empty.
    """
    rows = sample(docs, labels, "doc_id", "toxic", sample_rows)
    return train_in_one_task(rows, _grams, _fit, "slot int, weight double")


def toxicity(docs: DataFrame, model: list, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score``: the probability that each text is toxic, one row per row of ``docs``.

    A null text counts as empty and gets the score of a text without known
    words, as any empty text; an empty model scores 0.5. Other columns are ignored.
    """
    slots = np.array([r[0] for r in model], np.int64)
    values = np.array([r[1] for r in model], np.float64)

    def weigh(found: np.ndarray, owners: np.ndarray, n: int) -> list[np.ndarray]:
        table = np.zeros(SLOTS + 1)
        table[slots] = values
        known = table[found] != 0
        pairs = np.unique(owners[known] * SLOTS + found[known])
        sums = np.bincount(pairs // SLOTS, table[pairs % SLOTS], n) + table[SLOTS]
        return [1 / (1 + np.exp(-np.clip(sums, -500, 500)))]

    return score(docs, _grams, weigh, "score double", text_col, id_col)
