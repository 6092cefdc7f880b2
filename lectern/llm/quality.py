"""Text quality by ordinal cumulative-link regression on graded ratings.

One set of hashed-text weights places each document on a quality scale;
ordered thresholds cut the scale into grades. The model gives every document
the probability of reaching each grade, from which follow its expected grade
and the tail probability used to select documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lectern.llm.features import SAMPLE_ROWS, SLOTS, sample, score, slot, train_in_one_task
from lectern.llm.words import CASED_LETTERS, MARKS, hash_words, sequences

EPOCHS, RATE, DECAY = 5, 0.5, 1e-6


def _traits(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words with their case, runs of punctuation, pairs of runs, and words said twice in a row."""
    words, bounds = hash_words(texts, CASED_LETTERS)
    marks, mark_bounds = hash_words(texts, MARKS)
    owners = np.repeat(np.arange(len(texts)), np.diff(bounds))
    twice = np.flatnonzero((words[1:] == words[:-1]) & (owners[1:] == owners[:-1]))
    parts = [sequences(words, bounds, (0,)), sequences(marks + np.uint64(1), mark_bounds, (0,)),
             sequences(marks + np.uint64(1), mark_bounds, (0, 1)), (np.full(len(twice), 1 << 63, np.uint64), owners[twice])]
    return np.concatenate([slot(h) for h, _ in parts]), np.concatenate([o for _, o in parts])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _fit(labels: list[int], examples: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    grades = np.unique(labels)
    if not len(grades):
        return
    places = np.searchsorted(grades, labels)
    at_least = np.array([(places >= k).mean() for k in range(1, len(grades))])
    cuts = np.log(1 / at_least - 1)
    weights, squares, cut_squares = np.zeros(SLOTS), np.full(SLOTS, 1e-8), np.ones(len(cuts))
    shared = [np.unique(e, return_counts=True) for e in examples]
    for _ in range(EPOCHS if len(cuts) else 0):
        for place, (at, counts) in zip(places, shared, strict=True):
            x = counts / max(np.sqrt((counts * counts).sum()), 1)
            level = weights[at] @ x
            low = _logistic(cuts[place - 1] - level) if place else 0.0
            high = _logistic(cuts[place] - level) if place < len(cuts) else 1.0
            chance = max(high - low, 1e-9)
            slope = (1 - low - high) * x + DECAY * weights[at]  # of the negative log-likelihood, by weight
            squares[at] += slope * slope
            weights[at] -= RATE * slope / np.sqrt(squares[at])
            for k, side in ((place - 1, low * (1 - low)), (place, -high * (1 - high))):
                if 0 <= k < len(cuts):
                    cut_squares[k] += (side / chance) ** 2
                    cuts[k] -= 0.1 * side / chance / np.sqrt(cut_squares[k])
            cuts = np.maximum.accumulate(cuts)
    at = np.flatnonzero(weights)
    # Slots below zero carry the grades and the cut above each.
    slots = np.concatenate([at, -1 - np.arange(len(grades))])
    values = np.concatenate([weights[at], np.append(cuts, np.inf)])
    names = np.concatenate([np.zeros(len(at), np.int64), grades])
    yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(values), pa.array(names.astype(np.int32))],
                                     names=["slot", "weight", "grade"])


def learn_quality(docs: DataFrame, ratings: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list:
    """A model of ``ratings`` (``doc_id, grade``; any whole-number grades) from the texts of ``docs``.

    At most ``sample_rows`` rated documents are used; rows without an id or grade teach nothing.
    """
    rows = sample(docs, ratings, "doc_id", "grade", sample_rows)
    return train_in_one_task(rows, _traits, _fit, "slot int, weight double, grade int")


def quality(docs: DataFrame, model: list, grade: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, expected_grade, tail``: each text's expected grade and its probability of ``grade`` or better.

    One row per row of ``docs``; a null text counts as empty. An empty model
    knows no grades and gives nulls.
    """
    cuts = sorted((-1 - s, w, g) for s, w, g in model if s < 0)
    grades, limits = np.array([g for *_, g in cuts]), np.array([w for _, w, _ in cuts])[:-1]
    slots = np.array([s for s, *_ in model if s >= 0], np.int64)
    values = np.array([w for s, w, _ in model if s >= 0], np.float32)

    def weigh(found: np.ndarray, owners: np.ndarray, n: int) -> list:
        if not len(grades):
            return [pa.nulls(n, pa.float64())] * 2
        table = np.zeros(SLOTS, np.float32)
        table[slots] = values
        pairs, counts = np.unique(owners * SLOTS + found, return_counts=True)
        texts = pairs // SLOTS
        length = np.sqrt(np.bincount(texts, counts.astype(float) ** 2, n))
        level = np.bincount(texts, table[pairs % SLOTS] * counts, n) / np.maximum(length, 1)
        reach = np.ones((n, len(grades)))
        reach[:, 1:] = _logistic(level[:, None] - limits)
        expected = grades[0] + (reach[:, 1:] * np.diff(grades)).sum(1)
        place = np.searchsorted(grades, grade)
        return [expected, reach[:, place] if place < len(grades) else np.zeros(n)]

    return score(docs, _traits, weigh, "expected_grade double, tail double", text_col, id_col)
