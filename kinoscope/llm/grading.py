"""Quality grades of texts by ordinal cumulative-link regression on hashed text features.

Grades are ordered (0 is worst). One weight per hashed feature is shared by all
grades; ordered thresholds cut the weighted sum into grades:
P(grade > k) = sigmoid(score - threshold_k). From these follow the expected
grade and the tail probability of reaching a grade, by which texts are kept.

Features are presence flags: the lower-cased words and their first four and
five bytes (which catch inflected forms of a stem), and steps reached by the
text's shares of capitals, symbols, repeated words and doubled exclamation marks.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinoscope.llm.batches import hash_fraction, map_texts

#: A text has one flag for every step that a share reaches.
STEPS = (0.002, 0.005, 0.01, 0.02, 0.04, 0.07, 0.1, 0.15, 0.2, 0.3)
_WORDS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_CAPITALS = bytes(range(0x41, 0x5B))
_PLAIN = bytes(b for b in range(256) if b >= 0x80 or b <= 0x20 or chr(b).isalnum() or chr(b) in ".,;:'\"!?()-")


@dataclass(frozen=True)
class GradeModel:
    """Weights by feature bucket and the rising thresholds between neighbouring grades."""

    weights: dict[int, float]
    thresholds: tuple[float, ...]


def features(text: str | None) -> set[int]:
    """Hashed feature buckets of a whole text; a null text counts as empty."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.translate(_WORDS).split()
    distinct = set(words)
    distinct.update({b"^" + w[:4] for w in distinct}, {b"^" + w[:5] for w in distinct})
    found = set(map(crc32, distinct))
    n, size = max(len(words), 1), max(len(raw), 1)
    shares = {
        "capitals": (size - len(raw.translate(None, _CAPITALS))) / size,
        "symbols": len(raw.translate(None, _PLAIN)) / size,
        "repeats": sum(map(eq, words, words[1:])) / n,
        "exclamations": raw.count(b"!!") / n,
    }
    found.update(crc32(f"{name} {step}".encode())
                 for name, share in shares.items() for step in STEPS if share >= step)
    return found


def fit(graded: DataFrame, text_col: str = "text", grade_col: str = "grade", id_col: str = "doc_id",
        sample_rows: int = 8000, least_texts: int = 10, least_z: float = 5.0, steps: int = 200,
        penalty: float = 1e-4) -> GradeModel:
    """Fits on about ``sample_rows`` graded texts, drawn by a hash of the id.

    The sample bounds what reaches the driver, which gets feature buckets, not
    texts. Features seen in fewer than ``least_texts`` sampled texts, or whose
    texts are graded like any other, get no weight. Rows with a null grade are not used. With fewer than two grades in
    the sample the model has no thresholds and grades every text 0.
    """
    rows = graded.where(F.col(grade_col).isNotNull())
    total = rows.select(id_col).count()
    drawn = rows.where(hash_fraction(F.lit("grade"), F.col(id_col)) < min(1.0, sample_rows / max(total, 1)))
    table = map_texts(drawn, grade_col, text_col, "grade int, buckets binary", lambda grades, texts: {
        "grade": [int(g) for g in grades],
        "buckets": [np.fromiter(sorted(features(t)), np.uint32).tobytes() for t in texts]}).toArrow()
    grades = np.array(table.column("grade").to_pylist(), np.int64)
    if len(np.unique(grades)) < 2:
        return GradeModel({}, ())
    each = [np.frombuffer(b.as_buffer(), np.uint32) for b in table.column("buckets")]
    names, seen = np.unique(np.concatenate(each), return_counts=True)
    names, seen = names[seen >= least_texts], seen[seen >= least_texts]
    row, column = _places(names, each)
    telling = _telling(row, column, seen, grades, least_z)
    row, column = _places(names[telling], each)
    names = names[telling]
    weights, thresholds = _descend(row, column, len(names), grades, int(grades.max()), steps, penalty)
    return GradeModel({int(names[j]): float(weights[j]) for j in np.flatnonzero(np.abs(weights) > 1e-4)},
                      tuple(float(t) for t in thresholds))


def _places(names: np.ndarray, each: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(text, place in ``names``) of every feature in ``names``, which is sorted; one text at a time to save memory."""
    found = [_lookup(names, own) if len(names) else np.empty(0, np.int32) for own in each]
    return np.repeat(np.arange(len(each), dtype=np.int32), [len(f) for f in found]), np.concatenate(found)


def _lookup(names: np.ndarray, own: np.ndarray) -> np.ndarray:
    at = np.searchsorted(names, own)
    at[at == len(names)] = 0
    return at[names[at] == own].astype(np.int32)


def _telling(row, column, seen, grades, least_z) -> np.ndarray:
    """Which features go with grades that differ from the mean grade by ``least_z`` standard errors."""
    apart = np.bincount(column, grades[row], minlength=len(seen)) / seen - grades.mean()
    return np.abs(apart) * np.sqrt(seen) >= least_z * grades.std()


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _descend(row, column, width, grades, levels, steps, penalty):
    """Full-batch Adam on the mean negative log-likelihood; gaps between thresholds stay positive."""
    n = len(grades)
    share = np.array([(grades > k).mean() for k in range(levels)]).clip(1e-3, 1 - 1e-3)
    first = -np.log(share / (1 - share))
    gaps = np.log(np.maximum(np.diff(first), 0.1))
    params = np.concatenate([np.zeros(width), first[:1], gaps])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        weights = params[:width]
        thresholds = params[width] + np.concatenate([[0.0], np.cumsum(np.exp(params[width + 1:]))])
        score = np.bincount(row, weights[column], minlength=n)
        above = np.column_stack([np.ones(n), *(_sigmoid(score - t) for t in thresholds), np.zeros(n)])
        at, after = above[np.arange(n), grades], above[np.arange(n), grades + 1]
        likelihood = np.maximum(at - after, 1e-9)
        slope_at, slope_after = at * (1 - at) / likelihood, after * (1 - after) / likelihood
        by_score = -(slope_at - slope_after) / n
        by_threshold = np.array([(np.where(grades == k + 1, slope_at, 0) - np.where(grades == k, slope_after, 0)).sum()
                                 for k in range(levels)]) / n
        by_gap = np.array([by_threshold[k + 1:].sum() for k in range(levels - 1)]) * np.exp(params[width + 1:])
        gradient = np.concatenate([np.bincount(column, by_score[row], minlength=width) + penalty * weights,
                                   [by_threshold.sum()], by_gap])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        params = params - 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return params[:width], params[width] + np.concatenate([[0.0], np.cumsum(np.exp(params[width + 1:]))])


def grade(docs: DataFrame, model: GradeModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Grades every whole text: (doc_id, expected_grade, top_probability).

    ``top_probability`` is the probability of the highest grade. A null text
    is graded as an empty one. Under a model without thresholds every text
    gets expected grade 0 and top probability 1: nothing speaks against it.
    """
    thresholds, known = np.array(model.thresholds), frozenset(model.weights)

    def rate(ids: list, texts: list) -> dict[str, list]:
        scores = np.array([sum(model.weights[b] for b in known & features(t)) if known else 0.0 for t in texts])
        above = _sigmoid(scores[:, None] - thresholds[None, :])
        top = above[:, -1] if len(thresholds) else np.ones(len(texts))
        return {"doc_id": ids, "expected_grade": above.sum(axis=1).tolist(), "top_probability": top.tolist()}

    id_type = docs.select(id_col).dtypes[0][1]
    return map_texts(docs, id_col, text_col, f"doc_id {id_type}, expected_grade double, top_probability double", rate)
