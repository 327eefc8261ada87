"""Language identification by the nearest of several centroids per language.

A text becomes a TF-IDF vector of hashed byte trigrams of its lower-cased
letters, normalised to length one. Each language is described by a few
centroids, found by spherical k-means over labelled texts, so one language
can have several kinds of text. A text takes the language of the centroid with
the highest cosine. Texts further from every centroid than nearly all
training texts of that centroid are flagged as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinoscope.llm.batches import hash_fraction, map_texts

BUCKETS = 4096
CHUNK = 1 << 20
UNKNOWN = "und"
_LETTERS = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (one row each, unit length), their languages, the idf weights and rejection cosines."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    least: np.ndarray


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def trigram_counts(text: str) -> np.ndarray:
    """Counts of hashed byte trigrams; runs of non-letters count as one space each side."""
    raw = np.frombuffer(b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS).split()) + b" ",
                        np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, max(len(raw) - 2, 0), CHUNK):
        part = raw[start:start + CHUNK + 2].astype(np.uint32)
        grams = (part[:-2] << 16) | (part[1:-1] << 8) | part[2:]
        counts += np.bincount((grams * np.uint32(2654435761)) >> 20, minlength=BUCKETS)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    norm = np.linalg.norm(rows, axis=-1, keepdims=True)
    return rows / np.where(norm == 0, 1, norm)


def _spherical_kmeans(rows: np.ndarray, k: int, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Centroids and the cosine of each row with its own; starts from mutually distant rows."""
    centers = [_unit(rows.mean(axis=0))]
    while len(centers) < min(k, len(rows)):
        centers.append(rows[int(np.argmin(np.max(rows @ np.array(centers).T, axis=1)))])
    centers = np.array(centers)
    for _ in range(steps):
        nearest = np.argmax(rows @ centers.T, axis=1)
        centers = np.array([_unit(rows[nearest == j].mean(axis=0)) if (nearest == j).any() else centers[j]
                            for j in range(len(centers))])
    return centers, rows @ centers.T


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", id_col: str = "doc_id",
        sample_per_language: int = 800, centroids_per_language: int = 4, reject_share: float = 0.005) -> LanguageModel:
    """Fits on about ``sample_per_language`` texts of each language, drawn by a hash of the id.

    The sample bounds what reaches the driver; texts are reduced to trigram
    counts on the executors. Rows with a null label, or whose text has no
    letter, are not used. Without any usable row the model is empty and
    predicts ``und``.
    """
    rows = labelled.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(label_col).count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, BUCKETS)), np.ones(BUCKETS), np.zeros(0))
    share = F.lit(0.0)
    for language, n in sizes.items():
        share = F.when(F.col(label_col) == language, sample_per_language / n).otherwise(share)
    drawn = rows.where(hash_fraction(F.lit("language"), F.col(id_col)) < share)

    def count(labels: list, texts: list) -> dict[str, list]:
        used = [(a, t) for a, t in zip(labels, texts) if has_letter(t)]
        return {"language": [a for a, _ in used],
                "counts": [np.minimum(trigram_counts(t), 65535).astype(np.uint16).tobytes() for _, t in used]}

    table = map_texts(drawn, label_col, text_col, "language string, counts binary", count).toArrow()
    if not table.num_rows:
        return LanguageModel([], np.zeros((0, BUCKETS)), np.ones(BUCKETS), np.zeros(0))
    labels = np.array(table.column("language").to_pylist())
    counts = np.array([np.frombuffer(c, np.uint16) for c in table.column("counts").to_pylist()], np.float32)
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + np.float32(0.1)
    vectors = _unit(np.log1p(counts) * idf)
    names, centers, least = [], [], []
    for language in sorted(set(labels.tolist())):
        own = vectors[labels == language]
        found, cosines = _spherical_kmeans(own, centroids_per_language)
        nearest = np.argmax(cosines, axis=1)
        for j, center in enumerate(found):
            mine = cosines[nearest == j, j]
            names.append(language)
            centers.append(center)
            least.append(float(np.quantile(mine, reject_share)) if len(mine) else 0.0)
    return LanguageModel(names, np.array(centers, np.float32), idf, np.array(least))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every whole text: (doc_id, lang_pred, score, rejected).

    ``score`` is the cosine with the nearest centroid, 0 to 1. A null text, or
    one without a letter, gets ``und``, score 0 and rejected; so does every
    text under an empty model. Equal cosines go to the first language in
    alphabetical order. Repeated rows give repeated results.
    """
    def predict(ids: list, texts: list) -> dict[str, list]:
        langs, scores, rejected = [], [], []
        for text in texts:
            if not model.languages or not has_letter(text):
                langs.append(UNKNOWN), scores.append(0.0), rejected.append(True)
                continue
            vector = np.log1p(trigram_counts(text)).astype(np.float32) * model.idf
            cosines = model.centroids @ vector / max(float(np.linalg.norm(vector)), 1e-12)
            best = int(np.argmax(cosines))
            langs.append(model.languages[best])
            scores.append(float(min(max(cosines[best], 0.0), 1.0)))
            rejected.append(bool(cosines[best] < model.least[best]))
        return {"doc_id": ids, "lang_pred": langs, "score": scores, "rejected": rejected}

    id_type = docs.select(id_col).dtypes[0][1]
    return map_texts(docs, id_col, text_col,
                     f"doc_id {id_type}, lang_pred string, score double, rejected boolean", predict)
