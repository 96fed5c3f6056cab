"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

import pickle
import string

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from quarry.llm.common import class_sample
from quarry.llm.grams import add_columns, fit_in_task, gram_hashes

GRAM = 3
BITS = 12
UNKNOWN = "und"
MARKS = (string.punctuation + string.digits).encode()
LETTER = regex.compile(r"\p{L}")

#: About so many texts of all languages together train the centroids.
SAMPLE_ROWS = 4000
CENTROIDS = 4

#: A text is rejected when it is this much less like its language than any text learned from.
REJECT_BELOW = 0.5

#: A text with fewer different trigrams says too little to be rejected for its distance.
LEAST_GRAMS = 100


def gram_counts(text: str) -> np.ndarray:
    """Damped counts of the hashed byte trigrams of a whole text, its ASCII marks and digits left out."""
    counts = np.zeros(1 << BITS, dtype=np.float32)
    for hashes in gram_hashes(text, GRAM, MARKS):
        counts += np.bincount(hashes >> np.uint32(32 - BITS), minlength=1 << BITS)
    return np.log1p(counts)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def clustered(rows: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means from evenly spread first rows."""
    centres = rows[np.linspace(0, len(rows) - 1, min(k, len(rows))).astype(int)]
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        means = [rows[nearest == i].mean(axis=0) if (nearest == i).any() else centres[i] for i in range(len(centres))]
        centres = unit(np.stack(means))
    return centres


def fit_rows(rows: list[dict]) -> bytes:
    rows = sorted((r for r in rows if r["text"] and LETTER.search(r["text"])), key=lambda r: (r["label"], r["text"]))
    if not rows:
        return pickle.dumps(None)
    labels = np.array([r["label"] for r in rows])
    counts = np.stack([gram_counts(r["text"]) for r in rows])
    idf = np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    vectors = unit(counts * idf)
    told = (counts > 0).sum(axis=1) >= LEAST_GRAMS
    # Mislabelled texts would form clusters of their own: learn from those near their language's mean.
    langs, own = np.unique(labels, return_inverse=True)
    means = unit(np.stack([vectors[own == i].mean(axis=0) for i in range(len(langs))]))
    true = (vectors @ means.T).argmax(axis=1) == own
    vectors, labels, told = vectors[true], labels[true], told[true]
    names, centres, floors = [], [], []
    for name in sorted(set(labels)):
        own = vectors[labels == name]
        found = clustered(own, CENTROIDS)
        names += [str(name)] * len(found)
        centres.append(found)
        near = (own @ found.T).max(axis=1)[told[labels == name]]
        floors += [REJECT_BELOW * float(near.min()) if len(near) else 0.0] * len(found)
    return pickle.dumps((names, np.concatenate(centres), floors, idf))


def fit(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> bytes:
    """Learn from ``text`` and ``label`` of about ``sample_rows`` rows, the same share per language.

    Rows with a null label or text teach nothing.
    """
    rows = labelled.select("text", "label").where("text is not null and label is not null")
    n = max(rows.select("label").distinct().count(), 1)
    return fit_in_task(class_sample(rows, "label", ["text"], max(sample_rows // n, 1)), fit_rows)


FIELDS = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                     StructField("rejected", BooleanType())])


def identified(docs: DataFrame, model: bytes, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (cosine to the nearest centroid) and ``rejected``.

    A null text and one without a letter get ``und``, 0 and true. Other texts get the language of
    the nearest centroid, the first in name order if two are as near, and are rejected when they
    lie much farther from it than all texts of that language in training; short ones are not. Without
    any training text all rows get ``und``.
    """
    def make():
        learned = pickle.loads(model)

        def derive(texts):
            out = [(UNKNOWN, 0.0, True)] * len(texts)
            known = [i for i, t in enumerate(texts) if learned and t and LETTER.search(t)]
            if known:
                names, centres, floors, idf = learned
                counts = np.stack([gram_counts(texts[i]) for i in known])
                near, telling = unit(counts * idf) @ centres.T, (counts > 0).sum(axis=1) >= LEAST_GRAMS
                for i, best, score, long in zip(known, near.argmax(axis=1), near.max(axis=1), telling):
                    out[i] = names[best], min(max(float(score), 0.0), 1.0), bool(long and score < floors[best])
            return list(zip(*out)) if out else [[], [], []]

        return derive

    return add_columns(docs, FIELDS, make, keep=keep)
