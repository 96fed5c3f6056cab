"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

import pickle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from quarry.llm.common import class_sample
from quarry.llm.grams import add_columns, fit_in_task, gram_hashes

GRAMS = (4, 5, 6)
BUCKET_BITS = 22

#: About so many labelled texts of either class are learned from.
SAMPLE_PER_CLASS = 2000

#: An n-gram is a feature when its log-count ratio is this large and a likelihood-ratio test against equal
#: shares in both classes gives this much (1 % level). With balanced classes 5 toxic texts and no clean one do.
LEAST_RATIO = 1.7
LEAST_EVIDENCE = 6.63


def buckets(grams: np.ndarray) -> np.ndarray:
    return grams >> np.uint32(32 - BUCKET_BITS)


def distinct_grams(text: str, wanted: np.ndarray) -> np.ndarray:
    """The hashed n-grams of a whole text that lie in ``wanted`` buckets, each once.

    Spaces around the text mark word borders.
    """
    found = []
    for n in GRAMS:
        for grams in gram_hashes(f" {text} ", n):
            grams ^= np.uint32(n)
            found.append(grams[wanted[buckets(grams)]])
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint32)


def evidence(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Likelihood-ratio statistic (G) of n-grams in so many texts of either class."""
    share, total = (toxic + clean) / (n_toxic + n_clean), np.zeros(len(toxic))
    for found, n in ((toxic, n_toxic), (clean, n_clean)):
        for part, expected in ((found, share * n), (n - found, (1 - share) * n)):
            total += part * np.log(np.where(part > 0, part / np.where(part > 0, expected, 1), 1))
    return 2 * total


def log_ratios(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> tuple[np.ndarray, np.ndarray]:
    """Naive Bayes log-count ratios of n-grams, and which of them are features."""
    p, q = toxic + 1.0, clean + 1.0
    ratio = np.log(p / (n_toxic + 2)) - np.log(q / (n_clean + 2))
    used = np.abs(ratio) >= LEAST_RATIO
    used[used] = evidence(toxic[used], clean[used], n_toxic, n_clean) >= LEAST_EVIDENCE
    return ratio, used


def logistic(doc: np.ndarray, feature: np.ndarray, scale: np.ndarray, y: np.ndarray,
             rounds: int = 400, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and intercept of a penalised logistic regression on sparse rows, by Nesterov steps."""
    w, b, last_w, last_b = np.zeros(len(scale)), 0.0, np.zeros(len(scale)), 0.0
    values = scale[feature]
    step = 4.0 / (np.bincount(doc, values ** 2, len(y)).max() + 1 + 4 * penalty)
    for t in range(rounds):
        ahead = t / (t + 3)
        look_w, look_b = w + ahead * (w - last_w), b + ahead * (b - last_b)
        margin = np.bincount(doc, values * look_w[feature], len(y)) + look_b
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y
        last_w, last_b = w, b
        w = look_w - step * (np.bincount(feature, values * error[doc], len(scale)) / len(y) + penalty * look_w) * len(y) ** 0.5
        b = look_b - step * error.mean() * len(y) ** 0.5
    return w, b


def fit_rows(rows: list[dict], toxic_share: float) -> bytes:
    rows = sorted((r for r in rows if r["text"]), key=lambda r: (r["label"], r["text"]))
    y = np.array([r["label"] for r in rows], dtype=float)
    n1, n0 = int(y.sum()), int(len(y) - y.sum())
    if not n1 or not n0:
        return pickle.dumps((np.zeros(0, np.uint32), np.zeros(0), float(np.log((toxic_share + 1e-6) / (1 - toxic_share + 1e-6)))))
    seen = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int32)
    for r, label in zip(rows, y):
        grams = [buckets(h ^ np.uint32(n)) for n in GRAMS for h in gram_hashes(f" {r['text']} ", n)]
        seen[int(label)][np.unique(np.concatenate(grams))] += 1
    strong = log_ratios(seen[1], seen[0], n1, n0)[1]
    del seen
    found = [distinct_grams(r["text"], strong) for r in rows]
    doc = np.repeat(np.arange(len(rows)), [len(g) for g in found])
    grams, feature = np.unique(np.concatenate(found), return_inverse=True)
    ratio, used = log_ratios(np.bincount(feature, y[doc], len(grams)), np.bincount(feature, 1 - y[doc], len(grams)), n1, n0)
    ratio = np.where(used, ratio, 0.0)
    w, b = logistic(doc, feature, ratio, y)
    b += np.log(toxic_share / (1 - toxic_share)) - np.log(n1 / n0)
    return pickle.dumps((grams[used], (w * ratio)[used], float(b)))


def fit(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> bytes:
    """Learn from ``labels`` (``doc_id``, ``toxic``), about ``per_class`` texts of either class.

    Rows without a label, and labels without a document or text, teach nothing. The intercept is
    set for the share of toxic labels among all of ``labels``.
    """
    known = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id")
             .agg(F.max(F.col("toxic").cast("int")).alias("label")))
    share = known.agg(F.avg("label")).first()[0] or 0.0
    share = min(max(share, 1e-4), 1 - 1e-4)
    # The sample has a fixed size, so it can be sent to every task.
    sample = F.broadcast(class_sample(known, "label", ["doc_id"], per_class))
    rows = docs.select("doc_id", "text").join(sample, "doc_id").select("text", "label")
    return fit_in_task(rows, lambda found: fit_rows(found, share))


FIELDS = StructType([StructField("score", DoubleType()), StructField("predicted", IntegerType())])


def scored(docs: DataFrame, model: bytes, threshold: float = 0.3, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the probability of being toxic, and ``predicted`` (1 from ``threshold``).

    Null and empty texts have no n-gram and get the score of the intercept alone.
    """
    def make():
        grams, weights, intercept = pickle.loads(model)
        wanted = np.zeros(1 << BUCKET_BITS, dtype=bool)
        wanted[buckets(grams)] = True

        def margin(text):
            if not text or not len(grams):
                return intercept
            hits = distinct_grams(text, wanted)
            at = np.minimum(np.searchsorted(grams, hits), len(grams) - 1)
            return intercept + float(weights[at][grams[at] == hits].sum())

        def derive(texts):
            scores = [float(1 / (1 + np.exp(-np.clip(margin(t), -40, 40)))) for t in texts]
            return scores, [int(s >= threshold) for s in scores]

        return derive

    return add_columns(docs, FIELDS, make, keep=keep)
