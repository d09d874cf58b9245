"""Toxicity by a chain of linear classifiers.

The categories are predicted one after the other.  Each is a logistic regression over word
features plus the probabilities of the categories before it.  While fitting, those earlier
probabilities come from models that did not see the row (out-of-fold predictions), so later
models learn how far the earlier ones can be trusted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordweave.llm.text_batches import BoundedCache, slices

BUCKETS = 1 << 18
FOLDS = 5
_MARKS = re.compile(r"^[\W_]+|[\W_]+$")


def word_features(word: str) -> list[int]:
    """Hash buckets of a word without outer marks and of its beginnings of 4 to 8 letters.

    Beginnings catch inflected and compound forms of a word.
    """
    word = _MARKS.sub("", word.lower())
    if not word:
        return []
    starts = {word[:n] + "*" for n in range(4, 9) if len(word) > n}
    return [xxhash.xxh3_64_intdigest(f) % BUCKETS for f in (word, *sorted(starts))]


@dataclass
class ToxicityChain:
    """Fitted models, one row of ``weights`` per category over the selected ``features``."""

    categories: list[str]
    features: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    earlier: np.ndarray
    threshold: float

    def probabilities(self, sums: np.ndarray) -> np.ndarray:
        """Category probabilities from each text's weighted word sums (rows x categories)."""
        out = np.zeros_like(sums)
        for c in range(len(self.categories)):
            out[:, c] = _sigmoid(sums[:, c] + self.bias[c] + out[:, :c] @ self.earlier[c, :c])
        return out


# Words whose weights a worker keeps while it scores texts.
KEPT_WORDS = 150_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.3, steps: int = 8) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the last coefficient is the intercept."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = _sigmoid(x @ w)
        gradient = x.T @ (p - y) + penalty * w
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        w -= np.linalg.solve(hessian, gradient)
    return w


def _feature_table(texts: DataFrame, categories: list[str], size: int) -> list[int]:
    """The buckets whose presence differs most between a category's rows and the others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = BoundedCache(word_features, KEPT_WORDS)
        seen = np.zeros((len(categories) + 1, BUCKETS), np.int64)
        for batch in slices(batches):
            flags = [batch.column(c).to_pylist() for c in categories]
            for i, text in enumerate(batch.column("text").to_pylist()):
                found = list({f for w in set((text or "").split()) for f in features[w]})
                seen[0, found] += 1
                for c, flag in enumerate(flags):
                    if flag[i]:
                        seen[c + 1, found] += 1
        used = np.flatnonzero(seen[0] > 0)
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(row[used]) for row in seen)], names)

    names = ["bucket", "n", *(f"n_{i}" for i in range(len(categories)))]
    counts = texts.mapInArrow(count, ", ".join(f"{n} long" for n in names)).groupBy("bucket").agg(
        *(F.sum(n).alias(n) for n in names[1:])
    )
    sizes = texts.agg(F.count("*").alias("n"), *(F.coalesce(F.sum(F.col(c).cast("long")), F.lit(0)).alias(f"n_{i}") for i, c in enumerate(categories))).first()
    strength = []
    for i in range(len(categories)):
        inside, outside = max(sizes[f"n_{i}"], 1), max(sizes["n"] - sizes[f"n_{i}"], 1)
        share = (F.col("n") + 1) / float(sizes["n"] + 2)
        gap = F.col(f"n_{i}") / float(inside) - (F.col("n") - F.col(f"n_{i}")) / float(outside)
        strength.append(F.abs(gap) / F.sqrt(share * (1 - share) * (1 / inside + 1 / outside)))
    per_category = [counts.orderBy(s.desc(), "bucket").limit(size // len(categories)).select("bucket") for s in strength]
    chosen: set[int] = set()
    for top in per_category:
        chosen.update(r.bucket for r in top.collect())
    return sorted(chosen)


def fit_chain(texts: DataFrame, categories: list[str], features: int = 600) -> ToxicityChain:
    """Fit the chain on labelled texts: columns ``doc_id``, ``text`` and 0/1 ``categories``.

    ``texts`` is meant to be a bounded sample: its feature rows (``features`` numbers each)
    are gathered to fit the models.  Rows with a null label are left out.  The last category
    is the verdict; its threshold gives the best F1 on out-of-fold predictions.  Without any
    labelled row, nothing is ever called toxic.
    """
    texts = texts.where(" and ".join(f"`{c}` is not null" for c in categories))
    chosen = _feature_table(texts, categories, features)
    place = {bucket: i for i, bucket in enumerate(chosen)}

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = BoundedCache(lambda word: [place[f] for f in word_features(word) if f in place], KEPT_WORDS)
        for batch in slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                words = (text or "").split()
                counts = np.bincount([f for w in words for f in at[w]] or [0], minlength=len(place) or 1)
                if not words or not place:
                    counts[:] = 0
                rows.append((counts / np.sqrt(max(len(words), 1))).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([r.tobytes() for r in rows], pa.binary()), *(batch.column(c) for c in categories)],
                ["doc_id", "x", *categories],
            )

    columns = texts.select("doc_id", "text", *(F.col(c).cast("int").alias(c) for c in categories))
    schema = "doc_id long, x binary, " + ", ".join(f"`{c}` int" for c in categories)
    rows = sorted(columns.mapInArrow(vectors, schema).collect(), key=lambda r: r.doc_id)
    k, width = len(categories), len(chosen)
    if not rows or not width:
        return ToxicityChain(categories, np.zeros(0, np.int64), np.zeros((k, 0)), np.full(k, -30.0), np.zeros((k, k)), 1.0)
    x = np.stack([np.frombuffer(r.x, np.float32) for r in rows])
    fold = np.array([xxhash.xxh3_64_intdigest(str(r.doc_id)) % FOLDS for r in rows])
    weights, bias, earlier = np.zeros((k, width)), np.zeros(k), np.zeros((k, k))
    held_out = np.zeros((len(rows), k), np.float32)
    for c, name in enumerate(categories):
        y = np.array([r[name] for r in rows], np.float64)
        inputs = np.hstack([x, held_out[:, :c]])
        for f in range(FOLDS):
            w = _fit_logistic(inputs[fold != f], y[fold != f])
            held_out[fold == f, c] = _sigmoid(inputs[fold == f] @ w[:-1] + w[-1])
        w = _fit_logistic(inputs, y)
        weights[c], earlier[c, :c], bias[c] = w[:width], w[width:-1], w[-1]
    return ToxicityChain(categories, np.array(chosen), weights, bias, earlier, _best_threshold(held_out[:, -1], y))


def _best_threshold(p: np.ndarray, y: np.ndarray) -> float:
    order = np.argsort(-p, kind="stable")
    hits = np.cumsum(y[order])
    f1 = 2 * hits / (np.arange(1, len(y) + 1) + max(y.sum(), 1))
    best = int(f1.argmax())
    following = p[order[best + 1]] if best + 1 < len(p) else 0.0
    return float((p[order[best]] + following) / 2)


def toxicity_column(docs: DataFrame, chain: ToxicityChain, text_col: str = "text") -> Column:
    """A struct ``(p_<category>..., toxic)`` for each text, computed where the text is.

    ``toxic`` says whether the last category's probability reaches the chain's threshold.
    Null texts and texts without words are never toxic.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    names = [f"p_{c}" for c in chain.categories]

    @F.pandas_udf(", ".join([*(f"`{n}` double" for n in names), "toxic boolean"]))
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        table = {int(f): model.weights[:, i] for i, f in enumerate(model.features)}

        def weigh(word: str) -> tuple:
            found = [table[f] for f in word_features(word) if f in table]
            return tuple(np.sum(found, axis=0)) if found else ()

        values = BoundedCache(weigh, KEPT_WORDS)
        for texts in batches:
            sums = np.zeros((len(texts), len(names)))
            has_words = np.zeros(len(texts), bool)
            for i, text in enumerate(texts):
                words = (text or "").split()
                found = [v for v in map(values.__getitem__, words) if v]
                has_words[i] = bool(words)
                if found:
                    sums[i] = np.sum(found, axis=0) / np.sqrt(len(words))
            p = model.probabilities(sums)
            yield pd.DataFrame(p, columns=names).assign(toxic=has_words & (p[:, -1] >= model.threshold))
            pa.default_memory_pool().release_unused()

    return score(F.col(text_col))


def score_toxicity(docs: DataFrame, chain: ToxicityChain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, p_<category>..., toxic)`` for every whole text; see :func:`toxicity_column`.

    Repeated rows give repeated results, and an empty table an empty one.
    """
    score = toxicity_column(docs, chain, text_col)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), score.alias("score")).select("doc_id", "score.*")
