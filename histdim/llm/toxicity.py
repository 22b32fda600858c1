"""Toxicity scores by a convolutional text classifier.

A word is known by the hash of the whole word and that of its first four bytes, which catches other
endings; the sum of both embeddings is the word's vector.  Filters over one, two and three neighbouring
words, max pooling over the whole text and a logistic layer give the score.  Everything is trained in
numpy.  The threshold is calibrated for each language, which the model guesses from the words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from histdim.llm.samples import bounded_sample
from histdim.llm.text import hash_words, words_of

WIDTH, FILTERS, SPANS, PASSES, STEP = 8, 6, (1, 2, 3), 3, 0.05
#: Rows of each label a model is fitted on, the longest text among them in bytes, and the training
#: texts a hash must occur in to get an embedding.
SAMPLE_ROWS, SAMPLE_BYTES, LEAST_TEXTS = 3_000, 50_000, 5


def word_hashes(text: str | None) -> np.ndarray:
    """Two hashes per word, stripped of punctuation at its ends: of the word and of its first four bytes."""
    words = [w.strip(b".,;:!?\"'()[]*#$%&|<>-") for w in words_of(text)]
    return np.stack([hash_words(words), hash_words([w[:4] + b"*" for w in words])], axis=1)


@dataclass
class ToxicityModel:
    known: np.ndarray
    embedding: np.ndarray
    filters: list[np.ndarray]
    filter_bias: np.ndarray
    output: np.ndarray
    bias: float
    language_votes: np.ndarray
    thresholds: np.ndarray

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """Embedding rows of hashes; the last row, all zeros, is that of unknown ones."""
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, at, len(self.known))

    def pooled(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greatest value of each filter over the text, and the word where it begins."""
        best, where = [], []
        for span, weights in zip(SPANS, self.filters):
            padded = np.concatenate([vectors, np.zeros((span, WIDTH), np.float32)])
            values = sum(padded[k : len(vectors) + 1 + k] @ weights[k] for k in range(span))
            where.append(values.argmax(axis=0))
            best.append(values[where[-1], np.arange(FILTERS)])
        return np.concatenate(best) + self.filter_bias, np.concatenate(where)

    def logit(self, rows: np.ndarray) -> float:
        pooled, _ = self.pooled(self.embedding[rows].sum(axis=1))
        return float(np.maximum(pooled, 0) @ self.output + self.bias)

    def language(self, rows: np.ndarray) -> int:
        return int(self.language_votes[rows[:, 0]].sum(axis=0).argmax())

    def score(self, text: str | None) -> float:
        rows = self.rows(word_hashes(text))
        return float(1 / (1 + np.exp(-np.clip(self.logit(rows) - self.thresholds[self.language(rows)], -30, 30))))


def fit(texts: list[str], labels: list[int], languages: list[str | None]) -> ToxicityModel | None:
    """Train on the given rows; a fifth of them calibrates the thresholds.  ``None`` without both labels."""
    if len(set(labels)) < 2:
        return None
    random = np.random.default_rng(5)
    hashes = [word_hashes(t) for t in texts]
    toxic = np.array(labels) == 1
    names = sorted({str(x) for x in languages})
    spoken = np.array([names.index(str(x)) for x in languages])
    distinct = [np.unique(h) for h in hashes]
    every, counts = np.unique(np.concatenate(distinct), return_counts=True)
    known = every[counts >= min(LEAST_TEXTS, len(texts) // 4)]
    found = np.zeros((2, len(known)))
    heard = np.zeros((len(known) + 1, len(names)), np.float32)
    for own, label, tongue in zip(distinct, toxic, spoken):
        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
        at = at[known[at] == own]
        found[int(label), at] += 1
        heard[at, tongue] += 1
    share = (found + 3) / (np.array([[(~toxic).sum()], [toxic.sum()]]) + 6)
    embedding = random.normal(0, 0.01, (len(known) + 1, WIDTH)).astype(np.float32)
    embedding[:-1, 0] += np.clip(np.log(share[1] / share[0]), -3, 5)  # a start that already tells the labels apart
    embedding[-1] = 0
    filters = [random.normal(0, 0.05, (span, WIDTH, FILTERS)).astype(np.float32) for span in SPANS]
    for weights in filters:
        weights[:, 0] += 0.5
    votes = np.log((heard + 0.5) / (np.bincount(spoken, minlength=len(names)) + 1)).astype(np.float32)
    votes -= votes.mean(axis=1, keepdims=True)
    votes[-1] = 0
    model = ToxicityModel(known, embedding, filters, np.zeros(len(SPANS) * FILTERS, np.float32), np.full(len(SPANS) * FILTERS, 0.1, np.float32), -2.0, votes, np.zeros(len(names)))

    rows = [model.rows(h) for h in hashes]
    order = random.permutation(len(texts))
    held, train = (order[: len(texts) // 5], order[len(texts) // 5 :]) if len(texts) >= 50 else (order, order)
    for done in range(PASSES):
        step = STEP * (1 - done / PASSES)
        for i in random.permutation(train):
            vectors = model.embedding[rows[i]].sum(axis=1)
            pooled, where = model.pooled(vectors)
            active = np.maximum(pooled, 0)
            error = 1 / (1 + np.exp(-np.clip(active @ model.output + model.bias, -30, 30))) - toxic[i]
            back = np.where(pooled > 0, error * model.output, 0).astype(np.float32)
            model.output -= step * error * active
            model.bias -= step * error
            model.filter_bias -= step * back
            for f in np.flatnonzero(back):
                weights = model.filters[f // FILTERS][:, :, f % FILTERS]
                for k in range(min(len(weights), len(vectors) - where[f])):
                    word = rows[i][where[f] + k]
                    change = step * back[f] * weights[k]
                    weights[k] -= step * back[f] * vectors[where[f] + k]
                    model.embedding[word[word < len(known)]] -= change
    logits = np.array([model.logit(rows[i]) for i in held])
    for tongue in range(len(names)):
        own = spoken[held] == tongue
        chosen = own if len(set(toxic[held][own])) == 2 else np.ones(len(held), bool)
        model.thresholds[tongue] = _threshold(logits[chosen], toxic[held][chosen])
    return model


def _threshold(logits: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the widest gap between neighbouring logits that splits the labels best."""
    edges = np.unique(logits)
    if len(set(toxic)) < 2 or len(edges) < 2:
        return 0.0
    middles = (edges[1:] + edges[:-1]) / 2
    split = [(logits[toxic] > m).mean() + (logits[~toxic] <= m).mean() for m in middles]
    return float(middles[max(range(len(middles)), key=lambda k: (round(split[k], 6), edges[k + 1] - edges[k]))])


def train_toxicity_model(labelled: DataFrame, key: str = "doc_id") -> ToxicityModel | None:
    """Fit on at most ``SAMPLE_ROWS`` distinct texts of either label (``text``, ``toxic``, ``lang``)."""
    usable = labelled.where(F.octet_length("text") <= SAMPLE_BYTES).select(key, "text", "toxic", "lang")
    rows = {r["text"]: r for label in (0, 1) for r in bounded_sample(usable.where(F.col("toxic") == label), key, SAMPLE_ROWS)}
    return fit(list(rows), [r["toxic"] for r in rows.values()], [r["lang"] for r in rows.values()])


def toxicity_score(text: Column, model: ToxicityModel | None) -> Column:
    """Score from 0 to 1 of a text column, 0.5 being the threshold; 0 for a text without words or without a model."""

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) if model and (t.as_py() or "").strip() else 0.0 for t in texts], pa.float64())

    return score(text)
