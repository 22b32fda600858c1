"""Language identification by averaged subword embeddings.

Every four-byte run of a text, taken as a hashed subword, has an embedding; a linear softmax over their
mean gives the language.  Both are trained by stochastic gradient descent in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from histdim.llm.samples import grouped_sample

SUBWORD_BITS, WIDTH, PASSES, STEP = 13, 16, 12, 20.0
#: Rows a model is fitted on, shared equally by the languages, the rows that each language gives in any case
#: (all it has, if fewer), and the longest text among them in bytes.
SAMPLE_ROWS, LANGUAGE_ROWS, SAMPLE_BYTES = 3_000, 50, 50_000
UNKNOWN = "und"


def subword_shares(text: str | None) -> np.ndarray:
    """Share of each hashed subword in a text, A-Z lower-cased, with white space around it."""
    data = b" " + (text or "").encode().lower() + b"   "
    counts = np.zeros(1 << SUBWORD_BITS)
    for k in range(4):
        runs = np.frombuffer(data, "<u4", (len(data) - k) // 4, k)
        counts += np.bincount((runs * np.uint32(2654435761)) >> np.uint32(32 - SUBWORD_BITS), minlength=1 << SUBWORD_BITS)
    return (counts / counts.sum()).astype(np.float32)


@dataclass
class LanguageModel:
    """Languages, the score of each subword for each of them, biases, softness and rejection bound."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    softness: float
    least_score: float

    def scores(self, shares: np.ndarray) -> np.ndarray:
        logits = (shares @ self.weights + self.bias) / self.softness
        chances = np.exp(logits - logits.max(axis=1, keepdims=True))
        return chances / chances.sum(axis=1, keepdims=True)


def fit(texts: list[str], languages: list[str]) -> LanguageModel | None:
    """Train on the given rows; a fifth of them calibrates the scores.  ``None`` without rows."""
    if not texts:
        return None
    names = sorted(set(languages))
    random = np.random.default_rng(3)
    shares = np.stack([subword_shares(t) for t in texts])
    target = np.eye(len(names), dtype=np.float32)[[names.index(x) for x in languages]]
    order = random.permutation(len(texts))
    held = order[: len(texts) // 5] if len(texts) >= 50 else order
    train = order[len(texts) // 5 :] if len(texts) >= 50 else order
    embedding = random.normal(0, 0.1, (shares.shape[1], WIDTH)).astype(np.float32)
    output, bias = random.normal(0, 0.1, (WIDTH, len(names))).astype(np.float32), np.zeros(len(names), np.float32)
    for done in range(PASSES):
        step = STEP * (1 - done / PASSES)
        for rows in np.array_split(random.permutation(train), max(1, len(train) // 32)):
            x = shares[rows]
            mean = x @ embedding
            logits = mean @ output + bias
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (chance / chance.sum(axis=1, keepdims=True) - target[rows]) / len(rows)
            back = error @ output.T
            output -= 0.1 * step * mean.T @ error
            bias -= 0.01 * step * error.sum(axis=0)
            embedding -= 5 * step * x.T @ back
    model = LanguageModel(names, embedding @ output, bias, 1.0, 0.0)

    def loss(softness: float) -> float:
        model.softness = softness
        return -float(np.log((model.scores(shares[held]) * target[held]).sum(axis=1) + 1e-9).mean())

    model.softness = min((0.25, 0.5, 1.0, 2.0, 4.0), key=loss)
    scores = model.scores(shares[held])
    right = scores.argmax(axis=1) == target[held].argmax(axis=1)
    best = scores.max(axis=1)
    # Reject below the lowest bound at which 99 of 100 accepted calibration rows are right.
    model.least_score = next((float(b) for b in np.sort(best) if right[best >= b].mean() >= 0.99), 1.0)
    return model


def train_language_model(documents: DataFrame, key: str = "doc_id") -> LanguageModel | None:
    """Fit on a sample of the documents that have a language, drawn per language so that rare ones are learned too.

    It holds at most ``SAMPLE_ROWS`` documents, or ``LANGUAGE_ROWS`` of each language if that is more.
    """
    usable = documents.where((F.octet_length("text") <= SAMPLE_BYTES) & F.col("lang").isNotNull()).select(key, "text", "lang")
    rows = grouped_sample(usable, key, "lang", SAMPLE_ROWS, LANGUAGE_ROWS)
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


_PREDICTION = StructType([StructField("language", StringType()), StructField("score", DoubleType()), StructField("accepted", BooleanType())])


def predict_language(text: Column, model: LanguageModel | None) -> Column:
    """``language``, ``score`` and ``accepted`` (the score is above the calibrated bound) of a text column.

    A null text or one without a letter is ``und`` with score 0, as is every text without a model.
    """

    @F.arrow_udf(_PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        languages, scores = [], []
        for start in range(0, len(texts), 256):
            chunk = texts.slice(start, 256).to_pylist()
            known = [bool(model and t and any(map(str.isalpha, t))) for t in chunk]
            chances = iter(model.scores(np.stack([subword_shares(t) for t, k in zip(chunk, known) if k])) if any(known) else ())
            for k in known:
                row = next(chances) if k else None
                languages.append(model.languages[int(row.argmax())] if k else UNKNOWN)
                scores.append(float(row.max()) if k else 0.0)
        accepted = [bool(model) and lang != UNKNOWN and s >= model.least_score for lang, s in zip(languages, scores)]
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())], names=_PREDICTION.names)

    return predict(text)
