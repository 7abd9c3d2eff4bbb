"""Language identification: averaged hashed subword embeddings under a linear softmax.

A text's features are its 2-, 3- and 4-byte subwords, hashed to a fixed number
of buckets. Each bucket has an embedding; the mean embedding of a text goes
through a linear softmax. Both are fitted with stochastic gradient descent in
numpy on a bounded sample of labelled rows. A part of the sample that training
does not see sets the temperature of the scores and the score below which a
prediction is rejected.

Defined results: a text that is null or has no letter is ``und`` with score 0
and is rejected. Repeated rows are scored alike. Columns named like an added
one are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthwise.llm.tables import bounded_sample

UNDETERMINED = "und"
BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
#: Texts are read in pieces of so many bytes, which bounds the memory a long text takes.
PIECE_BYTES = 1 << 20
#: A-Z become a-z; other ASCII bytes that are no letters become a space.
FOLD = np.array([b | 32 if 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], dtype=np.uint32)
FOLD[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class LanguageModel:
    labels: tuple[str, ...]
    #: Each bucket's embedding times the softmax weights: buckets x labels.
    bucket_logits: np.ndarray
    bias: np.ndarray
    temperature: float
    reject_below: float

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        logits = counts @ self.bucket_logits / max(1.0, counts.sum()) + self.bias
        return softmax(logits / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max())
    return e / e.sum()


def subword_counts(text: bytes) -> np.ndarray:
    """How often each bucket occurs among all subwords of the text."""
    counts = np.zeros(BUCKETS, dtype=np.float32)
    for start in range(0, max(1, len(text)), PIECE_BYTES):
        codes = FOLD[np.frombuffer(text[start : start + PIECE_BYTES + 3], dtype=np.uint8)]
        hashed = codes
        for longer in range(1, 4):
            hashed = hashed[:-1] * np.uint32(0x01000193) + codes[longer:]
            if not len(hashed):
                break
            buckets = (hashed[:PIECE_BYTES] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
            counts += np.bincount(buckets, minlength=BUCKETS)
    return counts


def fit_language_model(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    sample_rows: int = 3000,
    dim: int = 16,
    epochs: int = 6,
    learning_rate: float = 0.5,
    false_rejections: float = 0.001,
) -> LanguageModel:
    """Fit on at most ``sample_rows`` labelled rows, chosen by a hash of their text.

    The sample is one task's, which fits the model; only the model reaches the driver.
    ``false_rejections`` is the share of right predictions that the rejection threshold
    may refuse. Raises ``ValueError`` without any labelled text.
    """
    rows = labelled.where(F.col(label_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    sample = rows.select(F.col(label_col).cast("string").alias("label"), F.col(text_col).cast("binary").alias("text"))
    sample = bounded_sample(sample, sample_rows, "text", "label").coalesce(1)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, buckets, shares = [], [], []
        for batch in batches:
            names.extend(batch["label"])
            for text in batch["text"]:
                counts = subword_counts(text)
                used = np.flatnonzero(counts)
                buckets.append(used.astype(np.uint16))
                shares.append(counts[used] / counts.sum())
        if names:
            m = fit_examples(names, buckets, shares, dim, epochs, learning_rate, false_rejections)
            fitted = (list(m.labels), m.bucket_logits.tobytes(), m.bias.tobytes(), m.temperature, m.reject_below)
            yield pd.DataFrame([fitted], columns=["labels", "bucket_logits", "bias", "temperature", "reject_below"])

    model = sample.mapInPandas(fit, "labels array<string>, bucket_logits binary, bias binary, temperature double, reject_below double").first()
    if model is None:
        raise ValueError("no labelled text to learn languages from")
    logits = np.frombuffer(model["bucket_logits"], dtype=np.float32).reshape(BUCKETS, -1)
    bias = np.frombuffer(model["bias"], dtype=np.float32)
    return LanguageModel(tuple(model["labels"]), logits, bias, model["temperature"], model["reject_below"])


def fit_examples(
    names: list[str], buckets: list[np.ndarray], shares: list[np.ndarray], dim: int, epochs: int, learning_rate: float, false_rejections: float
) -> LanguageModel:
    """Fit on texts given as their languages' ``names``, the ``buckets`` they use and each bucket's share of the text."""
    labels = tuple(sorted(set(names)))
    target = np.array([labels.index(name) for name in names])
    rng = np.random.default_rng(7)
    order = rng.permutation(len(names))
    held = order[: len(order) // 5]
    seen = order[len(order) // 5 :]
    embedding = rng.normal(0, 0.1, (BUCKETS, dim)).astype(np.float32)
    weights = rng.normal(0, 0.1, (dim, len(labels))).astype(np.float32)
    bias = np.zeros(len(labels), dtype=np.float32)
    for epoch in range(epochs):
        rate = learning_rate * (1 - epoch / epochs)
        for i in rng.permutation(seen):
            used, share = buckets[i], shares[i]
            mean = share @ embedding[used]
            error = softmax(mean @ weights + bias)
            error[target[i]] -= 1
            pull = weights @ error
            weights -= rate * np.outer(mean, error)
            bias -= 0.1 * rate * error
            # A bucket's share is small, so embeddings take a larger step than the softmax weights.
            embedding[used] -= 20 * rate * np.outer(share, pull)
    table = embedding @ weights
    logits = np.array([shares[i] @ table[buckets[i]] + bias for i in (held if len(held) else seen)])
    truth = target[held if len(held) else seen]

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        scaled -= scaled.max(axis=1, keepdims=True)
        return float(np.mean(np.log(np.exp(scaled).sum(axis=1)) - scaled[np.arange(len(truth)), truth]))

    temperature = min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 5.0), key=loss)
    right = [softmax(x / temperature).max() for x, t in zip(logits, truth, strict=True) if x.argmax() == t]
    reject_below = min(0.5, float(np.quantile(right, false_rejections))) if right else 0.5
    return LanguageModel(labels, table, bias, temperature, reject_below)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (the prediction's calibrated probability) and ``rejected``."""

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        labels, scores = [], []
        for text in texts:  # one by one, so that only one is held as a Python object
            p = model.probabilities(subword_counts(text.as_py())) if text.is_valid else np.zeros(1)
            labels.append(model.labels[int(p.argmax())])
            scores.append(float(p.max()))
        return pa.StructArray.from_arrays([pa.array(labels, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    guess = F.when(has_letter, F.col("__guess"))
    return (
        docs.withColumn("__guess", predict(F.col(text_col).cast("binary")))
        .withColumns(
            {
                "lang_pred": F.coalesce(guess["lang_pred"], F.lit(UNDETERMINED)),
                "score": F.coalesce(guess["score"], F.lit(0.0)),
            }
        )
        .withColumn("rejected", (F.col("lang_pred") == UNDETERMINED) | (F.col("score") < model.reject_below))
        .drop("__guess")
    )
