"""Quality of texts by logistic regression on hashed word n-grams.

Words and runs of punctuation, and neighbours of them, are hashed into a table
of weights. Weights are learned with follow-the-regularised-leader updates,
which leave those that labels say nothing about at zero. A text's
score is a sparse dot product, for whole texts at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.staging import labelled_texts
from turnstile.llm.words import WITH_PUNCTUATION, find_words, hash_spans, mix, pieces, sum_by_text

BITS = 20
# Labelled texts that the weights are learned from, at most; each gives at most so many different n-grams.
TRAINING_TEXTS = 8_000
PASSES = 4
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.002, 0.5
THRESHOLD = 0.3


def ngrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of a piece's words and word pairs, two for each word, and the first one of each text.

    A word that repeats the one before it shares one slot with all others that do.
    """
    found = find_words(data, bounds, WITH_PUNCTUATION)
    words, = hash_spans(data, found.starts, found.ends, fold_case=False)
    before = np.append(np.uint64(0), words[:-1])[:len(words)]
    before[found.first[:-1][found.first[:-1] < len(words)]] = 1
    pairs = np.where(before == words, np.uint64(1), mix(before * np.uint64(3) + words))
    return (np.stack([words, pairs], 1).ravel() >> np.uint64(64 - BITS)).astype(np.int64), 2 * found.first


def learn(slots: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Weights of all slots, and the bias behind them, from the n-gram slots of labelled texts."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    order = np.random.default_rng(5)
    examples = []
    for s in slots:
        own, times = np.unique(s, return_counts=True)
        examples.append((np.append(own, 1 << BITS), np.append(times / np.sqrt(max(1, len(s))), 1.0)))

    def weights(z, n):
        return np.where(np.abs(z) <= L1, 0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    for _ in range(PASSES):
        for i in order.permutation(len(examples)):
            at, x = examples[i]
            w = weights(z[at], n[at])
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - labels[i]) * x
            squares = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(squares) - np.sqrt(n[at])) / ALPHA * w
            n[at] = squares
    return weights(z, n).astype(np.float32)


def fit(documents: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
        max_texts: int = TRAINING_TEXTS) -> np.ndarray:
    """Learn weights from the labelled documents: all of them, or ``max_texts`` chosen by a hash of their keys.

    Rows with a null label are left out. Without any labelled text every score is one half.
    """
    def slots(texts: pa.Array) -> pa.Array:
        found = []
        for piece in pieces(texts):
            s, first = ngrams(*piece)
            found += [s[a:b].astype(np.int32) for a, b in zip(first, first[1:])]
        return pa.array(found, pa.list_(pa.int32()))

    rows = labelled_texts(documents, labels, label, max_texts, key, text).select(
        F.col("label").cast("int"), F.arrow_udf(slots, "array<int>")("text").alias("slots"), "key").toArrow().sort_by("key")
    return learn([np.asarray(x.values) for x in rows["slots"]], rows["label"].to_numpy())


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """Probability that each whole text is of good quality; a null text counts as an empty one, which gets the bias."""
    def score(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0)]
        for piece in pieces(texts):
            slots, first = ngrams(*piece)
            total = sum_by_text(weights[slots].astype(float), first) / np.sqrt(np.maximum(1, np.diff(first)))
            found.append(1 / (1 + np.exp(-np.clip(total + weights[-1], -30, 30))))
        return pa.array(np.concatenate(found))

    return F.arrow_udf(score, "double")(text.cast("string"))


def is_held_out(key: Column) -> Column:
    """A fifth of all documents, chosen by key, whose labels are not learned from."""
    return F.coalesce(F.crc32(key.cast("string")), F.lit(0)) % 5 == 0


def score_corpus(spark, root: str) -> DataFrame:
    """Quality score and verdict of every document under ``root``, learned from the labels that are not held out."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    weights = fit(documents, labels.where(~is_held_out(F.col("doc_id"))))
    scored = documents.select("doc_id", quality_score(F.col("text"), weights).alias("score"))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
