"""Log-probabilities of texts under a log-bilinear language model.

The most frequent words are classes of their own; the others fall into classes
by their last bytes. The model gives every class a vector and a bias: how
likely a class follows another is the product of their vectors. It is
trained with noise-contrastive estimation on how often each class follows each
other one in all training texts, so no text is sampled or left out, and
only a table of classes by classes reaches the driver. One matrix product
over all classes then gives normalised log-probabilities. Within its class a word
is as likely as it is frequent, with half a count for a word never seen.

Counts of frequent words travel to every task. Those of all other words stay
distributed and meet the texts in a join.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.staging import written
from turnstile.llm.words import find_words, hash_spans, pieces, sum_by_text

WORD_CLASSES = 512
TAIL_CLASSES = 127
CLASSES = WORD_CLASSES + TAIL_CLASSES + 1
END = CLASSES - 1
FREQUENT_WORDS = 50_000

DIMENSIONS = 32
NOISE = 10
STEPS = 250
RATE = 0.05


class Model(NamedTuple):
    """What tasks need to score texts, and the distributed counts of all words."""

    frequent: np.ndarray        # sorted hashes of the frequent words
    logs: np.ndarray            # log10(count + 0.5) of each
    classes: np.ndarray         # class of each
    follows: np.ndarray         # log10 probability of each class after each other one
    within: np.ndarray          # log10 of the counts a class holds, by class; 0 for classes of one word
    tokens: int                 # training tokens, ends included
    types: int                  # distinct ones
    end_log: float              # log10(count + 0.5) of the end
    counts: DataFrame           # word, tail, n


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and tail classes of a piece's words, and the first word of each text."""
    found = find_words(data, bounds)
    hashes, = hash_spans(data, found.starts, found.ends)
    tails, = hash_spans(data, np.maximum(found.starts, found.ends - 2), found.ends)
    return hashes, (tails % np.uint64(TAIL_CLASSES)).astype(np.int64), found.first


def _count_words(batches):
    for batch in batches:
        hashes, tails = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for piece in pieces(batch.column(0)):
            h, t, _ = _words(*piece)
            h, example, n = np.unique(h, return_index=True, return_counts=True)
            hashes.append(h)
            tails.append(t[example] | n << 8)
        hashes, packed = np.concatenate(hashes), np.concatenate(tails)
        order = np.argsort(hashes)
        hashes, packed = hashes[order], packed[order]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, np.int64)
        n = np.add.reduceat(packed >> 8, first) if len(first) else first
        yield pa.RecordBatch.from_arrays([
            pa.array(hashes[first].view(np.int64)), pa.array((packed[first] & 255).astype(np.int16)), pa.array(n)], ["word", "tail", "n"])


def _class_chain(hashes, tails, first, frequent, classes):
    """Class and frequent-word position (-1 for others) of each word, then classes with the ends put in."""
    at = np.minimum(np.searchsorted(frequent, hashes), max(len(frequent) - 1, 0))
    found = frequent[at] == hashes if len(frequent) else np.zeros(len(hashes), bool)
    own = WORD_CLASSES + tails
    own[found] = classes[at[found]]
    ends = first[1:] + np.arange(len(first) - 1)
    chain = np.full(len(hashes) + len(ends), END)
    is_word = np.ones(len(chain), bool)
    is_word[ends] = False
    chain[is_word] = own
    return own, np.where(found, at, -1), chain, np.append(0, ends + 1)


def train(follows: np.ndarray) -> np.ndarray:
    """Log10 probabilities of each class after each other one, from the counts of such pairs.

    Maximises the expected objective of noise-contrastive estimation, with
    noise drawn from the frequencies of the classes, by Adam.
    """
    follows = (follows / max(follows.sum(), 1)).astype(np.float32)
    noise = follows.sum(0) + 1e-7
    noise /= noise.sum()
    before = follows.sum(1, keepdims=True)
    draw = np.random.default_rng(1)
    params = [draw.normal(0, 0.1, (len(follows), DIMENSIONS)).astype(np.float32) for _ in range(2)] + [np.log(noise)]
    means, squares = ([np.zeros_like(p) for p in params] for _ in range(2))
    for step in range(1, STEPS + 1):
        context, word, bias = params
        odds = context @ word.T + bias - np.log(NOISE * noise)
        data = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        error = NOISE * before * noise * data - follows * (1 - data)
        rate = RATE * min(1, 2 * (1 - step / (STEPS + 1)))
        for i, g in enumerate((error @ word, error.T @ context, error.sum(0))):
            means[i] = 0.9 * means[i] + 0.1 * g
            squares[i] = 0.99 * squares[i] + 0.01 * g * g
            params[i] = params[i] - rate * (means[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.99**step)) + 1e-10)
    context, word, bias = params
    scores = (context @ word.T + bias).astype(np.float64)
    scores -= scores.max(1, keepdims=True)
    return (scores - np.log(np.exp(scores).sum(1, keepdims=True))) / np.log(10)


def fit(training: DataFrame, text: str = "text") -> Model:
    """Count the words of all training texts and train the model on them. No texts give a uniform model."""
    texts = training.select(F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    counts = written(texts.mapInArrow(_count_words, "word bigint, tail smallint, n bigint")
                     .groupBy("word").agg(F.first("tail").alias("tail"), F.sum("n").alias("n")), "words")
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toPandas()
    classes = np.where(np.arange(len(top)) < WORD_CLASSES, np.arange(len(top)), WORD_CLASSES + top["tail"].to_numpy(np.int64))
    order = np.argsort(top["word"].to_numpy(np.int64).view(np.uint64))
    frequent, classes = top["word"].to_numpy(np.int64).view(np.uint64)[order], classes[order].astype(np.int64)

    def count_pairs(batches):
        table = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for piece in pieces(batch.column(0)):
                _, _, chain, _ = _class_chain(*_words(*piece), frequent, classes)
                table += np.bincount(np.append(END, chain[:-1]) * CLASSES + chain, minlength=len(table))
        cells = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(table[cells])], ["cell", "n"])

    pairs = texts.mapInArrow(count_pairs, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    follows = np.zeros(CLASSES * CLASSES)
    follows[pairs["cell"].to_numpy(np.int64)] = pairs["n"]
    follows = follows.reshape(CLASSES, CLASSES)

    by_tail = counts.groupBy("tail").agg(F.sum("n").alias("n"), F.count("*").alias("types")).toPandas()
    held, ends = np.zeros(CLASSES), int(follows[:, END].sum())
    held[WORD_CLASSES + by_tail["tail"].to_numpy(np.int64)] = by_tail["n"] + 0.5 * by_tail["types"]
    own = top.head(WORD_CLASSES)
    np.subtract.at(held, WORD_CLASSES + own["tail"].to_numpy(np.int64), own["n"].to_numpy(float) + 0.5)
    held[WORD_CLASSES:END] += 0.5
    within = np.where((np.arange(CLASSES) >= WORD_CLASSES) & (np.arange(CLASSES) < END), np.log10(np.maximum(held, 0.5)), 0)
    return Model(frequent, np.log10(top["n"].to_numpy(float) + 0.5)[order], classes, train(follows), within,
                 int(by_tail["n"].sum()) + ends, int(by_tail["types"].sum()) + (ends > 0), float(np.log10(ends + 0.5)), counts)


def score_texts(documents: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Replace each text by ``lm``: a struct of ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of the whole text.

    Tokens are words without regard to the case of A-Z, then one end. ``score`` is the
    model's log10 probability, ``base_score`` that of word frequencies alone.
    A null text is scored as an empty one, which has only its end. Every row
    stays; an input column named ``lm`` is replaced.
    """
    frequent, logs, classes, follows, within, end_log = *model[:5], model.end_log
    single = classes < WORD_CLASSES

    def score(texts: pa.Array) -> pa.Array:
        parts, rare_words = [], []
        for data, bounds in pieces(texts):
            hashes, tails, first = _words(data, bounds)
            own, at, chain, starts = _class_chain(hashes, tails, first, frequent, classes)
            steps = follows[np.append(END, chain[:-1]), chain] - within[chain]
            known = at >= 0
            log = np.full(len(hashes), np.log10(0.5))
            log[known] = logs[at[known]]
            alone = np.zeros(len(hashes), bool)
            alone[known] = single[at[known]]
            n = np.diff(first)
            parts.append((n + 1, sum_by_text(known, first) + (end_log > 0), sum_by_text(log, first) + end_log,
                          sum_by_text(steps, starts) + sum_by_text(np.where(alone, 0, log), first)))
            at = np.append(0, np.cumsum(~known))[first]
            rare_words.append((hashes[~known].view(np.int64), np.diff(at)))
        cut = np.append(0, np.cumsum(np.concatenate([x[1] for x in rare_words] or [np.zeros(0, np.int64)])))
        rare = pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(np.concatenate([x[0] for x in rare_words] or [np.zeros(0, np.int64)])))
        columns = [np.concatenate([p[i] for p in parts] or [np.zeros(0)]) for i in range(4)]
        return pa.StructArray.from_arrays(
            [pa.array(c.astype(t)) for c, t in zip(columns, (np.int64, np.int64, float, float))] + [rare],
            ["n_tokens", "n_known", "logs", "score", "rare"])

    kind = "n_tokens bigint, n_known bigint, logs double, score double, rare array<bigint>"
    rows = written(documents.select(F.struct(*(c for c in documents.columns if c != text)).alias("_row"),
                                    F.arrow_udf(score, kind)(F.col(text).cast("string")).alias("_part"),
                                    F.monotonically_increasing_id().alias("_at")), "scores")
    # What counted words add over unseen ones.
    found = rows.select("_at", F.explode("_part.rare").alias("word")).join(model.counts.select("word", "n"), "word")
    found = found.groupBy("_at").agg(F.sum(F.log10(2 * F.col("n") + 1)).alias("_more"), F.count("*").alias("_found"))
    more, total = F.coalesce("_more", F.lit(0.0)), float(np.log10(model.tokens + 0.5 * (model.types + 1)))
    return rows.join(found, "_at", "left").select("_row.*", F.struct(
        "_part.n_tokens", (F.col("_part.n_known") + F.coalesce("_found", F.lit(0))).alias("n_known"),
        (F.col("_part.logs") + more - F.col("_part.n_tokens") * total).alias("base_score"),
        (F.col("_part.score") + more).alias("score")).alias("lm"))


def is_held_out(key: Column) -> Column:
    """A fifth of all documents, chosen by key, that the model does not learn from."""
    return F.coalesce(F.crc32(key.cast("string")), F.lit(0)) % 5 == 1


def score_corpus(spark, root: str) -> DataFrame:
    """Score every document under ``root`` with a model trained on four fifths of them."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = fit(documents.where(~is_held_out(F.col("doc_id"))))
    return score_texts(documents, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lm.n_tokens", "lm.n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"), "lm.base_score", "lm.score")
