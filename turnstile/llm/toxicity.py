"""Toxicity of texts by their nearest labelled examples.

Texts are TF-IDF vectors over all terms of the examples: whole words, and the
first bytes of words, which catch their inflected forms. Document frequencies
come from the whole corpus. Each term also weighs as much as it tells toxic
examples from clean ones, so a rare toxic word counts for more than many common
ones.

The nearest examples are found exactly, with an inverted index in blocks of similar examples. For each term
a block knows its largest weight, which bounds the cosines of a text with all examples of the block. A
block is only scored for texts for which its bound reaches the cosines found before. The nearest examples vote with
their cosine as weight, as far as the nearest one resembles the text. A logistic curve, fitted to
what the votes say about each example when it is left out, turns them into probabilities.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.staging import labelled_texts
from turnstile.llm.words import WITH_PUNCTUATION, find_words, hash_spans, pieces

# Labelled examples of each class in the index, at most.
EXAMPLES = 1_500
# Bytes of an example's text, at most; longer ones are not learned from, so that the index has a known size.
EXAMPLE_BYTES = 1 << 14
BLOCK = 64  # examples
# Weight of a term that tells nothing about the classes, as a log-likelihood ratio.
NO_EVIDENCE = 1e-3
STEMS = 4, 7  # bytes
# A term is a row of the matrix if at least one in so many examples holds it.
SPARSE = 32
TOGETHER = 128  # texts
NEIGHBOURS = 15
THRESHOLD = 0.3


def terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and word beginnings of a piece, three for each word, and the first one of each text."""
    found = find_words(data, bounds, WITH_PUNCTUATION)
    words, *stems = hash_spans(data, found.starts, found.ends, *(np.minimum(found.ends, found.starts + n) for n in STEMS))
    return np.stack([words, *(h + np.uint64(n) for h, n in zip(stems, STEMS))], 1).ravel(), (1 + len(STEMS)) * found.first


class Weights(NamedTuple):
    """Weights of terms in examples: matrices by block for frequent terms, lists for the others."""

    row: np.ndarray             # by term, its row in the matrices or -1
    matrices: np.ndarray        # block x frequent term x example
    highest: np.ndarray         # frequent term x block
    first: np.ndarray           # by term, where its list begins; one more entry than terms
    examples: np.ndarray
    listed: np.ndarray


class Index(NamedTuple):
    """Terms by hash with what they weigh, and the examples' weights, votes, classes and keys."""

    terms: np.ndarray           # sorted hashes
    scale: np.ndarray           # inverse document frequency times evidence
    entries: tuple[np.ndarray, np.ndarray, np.ndarray]  # example, term and weight, by term
    votes: np.ndarray           # by example, how many texts of its class it stands for
    toxic: np.ndarray
    keys: np.ndarray
    prior: float                # share of toxic texts among those without a term
    curve: tuple[float, float]  # offset and slope that turn the votes' log-odds into those of the score


def _find(hashes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are among the known terms, and the position there of each that is."""
    if not len(known):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    hits = np.flatnonzero(known[at] == hashes)
    return hits, at[hits]


def vectors(column: pa.Array, known: np.ndarray):
    """For each piece, how many texts it has, and the text, position in ``known`` and count of each term they hold."""
    for piece in pieces(column):
        hashes, first = terms(*piece)
        hits, found = _find(hashes, known)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))[hits]
        held, times = np.unique(text * len(known) + found, return_counts=True)
        yield len(first) - 1, *np.divmod(held, max(1, len(known))), times


def _weigh(text: np.ndarray, at: np.ndarray, times: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Weights of the terms of each text, as a vector of length one."""
    weights = (1 + np.log(times, dtype=np.float32)) * scale[at]
    return weights / np.sqrt(np.bincount(text, weights * weights)).astype(np.float32)[text]


def _evidence(example: np.ndarray, at: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio by which the presence of each term tells toxic from clean examples."""
    label = toxic[example]
    n = np.stack([np.bincount(at[~label], minlength=at.max() + 1), np.bincount(at[label], minlength=at.max() + 1)])
    size = np.array([[np.sum(~toxic)], [np.sum(toxic)]])
    total, ratio = size.sum(), 0
    for seen, all_seen in ((n, n.sum(0)), (size - n, total - n.sum(0))):
        expected = size * all_seen / total
        ratio = ratio + 2 * (seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9))).sum(0)
    return np.maximum(ratio, 0) + NO_EVIDENCE


def arrange(example: np.ndarray, at: np.ndarray, weights: np.ndarray, examples: int, known: int) -> Weights:
    """Put the weights of terms in examples, given in the order of ``at``, into a matrix and lists."""
    often = np.bincount(at, minlength=known) * SPARSE >= max(1, examples)
    row = np.where(often, np.cumsum(often) - 1, -1)
    blocks = -(-examples // BLOCK)
    matrices = np.zeros((blocks, often.sum(), BLOCK), np.float32)
    frequent = often[at]
    matrices[example[frequent] // BLOCK, row[at[frequent]], example[frequent] % BLOCK] = weights[frequent]
    return Weights(row, matrices, matrices.max(2, initial=0).T.copy(), np.searchsorted(at[~frequent], np.arange(known + 1, dtype=at.dtype)),
                   example[~frequent], weights[~frequent])


def fit(documents: DataFrame, labels: DataFrame, corpus: DataFrame, text: str = "text", label: str = "toxic",
        key: str = "doc_id") -> Index:
    """Index labelled documents, at most ``EXAMPLES`` of each class with texts of up to ``EXAMPLE_BYTES``, with document frequencies from the whole corpus.

    Examples are chosen by a hash of their keys. Rows with a null key or label are
    left out. Without examples of both classes every score is the share of toxic ones.
    """
    def distinct(texts: pa.Array) -> pa.Array:
        found, times = [], []
        for piece in pieces(texts):
            hashes, first = terms(*piece)
            for a, b in zip(first, first[1:]):
                own, n = np.unique(hashes[a:b], return_counts=True)
                found.append(own.view(np.int64))
                times.append(n)
        return pa.StructArray.from_arrays([pa.array(found, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int32()))], ["hashes", "times"])

    # A key counts once however often it is repeated, and as toxic if any of its rows says so.
    labels = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key).agg(F.max(label).alias(label))
    is_toxic = F.col(label) > 0
    sizes = labels.agg(F.count_if(~is_toxic), F.count_if(is_toxic)).first()
    chosen = labels.where(~is_toxic).orderBy(F.xxhash64(key), key).limit(EXAMPLES).unionByName(
        labels.where(is_toxic).orderBy(F.xxhash64(key), key).limit(EXAMPLES))
    texts = labelled_texts(documents, chosen, label, 2 * EXAMPLES, key, text)
    examples = texts.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= EXAMPLE_BYTES).select(
        F.col("key").cast("bigint"), (F.col("label") > 0).alias("toxic"),
        F.arrow_udf(distinct, "hashes array<bigint>, times array<int>")("text").alias("terms")).select(
        "key", "toxic", "terms.*").toArrow().sort_by("key")
    toxic = examples["toxic"].to_numpy().astype(bool)
    sets = examples["hashes"].combine_chunks()
    example = np.repeat(np.arange(len(toxic), dtype=np.int32), sets.value_lengths().to_numpy().astype(np.int64))
    hashes, times = sets.flatten().to_numpy().view(np.uint64), examples["times"].combine_chunks().flatten().to_numpy()
    if toxic.all() or not toxic.any():
        example, hashes, times = example[:0], hashes[:0], times[:0]
    keys = examples["key"].to_numpy()
    del examples, sets
    # Sorted in place, with the hashes' order kept in few bytes: all this is held by the driver.
    order = np.argsort(hashes).astype(np.int32)
    hashes = hashes[order]
    first = np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)]
    known, at = hashes[first], np.empty(len(hashes), np.int32)
    at[order] = np.cumsum(first, dtype=np.int32) - 1
    del hashes, order, first

    def count(batches):
        n = np.zeros(len(known) + 1, np.int64)
        for batch in batches:
            n[-1] += batch.num_rows
            for _, _, held, _ in vectors(batch.column(0), known):
                n[:-1] += np.bincount(held, minlength=len(known))
        seen = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(n[seen])], ["term", "n"])

    counts = corpus.select(F.col(text).cast("string")).mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(len(known) + 1)
    n[counts["term"].to_numpy()] = counts["n"].to_numpy()
    scale = np.log((1 + n[-1]) / (1 + n[:-1])) + 1e-3
    if len(known):
        scale *= _evidence(example, at, toxic)
    scale = scale.astype(np.float32)

    stands = np.array([sizes[int(t)] / max(1, np.sum(toxic == t)) for t in toxic])
    without = np.bincount(example, minlength=len(toxic)) == 0
    prior = (stands[without & toxic].sum() + 0.01) / (stands[without].sum() + 1)
    # Blocks hold examples of one class that share their heaviest term.
    weights, heaviest = _weigh(example, at, times, scale), np.full(len(toxic), -1)
    order = np.argsort(weights, kind="stable")
    heaviest[example[order]] = at[order]
    use = np.lexsort((np.arange(len(toxic)), heaviest, toxic))
    use = use[~without[use]]
    place = np.zeros(len(toxic), np.int32)
    place[use] = np.arange(len(use))
    example, order = place[example], np.argsort(at, kind="stable")
    entries = example[order], at[order], weights[order]
    index = Index(known, scale, entries, stands[use], toxic[use], keys[use], float(prior), (0.0, 1.0))
    return index._replace(curve=_left_out(index, example, at, weights)) if len(use) else index


def _left_out(index: Index, example: np.ndarray, at: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Calibration of the votes on each example by those of all others."""
    arranged, order = arrange(*index.entries, len(index.keys), len(index.terms)), np.argsort(example, kind="stable")
    example, at, weights, shares = example[order], at[order], weights[order], []
    for low in range(0, len(index.keys), TOGETHER):
        own = np.arange(low, min(low + TOGETHER, len(index.keys)))
        a, b = np.searchsorted(example, [low, own[-1] + 1])
        near, cosines = nearest(len(own), example[a:b] - low, at[a:b], weights[a:b], arranged, len(index.keys), NEIGHBOURS + 1)
        shares.append(_vote(near, np.where(near == own[:, None], 0, cosines), index.votes, index.toxic, index.prior))
    return calibrate(np.concatenate(shares), index.toxic, index.votes)


def nearest(texts: int, text: np.ndarray, at: np.ndarray, weights: np.ndarray, index: Weights, examples: int,
            most: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
    """Positions and cosines of the examples nearest to each text, nearest first; the first ones of equal cosine.

    ``text``, ``at`` and ``weights`` give the terms of all texts.
    """
    blocks = len(index.matrices)
    row = index.row[at]
    frequent = row >= 0
    rows = np.zeros((texts, index.matrices.shape[1]), np.float32)
    rows[text[frequent], row[frequent]] = weights[frequent]
    text, at, weights = text[~frequent], at[~frequent], weights[~frequent]
    n = index.first[at + 1] - index.first[at]
    entry = np.arange(n.sum()) + np.repeat(index.first[at] - np.cumsum(n) + n, n)
    cosines = np.bincount(np.repeat(text * blocks * BLOCK, n) + index.examples[entry], np.repeat(weights, n) * index.listed[entry],
                          texts * blocks * BLOCK).astype(np.float32).reshape(texts, blocks, BLOCK)
    bounds = rows @ index.highest + cosines.max(2, initial=0)

    scored = np.zeros((texts, blocks), bool)
    def score(block: int, which: np.ndarray) -> None:
        cosines[which, block] += rows[which] @ index.matrices[block]
        scored[which, block] = True

    best = bounds.argmax(1) if blocks else np.zeros(texts, np.int64)
    for block in np.unique(best[:blocks * texts]):
        score(block, np.flatnonzero(best == block))
    found = cosines[np.arange(texts), best] if blocks else np.zeros((texts, BLOCK), np.float32)
    reached = np.partition(found, BLOCK - most, 1)[:, BLOCK - most]
    for block in range(blocks):
        which = np.flatnonzero((bounds[:, block] >= reached - 1e-5) & (best != block))
        if len(which):
            score(block, which)
    cosines[~scored] = -1
    cosines = cosines.reshape(texts, blocks * BLOCK)[:, :examples]
    # Cosines that differ only by rounding are equal; the position then decides.
    order = np.arange(examples) - np.rint(cosines * 1e6).astype(np.int64) * examples
    best = np.argpartition(order, most - 1, 1)[:, :most] if examples > most else np.tile(np.arange(examples), (texts, 1))
    best = np.take_along_axis(best, np.argsort(np.take_along_axis(order, best, 1), 1), 1)
    return best, np.maximum(np.take_along_axis(cosines, best, 1), 0)


def _vote(near: np.ndarray, cosines: np.ndarray, votes: np.ndarray, toxic: np.ndarray, prior: float) -> np.ndarray:
    """Share of toxic votes among the nearest examples, drawn to the prior as far as the nearest is unlike the text."""
    weighed, alike = cosines * votes[near], np.minimum(1.0, cosines.max(1, initial=0.0))
    return alike * (weighed * toxic[near]).sum(1) / np.maximum(weighed.sum(1), 1e-30) + (1 - alike) * prior


def _log_odds(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 1e-3, 1 - 1e-3)
    return np.log(share / (1 - share))


def calibrate(share: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Offset and slope of the logistic curve from the votes' log-odds to toxicity, by Newton's method."""
    x = np.stack([np.ones(len(share)), _log_odds(share)], 1)
    curve, pull = np.array([0.0, 1.0]), np.array([1e-2, 1.0])  # towards leaving the votes as they are
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ curve))
        slope = x.T @ (weight * (toxic - p)) - pull * (curve - [0, 1])
        curve = curve + np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(pull), slope)
    return float(curve[0]), max(0.0, float(curve[1]))


def toxicity(text: Column, index: Index) -> Column:
    """Struct of ``score``, 0 to 1, and ``evidence``, the keys of the nearest examples, for each whole text.

    A text that resembles no example, such as a null or empty one, gets the share of toxic texts among such.
    """
    def score(texts: pa.Array) -> pa.Array:
        # Made here because the matrix is several times as large as the entries that travel.
        scores, evidence, arranged = [], [], arrange(*index.entries, len(index.keys), len(index.terms))
        for n, text, at, times in vectors(texts, index.terms):
            weights = _weigh(text, at, times, index.scale)
            for low in range(0, n, TOGETHER):
                a, b = np.searchsorted(text, [low, low + TOGETHER])
                near, cosines = nearest(min(TOGETHER, n - low), text[a:b] - low, at[a:b], weights[a:b], arranged, len(index.keys))
                share = _vote(near, cosines, index.votes, index.toxic, index.prior)
                scores.extend((1 / (1 + np.exp(-index.curve[0] - index.curve[1] * _log_odds(share)))).tolist())
                evidence.extend(index.keys[own[c > 0]] for own, c in zip(near, cosines))
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))], ["score", "evidence"])

    return F.arrow_udf(score, "score double, evidence array<bigint>")(text.cast("string"))


def is_held_out(key: Column) -> Column:
    """A quarter of all documents, chosen by key, whose labels are not learned from."""
    return F.coalesce(F.crc32(key.cast("string")), F.lit(0)) % 4 == 2


def fit_corpus(spark, root: str, corpus: DataFrame) -> Index:
    """Index of the labelled documents under ``root`` that are not held out."""
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return fit(documents, labels.where(~is_held_out(F.col("doc_id"))), corpus)


def score_corpus(spark, root: str) -> DataFrame:
    """Toxicity score, verdict and nearest labelled examples of every document under ``root``."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    scored = documents.select("doc_id", toxicity(F.col("text"), fit_corpus(spark, root, documents)).alias("t"))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "t.score",
                         (F.col("t.score") >= THRESHOLD).cast("int").alias("predicted"), "t.evidence")
