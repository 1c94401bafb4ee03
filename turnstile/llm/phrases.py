"""Phrases whose words occur together more often than apart.

Texts are cut into pieces at punctuation and line breaks. A first pass counts
words; only words that are frequent enough can be part of a frequent phrase.
Texts are gathered in shards of bounded size, and each shard gets an FM-index
over the ids of its frequent words, for the text and for its reverse. All
phrases of a length are intervals of the index; extending all intervals by one
word, to the left or to the right, gives all phrases that are a word longer,
with their counts. Counts are then summed over the shards, first those of pairs:
only phrases all of whose pairs are frequent can be frequent themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.staging import written
from turnstile.llm.words import find_words, hash_spans, mix, pieces
from turnstile.operators.numbering import number_rows

LONGEST = 4                  # words
LEAST = 30                   # occurrences
BEST = 2_000                 # phrases reported for each language
SHARD_WORDS = 2_000_000      # words that share one list of words
INDEX_WORDS = 400_000        # words in one index

# Bits of the filter of frequent pairs. It has this size however many pairs there are; the fuller it is,
# the more phrases are counted in vain.
FILTER_BITS = 1 << 26
_BUCKET = 32_768  # bits of one of Spark's bitmaps

BREAKS = b".,;:!?\n\x0b\x0c\r"
_KINDS = np.ones(256, np.uint8)
_KINDS[list(BREAKS + b" \t")] = 0
_IS_BREAK = np.zeros(256, bool)
_IS_BREAK[list(BREAKS)] = True


class Intervals(NamedTuple):
    """Phrases of one length with their places in the two indexes: rows ``low`` to ``low + count`` and ``reverse_low`` on."""

    words: np.ndarray        # phrases x length
    low: np.ndarray
    reverse_low: np.ndarray
    count: np.ndarray


class PhraseIndex:
    """FM-indexes of a sequence of word ids and of its reverse, for phrases of up to ``LONGEST`` words.

    Id 0 separates pieces, begins the sequence and is part of no phrase. Positions are sorted by as
    many following words as a phrase can have, which is all that intervals of
    such phrases need.
    """

    def __init__(self, words: np.ndarray):
        self.words = words
        self.before, self.to_before = self._sides(words)
        self.after, self.to_after = self._sides(words[::-1])

    @staticmethod
    def _sides(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The word before each sorted position, and the row of the position that this word begins."""
        rank, width = words, 1
        while width < LONGEST:  # ranks of twice as many words from ranks of neighbouring halves
            following = np.append(rank[width:], np.zeros(min(width, len(rank)), rank.dtype))
            rank = np.unique(rank.astype(np.int64) * (int(rank.max(initial=0)) + 1) + following, return_inverse=True)[1]
            width *= 2
        order = np.argsort(rank, kind="stable")
        before = words[order - 1]  # the last word comes before the first position, as in a ring
        to_before = np.empty(len(words), np.int64)
        to_before[np.argsort(before, kind="stable")] = np.arange(len(words))
        return before, to_before

    def single(self) -> Intervals:
        """Intervals of all words."""
        ids, count = np.unique(self.words, return_counts=True)
        low = np.cumsum(count) - count
        real = ids > 0
        return Intervals(ids[real, None], low[real], low[real], count[real])

    def extend(self, phrases: Intervals, left: bool) -> Intervals:
        """All phrases that are one word longer on one side."""
        near, lead = (self.before, self.to_before) if left else (self.after, self.to_after)
        low, other = (phrases.low, phrases.reverse_low) if left else (phrases.reverse_low, phrases.low)
        owner = np.repeat(np.arange(len(low)), phrases.count)
        rows = np.arange(len(owner)) + np.repeat(low - np.cumsum(phrases.count) + phrases.count, phrases.count)
        size = int(self.words.max(initial=0)) + 1
        key, first, count = np.unique(owner * size + near[rows], return_index=True, return_counts=True)
        owner, word = np.divmod(key, size)
        # Within a phrase's interval in the other index, its extensions follow each other by the added word.
        done = np.cumsum(count) - count
        other = other[owner] + done - done[np.searchsorted(owner, owner)]
        real = word > 0
        owner, word, own, other, count = owner[real], word[real], lead[rows[first[real]]], other[real], count[real]
        both = (word[:, None], phrases.words[owner]) if left else (phrases.words[owner], word[:, None])
        return Intervals(np.concatenate(both, 1), *((own, other) if left else (other, own)), count)

    def phrases(self, most: int = LONGEST, keep: Callable[[np.ndarray], np.ndarray] | None = None) -> Iterator[Intervals]:
        """All phrases of two words, then of three, and so on up to ``most``; only those that ``keep`` finds worth it go on."""
        found = self.single()
        for length in range(2, most + 1):
            found = self.extend(found, left=length % 2 == 0)
            if keep is not None:
                kept = keep(found.words)
                found = Intervals(*(column[kept] for column in found))
            yield found


def read_shards(documents: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Word sequences of shards, and the words of each shard with their counts, as two kinds of rows of one written table."""
    rows = documents.select(F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
                            F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"))
    types = {"shard": pa.int64(), "lang": pa.string(), "word": pa.string(), "local": pa.int32(), "n": pa.int64(), "sequence": pa.binary()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, hashes, known, spelled = TaskContext.get().partitionId() << 32, [], np.zeros(0, np.uint64), []

        def rows_of(**columns) -> pa.RecordBatch:
            n = len(next(iter(columns.values())))
            columns["shard"] = np.full(n, shard)
            return pa.RecordBatch.from_arrays([pa.array(columns[c], t) if c in columns else pa.nulls(n, t) for c, t in types.items()], list(types))

        def close() -> Iterator[pa.RecordBatch]:
            every = np.concatenate(hashes)
            ids, count = np.unique(every, return_counts=True)  # 0, the break, comes first
            keys, first = np.unique(known, return_index=True)
            langs, words = zip(*(spelled[i] for i in first)) if len(keys) else ((), ())
            local = np.searchsorted(ids, every).astype("<i4")
            breaks, low = np.append(np.flatnonzero(local == 0), len(local)), 0
            while low < len(local):  # each index begins with a break
                high = breaks[min(np.searchsorted(breaks, low + INDEX_WORDS), len(breaks) - 1)]
                yield rows_of(sequence=[local[low:high].tobytes()])
                low = high
            yield rows_of(lang=langs, word=words, local=np.arange(1, len(words) + 1), n=count[1:])

        for batch in batches:
            row, langs = 0, batch.column(1).to_pylist()
            for data, bounds in pieces(batch.column(0), 1 << 20):
                found = find_words(data, bounds, _KINDS)
                if len(found.starts):
                    own = langs[row:row + len(bounds) - 1]
                    names, of = np.unique(np.array(own, object), return_inverse=True)
                    seeds = np.array([hash_spans(np.frombuffer(n.encode() + b"\0", np.uint8), *np.array([[0], [len(n.encode()) + 1]]), fold_case=False)[0][0] for n in names])
                    words = mix(hash_spans(data, found.starts, found.ends)[0] + np.repeat(seeds[of], np.diff(found.first)))
                    words[words == 0] = 1
                    fresh, first = np.unique(words, return_index=True)
                    new = ~np.isin(fresh, known)
                    text_of = np.searchsorted(found.first, first[new], "right") - 1
                    spelled += [(own[t], data[found.starts[i]:found.ends[i]].tobytes().lower().decode()) for t, i in zip(text_of, first[new])]
                    known = np.concatenate([known, fresh[new]])
                    # A break stands before the first word of each text and of each piece of it.
                    marks = np.cumsum(_IS_BREAK[data])[found.starts]
                    begins = np.append(True, marks[1:] != marks[:-1])
                    begins[found.first[:-1][found.first[:-1] < len(words)]] = True
                    hashes.append(np.insert(words, np.flatnonzero(begins), 0))
                row += len(bounds) - 1
                if sum(map(len, hashes)) >= SHARD_WORDS:
                    yield from close()
                    shard, hashes, known, spelled = shard + 1, [], np.zeros(0, np.uint64), []
        if hashes:
            yield from close()

    return written(rows.mapInArrow(run, "shard bigint, lang string, word string, local int, n bigint, sequence binary"), "word-shards")


WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]


def _bit(first, second):
    """Place of a pair of ids in the filter, for columns and arrays alike."""
    return (first * 1_000_003 + second) % FILTER_BITS


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """Filter with the bit of each pair set, as bytes."""
    at = _bit(F.col("w1").cast("bigint"), F.col("w2")) + 1
    buckets = pairs.groupBy(F.bitmap_bucket_number(at).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    bits = np.zeros((FILTER_BITS // _BUCKET, _BUCKET // 8), np.uint8)
    for row in buckets.collect():  # as many rows as the filter has buckets, at most
        bits[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def shard_phrases(shards: DataFrame, frequent: DataFrame, least: int, most: int, pairs: np.ndarray | None = None) -> DataFrame:
    """Phrases of ``least`` to ``most`` frequent words in each index: the ids of their words, 0 for none, and their count.

    With a filter of ``pairs``, phrases with a pair that is not in it are left out.
    """
    own = shards.where("local IS NOT NULL").select("shard", "lang", "word", "local").join(frequent.select("lang", "word", "id"), ["lang", "word"])

    def mine(sequences: pa.Table, words: pa.Table) -> pa.Table:
        known, size = words["local"].to_numpy(), pc.max(words["local"]).as_py() or 0
        tables = [pa.table({c: pa.array([], pa.int64() if c == "n" else pa.int32()) for c in [*WORDS, "n"]})]
        for sequence in sequences["sequence"].to_pylist():
            local = np.frombuffer(sequence, "<i4")
            ids = np.zeros(max(size, int(local.max())) + 1, np.int64)
            ids[known] = words["id"].to_numpy()
            kept = np.where(ids[local] > 0, local, 0)
            kept = kept[np.append(True, (kept[1:] > 0) | (kept[:-1] > 0))]

            def hopeful(words: np.ndarray) -> np.ndarray:
                at = _bit(ids[words[:, :-1]], ids[words[:, 1:]])
                return (pairs[at >> 3] >> (at & 7).astype(np.uint8) & 1).all(1)

            for found in PhraseIndex(kept).phrases(most, None if pairs is None else hopeful):
                if found.words.shape[1] >= least:
                    columns = dict.fromkeys(WORDS, np.zeros(len(found.count), np.int32)) | dict(zip(WORDS, ids[found.words].T.astype(np.int32)))
                    tables.append(pa.table({**columns, "n": found.count.astype(np.int64)}))
        return pa.concat_tables(tables)

    sequences = shards.where("sequence IS NOT NULL").select(F.col("shard").alias("of"), "sequence")
    return sequences.groupBy("of").cogroup(own.select("shard", "local", "id").groupBy("shard")).applyInArrow(
        mine, ", ".join(f"{w} int" for w in WORDS) + ", n bigint")


def count_phrases(shards: DataFrame, frequent: DataFrame, least: int = LEAST) -> DataFrame:
    """Phrases of two to four frequent words that occur ``least`` times in all shards: their words' ids, 0 for none, and count.

    Pairs come first. A longer phrase is no more frequent than the pairs in it, so the indexes, built
    again, are only searched for phrases of pairs that pass a filter of the frequent ones.
    """
    often = F.col("n") >= least
    pairs = written(shard_phrases(shards, frequent, 2, 2).groupBy("w1", "w2").agg(F.sum("n").alias("n")).where(often), "frequent-pairs")
    longer = shard_phrases(shards, frequent, 3, LONGEST, pair_filter(pairs))
    longer = longer.groupBy(*WORDS).agg(F.sum("n").alias("n")).where(often)
    return longer.unionByName(pairs.select("w1", "w2", F.lit(0).alias("w3"), F.lit(0).alias("w4"), "n"))


def _phrase(*words: Column | str) -> Column:
    """Ids of a phrase's words as a key for joins."""
    words = [F.col(w) if isinstance(w, str) else w for w in words]
    return F.struct(*[(words[i] if i < len(words) else F.lit(0)).alias(f"w{i + 1}") for i in range(LONGEST)])


def collocations(documents: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language whose words belong together, by how often both parts of a phrase meet.

    Letters A-Z are lower-cased. A phrase has 2 to 4 words and occurs ``a`` times, at least ``least``.
    Cut in two parts that occur ``l`` and ``r`` times, it scores floor(2000000 a / (l + r)); its
    weakest cut counts, the first one of equals. Phrases that stand mostly (80 % or more) inside one longer phrase
    are left out. ``n`` is the number of words of the language. Equal scores are ordered by ``a``, then by phrase.

    Null texts are empty, null languages are called ``und``; repeated rows count each time.
    """
    shards = read_shards(documents, text, lang)
    counted = shards.where("local IS NOT NULL")
    words = counted.groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    words = written(number_rows(words, ["lang", "word"], "id").withColumn("id", F.col("id").cast("int")), "frequent-words")
    phrases = written(count_phrases(shards, words, least), "frequent-phrases")
    w1, w2, w3, w4 = (F.col(f"w{i}") for i in range(1, 5))

    # Only phrases that are one word longer matter: a still longer one is no more frequent than these.
    inside = F.when(w4 > 0, F.array(_phrase(w1, w2, w3), _phrase(w2, w3, w4))).when(w3 > 0, F.array(_phrase(w1, w2), _phrase(w2, w3)))
    longer = phrases.select(F.explode(inside).alias("phrase"), "n").groupBy("phrase").agg(F.max("n").alias("longer"))
    kept = phrases.select(_phrase(w1, w2, w3, w4).alias("phrase"), F.col("n").alias("a")).join(longer, "phrase", "left").where(
        F.coalesce(100 * F.col("longer") < 80 * F.col("a"), F.lit(True))).select("phrase", "a")

    parts = phrases.where(w4 == 0).select(_phrase(w1, w2, w3).alias("part"), "n").unionByName(words.select(_phrase("id").alias("part"), "n"))
    w1, w2, w3, w4 = (F.col(f"phrase.w{i}") for i in range(1, 5))

    def cut(after: int, first: Column, rest: Column) -> Column:
        return F.struct(F.lit(after).alias("k"), first.alias("first"), rest.alias("rest"))

    cuts = F.array_compact(F.array(
        cut(1, _phrase(w1), _phrase(w2, w3, w4)),
        F.when(w3 > 0, cut(2, _phrase(w1, w2), _phrase(w3, w4))),
        F.when(w4 > 0, cut(3, _phrase(w1, w2, w3), _phrase(w4)))))
    scored = (kept.select("phrase", "a", F.explode(cuts).alias("cut")).select("phrase", "a", "cut.*")
              .join(parts.select(F.col("part").alias("first"), F.col("n").alias("l")), "first")
              .join(parts.select(F.col("part").alias("rest"), F.col("n").alias("r")), "rest")
              .withColumn("score", F.expr("(CAST(a AS DECIMAL(20,0)) * 2000000) DIV (CAST(l AS DECIMAL(20,0)) + r)"))
              .groupBy("phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("phrase", "a", "cut.*"))

    for i in range(1, LONGEST + 1):
        spelled = words.select(F.col("id").alias(f"id{i}"), F.col("word").alias(f"word{i}"), *(["lang"] if i == 1 else []))
        scored = scored.join(spelled, F.col(f"phrase.w{i}") == F.col(f"id{i}"), "inner" if i <= 2 else "left")
    spelled = scored.select("lang", F.concat_ws(" ", *[f"word{i}" for i in range(1, LONGEST + 1)]).alias("phrase"), "a", "l", "r", "score")

    # Ranked in parts first, so that no task orders all phrases of a language.
    order = F.desc("score"), F.desc("a"), F.asc("phrase")
    part = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*order)
    ranked = spelled.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= best)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best)
    totals = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def mine_corpus(spark, root: str) -> DataFrame:
    """Collocations of each language in all documents under ``root``."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet").select("text", "lang"))
