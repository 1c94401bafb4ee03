"""Near-duplicates by SimHash, found by exact comparison of fingerprints in tiles.

Equal fingerprints are collapsed first. The distinct ones are grouped by the
population counts of their four 16-bit parts. Two fingerprints that differ in
r bits have counts that differ by r in all at most, so only tiles whose counts
are that close are brought together, by an ordinary join; there, numpy compares
every pair with an exclusive-or and a bit count. A tile pair reports a few links
that connect the same fingerprints as all of its links do.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.components import connected_components, star_links
from turnstile.llm.staging import written
from turnstile.llm.words import pieces

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
TILE = 2048


def fingerprint_words(words: list[bytes], shingle: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text: each bit is the majority over the hashes of its shingles; 0 without words."""
    if not words:
        return 0
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return digest(line, HASH_SEED)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.append(0, ends[:-1])[:len(words) - shingle + 1].tolist()
    hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in zip(starts, (ends[shingle - 1:] - 1).tolist())], ">u8")
    set_bits = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 255):  # sums of so many bits fit into a byte
        set_bits += np.unpackbits(hashes[part:part + 255].view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.uint8)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a signed 64-bit integer; A-Z count as a-z, a null text as an empty one."""
    def of_texts(texts: pa.Array) -> pa.Array:
        found = []
        for data, bounds in pieces(texts):
            raw, cut = data.tobytes().lower(), bounds.tolist()
            found += [fingerprint_words(raw[a:b].split(), shingle) for a, b in zip(cut, cut[1:])]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return F.arrow_udf(of_texts, "bigint")(text.cast("string"))


def close_links(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Pairs of fingerprints that connect whatever links of at most ``radius`` bits connect between two arrays."""
    step = max(1, (1 << 20) // max(1, len(right)))
    found = [np.zeros((0, 2), np.uint64)]
    for at in range(0, len(left), step):
        some = left[at:at + step]
        rows, columns = np.nonzero(np.bitwise_count(some[:, None] ^ right) <= radius)
        if len(rows):
            a, b, c, d = star_links(rows, columns, len(some), len(right))
            found += [np.stack([some[a], some[b]], 1), np.stack([right[c], some[d]], 1)]
    links = np.concatenate(found)
    return links[links[:, 0] != links[:, 1]]


def link_fingerprints(prints: DataFrame, radius: int = MAX_DISTANCE, tile: int = TILE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints at most ``radius`` bits apart.

    ``prints`` has one column of distinct 64-bit fingerprints. Not every link
    is listed, but whatever links connect is connected.
    """
    name = prints.columns[0]
    parts = [F.bit_count(F.shiftrightunsigned(F.col(name), 48 - 16 * i).bitwiseAND(0xFFFF)).cast("int") for i in range(4)]
    counts = prints.select(F.col(name).alias("print"), *(p.alias(f"c{i}") for i, p in enumerate(parts)))
    keys = [f"c{i}" for i in range(4)]
    # A crowded group of counts is split into tiles by a hash; all its tiles still meet.
    sizes = counts.groupBy(*keys).agg(F.ceil(F.count("*") / tile).alias("tiles"))
    tiles = written(counts.join(sizes, keys).withColumn("tile", F.pmod(F.xxhash64("print"), "tiles").cast("int"))
                    .groupBy(*keys, "tile").agg(F.collect_list("print").alias("prints")), "tiles")
    shifts = [s for s in product(range(-radius, radius + 1), repeat=4)
              if sum(map(abs, s)) <= radius and s >= (0, 0, 0, 0)]
    near = F.explode(F.array(*(F.struct(*(F.lit(x).alias(f"s{i}") for i, x in enumerate(s))) for s in shifts)))
    left = tiles.withColumn("shift", near).select(
        *((F.col(k) + F.col(f"shift.s{i}")).alias(k) for i, k in enumerate(keys)),
        F.col("tile").alias("own"), F.col("prints").alias("others"),
        (F.abs("shift.s0") + F.abs("shift.s1") + F.abs("shift.s2") + F.abs("shift.s3") == 0).alias("same"))
    pairs = left.join(tiles, keys).where(~F.col("same") | (F.col("own") <= F.col("tile"))).select("others", "prints")

    def compare(batches):
        for batch in batches:
            for a, b in zip(batch.column(0), batch.column(1)):
                links = close_links(*(np.asarray(x.values).view(np.uint64) for x in (a, b)), radius).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    return pairs.mapInArrow(compare, "a bigint, b bigint")


def group_near_duplicates(rows: DataFrame, key: str = "doc_id", radius: int = MAX_DISTANCE) -> DataFrame:
    """Add ``component``, the smallest key of each row's group, and ``kept``, true for one row of each group.

    ``rows`` has a ``fingerprint`` (see :func:`fingerprint`). Rows are linked if their fingerprints
    differ by at most ``radius`` bits, and linked rows form a group. The row
    with the smallest key is kept, any one of them if it is repeated; null
    keys come last. An empty table gives no rows.
    """
    # Names that no column of the rows has.
    longest = max(map(len, rows.columns))
    at, own_print, chosen_first = (name.ljust(longest + 1, "_") for name in ("_at", "_print", "_first"))
    rows = written(rows.withColumn(at, F.monotonically_increasing_id()), "prints")
    first = F.struct(F.col(key).isNull().alias("no_key"), F.col(key).alias("key"), F.col(at).alias("at"))
    firsts = written(rows.groupBy(F.col("fingerprint").alias("_print")).agg(F.min(first).alias("first")), "firsts")
    groups = connected_components(link_fingerprints(firsts.select("_print"), radius))
    firsts = firsts.join(groups, F.col("_print") == F.col("id"), "left").withColumn("_group", F.coalesce("component", "_print"))
    chosen = firsts.groupBy("_group").agg(F.min("first").alias("_first"))
    chosen = firsts.join(chosen, "_group").select(F.col("_print").alias(own_print), F.col("_first").alias(chosen_first))
    return rows.join(chosen, F.col("fingerprint") == F.col(own_print)).withColumns(
        {"component": F.col(f"{chosen_first}.key"), "kept": F.col(at) == F.col(f"{chosen_first}.at")}).drop(at, own_print, chosen_first)


def near_duplicate_components(spark, root: str) -> DataFrame:
    """Fingerprint and smallest linked document id of every document under ``root``."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    rows = group_near_duplicates(documents.select("doc_id", fingerprint(F.col("text")).alias("fingerprint")))
    return rows.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                       F.col("component").alias("component_id"), "kept")
