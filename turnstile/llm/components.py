"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.staging import written


def connected_components(pairs: DataFrame) -> DataFrame:
    """Smallest reachable id of every id that is linked to another: columns ``id`` and ``component``.

    ``pairs`` has two columns of integer ids; direction, repeats and loops do
    not matter. Links are redirected towards smaller ids, first those of each id's
    larger neighbours and then those of its smaller ones, until only stars
    around the smallest ids are left. That takes a number of rounds that grows
    with the logarithm of the longest path; each round is written once.
    """
    a, b = (F.col(c).cast("bigint") for c in pairs.columns)
    links = pairs.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("x"))
        links = written(small.select("x.u", "x.v").where("u > v").distinct(), "links")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen or not state[0]:
            roots = links.select(F.col("v").alias("id")).distinct()
            return links.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                roots.withColumn("component", F.col("id")))
        seen = state


def star_links(rows: np.ndarray, columns: np.ndarray, n_rows: int, n_columns: int) -> tuple[np.ndarray, ...]:
    """Few links that connect what many links between rows and columns of a table connect.

    Takes the links as positions. Returns rows with the first row they are
    connected to, then columns with theirs: at most one link each.
    """
    first = np.arange(n_rows)
    while True:
        of_column = np.full(n_columns, n_rows)
        np.minimum.at(of_column, columns, first[rows])
        lower = first.copy()
        np.minimum.at(lower, rows, of_column[columns])
        if (lower == first).all():
            moved, met = np.flatnonzero(first < np.arange(n_rows)), np.flatnonzero(of_column < n_rows)
            return moved, first[moved], met, of_column[met]
        first = lower
