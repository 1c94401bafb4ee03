"""Near-duplicate embeddings by exact cosine, compared in tiles along principal components.

Equal vectors are collapsed first. The others are turned into the basis of the
principal components of all vectors, which gathers most of each vector's
length in its leading coordinates. Tiles are made along the angle to the first
component: vectors within the wanted angle of each other differ by no more
than that there, so farther tiles never meet. Where two tiles do, products over the leading
coordinates are summed first. What the rest could add is at most the
product of the remaining lengths, and a pair is dropped as soon as even that
cannot reach the threshold. Remaining pairs are confirmed on the original vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.components import connected_components, star_links
from turnstile.llm.staging import written

MIN_COSINE = 0.9
TILE = 2048
# Width of the tiles' range of angles to the first component.
SLICE = 0.05
SLACK = 1e-9


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def principal_basis(vectors: DataFrame) -> np.ndarray:
    """Principal directions of the unit vectors in a column of equally long arrays, most important first."""
    def moments(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                unit = _unit(_matrix(batch.column(0)))
                total = unit.T @ unit + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "v"])

    cells = vectors.mapInArrow(moments, "cell bigint, v double").groupBy("cell").agg(F.sum("v").alias("v")).toPandas()
    total = np.zeros(len(cells))
    total[cells["cell"].to_numpy(np.int64)] = cells["v"]
    size = int(round(len(cells) ** 0.5))
    return np.linalg.eigh(total.reshape(size, size))[1][:, ::-1] if size else np.zeros((0, 0))


def similar(left: np.ndarray, right: np.ndarray, basis: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of unit vectors whose cosine is at least ``least``."""
    a, b = left @ basis, right @ basis
    steps = sorted({min(len(basis), s) for s in (0, len(basis) // 4, len(basis) // 2, len(basis))})
    rows = columns = products = None
    for start, stop in zip(steps, steps[1:]):
        rest = [np.sqrt((x[:, stop:] ** 2).sum(1)) for x in (a, b)]
        if rows is None:
            products = a[:, start:stop] @ b[:, start:stop].T
            rows, columns = np.nonzero(products + np.outer(*rest) >= least - SLACK)
            products = products[rows, columns]
        else:
            products = products + np.einsum("ij,ij->i", a[rows, start:stop], b[columns, start:stop])
            near = products + rest[0][rows] * rest[1][columns] >= least - SLACK
            rows, columns, products = rows[near], columns[near], products[near]
    exact = np.einsum("ij,ij->i", left[rows], right[columns]) >= least
    return rows[exact], columns[exact]


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite numbers only, not all of them zero."""
    size = F.aggregate(vector, F.lit(0.0), lambda s, x: s + F.abs(x.cast("double")))
    return F.coalesce((size > 0) & (size < float("inf")) & ~F.isnan(size), F.lit(False))


def link_vectors(vectors: DataFrame, least: float = MIN_COSINE, tile: int = TILE) -> DataFrame:
    """Compare distinct vectors: columns ``id``, ``vector`` and ``copies``, how many rows have that vector.

    Returns rows ``id``, ``other``, ``n``. The sum of ``n`` by ``id`` counts the
    rows of other vectors that it is linked to; rows with an ``other`` connect the
    same vectors as all links do. Only vectors of equal length are compared.
    """
    basis_of = {r[0]: principal_basis(vectors.where(F.size("vector") == r[0]).select("vector"))
                for r in vectors.select(F.size("vector")).distinct().collect()}  # a few lengths

    def angle(column: pa.Array) -> pa.Array:
        sizes = column.value_lengths().to_numpy()
        angles = np.zeros(len(column))
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            angles[own] = np.arccos(np.clip(_unit(_matrix(column.take(pa.array(own)))) @ basis_of[size][:, 0], -1, 1))
        return pa.array((angles / SLICE).astype(np.int32))

    rows = written(vectors.select(F.size("vector").alias("dims"), F.arrow_udf(angle, "int")("vector").alias("slice"),
                                  "id", "vector", "copies"), "angles")
    tiles = rows.groupBy("dims", "slice").agg(F.ceil(F.count("*") / tile).alias("tiles"))
    tiles = written(rows.join(tiles, ["dims", "slice"]).withColumn("tile", F.pmod(F.xxhash64("id"), "tiles").cast("int"))
                    .groupBy("dims", "slice", "tile").agg(F.collect_list(F.struct("id", "copies", "vector")).alias("own")), "tiles")
    reach = int(np.ceil(np.arccos(least) / SLICE)) + 1
    left = tiles.select("dims", F.col("tile").alias("first"), F.col("own").alias("others"),
                        F.explode(F.sequence(F.lit(0), F.lit(reach))).alias("shift"), (F.col("slice") + F.col("shift")).alias("slice"))
    pairs = left.join(tiles, ["dims", "slice"]).where("shift > 0 OR first <= tile").select(
        "others", "own", ((F.col("shift") == 0) & (F.col("first") == F.col("tile"))).alias("same"))

    def compare(batches):
        for batch in batches:
            for a, b, same in zip(batch.column(0), batch.column(1), batch.column(2).to_pylist()):
                (ids, copies, left), (other_ids, other_copies, right) = (
                    (x.values.field(0).to_numpy(), x.values.field(1).to_numpy(), _unit(_matrix(x.values.field(2)))) for x in (a, b))
                rows, columns = similar(left, right, basis_of[left.shape[1]], least)
                if same:
                    rows, columns = rows[rows != columns], columns[rows != columns]
                n = np.bincount(rows, other_copies[columns], len(ids)).astype(np.int64)
                m = np.bincount(columns, copies[rows], len(other_ids)).astype(np.int64) * (not same)
                r, r_first, c, c_first = star_links(rows, columns, len(ids), len(other_ids))
                own, other = np.concatenate([ids[r], other_ids[c]]), np.concatenate([ids[r_first], ids[c_first]])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([ids[n > 0], other_ids[m > 0], own])),
                    pa.array(np.concatenate([np.zeros(np.sum(n > 0) + np.sum(m > 0), np.int64), other]),
                             mask=np.arange(np.sum(n > 0) + np.sum(m > 0) + len(own)) < np.sum(n > 0) + np.sum(m > 0)),
                    pa.array(np.concatenate([n[n > 0], m[m > 0], np.zeros(len(own), np.int64)]))], ["id", "other", "n"])

    return pairs.mapInArrow(compare, "id bigint, other bigint, n bigint")


def group_similar(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = MIN_COSINE) -> DataFrame:
    """Links and group of each vector: columns ``key``, ``n_links``, ``component`` and ``kept``.

    ``n_links`` counts the other rows with a cosine of at least ``least``;
    linked rows form a group, named by its smallest key, whose row is kept. Vectors
    that are null, zero or hold null or non-finite numbers link with nothing.
    Keys are integers. A repeated key gives one row each time, with the links of that row's vector. A row without a key
    counts as a link, and is kept only if no row of its group has a key. A table without rows gives none.
    """
    # Two independent hashes stand for a vector.
    rows = written(embeddings.select(F.col(key).cast("bigint").alias("key"), F.when(_usable(F.col(vector)), F.struct(
        F.xxhash64(vector).alias("a"), F.xxhash64(F.lit(1), vector).alias("b"))).alias("same"), F.col(vector).alias("vector")), "vectors")
    distinct = written(rows.where("same IS NOT NULL").groupBy("same").agg(
        F.min("key").alias("smallest"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
        .withColumn("id", F.monotonically_increasing_id()), "distinct")
    links = written(link_vectors(distinct.select("id", "vector", "copies"), least), "similar")
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    groups = connected_components(links.where("other IS NOT NULL").select("id", "other"))
    names = groups.join(distinct.select("id", "smallest"), "id").groupBy("component").agg(F.min("smallest").alias("name"))
    groups = groups.join(names, "component").select("id", "name")
    verdicts = distinct.select("same", "id", "copies", "smallest").join(counts, "id", "left").join(groups, "id", "left").select(
        "same", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("name", "smallest").alias("component"))
    component = F.coalesce("component", "key")
    return rows.select("key", "same").join(verdicts, "same", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component"), F.col("key").eqNullSafe(component).alias("kept"))


def similar_embeddings(spark, root: str) -> DataFrame:
    """Link count, group and verdict of every vector under ``root``."""
    return group_similar(spark.read.parquet(f"{root}/embeddings.parquet")).withColumnRenamed("component", "component_id")
