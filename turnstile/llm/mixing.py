"""Mixing sources to target weights by Poisson replication.

A document of a source that should appear r times on average is repeated
k ~ Poisson(r) times. k comes from inverting the distribution at a uniform
number hashed from the seed and the document, so every run and every retried
task repeats the same documents, and no task needs to know what others drew.
The copies are then shuffled globally by another hash.

A mean above ``DRAW_MEAN`` is drawn in equal parts that are added up, which has
the same distribution and keeps every table of probabilities short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.staging import broadcast_if_small, written

DRAW_MEAN = 16.0
# Terms of a distribution of that mean; what lies beyond is below the resolution of a double.
DRAW_TERMS = 100
SEED = 17


def _size(text: Column) -> Column:
    return F.greatest(F.coalesce(F.octet_length(text), F.lit(0)), F.lit(1)).cast("double")


def tempered_weights(documents: DataFrame, power: float = 0.5, source: str = "source", text: str = "text") -> DataFrame:
    """Target weight of each source: its size in bytes to a power, so that small sources gain and large ones lose.

    One row per source, the null source included, with columns ``source`` and ``weight``.
    """
    return (documents.groupBy(F.col(source).alias("source")).agg(F.sum(_size(F.col(text))).alias("size"))
            .select("source", F.pow("size", F.lit(power)).alias("weight")))


def repetition_rates(documents: DataFrame, weights: DataFrame, source: str = "source", text: str = "text") -> DataFrame:
    """Mean number of copies per document that gives each source its share of as many bytes as there are now.

    ``weights`` has columns ``source`` (null for documents without one) and
    ``weight``, relative to each other. A source without a positive weight gets rate 0.
    """
    sizes = documents.groupBy(F.col(source).alias("source")).agg(F.sum(_size(F.col(text))).alias("size"))
    sizes = sizes.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left").select(
        "s.source", "size", F.greatest(F.coalesce("w.weight", F.lit(0.0)), F.lit(0.0)).cast("double").alias("weight"))
    totals = sizes.agg(F.sum("size").alias("all"), F.sum("weight").alias("weights"))
    return sizes.join(F.broadcast(totals)).select(  # one row of totals
        "source", F.coalesce(F.try_divide(F.col("weight") * F.col("all"), F.col("weights") * F.col("size")), F.lit(0.0)).alias("rate"))


def _with_distribution(rates: DataFrame) -> DataFrame:
    """Add the number of draws a rate needs and the cumulative probabilities of one draw."""
    mean = F.col("rate") / F.greatest(F.col("draws"), F.lit(1))
    terms = F.aggregate(
        F.sequence(F.lit(1), F.lit(DRAW_TERMS)),
        F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("below")),
        lambda so_far, k: F.struct((so_far["p"] * mean / k).alias("p"), F.concat(
            so_far["below"], F.array(F.element_at(so_far["below"], -1) + so_far["p"] * mean / k)).alias("below")))
    return rates.withColumn("draws", F.ceil(F.col("rate") / DRAW_MEAN)).withColumn("below", terms["below"])


def mix_sources(documents: DataFrame, weights: DataFrame, seed: int = SEED,
                source: str = "source", text: str = "text", key: str = "doc_id") -> DataFrame:
    """Repeat documents so that sources take their target shares, in globally shuffled order.

    Returns the input's columns; a document appears as often as it was drawn,
    maybe never. Rows that are equal in key and text are drawn alike. Documents of a
    null source form a source of their own, null and empty texts count as one
    byte, and an empty table stays empty. The order is by file and position.
    A row's place in the input is part of what it is ordered by, so that a key repeated in
    many rows is spread over all files; ``documents`` should be read from files, where places stay the same.
    """
    rates = written(repetition_rates(documents, weights, source, text), "rates")
    table = broadcast_if_small(_with_distribution(rates.where("rate > 0")).select(
        F.struct("source", "draws", "below").alias("_mix")))
    row = documents.select(F.struct("*").alias("_row"), F.col(source).alias("_source"),
                           F.xxhash64(F.lit(seed), F.col(key), F.when(F.col(key).isNull(), F.col(text))).alias("_id"),
                           F.monotonically_increasing_id().alias("_at"))
    joined = row.join(table, F.col("_source").eqNullSafe(F.col("_mix.source")))
    draws = joined.select("_row", "_id", "_at", "_mix.below", F.explode(F.sequence(F.lit(1), F.col("_mix.draws"))).alias("_draw"))
    uniform = F.shiftrightunsigned(F.xxhash64("_id", "_draw"), 11) / F.lit(float(1 << 53))
    copies = draws.withColumn("_uniform", uniform).withColumn(
        "_copies", F.size(F.filter("below", lambda p: p <= F.col("_uniform"))))
    shuffled = copies.where("_copies > 0").select(
        "_row", "_id", "_at", "_draw", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    return (shuffled.select("_row", F.xxhash64("_id", "_at", "_draw", "_copy", F.lit("order")).alias("_order"))
            .repartition("_order").sortWithinPartitions("_order").select("_row.*"))


def mix_documents(spark, root: str) -> DataFrame:
    """The documents under ``root``, mixed to sources tempered by the square root of their size."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return mix_sources(documents, tempered_weights(documents))
