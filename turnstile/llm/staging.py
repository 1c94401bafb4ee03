"""Intermediate results written to the folder that all machines share, and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.session import checkpoint_root

# Rows of a lookup table that may be copied to every executor.
BROADCAST_ROWS = 100_000


def written(rows: DataFrame, label: str) -> DataFrame:
    """Write rows once as Parquet and read them back, so that a lost executor costs no earlier work."""
    import uuid

    path = f"{checkpoint_root(rows.sparkSession)}/{label}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def broadcast_if_small(lookup: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast for a written table of at most ``rows`` short rows; leave a larger one to a shuffled join."""
    return F.broadcast(lookup) if lookup.limit(rows + 1).count() <= rows else lookup


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, most: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts of at most ``most`` labelled documents, chosen by a hash of their keys: columns ``key``, ``text``, ``label``.

    Keys are chosen before texts are read, so the documents are scanned once
    and only the chosen ones are shuffled. Null labels are left out. Of different labels or
    texts for a key the largest counts, so a key gives one row however often it is repeated.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("_key"))
              .agg(F.max(label).alias("label")).orderBy(F.xxhash64("_key"), "_key").limit(most))
    texts = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return texts.join(F.broadcast(chosen), F.col("key") == F.col("_key")).groupBy("key").agg(
        F.max("text").alias("text"), F.first("label").alias("label"))
