"""Streaming sources, sinks and the run helper.

Sources are Parquet file streams: a folder of files that grows as batches
land (``maxFilesPerTrigger`` bounds each micro-batch), or a single
``name.parquet`` file in a folder of tables.

Each micro-batch is worked off like a batch job and writes its rows to
``<sink>/batch=<id>`` with overwrite, so a micro-batch replayed after a
failure replaces its own output instead of adding to it. Totals write the
rows that they update (a *changelog*): the current value of a key is the one
from its latest batch. Ids that came before are found in the same way, in
files that earlier micro-batches wrote. Checkpoints live in the shared
checkpoint folder, so a restarted query resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnstile.schema import ALL_TABLES
from turnstile.sources.tables import read_store_if_present

BATCH = "batch"


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one table under its declared schema.

    These are in the folder ``root/name.parquet`` or ``root/name``, or the table is the one file
    ``root/name.parquet`` among other tables' files.
    """
    reader = spark.readStream.schema(ALL_TABLES[name].ddl)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    found = read_store_if_present(spark, root, f"{name}.parquet", ALL_TABLES[name].ddl)
    if found is None:
        return reader.parquet(f"{root.rstrip('/')}/{name}")
    if any(file.endswith(f"/{name}.parquet") for file in found.inputFiles()):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def changelog_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None
                     ) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each micro-batch's updates to ``path/batch=<id>``."""
    def write(batch_df: DataFrame, batch_id: int) -> None:
        rows = transform(batch_df) if transform else batch_df
        rows.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")
    return write


def _snapshots(path: str) -> str:
    return f"{path.rstrip('/')}_snapshots"


def _finished(path: str) -> str:
    return f"{path.rstrip('/')}_snapshots_finished"


def _latest_snapshot(spark: SparkSession, path: str) -> int | None:
    """Largest batch id that a finished snapshot of a changelog covers, on any filesystem."""
    return read_sink(spark, _finished(path), "upto bigint").agg(F.max("upto")).first()[0]


def latest(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str],
           schema: str) -> DataFrame:
    """Current value per key of a changelog: the row of the key's latest batch.

    When a compacted snapshot exists, only the snapshot and the batch folders
    written after it are read (the batch filter prunes the older folders), so
    the cost stays bounded however long the stream has run. ``schema`` is the
    DDL of the logged columns; an empty changelog gives an empty frame.
    """
    try:
        log = spark.read.schema(f"{schema}, {BATCH} bigint").parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
    upto = _latest_snapshot(spark, path)
    if upto is not None:
        snap = spark.read.schema(f"{schema}, {BATCH} bigint").parquet(f"{_snapshots(path)}/upto={upto}")
        log = snap.unionByName(log.where(F.col(BATCH) > upto))
    picked = F.max_by(F.struct(*values), F.col(BATCH))
    return (log.groupBy(*keys).agg(picked.alias("_v"))
            .select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]))


def compact_changelog(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str],
                      schema: str) -> int | None:
    """Write the current value per key as a snapshot covering every batch so far.

    Readers then skip all batch folders up to the snapshot. Nothing is
    deleted; returns the batch id the snapshot covers (None when empty).
    """
    try:
        log = spark.read.schema(f"{schema}, {BATCH} bigint").parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
    upto = log.agg(F.max(BATCH)).first()[0]
    if upto is None:
        return None
    current = latest(spark, path, keys, values, schema).withColumn(BATCH, F.lit(upto).cast("bigint"))
    current.write.mode("overwrite").parquet(f"{_snapshots(path)}/upto={upto}")
    # Recorded last, so that readers never use a snapshot that is only half written.
    spark.range(1).select(F.lit(upto).cast("bigint").alias("upto")).write.mode("append").parquet(_finished(path))
    return upto


def start_stream(writer, trigger: dict | None) -> StreamingQuery:
    """Start a configured stream writer: over what is available (waiting), or on a trigger."""
    if trigger is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(**trigger).start()


def first_arrivals(batch: DataFrame, log: str, key: str, batch_id: int) -> DataFrame:
    """Rows of a micro-batch whose id came in no earlier one, one copy each.

    They are kept in ``log/batch=<id>``, which later micro-batches are compared with. A replayed
    micro-batch looks at those before it only, so it gives the same rows again.
    """
    spark = batch.sparkSession
    rows = batch.dropDuplicates([key])
    if batch_id:
        # Ids mostly rise with time, so their range lets the reader skip most of the older files.
        low, high = batch.agg(F.min(key), F.max(key)).first()
        seen = spark.read.schema(f"{key} bigint, {BATCH} bigint").parquet(log).where(
            (F.col(BATCH) < batch_id) & F.col(key).between(low, high))
        rows = rows.join(seen.select(key), key, "left_anti")
    rows.write.mode("overwrite").parquet(f"{log}/{BATCH}={batch_id}")
    return spark.read.schema(batch.schema).parquet(f"{log}/{BATCH}={batch_id}")


def run_batches(arrivals: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, name: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Hand each micro-batch and its id to ``write``.

    Without ``trigger`` the query processes everything available and stops;
    with one (for example ``{"processingTime": "1 minute"}``) it keeps running.
    """
    return start_stream(arrivals.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).queryName(name), trigger)


def run_totals(arrivals: DataFrame, key: str, by: Sequence[str], total: str, amount: Column, sink: str, checkpoint: str, name: str,
               transform: Callable[[DataFrame], DataFrame] | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``total``, the sum of ``amount`` over a stream's distinct rows, for each group, logging updates to ``sink``.

    ``key`` tells rows apart and ``by`` names the groups. What each micro-batch adds is kept in
    ``<sink>_added``; groups that it touches are summed up from there.
    """
    log_updates = changelog_writer(sink, transform)

    def write(batch: DataFrame, batch_id: int) -> None:
        new = first_arrivals(batch, f"{sink}_arrivals", key, batch_id)
        new.groupBy(*by).agg(F.sum(amount).alias(total)).write.mode("overwrite").parquet(f"{sink}_added/{BATCH}={batch_id}")
        added = batch.sparkSession.read.parquet(f"{sink}_added").where(F.col(BATCH) <= batch_id)
        now = added.groupBy(*by).agg(F.sum(total).cast(added.schema[total].dataType).alias(total), F.max(BATCH).alias(BATCH))
        log_updates(now.where(F.col(BATCH) == batch_id).drop(BATCH), batch_id)

    return run_batches(arrivals, write, checkpoint, name, trigger)


def read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows that all micro-batches wrote to a sink; empty before the first one."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
