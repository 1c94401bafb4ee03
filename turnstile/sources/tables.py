"""Reading raw batches and reading and writing the gym store.

A raw batch is one Parquet dataset per table (a file or a folder of files)
under a root folder. Every table is read under its declared schema, so a
file with an extra or differently typed column fails fast instead of flowing
into reports, and Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from turnstile.schema import ALL_TABLES, Table


def read_table(spark: SparkSession, root: str, name: str, spec: Table | None = None) -> DataFrame:
    """Scan one table under its declared schema (extra columns in the files are ignored).

    The table is ``root/name.parquet`` if there is one, else the folder ``root/name``, on
    the filesystem that Spark finds the root on.
    """
    spec = spec or ALL_TABLES[name]
    found = read_store_if_present(spark, root, f"{name}.parquet", spec.ddl)
    return found if found is not None else spark.read.schema(spec.ddl).parquet(f"{root.rstrip('/')}/{name}")


class Tables:
    """Lazy mapping of table name to DataFrame over one root folder."""

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ALL_TABLES:
            raise AttributeError(name)
        return self[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A new mapping with some tables swapped for other DataFrames."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged)


def write_table(df: DataFrame, root: str, name: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    """Write one store table as Parquet under ``root/name`` and return its path.

    Callers never write to a path they are reading in the same job. Zstandard keeps ids that
    lie in no order smaller than the default codec does.
    """
    path = f"{root.rstrip('/')}/{name}"
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def rebuild_tables(tables: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Write every table of a store under ``root``, replacing what was there.

    Rerunning with the same inputs gives the same store. The caller must not
    be reading from ``root`` in the same job.
    """
    return {name: write_table(df, root, name) for name, df in tables.items()}


def read_store(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read back a table written by :func:`write_table` (schema from the files)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}")


def read_store_if_present(spark: SparkSession, root: str, name: str, schema: str | StructType | None = None) -> DataFrame | None:
    """A store table, or None when it has not been written yet (on any filesystem).

    With a schema, a folder whose first write never finished reads as an empty table.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(f"{root.rstrip('/')}/{name}")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def register_views(tables: dict[str, DataFrame]) -> None:
    """Publish DataFrames as temporary views so SQL users can read them by name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
