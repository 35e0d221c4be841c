"""Tables addressed by path: Parquet by default, Delta or another format by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

DEFAULT_FORMAT = "parquet"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT,
               schema: StructType | None = None) -> DataFrame:
    """Current contents of the table at ``path``.

    With ``schema``, partition columns are read with the given types instead
    of inferred ones, and columns come back in schema order.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    if schema is not None:
        df = df.select(*[f"`{f.name}`" for f in schema.fields])
    return df


def clustered(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` shuffled so that rows of one key value meet in few tasks.

    This is Spark's rebalance: rows are hashed by ``keys``, adaptive
    execution merges small partitions and splits a key holding too many rows
    over several tasks, so a hot key neither lands in one task nor leaves one
    small file per task in every folder.
    """
    return df.hint("rebalance", *keys)


def write_table(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT, mode: str = "errorifexists",
                partition_by: Sequence[str] = (), options: dict[str, str] | None = None) -> None:
    """Write ``df`` as a table at ``path``.

    ``mode`` is Spark's save mode: ``errorifexists`` (the default) refuses an
    existing table, ``overwrite`` replaces it whole, ``append`` adds rows.
    ``partition_by`` lays the table out in one folder per key value; NULL keys
    get a folder of their own.  Rows are first clustered by those keys (see
    :func:`clustered`), so each folder gets few, well-filled files.
    """
    if partition_by:
        df = clustered(df, partition_by)
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str],
                       fmt: str = DEFAULT_FORMAT) -> None:
    """Overwrite only the partitions of ``path`` that ``df`` has rows for.

    Other partitions keep their files.  This is Spark's dynamic partition
    overwrite, set for this write only.
    """
    (clustered(df, partition_by).write.format(fmt).mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .save(path))


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """Up to ``n`` rows, untouched; the first ``n`` in ``order_by`` order when given."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
