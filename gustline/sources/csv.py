"""Logger CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read CSV files with a header row.

    Every column is a string named by the header, in header order; empty
    cells are NULL.  Quoted cells may hold commas, doubled quotes and, with
    ``multi_line``, line breaks; without it one large file can be read by
    several tasks.  A file whose header differs from the first one's fails.
    """
    return (spark.read.option("header", "true")
                 .option("inferSchema", "false")
                 .option("encoding", "UTF-8")
                 .option("escape", '"')
                 .option("multiLine", str(multi_line).lower())
                 .option("enforceSchema", "false")
                 .option("mode", "PERMISSIVE")
                 .csv(path))
