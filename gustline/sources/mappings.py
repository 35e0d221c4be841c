"""Signal-name mappings: small ``(sig_name, sig_mapping_name)`` lookup tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gustline.spec import COLUMN_KIND

MAPPING_SCHEMA = StructType([
    StructField("sig_name", StringType(), True),
    StructField("sig_mapping_name", StringType(), True),
])


def mapping_table(spark: SparkSession, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """A mapping built from literal ``(sig_name, sig_mapping_name)`` pairs."""
    return spark.createDataFrame([tuple(p) for p in pairs], MAPPING_SCHEMA)


def mapping_of_kind(names: DataFrame, kind: str = COLUMN_KIND) -> DataFrame:
    """Rows of a signal-name table whose ``map_kind`` equals ``kind`` exactly.

    Names are kept as stored, with case and spaces, and repeated rows stay.
    """
    return names.where(F.col("map_kind") == F.lit(kind)).select("sig_name", "sig_mapping_name")


def load_mapping(spark: SparkSession, path: str, kind: str = COLUMN_KIND, fmt: str = "parquet") -> DataFrame:
    """Read a signal-name table and keep the mappings of one kind."""
    return mapping_of_kind(spark.read.format(fmt).load(path), kind)
