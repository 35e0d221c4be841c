"""Setting aside records that carry no reading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.messages import decode, no_field


def undecodable_records(records: DataFrame) -> DataFrame:
    """Topic records whose payload yields none of the five wire fields.

    These are malformed or truncated JSON, JSON arrays, empty or NULL values,
    and objects without any exact wire name.  ``message`` and ``key_text``
    are the payload and key as UTF-8 text, unchanged.
    """
    decoded = records.select(
        "partition", "offset", "key", "timestamp", "value", decode("value").alias("data")
    )
    return decoded.where(no_field("data")).select(
        "partition",
        "offset",
        F.col("key").cast("string").alias("key_text"),
        "timestamp",
        F.col("value").cast("string").alias("message"),
    )
