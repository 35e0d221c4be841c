"""JSON message encoding and decoding.

A message is one JSON object per logger row, keyed by the wire names in column
order, every cell as a JSON string.  NULL cells are left out of the object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from gustline.spec import MESSAGE_SCHEMA


def encode_messages(df: DataFrame) -> DataFrame:
    """One ``value`` JSON text per row, packing all columns in column order."""
    return df.select(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("value"))


def payload_text(value: Column | str) -> Column:
    """A record's payload bytes as UTF-8 text; NULL stays NULL."""
    value = F.col(value) if isinstance(value, str) else value
    return value.cast("string")


def decode(value: Column | str, schema: StructType = MESSAGE_SCHEMA) -> Column:
    """Parse a payload against the message schema.

    Parsing is permissive: unknown keys are ignored, keys are case-sensitive,
    a number, object or array gives its JSON text, and anything that is not
    one JSON object gives a struct of NULLs (NULL for an empty or NULL value).
    """
    text = payload_text(value)
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    # Read as a list, text after the object makes the payload malformed or gives a second item.
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(schema), options)
    nothing = F.from_json(F.lit("{}"), schema)
    single = text.rlike(r"^\s*\{") & (F.size(items) == 1)
    return F.when(F.trim(text) != "", F.when(single, F.coalesce(items[0], nothing)).otherwise(nothing))


def decode_messages(df: DataFrame, schema: StructType = MESSAGE_SCHEMA) -> DataFrame:
    """Decode the ``value`` column of topic records into a ``data`` struct."""
    return df.select(decode("value", schema).alias("data"))


def no_field(data: Column | str, schema: StructType = MESSAGE_SCHEMA) -> Column:
    """True when a decoded message yields none of the schema's fields."""
    data = F.col(data) if isinstance(data, str) else data
    all_null = None
    for field in schema.fields:
        isnull = data.getField(field.name).isNull()
        all_null = isnull if all_null is None else all_null & isnull
    return data.isNull() | all_null
