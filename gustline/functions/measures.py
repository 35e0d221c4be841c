"""Reading measure text as numbers.

Measures arrive as text: plain decimals, exponent form, padding, and junk
such as ``n/a``, ``-`` or comma decimals.  A measure is a number when, after
leading and trailing spaces are ignored, it is a decimal with optional
sign, digits, optional fraction and optional exponent, or one of ``NaN``,
``Infinity`` and ``-Infinity``.  Anything else is NULL; nothing raises.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

# A decimal number, or one of the three special values, with optional padding.
NUMBER_TEXT = r"^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity) *\z"


def as_measure(text: Column | str) -> Column:
    """Number of a measure text as a double; NULL when it is not a number."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(NUMBER_TEXT), F.trim(text).try_cast("double"))


def measure(df: DataFrame, name: str) -> Column:
    """The measure column ``name`` of ``df`` as a double, whatever its stored type.

    Readings stored by older writers keep measures as text; readings ingested
    here store doubles.  Both read the same.
    """
    dtype = df.schema[name].dataType
    column = F.col(f"`{name}`")
    if isinstance(dtype, StringType):
        return as_measure(column)
    if isinstance(dtype, NumericType):
        return column.cast("double")
    raise TypeError(f"measure column {name!r} has unsupported type {dtype.simpleString()}")


def is_finite(value: Column | str) -> Column:
    """True when a double is neither NULL, NaN nor infinite."""
    value = F.col(value) if isinstance(value, str) else value
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))


def is_missing(value: Column | str) -> Column:
    """True when a double is NULL or NaN."""
    value = F.col(value) if isinstance(value, str) else value
    return value.isNull() | F.isnan(value)
