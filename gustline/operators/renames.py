"""Renaming columns from a mapping table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_renames(columns: list[str], mapping: DataFrame) -> dict[str, str]:
    """The renames that ``mapping`` implies for ``columns``.

    A column is renamed when its name equals a mapping's ``sig_name``
    exactly, case included; mapped names that match no column are ignored.
    Of several names for one column the first by code point wins, whatever
    the order of the rows.  Two columns ending with one name are an error.
    At most one row per column reaches the driver.
    """
    chosen = (mapping.where(F.col("sig_name").isin(columns))
                     .groupBy("sig_name")
                     .agg(F.min("sig_mapping_name").alias("sig_mapping_name"))
                     .collect())
    renames = {row["sig_name"]: row["sig_mapping_name"] for row in chosen}
    nameless = sorted(source for source, target in renames.items() if target is None)
    if nameless:
        raise ValueError(f"mapping gives columns no name: {nameless}")
    final = [renames.get(c, c) for c in columns]
    clashes = sorted({n for n in final if final.count(n) > 1})
    if clashes:
        raise ValueError(f"mapping would give two columns one name: {clashes}")
    return renames


def rename_columns(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """``df`` with columns renamed by ``mapping`` in one projection; rows unchanged."""
    renames = resolve_renames(df.columns, mapping)
    return df.select(*[F.col(f"`{c}`").alias(renames.get(c, c)) for c in df.columns])
