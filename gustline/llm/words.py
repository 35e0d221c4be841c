"""Words of a text, split on its UTF-8 bytes.

Working on bytes keeps case folding to the letters A-Z and lets C code do the
splitting.  Two word definitions are used across the operators:

* a *plain* word is a run of ASCII letters, digits and non-ASCII characters,
  lower-cased; everything else separates words;
* a *spaced* word is a run of anything but ASCII white space.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# What each byte of a text counts as, with 32 between words.
PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)
SPACED = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))


def plain_words(text: bytes | None) -> list[bytes]:
    """The plain words of a UTF-8 text; none for a null text."""
    return text.translate(PLAIN).split() if text else []


def spaced_words(text: bytes | None) -> list[bytes]:
    """The spaced words of a UTF-8 text; none for a null text."""
    return text.split() if text else []


class _Powers:
    """Powers of an odd number modulo 2**64, and of its inverse, as far as needed."""

    base = 0x9E3779B97F4A7C15

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def grow(self, n: int) -> None:
        if n > len(self.up):
            n = max(n, 2 * len(self.up), 1 << 16)
            steps = np.full(n, self.base, np.uint64)
            steps[0] = 1
            self.up = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = pow(self.base, -1, 1 << 64)
            self.down = np.cumprod(steps, dtype=np.uint64)


_powers = _Powers()


def mixed(values: np.ndarray) -> np.ndarray:
    """Hash values whose bits all depend on all bits of ``values``."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: bytes | None, prefix: int = 0, letters: bytes = PLAIN) -> np.ndarray:
    """A 64-bit hash of each word, or of its first ``prefix`` bytes.

    ``letters`` is ``PLAIN`` or ``SPACED``; both fold A-Z.  Equal words have
    equal hashes on every machine.
    """
    if not text:
        return np.zeros(0, np.uint64)
    chars = np.frombuffer(text.translate(letters), np.uint8)
    edges = np.flatnonzero(np.diff((chars != 32).astype(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    if prefix:
        ends = np.minimum(ends, starts + prefix)
    _powers.grow(len(chars) + 1)
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum((chars.astype(np.uint64) + np.uint64(1)) * _powers.up[: len(chars)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers.down[starts])


def shingle_hashes(text: bytes | None, size: int, letters: bytes = PLAIN) -> np.ndarray:
    """A 64-bit hash of every window of ``size`` words; a shorter text is one window."""
    words = word_hashes(text, letters=letters)
    size = min(size, len(words))
    total = np.full(max(len(words) - size + 1, 0) if size else 0, size, np.uint64)
    for i in range(size):
        total = mixed(total * np.uint64(3) + words[i : i + len(total)])
    return total


def agreement(one: np.ndarray, two: np.ndarray) -> int:
    """How many first values of two sequences are the same."""
    done, step, most = 0, 64, min(len(one), len(two))
    while done < most:
        differ = one[done : min(done + step, most)] != two[done : min(done + step, most)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + len(differ), 2 * step
    return most


def utf8(column: str) -> Column:
    """A text column as UTF-8 bytes, ready for the functions above."""
    return F.col(column).cast("string").cast("binary")


def fold(key: Column | str, folds: int) -> Column:
    """The fold of a row, 0 to ``folds - 1``, from the CRC-32 of its key's text."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(key.cast("string").cast("binary")) % folds


def fold_of(key: object, folds: int) -> int:
    """The fold that ``fold`` gives to one key."""
    return zlib.crc32(str(key).encode()) % folds


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``tables``."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` at most, chosen by a hash of ``key``.

    The choice is the same on every run and needs no sort or single task.
    """
    total = df.count()
    if total <= rows:
        return df
    buckets = 1 << 30
    return df.where(F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)) < int(buckets * rows / total))


def bounded_groups(df: DataFrame, group: str, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of each ``group`` at most, chosen by a hash of ``key``.

    Groups of up to ``rows`` rows stay whole, so none is lost beside larger
    ones.  Rows without a group are left out.
    """
    buckets = 1 << 30
    totals = df.groupBy(group).agg(F.count("*").alias("group_rows"))
    place = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))
    return df.join(F.broadcast(totals), group).where(place < F.lit(float(buckets * rows)) / F.col("group_rows")).drop("group_rows")
