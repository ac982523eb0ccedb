"""Reproducible hash values computed from text, identical in Spark and SQL engines.

``unit_hash`` is the integer value of the first eight hexadecimal digits of the
MD5 of a text; it drives the reproducible train/test split, the reproducible
sample and the deterministic stand-in model. Unlike ``rand(seed)`` it does not
depend on how the data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**32: scales an eight-hex-digit hash into [0, 1).
HASH_RANGE = 4294967296.0


def unit_hash(text: Column) -> Column:
    """Integer value (0 .. 2**32-1) of the first 8 hex digits of md5(text)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def pair_hash(seed: int, user_col: str, item_col: str) -> Column:
    """``unit_hash('<seed>|<user>|<item>')`` with decimal IDs."""
    return unit_hash(F.concat_ws("|", F.lit(str(seed)), F.col(user_col).cast("string"),
                                 F.col(item_col).cast("string")))


def standin_factors(id_col: Column, side: str, rank: int = 10) -> Column:
    """Deterministic factor vector: element j is unit_hash('<side>|<id>|<j>') / 2**32."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(rank - 1)),
        lambda j: unit_hash(F.concat_ws("|", F.lit(side), id_col.cast("string"), j.cast("string")))
        / F.lit(HASH_RANGE),
    )


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equally long numeric arrays, as double."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, v: acc + v,
    )
