"""Hash expressions used to place users in a bitmap and rows in storage buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BITMAP_BITS = 1 << 29
BITMAP_MULTIPLIER = 61


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bitmap_offset(text, size: int = BITMAP_BITS, multiplier: int = BITMAP_MULTIPLIER) -> Column:
    """Single-hash bitmap offset of a text: h = 0, then h = (multiplier * h + code(c)) mod size.

    Each step is reduced, so the long arithmetic never overflows.
    """
    chars = F.split(_col(text), "")
    return F.aggregate(
        chars, F.lit(0).cast("long"),
        lambda h, c: F.pmod(h * F.lit(multiplier) + F.ascii(c).cast("long"), F.lit(size).cast("long")),
    )


def md5_java_hash(text) -> Column:
    """Java-style 32-bit hash of the MD5 digest bytes of a text.

    h starts at 1 and folds 31*h + b over the 16 digest bytes read as signed bytes, wrapped to a
    signed 32-bit int. Computed modulo 2^32 in long arithmetic, then given its sign back.
    """
    hexd = F.md5(_col(text))
    two32 = F.lit(1 << 32).cast("long")

    def step(h, i):
        byte = F.conv(F.substring(hexd, 1, 32).substr(i * 2 + 1, F.lit(2)), 16, 10).cast("long")
        signed = F.when(byte >= 128, byte - 256).otherwise(byte)
        return F.pmod(h * F.lit(31) + signed, two32)

    unsigned = F.aggregate(F.sequence(F.lit(0), F.lit(15)), F.lit(1).cast("long"), step)
    return F.when(unsigned >= F.lit(1 << 31), unsigned - two32).otherwise(unsigned)


def storage_bucket(text, buckets: int = 21) -> Column:
    """Bucket |h rem N| of the digest hash; rem keeps the dividend's sign as in Java."""
    h = md5_java_hash(text)
    return F.abs(h - (h / F.lit(buckets)).cast("long") * F.lit(buckets)).cast("int")
