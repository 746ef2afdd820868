"""Versioned (temporal) tables and as-of lookups.

A version of a key is valid from its ts until the key's next version (order (ts, seq)). An
as-of lookup finds, for each probe, the version valid at the probe's time. It is an equi-join on
(key, time bucket) plus a range condition: each version interval is listed under every bucket
it overlaps (clipped to the probes' time span), so a probe meets only the versions of its own
key and bucket. A hot key is spread over its buckets, and no window runs over all of a key's
probes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import MS_PER_DAY


def version_intervals(versions: DataFrame, key: str, ts: str = "ts", seq: str = "seq") -> DataFrame:
    """Add ``valid_from`` (= ts) and ``valid_to`` (next version's ts, null for the last)."""
    w = Window.partitionBy(key).orderBy(ts, seq)
    return versions.withColumn("valid_from", F.col(ts)).withColumn("valid_to", F.lead(ts).over(w))


def latest_versions(versions: DataFrame, key: str, ts: str = "ts", seq: str = "seq") -> DataFrame:
    """The version with the largest (ts, seq) per key, all its columns."""
    others = [c for c in versions.columns if c != key]
    best = versions.groupBy(key).agg(F.max_by(F.struct(*others), F.struct(ts, seq)).alias("_v"))
    return best.select(key, *[F.col(f"_v.{c}").alias(c) for c in others])


def as_of_join(probes: DataFrame, intervals: DataFrame, key: str, probe_ts: str, value_cols: list[str],
               bucket_ms: int = MS_PER_DAY) -> DataFrame:
    """Left join each probe to the interval of its key valid at ``probe_ts``.

    ``intervals`` carries ``key, valid_from, valid_to`` and ``value_cols``. Probes without a
    valid interval (before the first version, unknown or null key) get nulls.
    """
    bucket = bucket_ms * 1000
    at = F.unix_micros(F.col(probe_ts))
    lo, hi = probes.agg(F.min(at), F.max(at)).first()
    if lo is None:
        lo = hi = 0
    first_b, last_b = lo // bucket, hi // bucket
    start = F.greatest(F.floor(F.unix_micros("valid_from") / bucket).cast("long"), F.lit(first_b))
    # valid_to is exclusive: the last bucket is that of the microsecond before it.
    stop = F.least(F.coalesce(F.floor((F.unix_micros("valid_to") - 1) / bucket).cast("long"), F.lit(last_b)),
                   F.lit(last_b))
    iv = intervals.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    iv = iv.where(start <= stop)  # the others end before the first probe or start after the last
    iv = iv.select(F.col(key).alias("_k"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"),
                   *value_cols, F.explode(F.sequence(start, stop)).alias("_b"))
    iv = iv.where(F.col("_b").isNotNull())
    p = probes.withColumn("_b", F.floor(at / bucket).cast("long"))
    cond = ((p[key] == iv["_k"]) & (p["_b"] == iv["_b"]) & (p[probe_ts] >= iv["_from"])
            & (iv["_to"].isNull() | (p[probe_ts] < iv["_to"])))
    joined = p.join(iv, cond, "left")
    return joined.select(*[p[c] for c in probes.columns], *[iv[c] for c in value_cols])
