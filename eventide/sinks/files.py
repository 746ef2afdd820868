"""File sinks with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventide.sources.avro import AVRO_FORMAT


def write_avro(df: DataFrame, path: str, avro_schema: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Avro files whose schema is the declared ``avro_schema``."""
    df.write.format(AVRO_FORMAT).option("avroSchema", avro_schema).mode(mode).save(path)
