"""Exports of job results to files with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.plans.keyed import chat_normalize
from eventide.session import fresh_dir
from eventide.sinks.files import write_avro
from eventide.sources.avro import read_avro

# Declared Avro schema of exported chat detail rows; every field may be null.
DETAIL_AVRO_SCHEMA = """{"type": "record", "name": "ChatDetail", "namespace": "eventide", "fields": [
  {"name": "id", "type": ["null", "long"]}, {"name": "wx_id", "type": ["null", "string"]},
  {"name": "talker", "type": ["null", "string"]}, {"name": "content", "type": ["null", "string"]},
  {"name": "type", "type": ["null", "int"]}, {"name": "status", "type": ["null", "int"]},
  {"name": "is_send", "type": ["null", "int"]}, {"name": "chat_create_time", "type": ["null", "long"]},
  {"name": "chat_date", "type": ["null", "string"]}, {"name": "sender", "type": ["null", "string"]},
  {"name": "msg_id", "type": ["null", "string"]}, {"name": "msg_svr_id", "type": ["null", "long"]},
  {"name": "talker_id", "type": ["null", "string"]}, {"name": "msg_seq", "type": ["null", "string"]},
  {"name": "create_time", "type": ["null", "string"]}, {"name": "update_time", "type": ["null", "string"]}]}"""


def export_detail_avro(spark: SparkSession, tables: str, path: str) -> None:
    """Write the chat detail rows as Avro files with :data:`DETAIL_AVRO_SCHEMA`."""
    write_avro(chat_normalize(spark, tables), path, DETAIL_AVRO_SCHEMA)


def avro_export(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Export chat detail rows as Avro and return them as read back with the declared schema.

    Without ``path`` the files go to a new folder under the session's shared folder.
    """
    target = path or fresh_dir(spark, "avro-export")
    export_detail_avro(spark, tables, target)
    return read_avro(spark, target, DETAIL_AVRO_SCHEMA)
