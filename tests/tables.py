"""Build small input tables for tests: rows are written as Parquet files named like the stored
tables, so the jobs run on them exactly as on real data."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

MESSAGE_SCHEMA = (
    "id long, wxId string, talker string, type int, status int, isSend int, chatCreateTime long, "
    "roomMsgWxId string, msgId long, msgSvrId long, talkerId string, msgSeq string, createTime string, "
    "updateTime string, interactNumStatus boolean, peerStatus boolean, content string, imgPath string"
)
MESSAGE_COLUMNS = [c.split()[0] for c in MESSAGE_SCHEMA.split(", ")]


def message(**kw):
    """A chat message row made up for a test: defaults for every column, overridden by ``kw``."""
    row = {c: None for c in MESSAGE_COLUMNS}
    row.update({"type": 1, "createTime": "2024-03-01 00:00:00", "talker": "1@chatroom"})
    row.update(kw)
    return tuple(row[c] for c in MESSAGE_COLUMNS)


def write_tables(spark: SparkSession, folder, tables: dict[str, tuple[list, str]]) -> str:
    """``tables``: name -> (rows, DDL schema). Returns the folder path."""
    folder = str(folder)
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
