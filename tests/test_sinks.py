"""Written outputs: route folders, day/bucket partitions, the versioned keyed table, batch-id
idempotent writes and the late-table split."""

import os

from pyspark.sql import functions as F

from eventide.operators.keyed import latest_cells
from eventide.plans import chat, keyed
from eventide.sinks import keyed_table
from eventide.sinks.batches import committed_batches, copy_committed, read_batches, write_batch


def test_routes_written_to_own_folders(spark, odd, tmp_path):
    out = str(tmp_path / "routes")
    routed = chat.chat_routing(spark, odd)
    chat.write_routes(routed, out)
    assert sorted(d for d in os.listdir(out) if d.startswith("route=")) == ["route=private", "route=room"]
    room = spark.read.parquet(os.path.join(out, "route=room"))
    assert room.count() == routed.where("route = 'room'").count()
    assert room.where(~F.col("talker").contains("@chatroom")).count() == 0


def test_bucketed_rows_partitioned_by_day_and_bucket(spark, sf001, tmp_path):
    out = str(tmp_path / "bucketed")
    rows = keyed.bucketed_row_keys(spark, sf001)
    keyed.write_bucketed(rows, out)
    back = spark.read.parquet(out)
    assert back.count() == rows.count()
    assert back.where(F.col("bucket") >= 21).count() == 0
    assert back.where(F.split("row_key", "_").getItem(1) != F.col("day").cast("string")).count() == 0


def test_keyed_table_last_write_wins_and_replay(spark, sf001, tmp_path):
    path = str(tmp_path / "cells")
    puts = keyed.message_cell_puts(spark.read.parquet(os.path.join(sf001, "messages.parquet")))
    first, second = puts.randomSplit([0.5, 0.5], seed=3)
    keyed_table.put(first, path, 0)
    keyed_table.put(second, path, 1)
    keyed_table.put(second, path, 1)  # replaying a batch changes nothing
    snap = keyed_table.snapshot(spark, path)
    want = latest_cells(puts)
    assert sorted(map(tuple, snap.collect())) == sorted(map(tuple, want.collect()))
    compacted = str(tmp_path / "cells-compacted")
    keyed_table.compact(spark, path, compacted)
    assert keyed_table.snapshot(spark, compacted).count() == want.count()


def test_batch_writes_are_idempotent(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.range(10).withColumn("v", F.col("id") * 2)
    write_batch(df, path, 0)
    write_batch(df.where("id < 5"), path, 1)
    write_batch(df.where("id < 5"), path, 1)
    t = read_batches(spark, path, "id long, v long")
    assert t.count() == 15 and t.where("batch_id = 1").count() == 5
    # An attempt that never committed (no _SUCCESS marker) is not read.
    os.makedirs(os.path.join(path, "batch_id=1", "attempt=99999999999999999999"))
    assert read_batches(spark, path, "id long, v long").count() == 15
    copy_committed(spark, path, str(tmp_path / "copy"), "id long, v long")
    assert sorted(committed_batches(spark, str(tmp_path / "copy"))) == [0, 1]


def test_late_split(spark, sf001, tmp_path):
    events = chat.late_events(spark, sf001)
    chat.write_late_split(events, str(tmp_path / "counted"), str(tmp_path / "late"))
    late = spark.read.parquet(str(tmp_path / "late"))
    counted = spark.read.parquet(str(tmp_path / "counted"))
    assert late.count() + counted.count() == events.count()
    assert late.count() == events.where("status = 'dropped'").count() > 0


def test_text_lines_and_folder_publish(spark, sf001, tmp_path):
    from eventide.plans import alerts
    from eventide.sinks.topic import publish_folder
    from eventide.sources.topic import kafka_partition_offsets, kafka_start_options, read_lines

    out = str(tmp_path / "alerts")
    recs = alerts.alert_json_publish(spark, sf001)
    publish_folder(recs, out)
    lines = read_lines(spark, out)
    assert sorted(r.value for r in lines.collect()) == sorted(r.value for r in recs.collect())
    assert kafka_start_options("earliest") == {"startingOffsets": "earliest"}
    assert kafka_partition_offsets("chat", {0: 5, 3: -2}) == {"startingOffsets": '{"chat": {"0": 5, "3": -2}}'}


def test_merge_statement_for_summary_upserts():
    from eventide.sinks.jdbc import merge_statement
    sql = merge_statement("room_summary", "room_summary_staging", ["talker", "chat_date", "sender", "pv"],
                          ["talker", "chat_date", "sender"])
    assert sql == ("MERGE INTO room_summary t USING room_summary_staging s ON t.talker = s.talker AND "
                   "t.chat_date = s.chat_date AND t.sender = s.sender WHEN MATCHED THEN UPDATE SET pv = s.pv "
                   "WHEN NOT MATCHED THEN INSERT (talker, chat_date, sender, pv) "
                   "VALUES (s.talker, s.chat_date, s.sender, s.pv)")
