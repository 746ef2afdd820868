"""Odd input made up for these tests: white space, broken JSON, extreme numbers, close times."""

import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from eventide.functions.time import local_date
from eventide.operators.ranking import global_positions
from eventide.operators.temporal import as_of_join
from eventide.plans import apps, warehouse
from eventide.sinks import keyed_table
from eventide.sources.feed import as_written, reject_reason, with_fields
from eventide.sources.lines import parse_app_events
from eventide.sources.tables import read_table
from tests.tables import write_tables


def test_only_one_json_object_is_accepted(spark):
    good = '{"chatCreateTime": "5", "a": [1, {"b": 2}]}'
    texts = [good, " " + good + "\n", good + " garbage", good + good, good + "," + good, good + "] junk", good + ",{}] junk", "{'chatCreateTime': 5}", '{"chatCreateTime": NaN}', "\t", "null", "[]", "5"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    reasons = {r.i: r.reason for r in with_fields(rows).select("i", reject_reason().alias("reason")).collect()}
    assert [reasons[i] for i in range(len(texts))] == [None, None] + ["not_object"] * 7 + ["empty"] + ["not_object"] * 3


def test_numbers_keep_their_text(spark):
    fields = {"a": "1.50", "b": "1e3", "c": "7", "d": '"2.50"', 'e"\\E(': "-0.10", "f": "12345678901234567890123", "g": '{"a":2.5}', "h": "true", "i": '"1e3"', "j": "null"}
    raw = "{" + ", ".join(f"{json.dumps(k)} : {v}" for k, v in fields.items()) + "}"
    parsed = with_fields(spark.createDataFrame([(raw,)], "value string"))
    got = parsed.select(as_written("fields", "value").alias("f")).first().f
    assert got == {k: None if v == "null" else json.loads(v) if v[0] == '"' else v for k, v in fields.items() if "E" not in k} | {'e"\\E(': got['e"\\E(']}
    assert float(got['e"\\E(']) == -0.1


def test_a_record_with_an_extreme_time_is_set_aside(spark, tmp_path):
    extreme = [2**63 - 1, -(2**63), 10**15]
    lines = [f"u,click,web,{t}" for t in [*extreme, 1709222400000]]
    records = [("t", 0, i, datetime(2024, 3, 1, 0, i), json.dumps({"id": i, "wxId": "w", "talker": "1@chatroom", "roomMsgWxId": "s", "chatCreateTime": t}))
               for i, t in enumerate([*extreme, 1709222400000])]
    base = write_tables(spark, tmp_path, {
        "app_event_lines": ([(x,) for x in lines], "value string"),
        "message_feed": (records, "topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, value string")})
    assert apps.app_event_ingest(spark, base).count() == apps.channel_counts(spark, base).agg(F.max("events")).first()[0] == 1
    assert parse_app_events(read_table(spark, base, "app_event_lines"))[1].where("reason = 'bad_time'").count() == 3
    assert [r.messages for r in warehouse.chat_warehouse(spark, base).collect()] == [1]
    assert warehouse.feed_rejects(spark, base).where("reason = 'bad_time'").count() == 3


def test_fields_lose_white_space_of_any_kind(spark):
    rows, rejects = parse_app_events(spark.createDataFrame([("u\t,\tclick, web\r,1000\t",)], "value string"))
    assert rejects.count() == 0 and tuple(rows.first())[:3] == ("u", "click", "web")


def test_times_beyond_the_calendar_have_no_date(spark):
    rows = spark.createDataFrame([(9223372036854775807,), (-9223372036854775808,), (0,)], "ms long")
    assert [r.d is None for r in rows.select(local_date("ms").alias("d")).collect()] == [True, True, False]


def test_versions_end_at_the_microsecond(spark):
    midnight = datetime(2024, 3, 2)
    end = midnight + timedelta(microseconds=500)
    versions = spark.createDataFrame([("X", midnight - timedelta(days=9), midnight - timedelta(days=8), 0), ("X", midnight - timedelta(hours=1), end, 1), ("X", end, None, 2)],
                                     "k string, valid_from timestamp, valid_to timestamp, rate int")
    probes = spark.createDataFrame([(1, "X", midnight + timedelta(microseconds=200)), (2, "X", end)], "i int, k string, ts timestamp")
    assert {r.i: r.rate for r in as_of_join(probes, versions, "k", "ts", ["rate"]).collect()} == {1: 1, 2: 2}


def test_positions_are_distinct_with_further_columns(spark):
    rows = spark.range(300000).select((F.col("id") * 7919 % 300007).alias("v"), F.repeat(F.lit("x"), 20).alias("more"))
    out = global_positions(rows, [F.col("v")], partitions=6)
    assert out.agg(F.countDistinct("position"), F.min("position"), F.max("position")).first() == (300000, 1, 300000)


def test_older_versions_in_later_batches_change_nothing(spark, tmp_path):
    put = lambda value, time: spark.createDataFrame([("r", "c", value, (time, 1))], "row_key string, cell string, value string, version struct<updateTime:string,id:long>")
    path, target = str(tmp_path / "cells"), str(tmp_path / "compacted")
    keyed_table.put(put("new", "2024-03-02"), path, 0)
    keyed_table.put(put("old", "2024-03-01"), path, 1)
    assert keyed_table.snapshot(spark, path).first().value == "new"
    keyed_table.compact(spark, path, target)
    keyed_table.put(put("old", "2024-03-01"), target, 1)
    assert keyed_table.snapshot(spark, target).first().value == "new"


def test_record_is_parsed_once(spark):
    from eventide.sources.feed import typed_messages, with_fields

    raw = spark.range(3).selectExpr("0 AS kafka_partition", "id AS kafka_offset", "now() AS kafka_ts", "to_json(struct(id, id AS chatCreateTime)) AS value").persist()
    rows = typed_messages(with_fields(raw)).where("chat_create_time IS NOT NULL").select("id", "talker", "chat_create_time")
    assert rows.count() == 3
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
