"""Decoding of a topic whose messages are single Avro records."""

import json
import os
import random
import struct

import pyarrow.parquet as pq

from eventide.plans import shop
from eventide.sources.avro import decoded_records


def number(value):
    """An integer as Avro writes it."""
    value, out = (value << 1) ^ (value >> 63), bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def plainly(value, kinds):
    """The record in ``value`` read field by field, or None."""
    at, out = 0, []

    def integer():
        nonlocal at
        total = shift = 0
        while True:
            byte = value[at]
            at += 1
            total |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                break
        if total >= 1 << 64:
            raise ValueError
        return (total >> 1) ^ -(total & 1)

    try:
        for kind in kinds:
            x = integer()
            if kind == "string":
                if x < 0 or at + x > len(value):
                    return None
                x, at = value[at : at + x].decode(), at + x
            elif kind == "int" and not -(2**31) <= x < 2**31:
                return None
            out.append(x)
    except (IndexError, ValueError):
        return None
    return tuple(out) if at == len(value) else None


def test_topic_equals_a_decode_record_by_record(spark, sf001, odd):
    kinds = ["long", "long", "int", "string", "long"]
    for folder in (sf001, odd):
        feed = pq.read_table(os.path.join(folder, "behavior_avro_feed.parquet")).to_pylist()
        by_place = {(r["kafka_partition"], r["kafka_offset"]): plainly(r["value"], kinds) for r in feed}
        records, rejects = shop.behavior_topic(spark, folder)
        got = {(r.kafka_partition, r.kafka_offset): tuple(r)[3:] for r in records.collect()}
        assert got == {k: v for k, v in by_place.items() if v} and got
        assert {(r.kafka_partition, r.kafka_offset) for r in rejects.collect()} == {k for k, v in by_place.items() if not v}


def test_every_type_and_broken_messages(spark):
    text = lambda s: number(len(s)) + s
    rng = random.Random(1)
    rows = []
    for i in range(400):
        record = (rng.random() < 0.5, rng.randrange(-(2**31), 2**31), rng.randrange(-(2**63), 2**63), struct.unpack("<f", struct.pack("<f", rng.random()))[0],
                  rng.random(), rng.choice(["", "ä€😀", "x" * 200]), bytes(rng.randrange(256) for _ in range(5)), rng.choice([None, "y"]))
        b, n, m, f, d, s, y, u = record
        rows.append((i, bytes([b]) + number(n) + number(m) + struct.pack("<fd", f, d) + text(s.encode()) + text(y) + (number(0) if u is None else number(1) + text(b"y")), record))
    good = rows[0][1]
    broken = [None, b"", good[:-3], good + b"\0", b"\x02" + good[1:], b"ping 12:00", b"\x01" + b"\xff" * 12, good.replace(b"x", b"\xff") if b"x" in good else b"\xff"]
    kinds = ["boolean", "int", "long", "float", "double", "string", "bytes", ["null", "string"]]
    schema = json.dumps({"type": "record", "name": "R", "fields": [{"name": f"f{i}", "type": k} for i, k in enumerate(kinds)]})
    table = spark.createDataFrame([r[:2] for r in rows] + [(1000 + i, v) for i, v in enumerate(broken)], "id long, value binary")
    got = {r.id: r for r in decoded_records(table, schema).collect()}
    for i, _, record in rows:
        assert got[i].reason is None and tuple(bytes(x) if isinstance(x, bytearray) else x for x in got[i][2:10]) == record
    assert [got[1000 + i].reason for i in range(len(broken))] == ["empty"] * 2 + ["not_a_record"] * (len(broken) - 2)
    assert all(x is None for i in range(len(broken)) for x in got[1000 + i][2:10])
    assert decoded_records(table.limit(0), schema).count() == 0
