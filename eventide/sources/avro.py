"""Avro records with a declared schema: files, and topics that carry one encoded record per message.

Files use Spark's Avro file format, addressed by its class so no extra package name is needed.
Topic messages are decoded column by column: each record of an Arrow batch has a cursor, and one
field is read from all of them at once, whatever the number of records. Nothing but NumPy and Arrow is needed, and a
message that isn't exactly one record is told apart instead of failing the job.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

#: Avro's types: Spark's name, Arrow's type.
TYPES = {
    "boolean": ("boolean", pa.bool_()), "int": ("int", pa.int32()), "long": ("long", pa.int64()), "float": ("float", pa.float32()),
    "double": ("double", pa.float64()), "string": ("string", pa.string()), "bytes": ("binary", pa.binary()),
}

EMPTY = "empty"
NOT_A_RECORD = "not_a_record"


def read_avro(spark: SparkSession, path: str, avro_schema: str) -> DataFrame:
    """Read Avro files with a declared writer-compatible schema (never inferred from the data)."""
    return spark.read.format(AVRO_FORMAT).option("avroSchema", avro_schema).load(path)


class _Records:
    """Encoded records with a cursor in each. ``sound`` tells which can still be records."""

    def __init__(self, values: pa.Array) -> None:
        offsets = np.frombuffer(values.buffers()[1], np.int32)[values.offset : values.offset + len(values) + 1].astype(np.int64)
        self.data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
        self.at, self.end = offsets[:-1].copy(), offsets[1:]
        self.sound = values.is_valid().to_numpy(zero_copy_only=False).copy()

    def taken(self, length: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next ``length`` bytes of each wanted record, joined, and where each record's end; others give none."""
        fits = wanted & self.sound & (length >= 0) & (length <= self.end - self.at)
        self.sound &= fits | ~wanted
        length = np.where(fits, length, 0)
        ends = np.cumsum(length)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.at - (ends - length), length)
        self.at += length
        return self.data[places], ends

    def integers(self, wanted: np.ndarray) -> np.ndarray:
        """The next number of each wanted record: seven bits a byte, lowest first, the sign in the lowest bit."""
        value = np.zeros(len(self.at), np.uint64)
        more = wanted & self.sound
        for shift in range(0, 64, 7):
            inside = self.at < self.end
            self.sound &= inside | ~more
            more &= inside
            byte = self.data[self.at[more]].astype(np.uint64)
            value[more] |= (byte & np.uint64(127)) << np.uint64(shift)
            self.at[more] += 1
            if shift == 63:
                self.sound[np.flatnonzero(more)[byte > 1]] = False
            more[more] = byte > 127
            if not more.any():
                break
        return (value >> np.uint64(1)).astype(np.int64) ^ -(value & np.uint64(1)).astype(np.int64)

    def fixed(self, kind: str, wanted: np.ndarray) -> np.ndarray:
        """The next number of fixed width."""
        size = np.dtype(kind).itemsize
        data, _ = self.taken(np.full(len(self.at), size), wanted)
        out = np.zeros(len(self.at), kind)
        out[wanted & self.sound] = data.view(kind)
        return out

    def column(self, kind: str, wanted: np.ndarray) -> pa.Array:
        """The next field of each record, null where it isn't wanted or the record isn't sound."""
        if kind in ("int", "long"):
            values = self.integers(wanted)
            if kind == "int":
                self.sound &= (values == values.astype(np.int32)) | ~wanted
                values = values.astype(np.int32)
        elif kind == "boolean":
            values = self.fixed("u1", wanted)
            self.sound &= (values < 2) | ~wanted
            values = values == 1
        elif kind in ("float", "double"):
            values = self.fixed("<f4" if kind == "float" else "<f8", wanted)
        else:
            data, ends = self.taken(self.integers(wanted), wanted)
            offsets = pa.py_buffer(np.append(0, ends).astype(np.int32))
            binary = pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(data)])
            return binary if kind == "bytes" else self._text(binary)
        return pa.array(values, mask=~(wanted & self.sound))

    def _text(self, binary: pa.Array) -> pa.Array:
        try:
            return binary.cast(pa.string())
        except pa.ArrowInvalid:
            texts = []
            for i, value in enumerate(binary.to_pylist()):
                try:
                    texts.append(value.decode())
                except UnicodeDecodeError:
                    texts.append(None)
                    self.sound[i] = False
            return pa.array(texts, pa.string())


def _fields(avro_schema: str) -> list[tuple[str, str, int | None]]:
    """Name and type of every field, and which branch is null if it may be."""
    found = []
    for field in json.loads(avro_schema)["fields"]:
        kinds = field["type"] if isinstance(field["type"], list) else [field["type"]]
        kinds = [k["type"] if isinstance(k, dict) else k for k in kinds]
        own = [k for k in kinds if k != "null"]
        if len(own) != 1 or own[0] not in TYPES or len(kinds) > 2:
            raise ValueError(f"field {field['name']} has a type that can't be decoded: {field['type']}")
        found.append((field["name"], own[0], kinds.index("null") if len(kinds) == 2 else None))
    return found


def _decoded(fields: list[tuple[str, str, int | None]], value: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = _Records(batch.column(value))
            columns = []
            for _, kind, null in fields:
                wanted = np.ones(batch.num_rows, bool)
                if null is not None:
                    branch = records.integers(wanted)
                    records.sound &= (branch == 0) | (branch == 1)
                    wanted = branch != null
                column = records.column(kind, wanted)
                columns.append((column, wanted))
            sound = records.sound & (records.at == records.end)
            whole = [pc.if_else(pa.array(sound & wanted), column, None) for column, wanted in columns]
            length = pc.fill_null(pc.binary_length(batch.column(value)), 0).to_numpy()
            reason = pa.array(np.where(length == 0, EMPTY, NOT_A_RECORD), pa.string(), mask=sound)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *whole, reason], names=[*batch.schema.names, *(name for name, _, _ in fields), "reason"])

    return run


def decoded_records(messages: DataFrame, avro_schema: str, value: str = "value") -> DataFrame:
    """``messages`` with the fields of the record that ``value`` holds in plain binary encoding, and ``reason``.

    ``reason`` is null for a record; 'empty' or 'not_a_record' else, with null fields. A record must fill
    its message. The schema's fields may be boolean, int, long, float, double, string or bytes, or such a type or null.
    """
    fields = _fields(avro_schema)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in messages.schema)
    added = ", ".join(f"`{name}` {TYPES[kind][0]}" for name, kind, _ in fields)
    return messages.mapInArrow(_decoded(fields, value), f"{kept}, {added}, reason string")
