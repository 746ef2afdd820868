"""Running message counts per group sender whose state expires after a quiet period.

A custom stateful operator (``transformWithStateInPandas``): each (account, group, sender) key
keeps one counter with a time-to-live. Every message of the key increments it
and refreshes the time-to-live; a key that receives nothing for the TTL loses its state, so its
next message counts from 1 again. Keys are many and most get few messages, so the operator is called for
buckets of keys, each with its counters in one map state. Within a micro-batch a key's messages are counted in
(event time, id) order. The TTL runs on processing time, so the state store (RocksDB) drops
idle keys by itself and state stays proportional to the active keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventide.functions.time import MS_PER_MINUTE

OUTPUT_SCHEMA = "id long, running long"
BUCKETS = 1024


class IdleExpiringCounter(StatefulProcessor):
    def __init__(self, ttl_ms: int):
        self.ttl_ms = ttl_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.counts = handle.getMapState("counts", "counter string", "n long", ttlDurationMs=self.ttl_ms)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values(["chat_create_time", "id"], kind="stable")
        by_counter = batch.groupby("counter", sort=False)
        start = {}
        for counter, new in by_counter.size().items():
            start[counter] = int(self.counts.getValue((counter,))[0]) if self.counts.containsKey((counter,)) else 0
            self.counts.updateValue((counter,), (start[counter] + int(new),))
        running = batch["counter"].map(start).astype("int64") + by_counter.cumcount() + 1
        yield pd.DataFrame({"id": batch["id"].astype("int64").to_numpy(), "running": running.to_numpy(dtype="int64")})

    def close(self) -> None:
        pass


def idle_expiring_counts(messages: DataFrame, ttl_ms: int = 30 * MS_PER_MINUTE) -> DataFrame:
    """Streaming ``id, running`` for distinct timed group messages (``id, wx_id, talker, sender,
    chat_create_time``); needs the RocksDB state store provider."""
    counter = F.to_json(F.struct("wx_id", "talker", "sender"))  # leaves out nulls, so they differ from empty text
    m = messages.where(F.col("chat_create_time").isNotNull() & F.col("talker").contains("@chatroom")) \
        .dropDuplicates(["id"]).select(counter.alias("counter"), "id", "chat_create_time")
    return m.withColumn("bucket", F.pmod(F.xxhash64("counter"), F.lit(BUCKETS))).groupBy("bucket").transformWithStateInPandas(
        IdleExpiringCounter(ttl_ms), OUTPUT_SCHEMA, "Append", "ProcessingTime")
