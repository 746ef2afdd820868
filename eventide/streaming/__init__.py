"""Structured Streaming forms of the jobs.

Spark advances a stream's watermark once per micro-batch. The jobs here need the watermark as
a row-by-row quantity (the largest event time among rows that arrived earlier), so rows late
inside one micro-batch are treated exactly as if they had arrived alone. The handlers carry
the high-water mark from batch to batch in a small table and classify each row with a prefix
maximum in arrival order. Every batch writes only new attempt folders of its own ``batch_id``
(see :mod:`eventide.sinks.batches`), so a batch replayed after a failure supersedes its earlier
attempt and nothing is counted twice or deleted.
"""
