"""Structured Streaming jobs over arriving impressions and clicks.

Every job reads the event tables as file streams, collapses replayed rows
with streaming de-duplication (no watermark, so rows arriving late still
count in full; the state store keeps the seen ids), and writes each
micro-batch with ``foreachBatch`` into a table partitioned by batch id. A
batch replayed after a failure overwrites its own partition, and the
checkpoint records offsets and state, so a restart neither loses nor repeats
rows.
"""
