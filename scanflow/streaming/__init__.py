"""Structured Streaming jobs: message ingest, training, scoring and reports.

Streams are file sources with a checkpoint. Each micro-batch is handled in
``foreachBatch`` and every output is written under its ``batch_id`` with
dynamic partition overwrite, so a replayed batch replaces its own output and a
restart neither loses nor repeats data.
"""
