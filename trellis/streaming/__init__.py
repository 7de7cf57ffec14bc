"""Structured Streaming jobs over arriving edges, points and edge-list lines.

Every job runs with a checkpoint folder, so a stopped query restarts where
it left off: file sinks are exactly-once through the checkpoint, and
tables kept with ``foreachBatch`` are committed as one write-once version
per batch id, built from the previous committed version, so a batch
replayed after a restart is recognised and not applied twice.
"""
