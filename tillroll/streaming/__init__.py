"""Structured Streaming jobs: ingest, live reports and stream scoring.

Every query takes its own checkpoint folder, so a restart resumes where the
last committed micro-batch ended. File sinks are exactly-once; sinks written
through ``foreachBatch`` overwrite one folder per batch id, so a replayed batch
replaces its own output instead of adding to it.
"""
