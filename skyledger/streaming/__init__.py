"""Structured Streaming versions of the layer jobs: stage folder to raw table, raw rows to
silver passengers, raw rows to daily metrics, and the passenger change log to the
passenger dimension. Each stream keeps its progress in a checkpoint and writes through
``foreachBatch`` into warehouse batches keyed by the micro-batch id, so a micro-batch
replayed after a failure is applied once."""
