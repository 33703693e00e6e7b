"""Structured Streaming jobs over trip files landing in watched folders.

Every job reads files with a fixed schema, records its progress in a checkpoint folder
and runs with an available-now trigger, so a restart from the same checkpoint picks up
only files it has not seen. Sinks are either Spark's file sink (exactly-once through its
commit log) or foreachBatch writers that overwrite one folder per batch id, so a
replayed batch replaces its own output instead of duplicating it.
"""
